"""Geospatial distance expressions.

Locations are represented as Cartesian coordinates, in metres from the Earth's centre. A 3D grid
over these coordinates needs no special handling at the poles or the antimeridian.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def filter_valid_locations(stations: DataFrame) -> DataFrame:
    """Keep stations with a non-null ID and coordinates in the valid range."""
    return stations.filter(
        "station_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )


def with_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``, computed from ``latitude`` and ``longitude``."""
    return locations.selectExpr(
        "*",
        f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_M} * sin(radians(latitude)) AS z",
    )


def great_circle_metres(axis_deltas: Iterable[str]) -> Column:
    """Compute great-circle distance to the nearest metre from SQL expressions for axis deltas."""
    squared_chord = " + ".join(f"({delta}) * ({delta})" for delta in axis_deltas)
    diameter = 2 * EARTH_RADIUS_M
    arc_length = f"{diameter} * asin(least(1, sqrt({squared_chord}) / {diameter}))"
    return F.expr(f"CAST(floor({arc_length} + 0.5) AS int)")


def bounding_box_aggregates(id_column: str, prefix: str) -> list[Column]:
    """Return aggregates for the point count, bounding box and point with the smallest ID."""
    agg_exprs = [f"min({id_column}) AS {prefix}_id", f"count(*) AS {prefix}_size"]
    for axis in AXES:
        agg_exprs += [
            f"min_by({axis}, {id_column}) AS {prefix}_{axis}",
            f"min({axis}) AS {prefix}_low_{axis}",
            f"max({axis}) AS {prefix}_high_{axis}",
        ]
    return [F.expr(expr) for expr in agg_exprs]

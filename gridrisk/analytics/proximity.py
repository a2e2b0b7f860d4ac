"""Proximity analysis: find backups for offline stations and detect duplicate listings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, shiftright, xxhash64

from gridrisk.functions.geo import (
    AXES,
    bounding_box_aggregates,
    filter_valid_locations,
    great_circle_metres,
    with_cartesian_coordinates,
)
from gridrisk.operators.components import connected_components
from gridrisk.operators.joins import lookup_join
from gridrisk.operators.nearest import find_nearest_site, find_nearest_site_in_areas
from gridrisk.session import materialize

_CUBE_KEY = [f"cube_{axis}" for axis in AXES]
# Cubes per block side. Joining on blocks bounds the number of candidate pairs per cube.
_CUBES_PER_BLOCK = 8


def find_backup_stations(
    dim_station: DataFrame, staged: DataFrame, radius_m: int = 5_000
) -> DataFrame:
    """Match each station with no working connection to the nearest working one in ``radius_m``."""
    statuses = staged.groupBy("station_id").agg(
        expr("bool_or(is_operational IS TRUE) AS works")
    )
    locations = with_cartesian_coordinates(filter_valid_locations(dim_station)).join(
        statuses, "station_id"
    )
    stations = materialize(locations.select("station_id", "works", *AXES), "stations")
    offline = stations.filter("NOT works").selectExpr("station_id AS query", *AXES)
    online = stations.filter("works").selectExpr("station_id AS site", *AXES)
    return offline.join(
        find_nearest_site(offline, online, radius_m), "query", "left"
    ).selectExpr("query AS station_id", "site AS backup_station_id", "distance_m")


def find_shared_sites(dim_station: DataFrame, radius_m: int = 50) -> DataFrame:
    """Cluster each operator's stations into sites, transitively linking those within ``radius_m``.

    Returns only stations in multi-station sites. Coordinates are bucketed into cubes whose diagonal
    is within the radius, so stations in the same cube are clustered without pairwise comparison.
    Only neighbouring cubes then need linking, and their number is bounded regardless of density.
    """
    cube_size = max(radius_m, 0.25) / math.sqrt(3)
    bucketed = with_cartesian_coordinates(
        filter_valid_locations(dim_station)
    ).selectExpr(
        "station_id",
        "coalesce(CAST(operator_id AS string), '') AS operator",
        *AXES,
        *(f"floor({axis} / {cube_size}D) AS cube_{axis}" for axis in AXES),
    )
    stations = materialize(bucketed, "stations")
    cube_key = ["operator", *_CUBE_KEY]
    cubes = materialize(
        stations.groupBy(*cube_key).agg(*bounding_box_aggregates("station_id", "a")),
        "cubes",
    )
    pairs = materialize(
        _find_nearby_cube_pairs(cubes, radius_m, cube_size), "cube-pairs"
    )

    # Apply confirmed links first; in dense areas they leave no candidate pairs to verify.
    labels = connected_components(pairs.filter("is_linked"))
    cube_components = cubes.selectExpr(*cube_key, "a_id AS cube")
    cube_components = _relabel_components(
        cube_components.withColumn("component", col("cube")), labels, scatter_by="cube"
    )
    cube_components = materialize(cube_components, "cube-groups")
    candidates = materialize(
        _filter_cross_component_pairs(pairs.filter("NOT is_linked"), cube_components),
        "doubtful",
    )
    members = lookup_join(stations, cube_components, cube_key, ["station_id"])
    if not candidates.isEmpty():
        labels = connected_components(
            _verify_candidate_links(candidates, members, radius_m, cube_size)
        )
        members = _relabel_components(members, labels, scatter_by="station_id")

    station_components = materialize(members.select("station_id", "component"), "sites")
    sites = station_components.groupBy("component").agg(
        F.min("station_id").alias("site_id"), count("*").alias("site_size")
    )
    station_sites = lookup_join(
        station_components, sites, ["component"], ["station_id"]
    )
    return station_sites.filter("site_size > 1").drop("component")


def _relabel_components(df: DataFrame, labels: DataFrame, scatter_by: str) -> DataFrame:
    """Replace each row's ``component`` with its merged component from ``labels``, if any."""
    merged = lookup_join(
        df, labels.toDF("component", "merged"), ["component"], [scatter_by]
    )
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_cross_component_pairs(
    pairs: DataFrame, cube_components: DataFrame
) -> DataFrame:
    """Keep cube pairs that span two components, adding the edge between them as ``link``."""
    for endpoint in "ab":
        pairs = pairs.join(
            cube_components.selectExpr(
                f"cube AS {endpoint}", f"component AS {endpoint}_component"
            ),
            endpoint,
        )
    return pairs.filter("a_component != b_component").selectExpr(
        "a AS cube",
        "b AS other_cube",
        "struct(a_component AS a, b_component AS b, tile) AS link",
    )


def _verify_candidate_links(
    candidates: DataFrame, members: DataFrame, radius_m: int, cube_size: float
) -> DataFrame:
    """Keep links where a station in one cube is within ``radius_m`` of a station in the other."""
    queries = (
        lookup_join(members, candidates, ["cube"], ["station_id"])
        .filter("other_cube IS NOT NULL")
        .selectExpr("struct(station_id, link) AS query", "other_cube AS area", *AXES)
    )
    targets = members.join(
        candidates.selectExpr("other_cube AS cube"), "cube", "left_semi"
    )
    sites = materialize(
        targets.selectExpr("station_id AS site", "cube AS area", *AXES), "members"
    )
    return (
        find_nearest_site_in_areas(queries, sites, radius_m, cube_size)
        .select("query.link.*")
        .distinct()
    )


def _find_nearby_cube_pairs(
    cubes: DataFrame, radius_m: int, cube_size: float
) -> DataFrame:
    """Return cube pairs whose bounding boxes are within ``radius_m`` of each other.

    ``is_linked`` is true if the cubes' first stations are also within that distance.
    """
    radius_steps = math.ceil((radius_m + 0.5) / cube_size)
    block_columns = [f"block_{axis}" for axis in AXES]
    probes = cubes
    for cube, block in zip(_CUBE_KEY, block_columns):
        low, high = (
            f"floor(({cube} + {offset}) / {_CUBES_PER_BLOCK})"
            for offset in (-radius_steps, radius_steps)
        )
        probes = probes.withColumn(block, expr(f"explode(sequence({low}, {high}))"))
    targets = cubes.selectExpr(
        "operator",
        *(
            f"floor({cube} / {_CUBES_PER_BLOCK}) AS {block}"
            for cube, block in zip(_CUBE_KEY, block_columns)
        ),
        *(f"{name} AS b{name[1:]}" for name in cubes.columns if name.startswith("a_")),
    )
    box_distance = great_circle_metres(
        f"greatest(a_low_{axis} - b_high_{axis}, b_low_{axis} - a_high_{axis}, 0)"
        for axis in AXES
    )
    station_distance = great_circle_metres(f"a_{axis} - b_{axis}" for axis in AXES)
    return (
        probes.join(targets, ["operator", *block_columns])
        .filter((col("a_id") < col("b_id")) & (box_distance <= radius_m))
        .select(
            col("a_id").alias("a"),
            col("b_id").alias("b"),
            xxhash64(
                "operator", *(shiftright(block, 4) for block in block_columns)
            ).alias("tile"),
            (station_distance <= radius_m).alias("is_linked"),
        )
    )

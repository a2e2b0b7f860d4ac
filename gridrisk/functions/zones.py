"""Weather zones: 0.1-degree grid cells whose stations share one weather reading."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, md5, rint

from gridrisk.schemas import ZONE_KEY

GRID_KEY = ("lat_step", "lon_step")


def zone_key(coordinate: Column) -> Column:
    """Round a coordinate half to even to one decimal. Adding zero normalizes -0.0 to 0.0."""
    return rint(coordinate * 10) / 10 + 0.0


def weather_zone_id() -> Column:
    """Return a zone's surrogate key: the MD5 of e.g. '40.0,-3.6', or null if either key is null."""
    lat, lon = (col(key).try_cast("decimal(38,1)").cast("string") for key in ZONE_KEY)
    return md5(concat(lat, lit(","), lon))


def normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Replace -0.0 with 0.0 in both zone keys."""
    return df.withColumns({key: col(key) + 0.0 for key in ZONE_KEY})


def drop_null_zone_keys(df: DataFrame) -> DataFrame:
    """Drop rows where either zone key is null, and normalize negative zeros."""
    return normalize_negative_zeros(
        df.filter("lat_round IS NOT NULL AND lon_round IS NOT NULL")
    )


def with_grid_steps(df: DataFrame) -> DataFrame:
    """Add the zone keys as integer grid steps, for use as exact join keys between neighbours."""
    return df.withColumns(
        {
            step: rint(col(key) * 10).try_cast("bigint")
            for step, key in zip(GRID_KEY, ZONE_KEY)
        }
    )


def get_neighbour_offsets(max_squared_steps: int) -> list[tuple[int, int]]:
    """List the grid offsets up to a squared distance; 2 gives a zone and its eight neighbours."""
    deltas = range(-max_squared_steps, max_squared_steps + 1)
    return [
        (north, east)
        for north in deltas
        for east in deltas
        if north**2 + east**2 <= max_squared_steps
    ]


def explode_grid_offsets(
    df: DataFrame, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    """Explode to one row per offset, shifting the grid steps and adding ``squared_steps``."""
    offset_structs = ", ".join(
        f"named_struct('north', {north}, 'east', {east})" for north, east in offsets
    )
    return (
        df.selectExpr("*", f"inline(array({offset_structs}))")
        .withColumns(
            {
                "lat_step": expr("lat_step + north"),
                "lon_step": expr("lon_step + east"),
                "squared_steps": expr("north * north + east * east"),
            }
        )
        .drop("north", "east")
    )

"""Weather zone reports: coverage, missing weather imputation, grid strain and storm systems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lead,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
)

from gridrisk.functions.scoring import STANDARD_RULES, is_storm
from gridrisk.functions.zones import (
    GRID_KEY,
    drop_null_zone_keys,
    get_neighbour_offsets,
    explode_grid_offsets,
    with_grid_steps,
)
from gridrisk.operators.components import connected_components
from gridrisk.operators.joins import lookup_join
from gridrisk.operators.latest import top_n_per_key
from gridrisk.operators.skew import fits_broadcast, compute_task_count
from gridrisk.plans.ingestion import filter_rows_with_zone
from gridrisk.plans.models import RUN_ZONE_KEY, deduplicate_within_runs, stage_stations
from gridrisk.schemas import ZONE_KEY
from gridrisk.session import materialize

# Use half of a zone's eight neighbours, so that each adjacent pair is found once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def summarize_zone_coverage(station_runs: DataFrame) -> DataFrame:
    """Return each zone's first and last run and distinct station count, sorted by zone key."""
    return (
        filter_rows_with_zone(station_runs)
        .groupBy(*ZONE_KEY)
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            count_distinct("station_id").alias("stations"),
        )
        .orderBy(*ZONE_KEY)
    )


def impute_missing_weather(
    staged_stations: DataFrame, dim_weather: DataFrame, radius_steps: int = 5
) -> DataFrame:
    """Impute missing weather per station zone from the nearest covered zone within the radius."""
    weather_columns = ("condition", "temperature_f", "wind_speed")
    donors = with_grid_steps(dim_weather).selectExpr(
        *GRID_KEY, "lat_round AS donor_lat", "lon_round AS donor_lon", *weather_columns
    )
    zones = drop_null_zone_keys(staged_stations).select(*ZONE_KEY).distinct()
    unmatched_zones = with_grid_steps(
        zones.join(dim_weather, list(ZONE_KEY), "left_anti")
    )
    candidates = (
        explode_grid_offsets(unmatched_zones, get_neighbour_offsets(radius_steps**2))
        .join(donors, list(GRID_KEY), "left")
        .withColumn("squared_steps", expr("IF(donor_lat IS NULL, NULL, squared_steps)"))
    )
    order_by = [asc_nulls_last("squared_steps"), "donor_lat", "donor_lon"]
    nearest = top_n_per_key(candidates, ZONE_KEY, order_by)
    return nearest.selectExpr(
        *ZONE_KEY, "donor_lat", "donor_lon", "squared_steps", *weather_columns
    )


def compute_grid_strain(station_runs: DataFrame) -> DataFrame:
    """Compute the ratio of offline power to nearby working power for each run and zone.

    Nearby working power covers the zone itself and its eight neighbours.
    """
    connections = drop_null_zone_keys(
        deduplicate_within_runs(stage_stations(station_runs))
    )
    zones = connections.groupBy(*RUN_ZONE_KEY).agg(
        expr("sum(IF(is_operational, greatest(power_kw, 0), 0)) AS working_kw"),
        expr("sum(IF(is_operational, 0, greatest(power_kw, 0))) AS offline_kw"),
    )
    zones = with_grid_steps(zones)
    if not fits_broadcast(station_runs):
        # Partition by 32x32-zone tile so most neighbours are aggregated before the next shuffle.
        tile_keys = (shiftright(step, 5) for step in GRID_KEY)
        zones = zones.repartition(
            compute_task_count(station_runs), "run_at", *tile_keys
        )
    # Explode each zone to itself and its neighbours to avoid a self-join and a second scan.
    zone_columns = (*ZONE_KEY, "working_kw", "offline_kw")
    return (
        explode_grid_offsets(zones, get_neighbour_offsets(2))
        .groupBy("run_at", *GRID_KEY)
        .agg(
            *(
                expr(f"max(IF(squared_steps = 0, {name}, NULL)) AS {name}")
                for name in zone_columns
            ),
            F.sum("working_kw").alias("nearby_working_kw"),
        )
        .filter("lat_round IS NOT NULL")
        .withColumn("strain", try_divide("offline_kw", "nearby_working_kw"))
        .drop(*GRID_KEY)
    )


def detect_storm_systems(
    weather_runs: DataFrame, wind_threshold: float = STANDARD_RULES.wind_above
) -> DataFrame:
    """Group severe-weather cells into storm systems using connected components.

    Cells are connected if they are adjacent in one run or share a zone in consecutive runs.
    Each system is identified by its first cell, ordered by run time and zone key.
    """
    # The unpartitioned window stays small: one row per run, regardless of the number of zones.
    next_run = lead("run_at").over(Window.orderBy("run_at"))
    runs = weather_runs.select("run_at").distinct().withColumn("next_run_at", next_run)
    severe_weather = drop_null_zone_keys(
        weather_runs.filter(is_storm() | (col("wind_speed") > wind_threshold))
    )
    cells = severe_weather.groupBy(*RUN_ZONE_KEY).agg(
        F.max("wind_speed").alias("wind_speed")
    )
    cells = lookup_join(
        cells,
        materialize(runs, "runs"),
        ["run_at"],
        ZONE_KEY,
        key_source=severe_weather,
    )
    cells = with_grid_steps(cells)
    cells = materialize(
        cells.withColumn("node", monotonically_increasing_id()), "storm-cells"
    )

    join_keys = ["run_at", *GRID_KEY]
    spatial_candidates = explode_grid_offsets(
        cells, _FORWARD_NEIGHBOUR_OFFSETS
    ).selectExpr("node AS a", *join_keys)
    temporal_candidates = cells.selectExpr(
        "node AS a", "next_run_at AS run_at", *GRID_KEY
    )
    edges = spatial_candidates.union(temporal_candidates).join(
        cells.selectExpr("node AS b", *join_keys), join_keys
    )
    tile_expr = "xxhash64(shiftright(lat_step, 6), shiftright(lon_step, 6)) AS tile"
    components = connected_components(edges.selectExpr("a", "b", tile_expr))
    return (
        cells.join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct(*RUN_ZONE_KEY)).alias("first"),
            F.max("run_at").alias("last_run_at"),
            count("*").alias("cells"),
            count_distinct(*ZONE_KEY).alias("zones"),
            F.max("wind_speed").alias("peak_wind"),
        )
        .selectExpr("first.*", "last_run_at", "cells", "zones", "peak_wind")
        .withColumnRenamed("run_at", "first_run_at")
    )

"""Audits of cleaned runs, landing tables and models, beyond the declared data tests."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    xxhash64,
)

from gridrisk.functions.labels import matching_labels
from gridrisk.functions.times import hours_between
from gridrisk.functions.zones import normalize_negative_zeros
from gridrisk.operators.joins import null_safe_join
from gridrisk.operators.latest import deduplicate_by_key
from gridrisk.plans.models import (
    RUN_ZONE_KEY,
    deduplicate_within_runs,
    stage_stations,
    join_run_readings,
)
from gridrisk.schemas import CONNECTION_KEY, ZONE_KEY
from gridrisk.session import run_concurrently, write_and_read_back

# The declared widths of the landing tables' text columns, in UTF-8 bytes.
STATION_COLUMN_WIDTHS = {
    "uuid": 100,
    "operator_name": 255,
    "title": 255,
    "address_line1": 255,
    "address_line2": 255,
    "town": 100,
    "state_or_province": 100,
    "postcode": 20,
    "country_iso_code": 10,
    "related_url": 500,
    "connection_type_name": 255,
    "level_description": 255,
    "current_type_description": 100,
}
WEATHER_COLUMN_WIDTHS = {"condition": 100, "condition_description": 255}

# Maps each reason for flagging a station row to its SQL predicate.
QUARANTINE_REASONS = {
    "no_station_id": "station_id IS NULL",
    "no_latitude": "latitude IS NULL",
    "no_longitude": "longitude IS NULL",
    "negative_power": "power_kw < 0",
}


def find_oversized_values(
    station_runs: DataFrame, weather_runs: DataFrame
) -> DataFrame:
    """List the cleaned values that are too long for a warehouse with fixed column widths."""
    station_errors = _find_width_violations(
        station_runs, CONNECTION_KEY, STATION_COLUMN_WIDTHS
    )
    weather_errors = _find_width_violations(
        normalize_negative_zeros(weather_runs), ZONE_KEY, WEATHER_COLUMN_WIDTHS
    )
    errors = _union_tables(
        {"station_runs": station_errors, "weather_runs": weather_errors}
    )
    id_columns = ("table_name", "run_at", *CONNECTION_KEY, *ZONE_KEY, "column_name")
    return errors.select(*id_columns, "byte_length", "max_bytes").distinct()


def get_latest_errors(errors: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent errors reported by ``find_oversized_values``."""
    tie_breakers = ("table_name", *CONNECTION_KEY, *ZONE_KEY, "column_name")
    return errors.orderBy(desc("run_at"), *map(asc_nulls_last, tie_breakers)).limit(
        limit
    )


def find_top_duplicate_keys(
    stations: DataFrame, weather: DataFrame, limit: int = 10
) -> DataFrame:
    """List the most duplicated keys in each landing table; the result is empty after a clean load."""

    def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        duplicate_counts = (
            df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")
        )
        return duplicate_counts.orderBy(
            desc("copies"), *map(asc_nulls_last, keys)
        ).limit(limit)

    return _union_tables(
        {
            "ev_stations": find_duplicates(stations, CONNECTION_KEY),
            "zone_weather": find_duplicates(
                normalize_negative_zeros(weather), ZONE_KEY
            ),
        }
    ).select("table_name", *CONNECTION_KEY, *ZONE_KEY, "copies")


def quarantine_flagged_rows(
    stations: DataFrame, quarantine_path: str, valid_path: str
) -> list[DataFrame]:
    """Write flagged rows (with ``reasons``) and valid rows to separate tables, and return both."""
    reasons = matching_labels(
        {name: expr(predicate) for name, predicate in QUARANTINE_REASONS.items()}
    )
    flagged = stations.filter("data_quality_error").withColumn("reasons", reasons)
    valid = stations.filter("data_quality_error IS NOT TRUE")
    return run_concurrently(
        stations.sparkSession,
        [
            lambda: write_and_read_back(flagged, quarantine_path),
            lambda: write_and_read_back(valid, valid_path),
        ],
    )


def check_star_schema_integrity(models: Mapping[str, DataFrame]) -> DataFrame:
    """Count the risk table's grain violations and mismatches with the two dimensions.

    Risk rows are pre-aggregated by key before each join, so a skewed zone or station joins as one row.
    """
    risk = models["fct_risk"]
    weather_zones = models["dim_weather"].selectExpr(
        "weather_zone_id", "true AS is_covered"
    )
    zone_counts = (
        risk.groupBy("weather_zone_id")
        .count()
        .join(weather_zones, "weather_zone_id", "full")
    )
    station_zones = models["dim_station"].selectExpr(
        "station_id", "lat_round AS home_lat", "lon_round AS home_lon"
    )
    station_zone_counts = null_safe_join(
        risk.groupBy("station_id", *ZONE_KEY).count(), station_zones, ["station_id"]
    )

    def aggregate_checks(df: DataFrame, **checks: str) -> DataFrame:
        map_args = ", ".join(
            f"'{name}', coalesce({agg_expr}, 0L)" for name, agg_expr in checks.items()
        )
        return df.selectExpr(f"explode(map({map_args})) AS (check_name, amount)")

    check_results = [
        aggregate_checks(
            zone_counts,
            no_zone="sum(count) FILTER (WHERE weather_zone_id IS NULL)",
            zone_without_weather=(
                "sum(count) FILTER (WHERE weather_zone_id IS NOT NULL AND is_covered IS NULL)"
            ),
            unused_zone="count_if(count IS NULL)",
            join_fan_out="sum(count)",
        ),
        aggregate_checks(models["stg_ev"], join_fan_out="-count(*)"),
        aggregate_checks(
            risk.groupBy(*CONNECTION_KEY).count(), repeated_connection="sum(count - 1)"
        ),
        aggregate_checks(
            station_zone_counts.filter(
                "NOT (lat_round <=> home_lat AND lon_round <=> home_lon)"
            ),
            station_zone_differs="sum(count)",
        ),
    ]
    combined = reduce(DataFrame.union, check_results)
    return combined.groupBy("check_name").agg(F.sum("amount").alias("findings"))


def check_reading_freshness(
    station_runs: DataFrame,
    weather_runs: DataFrame,
    stale_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the connections scored with fresh, stale or missing weather in each run."""
    staged = stage_stations(station_runs).select(*CONNECTION_KEY, *RUN_ZONE_KEY)
    reading_ages = weather_runs.select(
        *RUN_ZONE_KEY, hours_between("ingested_at", "processed_at").alias("age_hours")
    )
    is_fresh = coalesce(
        col("age_hours") <= stale_after / timedelta(hours=1), lit(False)
    )
    return (
        join_run_readings(staged, reading_ages.withColumn("is_fresh", is_fresh))
        .groupBy("run_at")
        .agg(
            expr("count(*) AS connections"),
            expr("count_if(is_fresh) AS fresh"),
            expr("count_if(NOT is_fresh) AS stale"),
            expr("count_if(is_fresh IS NULL) AS missing"),
            expr("max(age_hours) AS max_age_hours"),
        )
    )


def detect_run_anomalies(
    station_runs: DataFrame,
    weather_runs: DataFrame,
    max_gap: timedelta = timedelta(hours=36),
    max_drop_ratio: float = 0.1,
    max_flagged_ratio: float = 0.05,
) -> DataFrame:
    """Return each run's row counts and any ``alerts`` for the on-call engineer.

    A run is anomalous if it follows a missed run, its connection or zone count drops by more than
    ``max_drop_ratio`` from the previous run, it has too many flagged rows, or either source is missing.
    """
    station_counts = (
        deduplicate_within_runs(station_runs)
        .groupBy("run_at")
        .agg(
            count("*").alias("connections"),
            count_if("data_quality_error").alias("flagged"),
        )
    )
    run_counts = station_counts.join(
        _count_zones_per_run(weather_runs), "run_at", "full"
    ).fillna(0)

    # This unpartitioned window has only one row per run, regardless of run size.
    run_window = Window.orderBy("run_at")
    gap_hours = hours_between(lag("run_at").over(run_window), "run_at")
    alert_conditions = {
        "missed_run": gap_hours > max_gap / timedelta(hours=1),
        "no_stations": col("connections") == 0,
        "no_weather": col("zones") == 0,
        **{
            f"fewer_{metric}": col(metric)
            < lag(metric).over(run_window) * (1 - max_drop_ratio)
            for metric in ("connections", "zones")
        },
        "many_flagged": col("flagged") > col("connections") * max_flagged_ratio,
    }
    return run_counts.withColumns(
        {"hours_since_previous": gap_hours, "alerts": matching_labels(alert_conditions)}
    )


def _count_zones_per_run(weather_runs: DataFrame) -> DataFrame:
    # Partition by a hash of the zone key; Spark would reshuffle after partitioning by double columns.
    hashed_zones = weather_runs.select(
        *RUN_ZONE_KEY, xxhash64(*ZONE_KEY).alias("_zone")
    )
    zone_count = expr(
        "count_if(lat_round IS NOT NULL AND lon_round IS NOT NULL) AS zones"
    )
    return (
        deduplicate_by_key(hashed_zones, hashed_zones.columns, ["_zone"])
        .groupBy("run_at")
        .agg(zone_count)
    )


def _find_width_violations(
    runs: DataFrame, keys: Sequence[str], widths: Mapping[str, int]
) -> DataFrame:
    any_too_long = " OR ".join(
        f"octet_length({name}) > {width}" for name, width in widths.items()
    )
    stack_args = ", ".join(
        f"'{name}', octet_length({name}), {widths[name]}" for name in widths
    )
    unpivot_expr = (
        f"stack({len(widths)}, {stack_args}) AS (column_name, byte_length, max_bytes)"
    )
    column_lengths = runs.filter(any_too_long).selectExpr("run_at", *keys, unpivot_expr)
    return column_lengths.filter("byte_length > max_bytes")


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )

"""Queries that run data quality checks and audits on every layer."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridrisk.plans.models import build_all_models
from gridrisk.quality import audits, drift, raw, reconciliation, suite
from gridrisk.queries import inputs
from gridrisk.queries.lake import silver_stations_merge
from gridrisk.schemas import CONNECTION_KEY, ZONE_KEY
from gridrisk.session import write_and_read_back, new_work_path
from gridrisk.sources.lake import (
    STATION_SOURCE,
    union_sources,
    read_watermark_from_state,
)
from gridrisk.sources.tables import read_table

log = logging.getLogger(__name__)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 25 declared data tests and report the failures for each."""
    models = build_all_models(
        *inputs.read_landing_tables(spark, data_dir), inputs.RUN_AT
    )
    # On an initial build the history is a projection of the risk table, so one join serves both.
    return suite.check_models(
        models | {"fact_station_status": models["fct_risk"]}
    ).results


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that fail not-null tests, with the names of the null columns."""
    station_failures_df = suite.find_rows_with_nulls(
        "stg_ev", inputs.read_staged_stations(spark, data_dir)
    )
    weather_failures_df = suite.find_rows_with_nulls(
        "stg_weather", read_table(spark, data_dir, "zone_weather")
    )
    failures_df = station_failures_df.unionByName(
        weather_failures_df, allowMissingColumns=True
    )
    return failures_df.select("model", *CONNECTION_KEY, *ZONE_KEY, "null_columns")


def quality_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that fail the 25 data tests or two stricter ones, and return them by test."""
    accepted_conditions = ("Clear", "Clouds", "Rain", "Snow", "Thunderstorm")
    rules = [
        *suite.RULES,
        suite.Rule("fct_risk", "connection_id", "unique"),
        suite.Rule("dim_weather", "condition", "accepted_values", accepted_conditions),
    ]
    models = build_all_models(
        *inputs.read_landing_tables(spark, data_dir), inputs.RUN_AT
    )
    return suite.union_failing_rows(
        suite.store_failures(models, new_work_path(spark, "audit"), rules)
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the incremental station table and the full registry snapshot."""
    watermark = read_watermark_from_state(
        read_table(spark, data_dir, "ingest_state"), STATION_SOURCE
    )
    feed_df = read_table(spark, data_dir, "station_feed")
    return reconciliation.find_mismatches(
        silver_stations_merge(spark, data_dir), feed_df, watermark
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the risk table for grain violations and mismatches with the dimension tables."""
    return audits.check_star_schema_integrity(
        build_all_models(*inputs.read_landing_tables(spark, data_dir), inputs.RUN_AT)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated keys in each landing table."""
    return audits.find_top_duplicate_keys(*inputs.read_landing_tables(spark, data_dir))


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned values that exceed their column width, and log the ten most recent."""
    oversized_df = audits.find_oversized_values(*inputs.cleaned_runs(spark, data_dir))
    errors_df = write_and_read_back(oversized_df, new_work_path(spark, "load-errors"))
    for error in audits.get_latest_errors(errors_df).collect():
        log.info("Load error: %s", error.asDict())
    return errors_df


def recent_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent values that exceed their column width."""
    return audits.get_latest_errors(
        audits.find_oversized_values(*inputs.cleaned_runs(spark, data_dir))
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per run, flagging missed, low-volume, low-quality or single-source runs."""
    return audits.detect_run_anomalies(*inputs.cleaned_runs(spark, data_dir))


def station_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine flagged station rows and return them with their failure reasons."""
    base_path = new_work_path(spark, "quarantine")
    stations_df = read_table(spark, data_dir, "ev_stations")
    quarantined_df, _ = audits.quarantine_flagged_rows(
        stations_df, f"{base_path}/flagged", f"{base_path}/passed"
    )
    return quarantined_df.select(
        *CONNECTION_KEY,
        "uuid",
        "latitude",
        "longitude",
        "power_kw",
        "valid_from",
        "reasons",
    )


def weather_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connections scored with fresh, stale or missing weather data in each run."""
    return audits.check_reading_freshness(*inputs.cleaned_runs(spark, data_dir))


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw line that cleaning would drop, with its rejection reason."""
    rejected_df = raw.find_rejected_lines(*inputs.raw_lines(spark, data_dir))
    return write_and_read_back(rejected_df, new_work_path(spark, "rejects"))


def silver_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts of a cleaning run, from files read to rows written."""
    return raw.reconcile_cleaning_counts(*inputs.raw_lines(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path and JSON type in the raw lines, and when each was seen."""
    return drift.profile_fields(union_sources(*inputs.raw_lines(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate, late-arriving and undated station records per day."""
    return raw.summarize_arrival_timeliness(
        read_table(spark, data_dir, "station_lines")
    )


def approx_noisy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations and operators that account for at least 1% of all raw records."""
    return raw.find_heavy_hitters(read_table(spark, data_dir, "station_lines"))

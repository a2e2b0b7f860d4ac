"""Shared input readers and scratch storage for the queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridrisk.plans import models
from gridrisk.plans.daily import Feeds
from gridrisk.session import apply_tuning, new_work_path
from gridrisk.sources.lake import (
    STATION_SOURCE,
    WEATHER_SOURCE,
    Lake,
    Source,
    read_watermark_from_state,
)
from gridrisk.sources.tables import read_table, table_path
from gridrisk.sources.warehouse import Warehouse

# Fixed run timestamps keep query results deterministic for the same input tables.
RUN_AT = datetime(2026, 3, 1, tzinfo=UTC)
NEXT_RUN_AT = datetime(2026, 3, 2, tzinfo=UTC)
RERUN_AT = datetime(2026, 3, 1, 6, tzinfo=UTC)


def raw_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw station and weather lines."""
    return _read_table_pair(spark, data_dir, "station_lines", "weather_lines")


def cleaned_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned station and weather runs."""
    return _read_table_pair(spark, data_dir, "station_runs", "weather_runs")


def read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the station and weather landing tables."""
    return _read_table_pair(spark, data_dir, "ev_stations", "zone_weather")


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the station and weather feeds for the upcoming run."""
    return Feeds(*_read_table_pair(spark, data_dir, "station_feed", "weather_feed"))


def next_day_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the station and weather feeds for the following day's run."""
    return Feeds(
        *_read_table_pair(spark, data_dir, "station_feed_next", "weather_feed_next")
    )


def read_staged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the station landing table, including duplicates."""
    return models.stage_stations(read_table(spark, data_dir, "ev_stations"))


def read_latest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landing row for each connection."""
    return models.unique_connections(read_table(spark, data_dir, "ev_stations"))


def read_valid_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landing row for each connection, if that row is valid."""
    return models.stage_stations(read_latest_connections(spark, data_dir))


def read_weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather dimension from the weather landing table."""
    return models.build_weather_dimension(read_table(spark, data_dir, "zone_weather"))


def read_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk table from the landing tables."""
    weather = read_table(spark, data_dir, "zone_weather")
    return models.build_risk_table(
        read_staged_stations(spark, data_dir), weather, RUN_AT
    )


def read_deduplicated_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk table after deduplicating both landing tables."""
    return models.build_risk_table(
        read_valid_connections(spark, data_dir),
        read_weather_dimension(spark, data_dir),
        RUN_AT,
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history from all cleaned runs."""
    return models.build_status_history(*cleaned_runs(spark, data_dir))


def read_connection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history for per-connection analysis across runs."""
    return models.build_status_history(
        *cleaned_runs(spark, data_dir), by_connection=True
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a lake with no data or state."""
    root = new_work_path(spark, "lake")
    return Lake(spark, f"{root}/raw", f"{root}/cleaned")


def create_seeded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake whose raw layer is seeded with the station and weather lines."""
    root = new_work_path(spark, "lake")
    archives = {
        STATION_SOURCE: table_path(data_dir, "station_lines"),
        WEATHER_SOURCE: table_path(data_dir, "weather_lines"),
    }
    return Lake(apply_tuning(spark), f"{root}/raw", f"{root}/cleaned", archives)


def with_stored_watermark(lake: Lake, data_dir: str, source: Source) -> Lake:
    """Advance the lake's watermark for a source to the value in the state table, if any."""
    state = read_table(lake.spark, data_dir, "ingest_state")
    lake.watermark(source).advance(read_watermark_from_state(state, source))
    return lake


def create_lake_with_watermark(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake seeded with the raw lines and station watermark from previous runs."""
    return with_stored_watermark(
        create_seeded_lake(spark, data_dir), data_dir, STATION_SOURCE
    )


@contextmanager
def empty_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a new warehouse and unregister it from the catalog on exit. Its files stay readable."""
    warehouse = Warehouse(
        spark, new_work_path(spark, "warehouse"), f"w{uuid.uuid4().hex[:12]}_"
    )
    try:
        yield warehouse.open()
    finally:
        warehouse.unregister()


@contextmanager
def loaded_warehouse(spark: SparkSession, data_dir: str) -> Iterator[Warehouse]:
    """Yield a new warehouse containing only the two landing tables, which are read in place."""
    with empty_warehouse(apply_tuning(spark)) as warehouse:
        warehouse.attach("ev_stations", table_path(data_dir, "ev_stations"))
        warehouse.attach("weather", table_path(data_dir, "zone_weather"))
        yield warehouse


def _read_table_pair(
    spark: SparkSession, data_dir: str, station_table: str, weather_table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, station_table), read_table(
        spark, data_dir, weather_table
    )

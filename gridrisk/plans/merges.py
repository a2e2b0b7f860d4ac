"""Incremental cleaning: only newly landed lines are read and upserted into the stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridrisk import schemas
from gridrisk.functions.times import get_max_timestamp
from gridrisk.operators.latest import latest_first_order
from gridrisk.plans import cleaning
from gridrisk.session import use_small_splits
from gridrisk.sources.batches import KeyedTable
from gridrisk.sources.watermarks import Watermark

# Lookback window for the initial weather merge.
WEATHER_LOOKBACK = timedelta(days=7)


def open_station_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of each connection's latest row; late-arriving older records are ignored."""
    order = latest_first_order("date_last_status_update")
    return KeyedTable(spark, root, schemas.STATIONS, schemas.CONNECTION_KEY, order)


def open_weather_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table of each zone's latest reading; late-arriving older readings are ignored."""
    return KeyedTable(
        spark,
        root,
        schemas.WEATHER,
        schemas.ZONE_KEY,
        latest_first_order("ingested_at"),
    )


def merge_stations(
    table: KeyedTable, watermark: Watermark, lines: DataFrame, run_at: datetime
) -> None:
    """Upsert the lines landed after the watermark, then advance it to their latest ``landed_at``."""
    landed_at = col("landed_at")
    if (since := watermark.read()) is not None:
        lines = lines.filter(landed_at > since)
    if (max_landed_at := get_max_timestamp(lines, "landed_at")) is None:
        return
    stations = cleaning.parse_station_rows(lines.filter(landed_at <= max_landed_at))
    if not stations.isEmpty():
        with use_small_splits(lines.sparkSession):
            table.upsert(cleaning.build_station_snapshot(stations, run_at))
    watermark.advance(max_landed_at)


def merge_weather(
    table: KeyedTable, watermark: Watermark, lines: DataFrame, run_at: datetime
) -> None:
    """Upsert readings landed between the watermark and ``run_at``; if any, advance it to ``run_at``."""
    landed_at = col("landed_at")
    since = watermark.read() or run_at - WEATHER_LOOKBACK
    readings = cleaning.parse_weather_readings(
        lines.filter((landed_at > since) & (landed_at <= run_at))
    )
    if not readings.isEmpty():
        with use_small_splits(lines.sparkSession):
            table.upsert(cleaning.build_weather_snapshot(readings, run_at))
        watermark.advance(run_at)

"""Load, repair and reset the warehouse's two landing tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from gridrisk.functions.scoring import ENERGY_RATE
from gridrisk.functions.times import get_max_timestamp, is_on_date
from gridrisk.plans.gold import build_models
from gridrisk.plans.models import unique_connections, unique_zones
from gridrisk.quality.suite import ValidationResult, check_warehouse
from gridrisk.session import use_small_splits
from gridrisk.sources.lake import STATION_SOURCE, WEATHER_SOURCE, Source
from gridrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDING_TABLES = {STATION_SOURCE: "ev_stations", WEATHER_SOURCE: "weather"}
_DEDUPLICATORS = {STATION_SOURCE: unique_connections, WEATHER_SOURCE: unique_zones}


def filter_latest_date(runs: DataFrame) -> DataFrame:
    """Filter a table of cleaned runs to all runs on the latest UTC date."""
    latest_run_at = get_max_timestamp(runs, "run_at")
    return (
        runs
        if latest_run_at is None
        else runs.filter(is_on_date("run_at", latest_run_at.date()))
    )


def load(warehouse: Warehouse, source: Source, cleaned: DataFrame) -> int:
    """Replace a landing table with cleaned rows and return the number of rows loaded.

    Empty input leaves the table unchanged, so a failed upstream run cannot truncate it.
    """
    table_name = LANDING_TABLES[source]
    if cleaned.isEmpty():
        log.warning(
            "There are no cleaned rows to load; %s keeps its content.", table_name
        )
        return 0
    return _replace_table(warehouse, table_name, cleaned)


def load_latest_date(warehouse: Warehouse, source: Source, runs: DataFrame) -> int:
    """Like ``load``, but only for the latest date in a table of cleaned runs.

    ``read_latest_partition`` reads only that date's partition. In a table not partitioned by date,
    ``run_at`` is scanned to find the date, and only row groups with no matching rows are skipped.
    """
    with use_small_splits(warehouse.spark):
        return load(warehouse, source, filter_latest_date(runs))


def repair(warehouse: Warehouse, source: Source, df: DataFrame | None = None) -> int:
    """Rewrite a landing table without the duplicates from repeated loads; return its row count.

    The table is rebuilt from ``df``, which defaults to its current contents.
    """
    table_name = LANDING_TABLES[source]
    input_df = warehouse.table(table_name) if df is None else df
    return _replace_table(warehouse, table_name, _DEDUPLICATORS[source](input_df))


def rebuild_from_scratch(
    warehouse: Warehouse,
    station_runs: DataFrame,
    weather_runs: DataFrame,
    run_at: datetime,
    energy_rate: float = ENERGY_RATE,
) -> ValidationResult:
    """Drop the warehouse, reload the latest cleaned date without duplicates, rebuild and validate."""
    warehouse.reset()
    with use_small_splits(warehouse.spark):
        repair(warehouse, STATION_SOURCE, filter_latest_date(station_runs))
        repair(warehouse, WEATHER_SOURCE, filter_latest_date(weather_runs))
    build_models(warehouse, run_at, energy_rate)
    return check_warehouse(warehouse)


def _replace_table(warehouse: Warehouse, table_name: str, df: DataFrame) -> int:
    warehouse.replace(table_name, df)
    row_count = warehouse.table(table_name).count()
    log.info("%s now holds %d rows.", table_name, row_count)
    return row_count

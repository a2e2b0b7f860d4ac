"""Queries that load, build, repair or reset a warehouse and return the resulting data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridrisk.functions.numbers import sum_money
from gridrisk.functions.times import get_max_timestamp, is_on_date
from gridrisk.plans import daily, gold, landing, models
from gridrisk.queries import inputs
from gridrisk.queries.inputs import RERUN_AT, RUN_AT, empty_warehouse, loaded_warehouse
from gridrisk.session import use_small_splits, new_work_path
from gridrisk.sources import json_export
from gridrisk.sources.history import HistoryTable
from gridrisk.sources.lake import STATION_SOURCE, WEATHER_SOURCE, Source
from gridrisk.sources.tables import read_latest_partition


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the station landing table with the latest date's cleaned runs."""
    return _load_landing_table(
        STATION_SOURCE, read_latest_partition(spark, data_dir, "station_runs")
    )


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the weather landing table with the latest date's cleaned runs."""
    return _load_landing_table(
        WEATHER_SOURCE, read_latest_partition(spark, data_dir, "weather_runs")
    )


def load_stations_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station landing table via a JSON Lines export of the latest date's cleaned runs."""
    runs_df = read_latest_partition(spark, data_dir, "station_runs")
    export_path = new_work_path(spark, "export")
    run_date = (get_max_timestamp(runs_df, "run_at") or RUN_AT).date()
    with use_small_splits(spark):
        json_export.export_runs(
            runs_df.filter(is_on_date("run_at", run_date)), STATION_SOURCE, export_path
        )
    with empty_warehouse(spark) as warehouse:
        exported_df = json_export.read_export(
            spark, STATION_SOURCE, export_path, run_date
        )
        landing.load(warehouse, STATION_SOURCE, exported_df)
        return warehouse.table("ev_stations")


def repair_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the station landing table to one row per connection."""
    return _repair_landing_table(spark, data_dir, STATION_SOURCE)


def repair_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather landing table to one row per zone."""
    return _repair_landing_table(spark, data_dir, WEATHER_SOURCE)


def staging_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging view of current station rows that passed quality checks."""
    with loaded_warehouse(spark, data_dir) as warehouse:
        return warehouse.table("stg_ev")


def staging_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather staging view used by downstream models."""
    with loaded_warehouse(spark, data_dir) as warehouse:
        return warehouse.table("stg_weather")


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station dimension: each station's most recently verified attributes."""
    return _stored(
        "dim_station",
        models.build_station_dimension(inputs.read_staged_stations(spark, data_dir)),
    )


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather dimension: each zone's latest reading with its surrogate key."""
    return _stored("dim_weather", inputs.read_weather_dimension(spark, data_dir))


def fct_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk table: every connection with its weather, score, band and revenue at risk."""
    return _stored("fct_risk", inputs.read_risk_table(spark, data_dir))


def fact_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history with all but the latest run, then append that run incrementally."""
    station_runs_df, weather_runs_df = inputs.cleaned_runs(spark, data_dir)
    history_table = HistoryTable(spark, new_work_path(spark, "history"))
    latest_run_at = get_max_timestamp(station_runs_df, "run_at")
    gold.append_runs(
        history_table,
        station_runs_df.filter(col("run_at") < latest_run_at),
        weather_runs_df,
    )
    gold.append_runs(history_table, station_runs_df, weather_runs_df)
    return history_table.read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models from the landing tables and list each relation with its size."""
    with loaded_warehouse(spark, data_dir) as warehouse:
        gold.build_models(warehouse, RUN_AT)
        return warehouse.inventory()


def gold_rebuild_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the risk table and downstream models at a higher energy rate; compare both runs."""
    with loaded_warehouse(spark, data_dir) as warehouse:
        gold.build_models(warehouse, RUN_AT)
        gold.build_models(
            warehouse, RERUN_AT, energy_rate=0.42, selection=["fct_risk+"]
        )
        history_df = warehouse.history().read()
    return history_df.groupBy("scored_at", "risk_band").agg(
        F.count("*").alias("connections"),
        sum_money("est_revenue_at_risk").alias("total_revenue_at_risk"),
    )


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a built warehouse, rebuild it from the latest cleaned date and list its relations."""
    with loaded_warehouse(spark, data_dir) as warehouse:
        gold.build_models(warehouse, RUN_AT)
        run_dfs = (
            read_latest_partition(spark, data_dir, name)
            for name in ("station_runs", "weather_runs")
        )
        landing.rebuild_from_scratch(warehouse, *run_dfs, RERUN_AT)
        return warehouse.inventory()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job against an empty warehouse and return the status history."""
    lake = inputs.create_lake_with_watermark(spark, data_dir)
    with empty_warehouse(spark) as warehouse:
        daily.run_daily(lake, warehouse, inputs.feeds(spark, data_dir), RUN_AT)
        return warehouse.history().read()


def daily_run_next_day(
    spark: SparkSession, data_dir: str, incremental: bool = True
) -> DataFrame:
    """Run the daily job on two consecutive days and return the history with per-run metrics."""
    lake = inputs.create_lake_with_watermark(spark, data_dir)
    run_dfs = []
    feed_readers_by_run = {
        RUN_AT: inputs.feeds,
        inputs.NEXT_RUN_AT: inputs.next_day_feeds,
    }
    with empty_warehouse(spark) as warehouse:
        for run_at, read_feeds in feed_readers_by_run.items():
            feeds = read_feeds(spark, data_dir)
            daily.run_daily(lake, warehouse, feeds, run_at, incremental=incremental)
        history_df = warehouse.history().read()
    for run_at in feed_readers_by_run:
        metric_exprs = (
            f"{count}L AS {name}"
            for name, count in daily.get_run_metrics(lake, run_at).items()
        )
        run_dfs.append(
            history_df.filter(col("scored_at") == run_at).selectExpr("*", *metric_exprs)
        )
    return reduce(DataFrame.union, run_dfs)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume the daily job at its three riskiest restart points; count rows per layer."""
    lake = inputs.create_lake_with_watermark(spark, data_dir)
    feeds = inputs.feeds(spark, data_dir)
    run_date = RUN_AT.date()
    with empty_warehouse(spark) as warehouse:
        for step in ("land_stations", "load_stations", "build_models", None):
            daily.run_daily(lake, warehouse, feeds, RUN_AT, stop_after=step)
        datasets = {
            "new_station_lines": lake.raw_lines(STATION_SOURCE, run_date),
            "new_weather_lines": lake.raw_lines(WEATHER_SOURCE, run_date),
            "silver_stations": lake.cleaned_runs(STATION_SOURCE, run_date),
            "silver_weather": lake.cleaned_runs(WEATHER_SOURCE, run_date),
            "landing_stations": warehouse.table("ev_stations"),
            "landing_weather": warehouse.table("weather"),
            "dim_station": warehouse.table("dim_station"),
            "dim_weather": warehouse.table("dim_weather"),
            "fct_risk": warehouse.table("fct_risk"),
            "fact_station_status": warehouse.history().read(),
        }
    count_dfs = (
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, count_dfs)


def _load_landing_table(source: Source, runs_df: DataFrame) -> DataFrame:
    with empty_warehouse(runs_df.sparkSession) as warehouse:
        landing.load_latest_date(warehouse, source, runs_df)
        return warehouse.table(landing.LANDING_TABLES[source])


def _repair_landing_table(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    with loaded_warehouse(spark, data_dir) as warehouse:
        landing.repair(warehouse, source)
        return warehouse.table(landing.LANDING_TABLES[source])


def _stored(table_name: str, df: DataFrame) -> DataFrame:
    with empty_warehouse(df.sparkSession) as warehouse:
        warehouse.replace(table_name, df)
        return warehouse.table(table_name)

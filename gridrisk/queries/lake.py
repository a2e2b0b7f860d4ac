"""Queries that run the ingestion and cleaning jobs and return their stored output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    isnotnull,
)

from gridrisk.functions.numbers import sum_money
from gridrisk.functions.scoring import is_offline
from gridrisk.functions.times import parse_iso_time
from gridrisk.functions.zones import drop_null_zone_keys
from gridrisk.plans import (
    archive,
    backfill,
    cleaning,
    compaction,
    daily,
    ingestion,
    merges,
    models,
    silver,
    versions,
)
from gridrisk.queries import inputs
from gridrisk.queries.inputs import RUN_AT
from gridrisk.schemas import ZONE_KEY
from gridrisk.session import (
    create_literal_df,
    run_concurrently,
    write_and_read_back,
    new_work_path,
)
from gridrisk.sources import json_export
from gridrisk.sources.lake import (
    STATION_SOURCE,
    WEATHER_SOURCE,
    Lake,
    Source,
    union_sources,
    get_date_dir,
    extract_date_dir,
)
from gridrisk.sources.tables import read_table
from gridrisk.sources.watermarks import Watermark

_WEEK_BEFORE = RUN_AT - timedelta(days=7)


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station records changed since the stored watermark and return the landed lines."""
    lake = inputs.with_stored_watermark(
        inputs.create_empty_lake(spark), data_dir, STATION_SOURCE
    )
    ingestion.ingest_stations(lake, read_table(spark, data_dir, "station_feed"), RUN_AT)
    json_schema = """
        ID bigint, UUID string, DateLastStatusUpdate string,
        AddressInfo struct<Title: string>, Connections array<struct<ID: bigint>>
    """
    return _read_landed_fields(lake, STATION_SOURCE, json_schema).selectExpr(
        "folder",
        "ID AS station_id",
        "UUID AS uuid",
        "AddressInfo.Title AS title",
        "DateLastStatusUpdate AS status_update_text",
        "array_size(Connections) AS connection_entries",
    )


def ingest_stations_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten daily ingestions (full load first, one retry) and count landed records per run."""
    lake = inputs.create_empty_lake(spark)
    feed = read_table(spark, data_dir, "station_feed")
    run_times = [_WEEK_BEFORE + timedelta(days=day) for day in range(10)]
    run_watermarks = ingestion.catch_up_stations(lake, feed, run_times[:3])
    # Simulate the fourth run failing after landing but before saving its watermark, then retry it.
    ingestion.land_stations(
        lake, ingestion.get_listing_as_of(feed, run_times[3]), run_times[3]
    )
    run_watermarks += ingestion.catch_up_stations(lake, feed, run_times[3:])

    runs_df = create_literal_df(
        spark,
        [
            (get_date_dir(STATION_SOURCE, run_at), run_at, watermark)
            for run_at, watermark in run_watermarks
        ],
        "folder string, run_at timestamp, watermark timestamp",
    )
    landed_counts_df = (
        _read_landed_fields(lake, STATION_SOURCE, "ID bigint")
        .groupBy("folder")
        .agg(count("*").alias("records"), count_distinct("ID").alias("stations"))
    )
    run_counts_df = runs_df.join(landed_counts_df, "folder", "left").fillna(
        0, ["records", "stations"]
    )
    return run_counts_df.select("run_at", "records", "stations", "watermark")


def archive_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and archive a full load of the registry, then return each line's ID and station."""
    lake = inputs.create_empty_lake(spark)
    archive_path = new_work_path(spark, "archive")
    ingestion.ingest_stations(lake, read_table(spark, data_dir, "station_feed"), RUN_AT)
    archive.archive_date(lake, STATION_SOURCE, RUN_AT.date(), archive_path)
    lines = archive.read_archive(spark, archive_path)
    return cleaning.parse_station_records(lines, ["station_id", "uuid"]).drop(
        "landed_at"
    )


def weather_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones to request weather for, sorted by zone key."""
    return ingestion.get_station_zones(
        read_table(spark, data_dir, "station_runs")
    ).orderBy(*ZONE_KEY)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather for every zone that has contained a station and return the result per zone."""
    lake = inputs.create_empty_lake(spark)
    zones = ingestion.get_station_zones(read_table(spark, data_dir, "station_runs"))
    feed = read_table(spark, data_dir, "weather_feed")
    requested_zones_df = ingestion.ingest_weather(lake, zones, feed, RUN_AT)
    json_schema = """
        _lat_round double, _lon_round double, _ingested_at string,
        main struct<temp: double>, wind struct<speed: double>
    """
    landed_df = _read_landed_fields(
        lake, WEATHER_SOURCE, json_schema
    ).withColumnsRenamed({"_lat_round": "lat_round", "_lon_round": "lon_round"})
    return requested_zones_df.join(landed_df, list(ZONE_KEY), "left").select(
        *ZONE_KEY,
        isnotnull("folder").alias("landed"),
        parse_iso_time(col("_ingested_at")).alias("ingested_at"),
        col("main.temp").alias("temperature_c"),
        col("wind.speed").alias("wind_speed"),
    )


def silver_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw station lines into the latest typed, quality-flagged row per connection."""
    lake = inputs.create_seeded_lake(spark, data_dir)
    silver.clean_stations(lake, RUN_AT)
    return lake.cleaned_runs(STATION_SOURCE, RUN_AT.date()).drop("run_at")


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw weather lines into the latest typed reading per zone."""
    lake = inputs.create_seeded_lake(spark, data_dir)
    silver.clean_weather(lake, RUN_AT)
    return lake.cleaned_runs(WEATHER_SOURCE, RUN_AT.date()).drop("run_at")


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean both sources, then return each station zone with its weather."""
    lake = inputs.create_lake_with_watermark(spark, data_dir)
    daily.refresh_lake(lake, inputs.feeds(spark, data_dir), RUN_AT)
    return _summarize_zones_with_weather(lake)


def lake_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a lake cleaned the previous day, parsing only newly landed lines."""
    lake = inputs.create_lake_with_watermark(spark, data_dir)
    previous_run_at = RUN_AT - timedelta(days=1)
    silver.clean_stations(lake, previous_run_at)
    silver.clean_weather(lake, previous_run_at)
    daily.refresh_lake(lake, inputs.feeds(spark, data_dir), RUN_AT, incremental=True)
    return _summarize_zones_with_weather(lake)


def silver_stations_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw station lines into the landing table's connections, in two increments."""
    root = new_work_path(spark, "station-merge")
    lines = read_table(spark, data_dir, "station_lines")
    table = merges.open_station_table(spark, root)
    watermark = Watermark(spark, f"{root}/processed.json")
    table.upsert(inputs.read_latest_connections(spark, data_dir))
    merges.merge_stations(
        table, watermark, lines.filter(col("landed_at") < _WEEK_BEFORE), RUN_AT
    )
    merges.merge_stations(table, watermark, lines, RUN_AT)
    return table.read()


def silver_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weather landed since the stored watermark into the landing table's zones."""
    lake = inputs.with_stored_watermark(
        inputs.create_empty_lake(spark), data_dir, WEATHER_SOURCE
    )
    table = merges.open_weather_table(spark, new_work_path(spark, "weather-merge"))
    table.upsert(models.unique_zones(read_table(spark, data_dir, "zone_weather")))
    lines = read_table(spark, data_dir, "weather_lines")
    merges.merge_weather(table, lake.watermark(WEATHER_SOURCE), lines, RUN_AT)
    return table.read()


def connection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each connection's SCD Type 2 history from the snapshots of all runs."""
    station_runs = read_table(spark, data_dir, "station_runs")
    return write_and_read_back(
        versions.build_versions_from_snapshots(station_runs),
        new_work_path(spark, "versions"),
    )


def connection_close_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly cleaned rows into an SCD Type 2 table initialized from the landing table."""
    table = versions.open_version_table(spark, new_work_path(spark, "versions"))
    versions.initialize_versions(table, inputs.read_latest_connections(spark, data_dir))
    parsed_df = cleaning.parse_station_rows(
        read_table(spark, data_dir, "station_lines")
    )
    versions.merge_scd2(
        table, cleaning.build_station_snapshot(parsed_df, RUN_AT), RUN_AT
    )
    return table.read()


def run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged connections per run."""
    return versions.count_changes_between_runs(
        read_table(spark, data_dir, "station_runs")
    )


def risk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily risk scores from the raw lines and aggregate them by day and risk band."""
    backfill_path = new_work_path(spark, "backfill")
    backfill.backfill_risk(*inputs.raw_lines(spark, data_dir), backfill_path)
    return (
        backfill.read_backfill(spark, backfill_path)
        .groupBy("as_of_date", "risk_band")
        .agg(
            count("*").alias("connections"),
            count_if(is_offline()).alias("offline_connections"),
            sum_money("est_revenue_at_risk").alias("total_revenue_at_risk"),
        )
    )


def silver_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cleaned runs as JSON Lines by date, then read back and summarize each directory."""
    root = new_work_path(spark, "export")
    station_runs, weather_runs = inputs.cleaned_runs(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: json_export.export_runs(station_runs, STATION_SOURCE, root),
            lambda: json_export.export_runs(weather_runs, WEATHER_SOURCE, root),
        ],
    )
    return json_export.summarize_export(spark, root)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw lines without blanks or duplicates and report savings per source and date."""
    lines = union_sources(*inputs.raw_lines(spark, data_dir))
    compacted_df = compaction.compact_lines(lines, new_work_path(spark, "compacted"))
    return compaction.compute_compaction_savings(lines, compacted_df)


def _summarize_zones_with_weather(lake: Lake) -> DataFrame:
    weather = lake.cleaned_runs(WEATHER_SOURCE, RUN_AT.date())
    return (
        drop_null_zone_keys(lake.cleaned_runs(STATION_SOURCE, RUN_AT.date()))
        .groupBy(*ZONE_KEY)
        .agg(
            count("*").alias("connections"),
            count_if("data_quality_error").alias("flagged"),
        )
        .join(weather, list(ZONE_KEY), "left")
        .select(
            *ZONE_KEY,
            "connections",
            "flagged",
            "condition",
            "temperature_f",
            "ingested_at",
        )
    )


def _read_landed_fields(lake: Lake, source: Source, json_schema: str) -> DataFrame:
    """Parse the ``json_schema`` fields from the landed lines, with each line's date directory."""
    date_dir = extract_date_dir("file_key")
    record = from_json("raw_text", json_schema)
    lines = lake.raw_lines(source).withColumns({"folder": date_dir, "record": record})
    return lines.select("folder", "record.*")

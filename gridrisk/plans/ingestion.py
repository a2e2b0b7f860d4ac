"""Land station registry records and weather API responses as raw JSON lines.

Landing and saving the watermark are separate steps, and a run may fail between them. A complete
run directory therefore marks its records as landed: a retry leaves the directory unchanged, and a
later run resumes from it even if the watermark was never saved.
"""

import logging
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from gridrisk.functions.zones import drop_null_zone_keys, zone_key
from gridrisk.schemas import ZONE_KEY, schema_of
from gridrisk.session import create_literal_df, materialize
from gridrisk.sources.files import FileStore
from gridrisk.sources.lake import STATION_SOURCE, WEATHER_SOURCE, Lake, Source
from gridrisk.sources.raw_files import POSITION_FIELD

log = logging.getLogger(__name__)

DEFAULT_COUNTRY = "US"


def is_due(country: str, since: datetime | None) -> Column:
    """Match a country's records modified after ``since`` (truncated to seconds), or all if None."""
    is_in_country = col("station.AddressInfo.Country.ISOCode") == country
    if since is None:
        return is_in_country
    return is_in_country & (col("modified_at") > since.replace(microsecond=0))


def get_listing_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return the registry listing, excluding records modified after ``as_of``."""
    return feed.filter(isnull("modified_at") | (col("modified_at") <= as_of))


def land_stations(
    lake: Lake,
    feed: DataFrame,
    run_at: datetime,
    country: str = DEFAULT_COUNTRY,
    full_load: bool = False,
) -> None:
    """Land the records changed since the last run, or all records on an initial or full load.

    Each line stores its feed position, which preserves the source order without a sort.
    """
    if lake.has_landed(STATION_SOURCE, run_at):
        return
    watermarks = [
        lake.watermark(STATION_SOURCE).read(),
        *lake.landed_runs(STATION_SOURCE)[-1:],
    ]
    since = None if full_load else max(filter(None, watermarks), default=None)
    changed = feed.filter(is_due(country, since))
    if changed.isEmpty():
        log.info("No station record has changed since %s.", since)
        return
    records = changed.selectExpr(f"feed_pos AS {POSITION_FIELD}", "station.*")
    lake.land(STATION_SOURCE, records, run_at)


def save_watermark(lake: Lake, source: Source, run_at: datetime) -> None:
    """Advance a source's watermark to the run time if the run has landed records."""
    if lake.has_landed(source, run_at):
        lake.watermark(source).advance(run_at)


def ingest_stations(
    lake: Lake,
    feed: DataFrame,
    run_at: datetime,
    country: str = DEFAULT_COUNTRY,
    full_load: bool = False,
) -> None:
    """Land the changed station records, then save the watermark."""
    land_stations(lake, feed, run_at, country, full_load)
    save_watermark(lake, STATION_SOURCE, run_at)


def catch_up_stations(
    lake: Lake,
    feed: DataFrame,
    run_times: Iterable[datetime],
    country: str = DEFAULT_COUNTRY,
) -> list[tuple[datetime, datetime | None]]:
    """Backfill missed runs in order and return each run time with the resulting watermark."""
    watermarks = []
    for run_at in run_times:
        ingest_stations(lake, get_listing_as_of(feed, run_at), run_at, country)
        watermarks.append((run_at, lake.watermark(STATION_SOURCE).read()))
    return watermarks


def filter_rows_with_zone(stations: DataFrame) -> DataFrame:
    """Derive missing zone keys from the coordinates and drop rows that still have no zone."""
    zone_columns = {
        key: coalesce(key, zone_key(col(coordinate)))
        for key, coordinate in zip(ZONE_KEY, ("latitude", "longitude"))
    }
    return drop_null_zone_keys(stations.withColumns(zone_columns))


def get_station_zones(stations: DataFrame) -> DataFrame:
    """Return the distinct zones of cleaned station rows, including flagged rows."""
    return filter_rows_with_zone(stations).select(*ZONE_KEY).distinct()


def get_known_zones(lake: Lake, run_at: datetime) -> DataFrame:
    """Return all zones seen in cleaned station runs, as of the given run's weather requests.

    The result is saved as a per-run snapshot along with the list of cleaned runs it covers, so the
    next run reads only the station rows cleaned since then.
    """
    files = FileStore(lake.spark)
    root = f"{lake.cleaned}/zones"
    snapshot_path = f"{root}/{run_at.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    reader = lake.spark.read.schema(schema_of(ZONE_KEY))
    if not files.is_complete(snapshot_path):
        zones, processed_runs = (
            create_literal_df(lake.spark, [], schema_of(ZONE_KEY)),
            "",
        )
        if snapshots := files.complete_folders(f"{root}/*Z"):
            zones, processed_runs = reader.parquet(snapshots[-1]), files.read_text(
                f"{snapshots[-1]}.runs"
            )
        runs = lake.finished_cleanings(STATION_SOURCE)
        for run in (run for run in runs if run.isoformat() not in processed_runs):
            stations = filter_rows_with_zone(lake.cleaned_run(STATION_SOURCE, run))
            zones = zones.union(stations.select(*ZONE_KEY))
        files.write_text(
            f"{snapshot_path}.runs", "\n".join(run.isoformat() for run in runs)
        )
        files.write_once(zones.distinct().write.format("parquet"), snapshot_path)
    return reader.parquet(snapshot_path)


def land_weather(
    lake: Lake, zones: DataFrame, feed: DataFrame, run_at: datetime
) -> DataFrame:
    """Land successful responses with an ingestion timestamp; return each zone's request status."""
    responses = feed.selectExpr(
        "lat AS lat_round",
        "lon AS lon_round",
        "http_status",
        "IF(http_status = 200, response, NULL) AS response",
    )
    results = materialize(
        zones.join(responses, list(ZONE_KEY), "left"), "weather-requests"
    )
    request_count, success_count = results.selectExpr(
        "count(*)", "count(response)"
    ).first()
    if success_count < request_count:
        log.warning(
            "%d of %d zones got no weather.",
            request_count - success_count,
            request_count,
        )
    if success_count:
        records = results.filter("response IS NOT NULL").selectExpr(
            "response.*", "lat_round AS _lat_round", "lon_round AS _lon_round"
        )
        timestamped = records.withColumn("_ingested_at", lit(run_at.isoformat()))
        lake.land(WEATHER_SOURCE, timestamped, run_at)
    return results.selectExpr(
        *ZONE_KEY, "http_status", "response IS NOT NULL AS answered"
    )


def ingest_weather(
    lake: Lake, zones: DataFrame, feed: DataFrame, run_at: datetime
) -> DataFrame:
    """Land the zones' weather, then save the watermark; return each zone's request status."""
    results = land_weather(lake, zones, feed, run_at)
    save_watermark(lake, WEATHER_SOURCE, run_at)
    return results

"""Tests for ingestion, cleaning, merges and other data lake jobs."""

import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest

from gridrisk.plans import (
    archive,
    backfill,
    cleaning,
    compaction,
    ingestion,
    merges,
    silver,
)
from gridrisk.plans.versions import merge_scd2, initialize_versions, open_version_table
from gridrisk.quality.raw import audit_file_recovery
from gridrisk.session import create_literal_df
from gridrisk.sources import json_export
from gridrisk.sources.files import FileStore
from gridrisk.sources.lake import STATION_SOURCE, WEATHER_SOURCE, Lake, union_sources
from gridrisk.sources.raw_files import RawFolder
from gridrisk.sources.tables import read_table
from gridrisk.sources.watermarks import Watermark
from tests.support import (
    make_timestamp,
    lines,
    physical_plan,
    station_record,
    stations,
    values,
    weather,
    weather_record,
)

FEED_SCHEMA = """
    feed_pos bigint, modified_at timestamp,
    station struct<ID: bigint, UUID: string, AddressInfo: struct<Country: struct<ISOCode: string>>>
"""


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "raw"), str(tmp_path / "cleaned"))


def make_feed_df(spark, *entries):
    """Build a feed DataFrame from (position, station id, modified_at, country) tuples."""
    rows = [
        (
            feed_pos,
            modified_at,
            {"ID": station_id, "AddressInfo": {"Country": {"ISOCode": country}}},
        )
        for feed_pos, station_id, modified_at, country in entries
    ]
    return create_literal_df(spark, rows, FEED_SCHEMA)


def read_landed_records(lake, folder):
    files = Path(lake.raw, folder).rglob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def write_raw_file(lake, key, *records):
    path = Path(lake.raw, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(r if isinstance(r, str) else json.dumps(r) for r in records)
    )


def test_ingestion_filters_by_country_and_watermark_and_lands_full_records(spark, lake):
    lake.watermark(STATION_SOURCE).save(make_timestamp(1, microsecond=700))
    entries = [
        (make_timestamp(1), "US"),
        (make_timestamp(1, microsecond=1), "US"),
        (None, "US"),
        (make_timestamp(2), "us"),
    ]
    feed_df = make_feed_df(spark, *((n, n, *entry) for n, entry in enumerate(entries)))
    ingestion.ingest_stations(lake, feed_df, make_timestamp(3))
    assert read_landed_records(lake, "ev/2026/02/03") == [
        {
            "_feed_pos": 1,
            "ID": 1,
            "UUID": None,
            "AddressInfo": {"Country": {"ISOCode": "US"}},
        }
    ]
    assert lake.watermark(STATION_SOURCE).read() == make_timestamp(3)

    ingestion.ingest_stations(lake, feed_df, make_timestamp(4))
    assert not Path(lake.raw, "ev/2026/02/04").exists()
    assert lake.watermark(STATION_SOURCE).read() == make_timestamp(3)

    ingestion.ingest_stations(lake, feed_df, make_timestamp(5), full_load=True)
    assert len(read_landed_records(lake, "ev/2026/02/05")) == 3


@pytest.mark.parametrize("next_run", [make_timestamp(2), make_timestamp(3)])
def test_crash_before_watermark_commit_creates_no_duplicates(spark, lake, next_run):
    feed_df = make_feed_df(
        spark,
        (1, 1, None, "US"),
        (2, 2, make_timestamp(1), "US"),
        (3, 3, make_timestamp(2, 12), "US"),
    )
    ingestion.land_stations(
        lake, ingestion.get_listing_as_of(feed_df, make_timestamp(2)), make_timestamp(2)
    )
    assert lake.watermark(STATION_SOURCE).read() is None
    ingestion.catch_up_stations(lake, feed_df, [next_run, make_timestamp(4)])
    assert sorted(record["ID"] for record in read_landed_records(lake, "ev")) == [
        1,
        2,
        3,
    ]


def test_weather_ingestion_reports_failed_zones_and_lands_successful_ones(spark, lake):
    latitudes = [(1.0, 1.0), (None, 2.04), (3.0, 3.0), (4.0, 4.0), (None, None)]
    rows = [
        {"lat_round": lat_round, "latitude": lat, "lon_round": -0.0}
        for lat_round, lat in latitudes
    ]
    zones_df = ingestion.get_station_zones(stations(spark, rows))
    responses_df = create_literal_df(
        spark,
        [(1.0, 0.0, 200, {"dt": 5}), (2.0, 0.0, 500, {"dt": 5}), (3.0, 0.0, 200, None)],
        "lat double, lon double, http_status int, response struct<dt: bigint>",
    )
    ingestion.ingest_weather(
        lake, zones_df, responses_df.filter("lat > 1"), make_timestamp(2)
    )
    assert not Path(lake.raw).exists()

    outcomes_df = ingestion.ingest_weather(
        lake, zones_df, responses_df, make_timestamp(3)
    )
    assert values(outcomes_df.filter("NOT answered"), "lat_round") == [2.0, 3.0, 4.0]
    assert read_landed_records(lake, "weather/2026/02/03") == [
        {
            "dt": 5,
            "_lat_round": 1.0,
            "_lon_round": 0.0,
            "_ingested_at": make_timestamp(3).isoformat(),
        }
    ]
    assert lake.watermark(WEATHER_SOURCE).read() == make_timestamp(3)


def test_cleaning_reads_committed_files_and_reports_counts(lake):
    first, second, third = (
        station_record(UUID=name) for name in ("first", "second", "third")
    )
    # The malformed line is synthetic test data.
    write_raw_file(
        lake, "ev/2026/01/31/b.json", first, "", "{cut off", "[1]", station_record(None)
    )
    write_raw_file(lake, "ev/2026/02/01/a.json", second, third)
    write_raw_file(lake, "ev/0-imported.json", first)
    write_raw_file(lake, "ev/2026/02/01/c.json.tmp", first)
    write_raw_file(lake, "ev/2026/02/01/run-120000/part-0.json", first)

    counts = silver.clean_stations(lake, make_timestamp(2))
    assert counts == dict(
        records=5, candidates=5, flagged=1, duplicates_removed=3, rows_out=2
    )
    assert set(values(lake.raw_lines(STATION_SOURCE), "file_key")) == {
        "ev/0-imported.json",
        "ev/2026/01/31/b.json",
        "ev/2026/02/01/a.json",
    }
    cleaned_df = lake.cleaned_runs(STATION_SOURCE, date(2026, 2, 2))
    assert values(cleaned_df, "station_id", "uuid") == [(1, "third"), (None, None)]
    assert lake.cleaned_runs(STATION_SOURCE, date(2026, 2, 1)).isEmpty()
    assert silver.clean_stations(lake, make_timestamp(2)) is None


def test_incremental_run_parses_only_new_files_and_matches_full_run(lake):
    old_records = [station_record(n, make_timestamp(5), UUID="old") for n in range(3)]
    write_raw_file(lake, "ev/2026/02/05/a.json", *old_records)
    silver.clean_stations(lake, make_timestamp(6), incremental=True)
    write_raw_file(
        lake, "ev/2026/02/06/a.json", station_record(1, make_timestamp(5), UUID="tie")
    )
    write_raw_file(
        lake,
        "ev/2026/02/07/a.json",
        station_record(2, make_timestamp(4), UUID="late"),
        station_record(3),
    )

    assert (
        silver.clean_stations(lake, make_timestamp(8), incremental=True)["records"] == 3
    )
    assert (
        silver.clean_stations(lake, make_timestamp(9), incremental=True)["records"] == 0
    )
    assert silver.clean_stations(lake, make_timestamp(10))["records"] == 6
    results = [
        lake.cleaned_run(STATION_SOURCE, make_timestamp(day)).drop("valid_from")
        for day in (8, 9, 10)
    ]
    assert values(results[0]) == values(results[1]) == values(results[2])


def test_late_arriving_file_in_old_partition_is_cleaned_and_archived(
    spark, lake, tmp_path
):
    archive_path = str(tmp_path / "archive")
    write_raw_file(lake, "ev/2026/02/05/b.json", station_record(1, UUID="stored"))
    silver.clean_stations(lake, make_timestamp(6), incremental=True)
    archive.archive_new_files(lake, STATION_SOURCE, archive_path)
    late_records = [station_record(station_id, UUID="late") for station_id in (1, 2)]
    write_raw_file(lake, "ev/2026/02/01/50% a+b [é].json", *late_records)
    write_raw_file(lake, "ev/2026/02/05/a.json", station_record(3, UUID="same date"))

    assert (
        silver.clean_stations(lake, make_timestamp(7), incremental=True)["records"] == 3
    )
    cleaned_df = lake.cleaned_run(STATION_SOURCE, make_timestamp(7))
    assert values(cleaned_df, "station_id", "uuid") == [
        (1, "stored"),
        (2, "late"),
        (3, "same date"),
    ]
    for _ in range(2):
        archive.archive_new_files(lake, STATION_SOURCE, archive_path)
        ids = values(archive.read_archive(spark, archive_path), "line_id")
        assert len(ids) == len(set(ids)) == 4


def test_partially_read_file_yields_no_rows_and_is_retried_next_run(spark, lake):
    feed_df = make_feed_df(spark, *((n, n, None, "US") for n in range(5000)))
    ingestion.ingest_stations(lake, feed_df.coalesce(1), make_timestamp(1))
    write_raw_file(
        lake,
        "ev/2026/02/02/a.json",
        "\ufeff" + json.dumps(station_record(-1)) + "\r",
        "",
    )
    write_raw_file(lake, "ev/2026/02/02/empty.json")
    # Simulate corruption: the end of the file no longer matches its checksum.
    [corrupt_file] = Path(lake.raw, "ev/2026/02/01").rglob("*.json")
    valid_text = corrupt_file.read_text()
    corrupt_file.write_text(valid_text[:-50] + valid_text[-50:].swapcase())

    tolerant_lake = Lake(spark, lake.raw, lake.cleaned, skip_unreadable=True)
    report = silver.clean_stations(tolerant_lake, make_timestamp(3), incremental=True)
    assert report["rows_out"] == 1
    assert report["skipped_files"] == [str(corrupt_file.relative_to(lake.raw))]
    corrupt_file.write_text(valid_text)
    for day, expected_records in ((4, 5000), (5, 0)):
        report = silver.clean_stations(
            tolerant_lake, make_timestamp(day), incremental=True
        )
        assert (report["records"], report["rows_out"]) == (expected_records, 5001)


def test_file_readability_is_checked_once_across_two_runs_and_audit(
    spark, lake, monkeypatch
):
    checked_keys = []
    plans = []
    original_unreadable = RawFolder.unreadable

    def spy_unreadable(folder, files):
        checked_keys.extend(values(files, "file_key"))
        plans.append(physical_plan(files))
        return original_unreadable(folder, files)

    monkeypatch.setattr(RawFolder, "unreadable", spy_unreadable)
    tolerant_lake = Lake(spark, lake.raw, lake.cleaned, skip_unreadable=True)
    late_key = "ev/2026/02/01/50% a+b [é].json"
    empty_key = "ev/2026/02/02/empty.json"
    undated_key = "ev/odd.json"
    # The malformed line is synthetic test data.
    write_raw_file(
        lake,
        undated_key,
        *map(station_record, (1, 1, 2, None, None)),
        "",
        "{cut off",
        "[1]",
    )
    write_raw_file(lake, empty_key)
    silver.clean_stations(tolerant_lake, make_timestamp(3), incremental=True)
    write_raw_file(lake, late_key, station_record(1, make_timestamp(2)))
    write_raw_file(lake, "ev/blank.json", "", " ")
    silver.clean_stations(tolerant_lake, make_timestamp(4), incremental=True)
    write_raw_file(lake, "ev/uncleaned.json", station_record(3))

    audit_df = audit_file_recovery(
        tolerant_lake, STATION_SOURCE, make_timestamp(3), make_timestamp(4)
    )
    assert values(audit_df) == [
        (late_key, "absent", 1, 0, 1),
        ("ev/blank.json", "absent", 0, 0, 0),
        (undated_key, "read", 5, 3, 2),
    ]
    assert checked_keys == [undated_key, late_key, "ev/blank.json", "ev/uncleaned.json"]
    assert not any("FileScan" in plan for plan in plans)
    assert physical_plan(audit_df).count("Exchange") == 1


@pytest.mark.parametrize(
    ("is_cleaned_sound", "is_counted_sound", "expected"),
    [
        (False, False, ("unreadable", 0, 0, 0)),
        (False, True, ("unreadable", 5000, 0, 0)),
        (True, False, ("read", 0, 5000, 5000)),
    ],
)
def test_recovery_audit_counts_current_file_contents(
    spark, lake, is_cleaned_sound, is_counted_sound, expected
):
    file = Path(lake.raw, "ev/2026/02/01/a.json")
    valid_text = "\n".join(
        json.dumps(station_record(station_id)) for station_id in range(5000)
    )
    FileStore(spark).write_text(str(file), valid_text)
    write_raw_file(lake, "ev/2026/02/02/a.json", station_record(-1))
    # Simulate corruption: the end of the file no longer matches its checksum.
    corrupt_text = valid_text[:-50] + valid_text[-50:].swapcase()

    tolerant_lake = Lake(spark, lake.raw, lake.cleaned, skip_unreadable=True)
    file.write_text(valid_text if is_cleaned_sound else corrupt_text)
    for day in (3, 4):
        silver.clean_stations(tolerant_lake, make_timestamp(day), incremental=True)
    file.write_text(valid_text if is_counted_sound else corrupt_text)
    assert values(
        audit_file_recovery(
            tolerant_lake, STATION_SOURCE, make_timestamp(3), make_timestamp(4)
        )
    ) == [
        (str(file.relative_to(lake.raw)), *expected),
        ("ev/2026/02/02/a.json", "read", 1, 1, 1),
    ]


def test_known_zones_retain_historical_zones_without_rereading_old_runs(lake):
    for day in (1, 2):
        address = {"Latitude": day, "Longitude": 0}
        write_raw_file(
            lake,
            f"ev/2026/02/0{day}/a.json",
            station_record(1, make_timestamp(day), AddressInfo=address),
        )
        silver.clean_stations(lake, make_timestamp(day))
        zones_df = ingestion.get_known_zones(lake, make_timestamp(day))
        # Deliberately corrupt this run's output so any later read of it would fail.
        for part_file in Path(lake.cleaned, "ev").rglob("*.parquet"):
            part_file.write_bytes(b"unreadable")
    assert values(zones_df) == [(1.0, 0.0), (2.0, 0.0)]


def test_unreadable_file_fails_job_unless_skipped_or_pruned(spark, lake):
    for day in (1, 2):
        ingestion.ingest_stations(
            lake,
            make_feed_df(spark, (day, day, make_timestamp(day), "US")),
            make_timestamp(day),
        )
    # Simulate corruption: the file no longer matches its checksum.
    [corrupt_file] = Path(lake.raw, "ev/2026/02/01").rglob("*.json")
    corrupt_file.write_text(corrupt_file.read_text().swapcase())

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.raw_lines(STATION_SOURCE).count()
    assert lake.raw_lines(STATION_SOURCE, date(2026, 2, 2)).count() == 1
    tolerant_lake = Lake(spark, lake.raw, lake.cleaned, skip_unreadable=True)
    assert tolerant_lake.raw_lines(STATION_SOURCE).count() == 1


def test_cleaning_writes_nothing_without_valid_records(lake):
    assert silver.clean_stations(lake, make_timestamp(2)) is None
    write_raw_file(lake, "weather/2026/02/01/a.json", weather_record(temp="n/a"), {})
    assert silver.clean_weather(lake, make_timestamp(2)) is None
    assert not Path(lake.cleaned).exists()

    write_raw_file(
        lake, "weather/2026/02/01/b.json", weather_record(), weather_record()
    )
    counts = silver.clean_weather(lake, make_timestamp(2))
    assert counts == dict(
        records=4, dropped=2, candidates=2, duplicates_removed=1, rows_out=1
    )


def test_archived_line_ids_follow_arrival_order(spark, lake, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_raw_file(lake, "ev/2026/02/01/a.json", *({"ID": n} for n in range(300)))
    write_raw_file(lake, "ev/2026/02/01/b.json", *({"ID": n} for n in range(300, 700)))
    os.utime(Path(lake.raw, "ev/2026/02/01/a.json"), (0, 0))
    os.utime(
        Path(lake.raw, "ev/2026/02/01/b.json"), (0, make_timestamp(1, 9).timestamp())
    )
    feed_df = make_feed_df(
        spark, *((n, n, None, "US") for n in range(799, 699, -1))
    ).repartition(3)
    ingestion.ingest_stations(lake, feed_df, make_timestamp(2))

    archive_path = str(tmp_path / "archive")
    for day in (2, 1, 2, 3):
        archive.archive_date(lake, STATION_SOURCE, date(2026, 2, day), archive_path)
    sorted_lines = values(
        archive.read_archive(spark, archive_path), "line_id", "raw_text"
    )
    assert [json.loads(text)["ID"] for _, text in sorted_lines] == list(range(800))
    assert set(values(archive.read_archive(spark, archive_path), "landed_at")) == {
        make_timestamp(1),
        make_timestamp(1, 9),
        make_timestamp(2),
    }


def test_station_merge_reads_only_new_lines_and_ignores_stale_updates(spark, tmp_path):
    table = merges.open_station_table(spark, str(tmp_path / "table"))
    watermark = Watermark(spark, str(tmp_path / "mark.json"))
    early_df = lines(
        spark,
        [station_record(1, make_timestamp(5), UUID="newest")],
        0,
        make_timestamp(6),
    )
    late_df = lines(
        spark,
        [station_record(1, make_timestamp(4)), station_record(2, None, UUID="new")],
        1,
        make_timestamp(7),
    )
    for run_at, landed_df in [
        (make_timestamp(6), early_df),
        (make_timestamp(7), early_df.union(late_df)),
        (make_timestamp(8), early_df.union(late_df)),
    ]:
        merges.merge_stations(table, watermark, landed_df, run_at)
    assert values(table.read(), "valid_from", "uuid") == [
        (make_timestamp(6), "newest"),
        (make_timestamp(7), "new"),
    ]
    assert watermark.read() == make_timestamp(7)
    assert table.candidates().count() == 3


def test_initial_weather_merge_uses_seven_day_lookback(spark, tmp_path):
    table = merges.open_weather_table(spark, str(tmp_path / "table"))
    watermark = Watermark(spark, str(tmp_path / "mark.json"))
    raw_df = lines(spark, [])
    for day in (1, 2, 8, 20):
        raw_df = raw_df.union(
            lines(spark, [weather_record(_lat_round=day)], day, make_timestamp(day))
        )
    merges.merge_weather(table, watermark, raw_df, make_timestamp(8))
    merges.merge_weather(table, watermark, raw_df, make_timestamp(9))
    assert values(table.read(), "lat_round", "processed_at") == [
        (2.0, make_timestamp(8)),
        (8.0, make_timestamp(8)),
    ]
    assert watermark.read() == make_timestamp(8)


def test_scd2_merge_is_idempotent(spark, tmp_path):
    def make_updates_df(*pairs):
        return stations(
            spark, [{"station_id": s, "date_last_status_update": t} for s, t in pairs]
        )

    table = open_version_table(spark, str(tmp_path))
    initialize_versions(
        table,
        make_updates_df(
            (1, make_timestamp(2)),
            (2, make_timestamp(2)),
            (3, make_timestamp(2)),
            (None, None),
        ),
    )
    for run_at in (make_timestamp(9), make_timestamp(10)):
        merge_scd2(
            table,
            make_updates_df(
                (1, make_timestamp(3)),
                (2, make_timestamp(2)),
                (4, None),
                (None, make_timestamp(1)),
            ),
            run_at,
        )
    assert values(
        table.read(), "station_id", "valid_from", "valid_to", "is_current"
    ) == [
        (1, make_timestamp(1), make_timestamp(9), False),
        (1, make_timestamp(9), None, True),
        (2, make_timestamp(1), None, True),
        (3, make_timestamp(1), None, True),
        (4, make_timestamp(9), None, True),
        (None, make_timestamp(1), make_timestamp(9), False),
        (None, make_timestamp(9), None, True),
    ]


def test_backfill_uses_point_in_time_data_and_overwrites_only_requested_dates(
    spark, tmp_path
):
    output_path = str(tmp_path / "scores")
    rerun_date = date(2026, 2, 3)
    station_lines_df = lines(
        spark, [station_record(1, make_timestamp(1))], 0, make_timestamp(1)
    )
    station_lines_df = station_lines_df.union(
        lines(
            spark,
            [station_record(1, make_timestamp(1, 6), status=100)],
            1,
            make_timestamp(3),
        )
    )
    weather_lines_df = lines(
        spark,
        [weather_record(make_timestamp(1), condition="Snow")],
        0,
        make_timestamp(2),
    )

    def read_scores():
        return values(
            backfill.read_backfill(spark, output_path),
            "risk_score",
            "est_revenue_at_risk",
        )

    backfill.backfill_risk(station_lines_df, weather_lines_df, output_path)
    assert read_scores() == [(10, 0.0), (40, 7.7)]
    backfill.backfill_risk(
        station_lines_df, weather_lines_df, output_path, [rerun_date], energy_rate=1.0
    )
    assert read_scores() == [(10, 0.0), (40, 22.0)]
    flagged_df = station_lines_df.union(
        lines(
            spark,
            [station_record(1, make_timestamp(2), AddressInfo=None)],
            2,
            make_timestamp(3),
        )
    )
    backfill.backfill_risk(flagged_df, weather_lines_df, output_path, [rerun_date])
    assert read_scores() == [(10, 0.0)]


def test_export_round_trips_and_overwrites_only_exported_dates(spark, tmp_path):
    root = str(tmp_path / "export")
    titles = ["", "two\nlines\r", "Zürich   🔌", ":null", 'x":null,"valid_from":"2030"']
    rows = [
        {
            "station_id": 2**62 + n,
            "title": title,
            "power_kw": 0.1 + 0.2,
            "run_at": make_timestamp(1, 23),
        }
        for n, title in enumerate(titles)
    ]
    runs_df = stations(
        spark,
        [*rows, {"run_at": make_timestamp(2)}, {"run_at": make_timestamp(2)}],
        run_column=True,
    )
    json_export.export_runs(runs_df, STATION_SOURCE, root)
    rerun_df = stations(
        spark,
        [{"run_at": make_timestamp(2), "valid_from": make_timestamp(2, 0, 0, 41, 9)}],
        run_column=True,
    )
    json_export.export_runs(rerun_df, STATION_SOURCE, root)

    reloaded_df = json_export.read_export(spark, STATION_SOURCE, root, date(2026, 2, 1))
    assert values(reloaded_df) == values(stations(spark, rows))
    assert values(json_export.summarize_export(spark, root)) == [
        ("ev/2026/02/01", 5, 5 * 35, "2026-02-01T00:00:00Z"),
        ("ev/2026/02/02", 1, 38, "2026-02-02T00:00:41Z"),
    ]


def test_weather_export_preserves_microseconds_and_load_fails_on_malformed_lines(
    spark, tmp_path
):
    timestamp = make_timestamp(1, 0, 1, 2, 345)
    day = date(2026, 2, 1)
    runs_df = weather(
        spark,
        [{"ingested_at": timestamp, "processed_at": timestamp, "run_at": timestamp}],
        True,
    )
    json_export.export_runs(runs_df, WEATHER_SOURCE, str(tmp_path))
    reloaded_df = json_export.read_export(spark, WEATHER_SOURCE, str(tmp_path), day)
    assert values(reloaded_df, "ingested_at", "processed_at") == [
        (timestamp, make_timestamp(1, 0, 1, 2))
    ]

    # The malformed line is synthetic test data.
    (tmp_path / "weather/2026/02/01/extra.json").write_text("{cut off")
    with pytest.raises(Exception, match="Not a JSON object"):
        json_export.read_export(spark, WEATHER_SOURCE, str(tmp_path), day).count()


def test_export_is_gzipped_and_matches_uncompressed_export(spark, tmp_path):
    runs_df = stations(
        spark,
        [{"station_id": n, "run_at": make_timestamp(1 + n % 2)} for n in range(400)],
        True,
    )
    json_export.export_runs(
        runs_df.coalesce(1), STATION_SOURCE, str(tmp_path / "packed")
    )
    compressed_parts = [
        path.read_bytes() for path in tmp_path.glob("packed/ev/2026/02/*/part-*")
    ]
    assert sum(map(len, compressed_parts)) < 400 * 100

    json_export.export_runs(
        runs_df, STATION_SOURCE, str(tmp_path / "plain"), compressed=False
    )
    uncompressed_bytes = b"".join(
        path.read_bytes() for path in tmp_path.glob("plain/ev/2026/02/*/*.json")
    )
    decompressed_lines = b"".join(map(gzip.decompress, compressed_parts)).splitlines()
    assert len(decompressed_lines) == 400 and sorted(decompressed_lines) == sorted(
        uncompressed_bytes.splitlines()
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_compaction_preserves_cleaning_output(spark, small_data, tmp_path):
    raw_dfs = [
        read_table(spark, small_data, f"{name}_lines")
        for name in ("station", "weather")
    ]
    compacted_df = compaction.compact_lines(
        union_sources(*raw_dfs), str(tmp_path / "compacted")
    )
    assert compacted_df.count() < sum(df.count() for df in raw_dfs)

    def collect_snapshots(station_lines_df, weather_lines_df):
        stations_df = cleaning.build_station_snapshot(
            cleaning.parse_station_rows(station_lines_df), make_timestamp(1)
        )
        weather_df = cleaning.build_weather_snapshot(
            cleaning.parse_weather_readings(weather_lines_df), make_timestamp(1)
        )
        return values(stations_df), values(weather_df)

    by_source = compacted_df.filter("source = 'station'"), compacted_df.filter(
        "source = 'weather'"
    )
    assert collect_snapshots(*by_source) == collect_snapshots(*raw_dfs)

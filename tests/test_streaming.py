"""Streaming jobs under late records, replayed batches and restarts."""

import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridrisk import cli, schemas
from gridrisk.plans import models, silver
from gridrisk.sources.files import FileStore
from gridrisk.sources.lake import STATION_SOURCE, Lake, union_sources
from gridrisk.streaming.job import follow
from gridrisk.streaming.raw import RawFileUpsert
from gridrisk.streaming.risk import LiveRisk, StatusHistory
from gridrisk.streaming.stations import OutageAlerts, StationUpsert
from gridrisk.streaming.weather import RiskAlerts, SilentZones, WeatherWindows
from tests.support import (
    make_timestamp,
    lines,
    station_record,
    stations,
    values,
    weather,
    weather_record,
)


def process_batch_twice(job, number, *records):
    """Hand a job one micro-batch twice, as Spark does after a crash before its commit."""
    batch = lines(job.spark, records, first_id=100 * number)
    job.process(batch, number)
    job.process(batch, number)


def test_a_stream_that_dies_after_writing_resumes_without_doubling(spark, tmp_path):
    class Dying(OutageAlerts):
        def process(self, batch, number):
            super().process(batch, number)
            raise OSError("made-up failure")

    inbox = str(tmp_path / "inbox")
    folder = str(tmp_path / "job")
    lines(
        spark,
        [
            station_record(1, make_timestamp(1)),
            station_record(1, make_timestamp(2), 100),
        ],
    ).write.parquet(inbox)
    with pytest.raises(StreamingQueryException):
        Dying(spark, folder).catch_up(follow(spark, inbox, schemas.RAW_LINES))

    repeated = station_record(1, make_timestamp(2))
    outdated = station_record(1, make_timestamp(1, 12))
    later = lines(
        spark, [repeated, outdated, station_record(1, make_timestamp(3))], first_id=2
    )
    later.write.parquet(inbox, mode="append")
    job = OutageAlerts(spark, folder)
    job.catch_up(follow(spark, inbox, schemas.RAW_LINES, bytes_per_batch=2**20))
    assert values(job.result(), "line_id", "alert", "previous_at", "changed_at") == [
        (1, "down", make_timestamp(1), make_timestamp(2)),
        (4, "up", make_timestamp(2), make_timestamp(3)),
    ]


def test_an_upsert_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    job = StationUpsert(spark, str(tmp_path))
    job.process(
        lines(
            spark,
            [
                station_record(1, make_timestamp(5)),
                station_record(2, make_timestamp(5)),
            ],
            50,
        ),
        0,
    )
    job.process(
        lines(
            spark,
            [
                station_record(1, make_timestamp(5)),
                station_record(2, make_timestamp(6)),
            ],
            10,
        ),
        1,
    )
    process_batch_twice(
        job, 2, station_record(1, make_timestamp(4)), station_record(2, None)
    )
    assert values(job.result(), "station_id", "line_id") == [(1, 50), (2, 11)]


def test_a_late_reading_updates_its_windows_and_a_late_repeat_does_not(spark, tmp_path):
    job = WeatherWindows(spark, str(tmp_path))
    process_batch_twice(
        job,
        0,
        weather_record(make_timestamp(3), 0.0),
        weather_record(make_timestamp(7, 23), 20.0),
    )
    process_batch_twice(
        job,
        1,
        weather_record(make_timestamp(3), 0.0),
        weather_record(make_timestamp(5), 10.0, "Snow"),
    )
    assert values(
        job.result(), "window_start", "readings", "storm_readings", "max_temp_f"
    ) == [
        (make_timestamp(1), 1, 0, 32.0),
        (make_timestamp(2), 1, 0, 32.0),
        (make_timestamp(3), 2, 1, 50.0),
        (make_timestamp(4), 1, 1, 50.0),
        (make_timestamp(5), 2, 1, 68.0),
        (make_timestamp(6), 1, 0, 68.0),
        (make_timestamp(7), 1, 0, 68.0),
    ]


def test_late_readings_split_shorten_and_remove_silences(spark, tmp_path):
    job = SilentZones(spark, str(tmp_path))

    def silences():
        return values(job.result(), "silent_since", "resumed_at", "hours")

    process_batch_twice(
        job,
        0,
        weather_record(make_timestamp(1)),
        weather_record(make_timestamp(11), _lat_round=1.0),
    )
    assert silences() == [(make_timestamp(1), None, 240.0)]
    process_batch_twice(
        job,
        1,
        weather_record(make_timestamp(6)),
        weather_record(make_timestamp(10)),
        weather_record(None),
    )
    assert silences() == [
        (make_timestamp(1), make_timestamp(6), 120.0),
        (make_timestamp(6), make_timestamp(10), 96.0),
    ]
    process_batch_twice(
        job,
        2,
        weather_record(make_timestamp(1) + timedelta(hours=60)),
        weather_record(make_timestamp(7)),
    )
    assert silences() == [(make_timestamp(7), make_timestamp(10), 72.0)]


def test_a_reading_raises_its_alert_once_however_late_it_is_repeated(spark, tmp_path):
    rows = [
        {"lat_round": 40.0, "lon_round": -3.6, "power_kw": kw}
        for kw in (None, 7.0, 150.0)
    ]
    job = RiskAlerts(spark, str(tmp_path), stations(spark, rows))
    blizzard = weather_record(make_timestamp(1), -20.0, "Snow")
    process_batch_twice(job, 0, blizzard, blizzard, {**blizzard, "_lat_round": 1.0})
    process_batch_twice(
        job, 1, weather_record(make_timestamp(20), 0.0, "Snow"), blizzard
    )
    alerts = values(
        job.result(), "ingested_at", "high_connections", "high_kw", "peak_risk_score"
    )
    assert alerts == [(make_timestamp(1), 3, 157.0, 70)]


def test_live_risk_follows_new_weather_moves_and_flags(spark, tmp_path):
    job = LiveRisk(spark, str(tmp_path))

    def step(number, records, readings):
        sides = (lines(spark, items, 100 * number) for items in (records, readings))
        job.process(union_sources(*sides), number)
        return values(job.result(), "station_id", "risk_score")

    assert step(0, [station_record(n) for n in (1, 2, 3)], []) == [
        (1, 10),
        (2, 10),
        (3, 10),
    ]
    readings = [
        weather_record(condition="Snow"),
        weather_record(condition="Rain", _lat_round=1.0),
    ]
    assert step(1, [], readings) == [(1, 40), (2, 40), (3, 40)]
    moved = station_record(
        1, make_timestamp(2), AddressInfo={"Latitude": 1.0, "Longitude": -3.6}
    )
    assert step(
        2, [moved, station_record(2, make_timestamp(2), AddressInfo=None)], []
    ) == [(1, 20), (3, 40)]


def test_a_small_batch_opens_only_its_own_buckets_of_state(spark, tmp_path):
    job = LiveRisk(spark, str(tmp_path))
    no_lines = lines(spark, [])
    job.process(
        union_sources(lines(spark, map(station_record, range(60))), no_lines), 0
    )
    job.process(
        union_sources(
            lines(spark, [station_record(7, make_timestamp(2))], 100), no_lines
        ),
        1,
    )
    [own] = tmp_path.glob("connections/changes/batch=1/bucket=*")
    # The damage is made up for the test: opening any other stored file would fail the batch.
    for part in tmp_path.glob("*/changes/*/bucket=*/*.parquet"):
        if part.parent.name != own.name or "places" in part.parts:
            part.write_bytes(b"unreadable")
    job.process(
        union_sources(
            lines(spark, [station_record(7, make_timestamp(3), 100)], 200), no_lines
        ),
        2,
    )
    rescored = spark.read.parquet(str(tmp_path / "risk/changes/batch=2"))
    assert values(rescored, "station_id", "is_operational") == [(7, False)]


def test_a_backlog_is_appended_a_few_runs_at_a_time_and_stored_by_zone(spark, tmp_path):
    job = StatusHistory(spark, str(tmp_path))
    rows = [
        {
            "station_id": n,
            "lat_round": float(n % 5),
            "lon_round": 1.0,
            "run_at": make_timestamp(day),
        }
        for day in range(1, 20)
        for n in range(20)
    ]
    left = stations(spark, rows, True).select(*models.STATUS_COLUMNS)
    right = weather(spark, rows, True).select(*models.CONDITION_COLUMNS)
    for _ in range(2):
        job.process(union_sources(left, right), 0)
    expected = [(make_timestamp(day), n) for day in range(1, 19) for n in range(20)]
    assert values(job.result(), "scored_at", "station_id") == expected

    appends = sorted(tmp_path.glob("history/batch=*"))
    assert [len(list(batch.glob("scored_date=*"))) for batch in appends] == [16, 2]
    for path in tmp_path.glob("history/*/*/*.parquet"):
        zone_ids = pq.read_table(path)["weather_zone_id"].to_pylist()
        assert zone_ids == sorted(zone_ids)


def test_a_run_waits_for_its_weather_until_both_streams_have_passed_it(spark, tmp_path):
    job = StatusHistory(spark, str(tmp_path))

    def step(number, station_days, weather_days, station_id=None):
        zone = {
            "lat_round": 1.0,
            "lon_round": 1.0,
            "condition": "Rain",
            "station_id": station_id,
        }
        left = stations(
            spark,
            [{**zone, "run_at": make_timestamp(day)} for day in station_days],
            True,
        )
        right = weather(
            spark,
            [{**zone, "run_at": make_timestamp(day)} for day in weather_days],
            True,
        )
        sides = left.select(*models.STATUS_COLUMNS), right.select(
            *models.CONDITION_COLUMNS
        )
        job.process(union_sources(*sides), number)
        return values(job.result(), "scored_at", "condition")

    assert step(0, [1, 1, 2, 3], []) == []
    assert step(1, [], [1]) == []
    for _ in range(2):
        assert step(2, [3, 4], [1, 3]) == [
            (make_timestamp(1), "Rain"),
            (make_timestamp(2), None),
        ]
    job.finish()
    job.finish()
    assert values(job.result(), "scored_at", "condition")[2:] == [
        (make_timestamp(3), "Rain"),
        (make_timestamp(4), None),
    ]

    assert len(step(3, [4], [])) == 4
    for _ in range(2):
        assert step(4, [4, 5], [], station_id=7)[3:] == [(make_timestamp(4), None)] * 2


def make_edge_case_runs(spark):
    """Two runs of both sources with null keys, repeats and flagged rows, and their history."""
    zone = {"lat_round": 1.0, "lon_round": 1.0}
    plugs = [
        *[{**zone, "station_id": 1}, zone, {"station_id": 2}] * 2,
        {**zone, "station_id": 3, "data_quality_error": True},
        {**zone, "station_id": 4, "is_current": None},
    ]
    left = stations(
        spark,
        [{**plug, "run_at": make_timestamp(day)} for day in (1, 2) for plug in plugs],
        True,
    )
    readings = [
        {**place, "condition": "Rain", "run_at": make_timestamp(1)}
        for place in (zone, zone, {})
    ]
    history = [
        (make_timestamp(1), 1, "Rain"),
        (make_timestamp(1), 2, None),
        (make_timestamp(1), None, "Rain"),
    ]
    history += [(make_timestamp(2), station_id, None) for station_id in (1, 2, None)]
    return left, weather(spark, readings, True), history


def test_the_history_reads_each_arriving_row_once(spark, tmp_path):
    *tables, history = make_edge_case_runs(spark)
    streams = []
    for name, table in zip(("stations", "weather"), tables):
        table.write.parquet(str(tmp_path / name))
        streams.append(follow(spark, str(tmp_path / name), table.schema))
    job = StatusHistory(spark, str(tmp_path / "job"))
    query = job.start(*streams)
    query.awaitTermination()
    job.finish()
    assert values(job.result(), "scored_at", "station_id", "condition") == history
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == sum(table.count() for table in tables)


@pytest.mark.parametrize("side", ["stations", "weather"])
def test_a_stop_while_a_batch_is_filed_loses_nothing(
    spark, tmp_path, monkeypatch, side
):
    *tables, history = make_edge_case_runs(spark)
    job = StatusHistory(spark, str(tmp_path))
    batch = union_sources(*tables)
    job.process(batch.limit(0), 0)
    mark_complete = FileStore.mark_complete

    def fail_on_one_side(files, folder):
        if folder.endswith(f"/{side}/batch=1"):
            raise OSError("made-up failure")
        mark_complete(files, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileStore, "mark_complete", fail_on_one_side)
        job.process(batch, 1)
    job.process(batch, 1)
    job.finish()
    assert values(job.result(), "scored_at", "station_id", "condition") == history


def test_a_table_of_several_files_is_replayed_where_it_lies(spark, tmp_path):
    table = str(tmp_path / "lines")
    folder = tmp_path / "job"
    lines(spark, [station_record(n % 9) for n in range(60)]).repartition(
        6
    ).write.parquet(table)
    job = StationUpsert(spark, str(folder))
    job.replay_folders([table], schemas.RAW_LINES, "line_id")
    assert values(job.result(), "line_id") == list(range(51, 60))
    assert len(list(folder.glob("progress/commits/[0-9]*"))) >= 3
    assert not (folder / "scratch").exists()


def test_raw_files_are_streamed_across_a_restart_with_the_batch_result(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "raw"), str(tmp_path / "cleaned"))
    folder = tmp_path / "job"

    def land(key, *records, age=0):
        path = Path(lake.raw, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(map(json.dumps, records)))
        os.utime(path, (0, time.time() - age))

    def catch_up():
        arguments = ["--raw", lake.raw, "--folder", str(folder), "--batch-bytes", "500"]
        assert cli.main(["stream-raw", *arguments], spark) == 0

    land(
        "ev/2026/02/05/a.json",
        *(station_record(1, UUID=name) for name in ("first", "second")),
    )
    land("ev/2026/02/06/a.json", station_record(2), "no record")
    land("ev/2026/02/06/b.json.tmp", station_record(9))
    catch_up()
    land(
        "ev/2026/02/01/a.json",
        station_record(1, UUID="late"),
        station_record(3),
        age=10**7,
    )
    land("weather/2026/02/01/a.json", weather_record(condition="Snow"))
    catch_up()

    job = RawFileUpsert(spark, str(folder))
    silver.clean_stations(lake, make_timestamp(7))
    batch = values(
        lake.cleaned_run(STATION_SOURCE, make_timestamp(7)),
        *schemas.STATION_ROW_COLUMNS,
    )
    assert values(job.stations.read(), *schemas.STATION_ROW_COLUMNS) == batch
    assert values(job.result(), "station_id", "station_file", "condition") == [
        (1, "ev/2026/02/05/a.json", "Snow"),
        (2, "ev/2026/02/06/a.json", "Snow"),
        (3, "ev/2026/02/01/a.json", "Snow"),
    ]
    assert len(list(folder.glob("progress/commits/[0-9]*"))) == 3

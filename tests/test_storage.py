"""Tests for batch storage, keyed and history tables, watermarks, leases and the shared directory."""

import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridrisk import schemas
from gridrisk.operators.latest import latest_first_order
from gridrisk.session import TUNING_CONFIG, materialize, get_shared_dir, apply_tuning
from gridrisk.sources.batches import BatchStore, KeyedTable
from gridrisk.sources.history import HistoryTable
from gridrisk.sources.lease import AlreadyRunning, exclusive_run
from gridrisk.sources.watermarks import Watermark, parse_watermark
from tests.support import make_timestamp, table, values

ROW_SCHEMA = schemas.schema_of(["station_id", "date_last_status_update", "title"])


def rows(spark, *records):
    return table(
        spark, ROW_SCHEMA, [dict(zip(ROW_SCHEMA.names, record)) for record in records]
    )


def test_batch_write_is_idempotent(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), ROW_SCHEMA)
    assert store.read().isEmpty()
    store.write(rows(spark, [1]), 7)
    store.write(rows(spark, [2]), 7)
    store.write(rows(spark, [3]))
    assert values(store.read_numbered(), "batch", "station_id") == [(7, 1), (8, 3)]


def test_incomplete_batch_is_ignored_but_not_deleted(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), ROW_SCHEMA)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows(spark, [1]).write.options(**no_success_marker).parquet(store.path(0))
    assert store.read().isEmpty()
    store.write(rows(spark, [2]))
    assert values(store.read(), "station_id") == [2]
    assert list(tmp_path.glob("_superseded/*/*.parquet"))


def test_upsert_keeps_latest_row_before_and_after_snapshot(spark, tmp_path):
    order = latest_first_order("date_last_status_update")
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        ROW_SCHEMA,
        ["station_id"],
        order,
        max_batches=3,
        buckets=1,
    )
    keyed_table.upsert(
        rows(
            spark,
            (1, make_timestamp(5), "stored"),
            (2, make_timestamp(5), "stored"),
            (None, None, "stored"),
        )
    )
    keyed_table.upsert(
        rows(
            spark,
            (1, make_timestamp(4), "older"),
            (2, make_timestamp(5), "tie"),
            (None, None, "tie"),
        )
    )
    expected = [(1, "stored"), (2, "tie"), (None, "tie")]
    assert values(keyed_table.read(), "station_id", "title") == expected

    keyed_table.upsert(rows(spark, (1, None, "undated")))
    assert values(keyed_table.candidates(), "station_id", "title") == expected
    superseded = [Path(path).parent.name for path in keyed_table.superseded_folders()]
    assert superseded == ["batch=0", "batch=1"]
    keyed_table.upsert(
        rows(spark, (1, make_timestamp(4), "older"), (2, make_timestamp(5), "last"))
    )
    assert values(keyed_table.read(), "station_id", "title") == [
        (1, "stored"),
        (2, "last"),
        expected[2],
    ]


def test_key_lookup_reads_one_bucket_and_compaction_rotates_buckets(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["station_id"], max_batches=2, buckets=4
    )
    for batch_id in range(3):
        keyed_table.upsert(
            rows(spark, *((key, None, str(batch_id)) for key in range(40)))
        )
        compacted_buckets = list(tmp_path.glob(f"snapshots/batch={batch_id}/bucket=*"))
        assert len(compacted_buckets) == (2 if batch_id else 0)
    reopened_table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["station_id"], buckets=99
    )
    assert values(reopened_table.read(), "station_id", "title") == [
        (key, "2") for key in range(40)
    ]
    matched_df = reopened_table.read(only=rows(spark, [7]))
    assert values(matched_df, "station_id", "title") == [(7, "2")]
    assert len({Path(path).parent.name for path in matched_df.inputFiles()}) == 1


def test_history_appends_only_newer_runs_without_rewriting_files(spark, tmp_path):
    def make_runs(*timestamps):
        return table(
            spark,
            schemas.HISTORY,
            [{"scored_at": timestamp} for timestamp in timestamps],
        )

    history = HistoryTable(spark, str(tmp_path))
    history.append_newer(make_runs())
    history.append_newer(make_runs(make_timestamp(2), make_timestamp(3)))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    for _ in range(2):
        history.append_newer(
            make_runs(make_timestamp(1), make_timestamp(3), make_timestamp(3, 6))
        )
    assert values(history.read(), "scored_at") == [
        make_timestamp(2),
        make_timestamp(3),
        make_timestamp(3, 6),
    ]
    assert history.last_scored_at() == make_timestamp(3, 6)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_watermark_only_advances(spark, tmp_path):
    watermark = Watermark(spark, str(tmp_path / "state" / "mark.json"))
    assert watermark.read() is None
    for timestamp in (
        make_timestamp(2),
        make_timestamp(3, microsecond=7),
        make_timestamp(1),
        None,
    ):
        watermark.advance(timestamp)
    assert watermark.read() == make_timestamp(3, microsecond=7)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"last_ingestion_utc": "2026-02-03T02:00:00+02:00"}', make_timestamp(3)),
        ('{"last_ingestion_utc": "2026-02-03T00:00:00"}', make_timestamp(3)),
        ('{"last_ingestion_utc": "soon"}', None),
        ('{"last_ingestion_utc": null}', None),
        ("[]", None),
        ("{", None),
    ],
)
def test_parse_watermark_returns_utc_timestamp_or_none_if_invalid(text, expected):
    assert parse_watermark(text) == expected


def test_lease_is_renewed_while_held_and_released_on_failure(spark, tmp_path):
    lease_dir = str(tmp_path)
    ttl = timedelta(seconds=2)
    with pytest.raises(ZeroDivisionError), exclusive_run(spark, lease_dir, ttl):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunning), exclusive_run(spark, lease_dir, ttl):
            pass
        raise ZeroDivisionError
    with exclusive_run(spark, lease_dir, ttl):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    (tmp_path / "ticket-1").touch()
    with pytest.raises(AlreadyRunning), exclusive_run(spark, str(tmp_path)):
        pass
    time.sleep(0.6)
    with exclusive_run(spark, str(tmp_path), timedelta(seconds=0.5)):
        assert (tmp_path / "ticket-2").exists()


def test_stalled_run_detects_lost_lease(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path)) as check_lease:
        check_lease()
        time.sleep(0.6)
        with exclusive_run(spark, str(tmp_path), timedelta(seconds=0.5)):
            pass
        with pytest.raises(AlreadyRunning):
            check_lease()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file for file in files
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_tuning_preserves_user_override(spark, configure):
    key = "spark.sql.codegen.maxFields"
    assert spark.conf.get(key) == TUNING_CONFIG[key]
    configure({key: "77"})
    assert apply_tuning(spark).conf.get(key) == "77"

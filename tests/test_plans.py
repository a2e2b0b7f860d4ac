"""Tests for physical plan properties that determine performance at scale."""

import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from gridrisk.analytics import dashboard
from gridrisk.plans import cleaning, landing, models
from gridrisk.quality import drift, suite
from gridrisk.queries import history, inputs, quality, reports, warehouse
from gridrisk.session import write_and_read_back
from gridrisk.sources.lake import union_sources
from gridrisk.sources.tables import read_table
from tests.support import make_timestamp, physical_plan, stations, weather


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 5000,
            "spark.sql.debug.maxToStringFields": 99,
        }
    )


def find_plan_nodes(plan, name):
    return [line for line in plan.splitlines() if name in line]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.revenue_totals, 0),
        (reports.top_risk_connections, 0),
        (reports.risk_by_band, 1),
        (quality.bronze_schema_drift, 1),
        (history.operator_reliability, 3),
        (history.status_flips, 3),
        (history.outage_episodes, 3),
        (history.zone_grid_strain, 3),
    ],
)
def test_queries_stay_within_shuffle_limit(spark, small_data, query, shuffles):
    plan = physical_plan(query(spark, small_data))
    assert len(find_plan_nodes(plan, "Exchange hashpartitioning")) <= shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(history.status_flips, 2), (history.downtime_weather_trend, 1)],
)
def test_station_shuffles_are_minimal_when_weather_cannot_be_broadcast(
    spark, small_data, as_on_a_cluster, query, shuffles
):
    plan = physical_plan(query(spark, small_data))
    plan_above_scan = plan.partition("station_runs.parquet")[0]
    pre_aggregation_plan = plan_above_scan.rpartition("partial_count")[2]
    assert "SortMergeJoin" in plan
    assert (
        len(find_plan_nodes(pre_aggregation_plan, "Exchange hashpartitioning"))
        == shuffles
    )


def test_history_is_paginated_before_weather_join(spark, small_data, as_on_a_cluster):
    page_df = history.station_history(spark, small_data)
    assert (
        "station_runs.parquet" not in physical_plan(page_df) and page_df.count() == 50
    )


def test_models_sharing_a_dataframe_are_validated_with_one_join(spark, small_data):
    separate_models = models.build_all_models(
        *inputs.read_landing_tables(spark, small_data), make_timestamp(1)
    )
    shared_failures_df = suite.count_failures(
        separate_models | {"fact_station_status": separate_models["fct_risk"]}
    )
    assert len(find_plan_nodes(physical_plan(shared_failures_df), "Join")) == 1
    assert sorted(shared_failures_df.collect()) == sorted(
        suite.count_failures(separate_models).collect()
    )


def test_typical_lines_are_profiled_without_python_udfs(spark, small_data):
    field_counts_df = drift.count_fields(
        union_sources(*inputs.raw_lines(spark, small_data))
    )
    for df in (field_counts_df, quality.bronze_schema_drift(spark, small_data)):
        assert not re.search("Python|Arrow", physical_plan(df))


@pytest.mark.parametrize("layout", ["run_date=2026-02-0{}", "2026/02/0{}"])
def test_load_reads_only_latest_date_partition(spark, tmp_path, layout):
    old_dir, latest_dir, empty_dir = (
        tmp_path / "station_runs.parquet" / layout.format(n) for n in (1, 2, 3)
    )
    runs_df = stations(
        spark,
        [{"run_at": make_timestamp(2)}, {"run_at": make_timestamp(2, 12)}],
        run_column=True,
    )
    runs_df.write.parquet(str(latest_dir))
    empty_dir.mkdir()
    old_dir.mkdir()
    # This file is deliberately corrupt: opening it would fail the load.
    (old_dir / "part-0.parquet").write_bytes(b"unreadable")
    assert warehouse.load_stations(spark, str(tmp_path)).count() == 2


def test_noisy_senders_query_shuffles_only_sketches_and_avoids_single_partition(
    spark, small_data
):
    plan = physical_plan(quality.approx_noisy_senders(spark, small_data))
    shuffles = [pair for pair in pairwise(plan.splitlines()) if "Exchange" in pair[0]]
    assert shuffles
    for exchange, child in shuffles:
        assert "sender_id" not in exchange and "partial_approx_top_k" in child
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    [scan] = find_plan_nodes(
        physical_plan(reports.risk_by_band(spark, small_data)), "ev_stations.parquet"
    )
    assert "EqualTo(is_current,true)" in scan
    assert "title" not in scan and "station_id" not in scan


def test_salting_duplicates_by_partition_id_preserves_column_pruning(
    spark, tmp_path, as_on_a_cluster
):
    zone = {"lat_round": 1.0, "lon_round": 1.0}
    duplicates_df = write_and_read_back(
        stations(spark, [zone] * 2_000), str(tmp_path / "copies")
    )
    risk_df = models.build_risk_table(
        models.stage_stations(duplicates_df), weather(spark, [zone]), make_timestamp(1)
    )
    plan = physical_plan(dashboard.band_summary(risk_df))
    [scan] = find_plan_nodes(plan, "FileScan")
    assert "SPARK_PARTITION_ID" in plan and "title" not in scan


def test_run_time_and_load_date_filters_are_pushed_down(
    spark, small_data, as_on_a_cluster
):
    recent_df = inputs.history(spark, small_data).filter(
        col("scored_at") > make_timestamp(10)
    )
    for table in ("station_runs", "weather_runs"):
        [scan] = find_plan_nodes(physical_plan(recent_df), f"{table}.parquet")
        assert "GreaterThan(run_at" in scan
    latest_date_df = landing.filter_latest_date(
        read_table(spark, small_data, "station_runs")
    )
    assert "GreaterThanOrEqual(run_at" in physical_plan(latest_date_df)


def test_cleaning_parses_once_and_reduces_before_its_only_shuffle(spark, small_data):
    station_lines_df, weather_lines_df = inputs.raw_lines(spark, small_data)
    for snapshot_df in (
        cleaning.build_station_snapshot(
            cleaning.parse_station_rows(station_lines_df), make_timestamp(1)
        ),
        cleaning.build_weather_snapshot(
            cleaning.parse_weather_readings(weather_lines_df), make_timestamp(1)
        ),
    ):
        plan = physical_plan(snapshot_df)
        # One from_json call parses every line; the other three are fallbacks for lines it rejects.
        assert plan.count("from_json(") == 4
        assert (
            len(re.findall(r", _enveloped#\d+, Some", plan))
            == plan.count("Exchange")
            == 1
        )
        assert (
            "Partial"
            in find_plan_nodes(plan.partition("Exchange")[2], "WindowGroupLimit")[0]
        )


def test_exploded_connection_rows_exclude_parent_record(spark, small_data):
    connections_df = cleaning.parse_station_rows(
        read_table(spark, small_data, "station_lines")
    )
    assert (
        "record#"
        not in physical_plan(connections_df).partition("Generate posexplode")[0]
    )


def test_column_projection_parses_only_required_json_fields(spark, small_data):
    lines_df = read_table(spark, small_data, "station_lines")
    plan = physical_plan(
        cleaning.parse_station_rows(lines_df, cleaning.SCORING_COLUMNS)
    )
    assert "PowerKW" in plan and "Title" not in plan

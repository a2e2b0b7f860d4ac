"""Tests that queries over all runs scale task count, rather than task size, with their input."""

import re
import shutil
import uuid

import pytest
from pyspark.sql.functions import col, input_file_name, spark_partition_id, xxhash64

from gridrisk.operators.joins import deduplicate_and_join
from gridrisk.operators.latest import deduplicate_by_key
from gridrisk.operators.skew import (
    ROWS_PER_TASK_CONF,
    TableProfile,
    find_hot_keys,
    compute_task_count,
)
from gridrisk.quality.audits import detect_run_anomalies
from gridrisk.queries.catalog import get_all_queries
from gridrisk.queries.crosscheck import get_crosscheck_sql, has_crosscheck
from gridrisk.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_timestamp,
    connect_duckdb,
    stations,
    values,
    weather,
)

PLUGS, DAYS, TASK_ROWS = 240, 10, 100

# Number of hash or sort stages in each query whose row count grows with the charging network.
LARGE_STAGES = {
    "connection_versions": 1,
    "run_changes": 1,
    "repair_time_survival": 2,
    "zone_grid_strain": 2,
    "lost_revenue": 2,
    "operator_reliability": 1,
    "outage_episodes": 2,
    "outage_forecast": 2,
    "risk_score_backtest": 2,
    "risk_weights_fit": 2,
    "status_flips": 2,
    "approx_exposure_quantiles": 1,
    "weather_freshness": 1,
    "band_transitions": 2,
    "downtime_weather_trend": 1,
    "fast_charger_exposure": 1,
    "weather_downtime_correlation": 1,
    "fact_station_status": 1,
    "run_health": 1,
}


@pytest.fixture(scope="module")
def runs_dir(spark, tmp_path_factory):
    def make_weather_row(zone, day):
        return {
            "lat_round": (29 + zone % 6) / 10,
            "lon_round": (zone // 6 - 2) / 10,
            "condition": ("Clear", "Rain", "Snow")[(zone + day) % 3],
            "temperature_f": 10.0 * day,
            "wind_speed": float(zone),
            "humidity": float(zone + day),
            "ingested_at": make_timestamp(1),
            "run_at": make_timestamp(day),
        }

    def make_station_row(connection_id, day):
        return make_weather_row(connection_id % 30, day) | {
            "station_id": connection_id // 2,
            "connection_id": connection_id,
            "operator_id": connection_id % 3,
            "power_kw": 20.0 * (connection_id % 5),
            "is_operational": (connection_id + day) % 7 > 1,
        }

    data_dir = tmp_path_factory.mktemp("runs")
    days = range(1, DAYS + 1)
    station_runs_df = stations(
        spark, [make_station_row(n, day) for n in range(PLUGS) for day in days], True
    )
    weather_runs_df = weather(
        spark, [make_weather_row(n, day) for n in range(29) for day in days], True
    )
    station_runs_df.coalesce(1).write.parquet(str(data_dir / "station_runs.parquet"))
    weather_runs_df.coalesce(1).write.parquet(str(data_dir / "weather_runs.parquet"))
    return str(data_dir)


@pytest.fixture
def small_tasks(configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK_CONF: TASK_ROWS}
    )


@pytest.fixture
def small_tasks_and_large_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1g",
            ROWS_PER_TASK_CONF: TASK_ROWS // 4,
        }
    )


@pytest.fixture
def tasks_per_stage(spark):
    """Yield a function that returns the completed task count for each stage run by the test."""
    spark_context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    tracker = spark_context.statusTracker()

    def get_task_counts():
        spark_context._jsc.sc().listenerBus().waitUntilEmpty(30_000)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return [stage.numCompletedTasks for stage in stages if stage]

    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_task_counts
    spark_context.setLocalProperty("spark.jobGroup.id", None)


def count_rows_per_partition(df):
    return values(df.groupBy(spark_partition_id()).count(), "count")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_auto_sized_shuffle_keys(df):
    """Return the hash partitioning columns of shuffles whose partition count Spark chooses."""
    shuffles = re.findall(
        r"Exchange hashpartitioning(.*)ENSURE_REQUIREMENTS", get_executed_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(shuffles)))


@pytest.mark.parametrize("name", LARGE_STAGES)
def test_task_count_scales_with_row_count(
    spark, runs_dir, small_tasks, tasks_per_stage, name
):
    result = get_all_queries()[name](spark, runs_dir).toArrow()
    large_task_counts = [
        count for count in tasks_per_stage() if count >= PLUGS * DAYS / TASK_ROWS * 0.8
    ]
    assert len(large_task_counts) >= LARGE_STAGES[name]
    assert result.num_rows
    if has_crosscheck(name):
        assert_same_rows(
            result,
            connect_duckdb(runs_dir).sql(get_crosscheck_sql(name)).to_arrow_table(),
        )


def test_join_bounds_partition_size_with_hot_key_and_duplicates(spark, small_tasks):
    df = spark.range(6_000).selectExpr("IF(id < 3000, id, NULL) AS plug")
    df = df.selectExpr("plug", "CAST(coalesce(plug % 1000, 0) AS double) AS zone")
    lookup_df = spark.range(1_000).selectExpr(
        "CAST(id AS double) AS zone", "id AS label"
    )
    joined_df = deduplicate_and_join(df, lookup_df, ["zone"], ["plug"])
    assert values(joined_df, "plug", "label") == [
        *((n, n % 1_000) for n in range(3_000)),
        (None, 0),
    ]
    assert max(count_rows_per_partition(joined_df)) < 2 * TASK_ROWS


def test_deduplication_bounds_partition_size_with_many_duplicates(spark, small_tasks):
    numbers_df = spark.range(6_000).selectExpr("IF(id < 3000, id, 0) AS n")
    df = numbers_df.selectExpr("nullif(n div 3, 0) AS plug", "n % 3 AS run")
    partition_sizes = count_rows_per_partition(
        deduplicate_by_key(df, ["plug", "run"], ["plug"])
    )
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 2 * TASK_ROWS


@pytest.mark.parametrize(
    "name", ["run_changes", "connection_versions", "operator_reliability"]
)
def test_task_count_scales_with_rows_despite_small_byte_size(
    spark, runs_dir, small_tasks_and_large_broadcasts, tasks_per_stage, name
):
    result = get_all_queries()[name](spark, runs_dir).toArrow()
    assert max(tasks_per_stage()) >= PLUGS * DAYS / (TASK_ROWS // 4)
    assert_same_rows(
        result, connect_duckdb(runs_dir).sql(get_crosscheck_sql(name)).to_arrow_table()
    )


def test_outage_episodes_query_has_no_auto_sized_shuffles(spark, runs_dir, small_tasks):
    assert not get_auto_sized_shuffle_keys(
        get_all_queries()["outage_episodes"](spark, runs_dir)
    )


def test_join_deduplicates_lookup_rows(spark, small_tasks):
    df = spark.range(300).selectExpr("id AS plug", "CAST(id AS double) AS zone")
    labels_df = spark.range(6_000).selectExpr("IF(id < 600, id % 300, 0) AS label")
    lookup_df = labels_df.selectExpr("CAST(label % 299 AS double) AS zone", "label")
    joined_df = deduplicate_and_join(df, lookup_df, ["zone"], ["plug"])
    expected = [(0, 0), (0, 299), *((n, n) for n in range(1, 299)), (299, None)]
    assert values(joined_df, "plug", "label") == expected


def test_weather_is_broadcast_only_if_it_fits_in_one_task(spark, runs_dir, configure):
    def is_broadcast(rows_per_task):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "1g",
                ROWS_PER_TASK_CONF: rows_per_task,
            }
        )
        quantiles_df = get_all_queries()["approx_exposure_quantiles"](spark, runs_dir)
        return "BroadcastHashJoin [run_at" in get_executed_plan(quantiles_df)

    assert is_broadcast(PLUGS * DAYS) and not is_broadcast(TASK_ROWS)


def test_freshness_query_uses_auto_sized_shuffles_only_for_run_totals(
    spark, runs_dir, small_tasks
):
    freshness_df = get_all_queries()["weather_freshness"](spark, runs_dir)
    assert get_auto_sized_shuffle_keys(freshness_df) == {"run_at"}


def test_salted_hot_keys_are_balanced_across_partitions(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK_CONF: 20_000}
    )
    df = spark.range(2_000_000).selectExpr(
        "id AS plug", "CAST(id % 5 AS double) AS zone"
    )
    lookup_df = spark.range(5).selectExpr("CAST(id AS double) AS zone", "id AS label")
    partition_sizes = count_rows_per_partition(
        deduplicate_and_join(df, lookup_df, ["zone"], ["plug"])
    )
    assert sum(partition_sizes) == 2_000_000 and max(partition_sizes) < 2 * 20_000


def test_join_partition_count_scales_with_lookup_size(spark, small_tasks):
    df = spark.range(10).selectExpr("id AS plug", "CAST(id AS double) AS zone")
    lookup_df = spark.range(6_000).selectExpr(
        "CAST(id AS double) AS zone", "id AS label"
    )
    joined_df = deduplicate_and_join(df, lookup_df, ["zone"], ["plug"])
    assert values(joined_df, "plug", "label") == [(n, n) for n in range(10)]
    assert joined_df.rdd.getNumPartitions() >= 6_000 / TASK_ROWS


def test_correlation_query_has_no_auto_sized_shuffles(spark, runs_dir, small_tasks):
    correlations_df = get_all_queries()["weather_downtime_correlation"](spark, runs_dir)
    assert not get_auto_sized_shuffle_keys(correlations_df)


def test_weather_join_buffers_each_side_once_per_task(spark, runs_dir, small_tasks):
    plan = get_executed_plan(
        get_all_queries()["weather_downtime_correlation"](spark, runs_dir)
    )
    buffering_operators = re.findall(r"(Sort|Aggregate)(?: |\(keys?=)\[\w", plan)
    assert buffering_operators == ["Sort", "Sort"]


def test_join_deduplicates_rows_with_nulls_and_signed_zeros(spark, small_tasks):
    connection_rows = [
        (1, 0.0),
        (1, -0.0),
        (2, None),
        (2, None),
        (None, 0.1),
        (None, 0.1),
    ]
    wind_rows = [(0.0, -0.0), (-0.0, 0.0), (0.1, None), (0.1, None), (None, 5.0)]
    df = spark.createDataFrame(connection_rows, "plug bigint, zone double")
    lookup_df = spark.createDataFrame(wind_rows, "zone double, wind double")
    joined_df = deduplicate_and_join(df, lookup_df, ["zone"], ["plug"])
    formatted_df = joined_df.withColumn("wind", col("wind").cast("string"))
    assert values(formatted_df, "plug", "wind") == [(1, "0.0"), (2, None), (None, None)]


def test_join_is_sized_and_salted_from_one_scan_per_side(spark, small_tasks):
    rows_read = spark.sparkContext.accumulator(0)

    def make_instrumented_df(rows, schema):
        def count_row(row):
            rows_read.add(1)
            return row

        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 2).map(count_row), schema
        )

    df = make_instrumented_df(
        [(n, float(n % 3)) for n in range(6_000)], "plug bigint, zone double"
    )
    lookup_df = make_instrumented_df(
        [(float(n), n) for n in range(300)], "zone double, label bigint"
    )
    joined_df = deduplicate_and_join(df, lookup_df, ["zone"], ["plug"])
    assert rows_read.value == 6_300
    assert values(joined_df, "plug", "label") == [(n, n % 3) for n in range(6_000)]


@pytest.mark.parametrize("size", [0, 7, 1_000_000])
def test_table_profile_counts_rows_and_sizes_hot_keys_including_nulls(
    spark, configure, size
):
    configure({ROWS_PER_TASK_CONF: 25_000})
    zone_expr = (
        "CASE WHEN id % 5 = 0 THEN 0D WHEN id % 10 = 1 THEN NULL ELSE id END AS zone"
    )
    df = spark.range(size).selectExpr("IF(id % 10 = 0, NULL, id) AS plug", zone_expr)
    profile = TableProfile(df, ["zone"], ["zone", "plug"])
    assert (profile.count(), compute_task_count(profile)) == (
        size,
        compute_task_count(df),
    )
    # 50 tasks give 200 salt buckets, so a key with 10% of the rows gets 20.
    for keys, expected_salt_counts in ((["zone"], [20, 40]), (["zone", "plug"], [20])):
        salt_counts = sorted(find_hot_keys(profile, keys, 50).values())
        assert salt_counts == pytest.approx(
            expected_salt_counts if size > 7 else [], abs=3
        )


def test_scan_partition_size_does_not_grow_with_runs_table(spark, tmp_path, configure):
    # Simulate a single core so that only the split size determines the scan partitions.
    configure({"spark.sql.files.minPartitionNum": 1})
    rows_per_file = 250_000
    connections_df = spark.range(rows_per_file, numPartitions=1).select(
        xxhash64("id").alias("connection_id")
    )
    connections_df.write.parquet(str(tmp_path / "plugs"))
    [source_file] = (tmp_path / "plugs").glob("*.parquet")

    def get_max_partition_size(num_files):
        table_dir = tmp_path / str(num_files) / "station_runs.parquet"
        table_dir.mkdir(parents=True)
        for file_index in range(num_files):
            shutil.copy(source_file, table_dir / f"{file_index}.parquet")
        partition_sizes = count_rows_per_partition(
            read_table(spark, str(table_dir.parent), "station_runs")
        )
        assert sum(partition_sizes) == num_files * rows_per_file
        return max(partition_sizes)

    assert get_max_partition_size(20) == get_max_partition_size(40) < 4_000_000


def test_large_run_is_sorted_and_written_by_multiple_tasks(
    spark, runs_dir, small_tasks
):
    history_df = get_all_queries()["fact_station_status"](spark, runs_dir)
    files_df = history_df.select(input_file_name().alias("file"))
    rows_per_file = values(files_df.groupBy("file").count(), "count")
    assert sum(rows_per_file) == PLUGS * DAYS and max(rows_per_file) < 2 * TASK_ROWS


def test_distinct_zones_per_run_are_counted_in_explicitly_sized_partitions(
    spark, small_tasks
):
    day_lon_pairs = [(1, 0.0), (1, -0.0), (1, 0.1), (1, 0.1), (1, None), (2, None)]
    readings = [
        {"run_at": make_timestamp(day), "lat_round": 1.0, "lon_round": lon}
        for day, lon in day_lon_pairs
    ]
    health_df = detect_run_anomalies(
        stations(spark, [{"run_at": make_timestamp(1)}], True),
        weather(spark, readings, True),
    )
    assert get_auto_sized_shuffle_keys(health_df) == {"run_at"}
    assert values(health_df, "connections", "zones") == [(0, 0), (1, 2)]

"""Tests for loading, building, repairing and resetting the warehouse, and for the daily pipeline."""

import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from gridrisk import cli
from gridrisk.plans import daily, gold, landing, models
from gridrisk.queries import inputs
from gridrisk.queries.warehouse import daily_run_next_day
from gridrisk.schemas import SchemaMismatch
from gridrisk.sources.lake import STATION_SOURCE, WEATHER_SOURCE
from gridrisk.sources.lease import AlreadyRunning, exclusive_run
from gridrisk.sources.tables import table_path
from gridrisk.sources.warehouse import Warehouse
from tests.support import make_timestamp, stations, values, weather

ZONE = {"lat_round": 40.0, "lon_round": 0.0}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"t{uuid.uuid4().hex[:8]}_"
    ).open()


def load_stations_by_id(warehouse, *station_ids):
    rows = [
        {"station_id": station_id, "power_kw": 10.0, **ZONE}
        for station_id in station_ids
    ]
    return landing.load(warehouse, STATION_SOURCE, stations(warehouse.spark, rows))


def test_load_replaces_table_and_updates_staging_view(warehouse):
    assert warehouse.table("stg_ev").isEmpty()
    load_stations_by_id(warehouse, 1)
    assert load_stations_by_id(warehouse, 2, 2) == 2
    assert values(warehouse.table("stg_ev"), "station_id") == [2, 2]
    for _ in range(2):
        assert landing.repair(warehouse, STATION_SOURCE) == 1
    assert values(warehouse.table("stg_ev"), "station_id") == [2]
    assert len(warehouse.superseded_folders()) == 3


def test_table_is_unchanged_after_empty_load_schema_mismatch_or_write_failure(
    spark, warehouse
):
    load_stations_by_id(warehouse, 1)
    assert load_stations_by_id(warehouse) == 0
    df = stations(spark, [{"station_id": 2}])
    with pytest.raises(
        SchemaMismatch, match="town.*no such column.*amps: expected double"
    ):
        landing.load(
            warehouse, STATION_SOURCE, df.drop("town").withColumn("amps", lit("32"))
        )
    failing_df = df.repartition(2).withColumn(
        "town", raise_error("lost task").cast("string")
    )
    with pytest.raises(Exception, match="lost task"):
        warehouse.replace("ev_stations", failing_df)
    assert values(warehouse.open().table("ev_stations"), "station_id") == [1]


def test_model_selection_resolves_downstream_dependencies():
    assert gold.select_models(["fct_risk"]) == ["fct_risk"]
    assert gold.select_models(["fct_risk+"]) == ["fct_risk", "fact_station_status"]
    assert set(gold.select_models()) - set(gold.select_models(["stg_weather+"])) == {
        "stg_ev",
        "dim_station",
    }
    with pytest.raises(ValueError, match="dim_operator"):
        gold.select_models(["dim_operator+"])


def test_partial_rebuild_appends_history_and_preserves_dimensions(spark, warehouse):
    load_stations_by_id(warehouse, 1)
    landing.load(
        warehouse, WEATHER_SOURCE, weather(spark, [{**ZONE, "condition": "Rain"}])
    )
    gold.build_models(warehouse, make_timestamp(1))
    load_stations_by_id(warehouse, 2)
    for _ in range(2):
        gold.build_models(
            warehouse, make_timestamp(2), energy_rate=0.5, selection=["fct_risk+"]
        )
    assert values(warehouse.table("dim_station"), "station_id") == [1]
    assert values(warehouse.table("fct_risk"), "station_id", "risk_score") == [(2, 20)]
    history_df = warehouse.table("fact_station_status")
    assert values(history_df, "scored_at", "est_revenue_at_risk") == [
        (make_timestamp(1), 3.5),
        (make_timestamp(2), 5.0),
    ]


def test_catalog_is_restored_from_storage_except_after_reset(spark, warehouse):
    def unregister_and_reopen():
        warehouse.unregister()
        return Warehouse(spark, warehouse.root, warehouse.prefix).open()

    load_stations_by_id(warehouse, 1)
    gold.build_models(warehouse, make_timestamp(1))
    original_inventory = values(warehouse.inventory())
    assert values(unregister_and_reopen().inventory()) == original_inventory

    unrelated_table = f"{warehouse.prefix}public.notes"
    spark.range(3).write.saveAsTable(unrelated_table)
    warehouse.reset()
    assert spark.table(unrelated_table).count() == 3
    assert unregister_and_reopen().table("ev_stations").isEmpty()
    with pytest.raises(LookupError, match="fact_station_status"):
        warehouse.inventory()


def test_schemas_owned_by_another_warehouse_are_not_reused_or_dropped(
    spark, warehouse, tmp_path
):
    load_stations_by_id(warehouse, 1)
    with pytest.raises(ValueError, match="is taken"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).reset()
    assert warehouse.table("stg_ev").count() == 1


def test_station_dimension_prefers_unverified_rows_only_when_requested(spark):
    df = stations(
        spark,
        [
            {"title": "never"},
            {"title": "once", "date_last_verified": make_timestamp(1)},
        ],
    )
    assert values(models.build_station_dimension(df), "title") == ["once"]
    assert values(
        models.build_station_dimension(df, unverified_first=True), "title"
    ) == ["never"]


def test_daily_run_resumes_without_duplicates_after_mid_stage_crash(
    spark, small_data, warehouse, monkeypatch
):
    lake = inputs.create_lake_with_watermark(spark, small_data)
    feeds = inputs.feeds(spark, small_data)

    def run_pipeline():
        reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix).open()
        return daily.run_daily(lake, reopened_warehouse, feeds, inputs.RUN_AT)

    def run_and_crash_after(module, func_name):
        original_func = getattr(module, func_name)

        def call_then_exit(*args):
            original_func(*args)
            raise SystemExit

        with monkeypatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(module, func_name, call_then_exit)
            run_pipeline()

    run_and_crash_after(daily.ingestion, "land_stations")
    ingested_count = lake.raw_lines(STATION_SOURCE).count()
    assert not Path(lake.cleaned).exists()
    with exclusive_run(spark, f"{lake.raw}/state/lease"), pytest.raises(AlreadyRunning):
        run_pipeline()
    run_and_crash_after(daily.landing, "load")
    run_and_crash_after(daily, "build_models")

    assert run_pipeline().results.count() == 25
    assert lake.raw_lines(STATION_SOURCE).count() == ingested_count
    cleaned_df = lake.cleaned_runs(STATION_SOURCE)
    assert warehouse.table("ev_stations").count() == cleaned_df.count()
    assert (
        warehouse.history().read().count()
        == models.stage_stations(cleaned_df).count()
        > 0
    )
    assert lake.watermark(WEATHER_SOURCE).read() == inputs.RUN_AT


def test_daily_run_without_new_data_preserves_watermarks_and_appends_history(
    spark, small_data, warehouse
):
    lake = inputs.create_empty_lake(spark)
    feeds = inputs.feeds(spark, small_data)
    first_run_at = inputs.RUN_AT
    second_run_at = inputs.RUN_AT + timedelta(days=1)
    daily.run_daily(lake, warehouse, feeds, first_run_at)
    daily.run_daily(
        lake, warehouse, feeds._replace(weather=feeds.weather.limit(0)), second_run_at
    )
    assert (
        lake.watermark(STATION_SOURCE).read()
        == lake.watermark(WEATHER_SOURCE).read()
        == first_run_at
    )

    history_df = warehouse.history().read()
    first_run_df, second_run_df = (
        history_df.filter(history_df.scored_at == run_at)
        for run_at in (first_run_at, second_run_at)
    )
    assert (
        values(first_run_df.drop("scored_at"))
        == values(second_run_df.drop("scored_at"))
        != []
    )


def test_cli_runs_jobs_individually(spark, small_data, tmp_path, capsys):
    def run_cli(*args):
        return cli.main([str(arg) for arg in args], spark)

    feed_args = [
        f"--{source}-feed={table_path(small_data, f'{source}_feed')}"
        for source in ("station", "weather")
    ]
    lake_args = ["--raw", tmp_path / "raw", "--cleaned", tmp_path / "cleaned"]
    warehouse_args = ["--warehouse", tmp_path / "warehouse", "--prefix", "cli_"]
    json_args = ["--json", tmp_path / "json", "--date", "2026-03-01"]
    assert run_cli("refresh", *feed_args, *lake_args, "--run-at", "2026-03-01") == 0
    assert run_cli("export", *lake_args, *json_args) == 0
    assert run_cli("load-json", *json_args, *warehouse_args) == 0
    assert run_cli("build", *warehouse_args) == 0
    assert run_cli("test", *warehouse_args, "--select", "fct_risk+") == 0

    assert (
        run_cli("report", "totals", *warehouse_args, "--output", tmp_path / "totals")
        == 0
    )
    totals = spark.read.parquet(str(tmp_path / "totals")).first()
    assert (
        totals.total_station_connections
        == spark.table("cli_staging.stg_ev").count()
        > 0
    )
    assert (
        run_cli(
            "report",
            "top",
            *warehouse_args,
            "--condition",
            "Hail",
            "--output",
            tmp_path / "hail",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "hail")).isEmpty()

    cli_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "cli_").open()
    cli_warehouse.replace("weather", weather(spark, [ZONE]))
    assert run_cli("test", *warehouse_args, "--select", "stg_weather") == 1

    archive_args = ["--archive", tmp_path / "tables"]
    assert run_cli("archive", *lake_args, *archive_args, "--date", "2026-03-01") == 0
    assert run_cli("backfill", *archive_args, "--folder", tmp_path / "past") == 0
    stream_args = ["--folder", tmp_path / "job", "--output", tmp_path / "live"]
    assert run_cli("stream", "live-risk", *archive_args, *stream_args) == 0
    for output_dir in ("past/as_of_date=2026-03-01", "live"):
        scored_df = spark.read.parquet(str(tmp_path / output_dir))
        assert values(scored_df, "risk_score") == values(
            cli_warehouse.table("fct_risk"), "risk_score"
        )
    assert run_cli("queries") == 0
    assert "risk_by_band" in capsys.readouterr().out


def test_full_and_incremental_cleaning_match_on_second_day(spark, small_data):
    full_df, incremental_df = (
        daily_run_next_day(spark, small_data, is_incremental)
        for is_incremental in (False, True)
    )
    assert values(full_df) == values(incremental_df)
    assert len(set(values(full_df, "scored_at"))) == 2

"""Queries that replay stored tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from gridrisk.plans.models import CONDITION_COLUMNS, STATUS_COLUMNS
from gridrisk.queries import inputs
from gridrisk.schemas import RAW_LINES
from gridrisk.session import apply_tuning, new_work_path
from gridrisk.sources.tables import table_path
from gridrisk.streaming.job import StreamJob
from gridrisk.streaming.risk import LiveRisk, StatusHistory
from gridrisk.streaming.stations import OutageAlerts, StationRows, StationUpsert
from gridrisk.streaming.weather import (
    RiskAlerts,
    SilentZones,
    WeatherUpsert,
    WeatherWindows,
)


def stream_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flattened, typed station rows as each input file arrives."""
    job = StationRows(spark, new_work_path(spark, "station-rows"))
    return _replay_stream(job, data_dir, "station_lines")


def stream_station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed station records, keeping the latest row per connection."""
    job = StationUpsert(spark, new_work_path(spark, "station-upsert"))
    return _replay_stream(job, data_dir, "station_lines")


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each failure and recovery in the incoming records."""
    job = OutageAlerts(spark, new_work_path(spark, "outage-alerts"))
    return _replay_stream(job, data_dir, "station_lines")


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed readings into the weather dimension."""
    job = WeatherUpsert(spark, new_work_path(spark, "weather-upsert"))
    return _replay_stream(job, data_dir, "weather_lines")


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather extremes per zone over sliding three-day windows, including late data."""
    job = WeatherWindows(spark, new_work_path(spark, "weather-windows"))
    return _replay_stream(job, data_dir, "weather_lines")


def stream_silent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than 60 hours in each zone's readings, including ongoing gaps."""
    job = SilentZones(spark, new_work_path(spark, "silent-zones"))
    return _replay_stream(job, data_dir, "weather_lines")


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each reading that puts known connections in the high risk band."""
    connections_df = inputs.read_valid_connections(spark, data_dir)
    job = RiskAlerts(spark, new_work_path(spark, "risk-alerts"), connections_df)
    return _replay_stream(job, data_dir, "weather_lines")


def stream_live_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's current risk, rescored whenever its station or weather changes."""
    job = LiveRisk(spark, new_work_path(spark, "live-risk"))
    return _replay_stream(job, data_dir, "station_lines", "weather_lines")


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history from streams of cleaned station and weather runs."""
    job = StatusHistory(spark, new_work_path(spark, "status-history"))
    station_runs_df, weather_runs_df = inputs.cleaned_runs(spark, data_dir)
    input_dfs = station_runs_df.select(*STATUS_COLUMNS), weather_runs_df.select(
        *CONDITION_COLUMNS
    )
    job.replay(input_dfs, "run_at")
    job.finish()
    return job.result()


def _replay_stream(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    apply_tuning(job.spark)
    job.replay_folders(
        [table_path(data_dir, name) for name in table_names], RAW_LINES, "line_id"
    )
    return job.result()

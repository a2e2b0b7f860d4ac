"""Historical queries across all runs: trends, outages, storms and grid load."""

from pyspark.sql import DataFrame, SparkSession

from gridrisk.analytics import outages, trends, zones
from gridrisk.queries import inputs
from gridrisk.session import write_and_read_back, new_work_path
from gridrisk.sources.tables import read_table


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the status history."""
    return trends.get_first_page_from_runs(*inputs.cleaned_runs(spark, data_dir))


def downtime_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and seven-day offline rates per weather condition."""
    return trends.daily_downtime(inputs.history(spark, data_dir))


def fast_charger_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare downtime, scores and exposure of fast and other chargers per weather condition."""
    return trends.compare_fast_and_slow_chargers(inputs.history(spark, data_dir))


def weather_downtime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each weather metric and score with offline status."""
    return trends.compute_downtime_correlations(inputs.history(spark, data_dir))


def weather_at_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known weather as of each station's status update."""
    return trends.join_weather_as_of_update(*inputs.cleaned_runs(spark, data_dir))


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the temperature, wind and humidity that connections were exposed to."""
    return trends.compute_exposure_quantiles(inputs.history(spark, data_dir))


def approx_affected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of monitored and offline stations from stored daily sketches."""
    sketches = trends.build_daily_station_sketches(
        read_table(spark, data_dir, "station_runs")
    )
    return trends.estimate_stations_per_period(
        write_and_read_back(sketches, new_work_path(spark, "daily-sketches"))
    )


def status_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's transitions between online and offline."""
    return outages.find_status_transitions(
        inputs.read_connection_history(spark, data_dir)
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage with its start, end, duration and weather at onset."""
    return outages.episodes(inputs.read_connection_history(spark, data_dir))


def repair_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for outage duration in days, grouped by weather at onset."""
    return outages.estimate_survival_curves(outage_episodes(spark, data_dir))


def operator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability, time between failures and time to repair per operator."""
    return outages.compute_operator_reliability(
        read_table(spark, data_dir, "station_runs")
    )


def lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's revenue lost to downtime and the portion lost during storms."""
    return outages.losses_by_station(inputs.read_connection_history(spark, data_dir))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections' risk band transitions between consecutive runs."""
    return outages.count_band_transitions(
        inputs.read_connection_history(spark, data_dir)
    )


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well risk scores predict subsequent failures at each threshold."""
    return outages.backtest_risk_scores(inputs.read_connection_history(spark, data_dir))


def zone_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone that has contained stations, with its coverage period."""
    return zones.summarize_zone_coverage(read_table(spark, data_dir, "station_runs"))


def zone_grid_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offline power capacity with nearby operational capacity, per run and zone."""
    return zones.compute_grid_strain(read_table(spark, data_dir, "station_runs"))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connected areas of severe weather, with their extent and duration."""
    return zones.detect_storm_systems(read_table(spark, data_dir, "weather_runs"))

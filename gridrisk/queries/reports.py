"""Reporting queries on the current network: dashboard, geospatial, forecast and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from gridrisk.analytics import dashboard, forecasts, maintenance, proximity, zones
from gridrisk.plans.cleaning import parse_weather_readings
from gridrisk.plans.models import build_station_dimension
from gridrisk.queries import inputs
from gridrisk.sources.tables import read_table


def risk_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection count, mean risk and revenue at risk per risk band."""
    return dashboard.band_summary(inputs.read_risk_table(spark, data_dir))


def risk_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk, temperature and wind speed per weather condition."""
    return dashboard.condition_summary(inputs.read_risk_table(spark, data_dir))


def top_risk_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk connections."""
    return dashboard.riskiest_connections(inputs.read_risk_table(spark, data_dir))


def offline_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offline connections, ranked by hourly revenue at risk."""
    return dashboard.offline_list(inputs.read_risk_table(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue at risk, with total and offline connection counts."""
    return dashboard.headline_totals(inputs.read_risk_table(spark, data_dir))


def maintenance_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all connections ranked by risk, with their weather conditions."""
    return dashboard.priority_list(inputs.read_risk_table(spark, data_dir))


def dashboard_condition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for each value of the weather filter."""
    return dashboard.compute_kpis_by_condition(inputs.read_risk_table(spark, data_dir))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones that have weather data, with their current conditions."""
    return dashboard.covered_zones(inputs.read_weather_dimension(spark, data_dir))


def zone_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather requests saved by making one request per zone."""
    return dashboard.request_savings(inputs.read_staged_stations(spark, data_dir))


def regional_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk and revenue exposure by town, state and country, with a grand total."""
    return dashboard.exposure_by_place(inputs.read_risk_table(spark, data_dir))


def scoring_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk band changes under tiered power scoring or a wind threshold in mph."""
    return dashboard.count_band_changes_by_scenario(
        inputs.read_risk_table(spark, data_dir)
    )


def nearest_zone_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weather for station zones that have no reading."""
    return zones.impute_missing_weather(
        inputs.read_staged_stations(spark, data_dir),
        inputs.read_weather_dimension(spark, data_dir),
    )


def backup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest operational station within 5 km of each fully offline station."""
    staged_df = inputs.read_staged_stations(spark, data_dir)
    return proximity.find_backup_stations(build_station_dimension(staged_df), staged_df)


def duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physical sites that are listed under multiple station IDs."""
    return proximity.find_shared_sites(
        build_station_dimension(inputs.read_staged_stations(spark, data_dir))
    )


def maintenance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a visit date and crew to each station that is offline or exposed to bad weather."""
    risk_df = inputs.read_deduplicated_risk(spark, data_dir)
    return maintenance.build_visit_plan(
        risk_df, inputs.read_weather_dimension(spark, data_dir), inputs.RUN_AT.date()
    )


def crew_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule visits for on-duty crews, with storm work ahead of the forecast storm date."""
    return maintenance.build_crew_plan(
        inputs.read_deduplicated_risk(spark, data_dir),
        risk_outlook(spark, data_dir),
        read_table(spark, data_dir, "maintenance_crews"),
        inputs.RUN_AT.date(),
    )


def risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's forecast risk and revenue exposure for the next seven days."""
    return forecasts.compute_station_outlook(
        inputs.read_valid_connections(spark, data_dir),
        read_table(spark, data_dir, "weather_forecasts"),
        inputs.RUN_AT,
        key_source=inputs.read_staged_stations(spark, data_dir),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical forecast error by lead time in days."""
    readings_df = parse_weather_readings(read_table(spark, data_dir, "weather_lines"))
    return forecasts.compute_accuracy_by_lead_time(
        read_table(spark, data_dir, "weather_forecasts"), readings_df
    )

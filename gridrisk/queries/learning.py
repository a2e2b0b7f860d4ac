"""Queries that train a model on the input tables and return its results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridrisk.analytics.outages import label_failure_cases
from gridrisk.functions.geo import filter_valid_locations
from gridrisk.learning import failures, power, request_points
from gridrisk.plans.models import build_station_dimension
from gridrisk.queries import inputs
from gridrisk.schemas import CONNECTION_KEY
from gridrisk.session import create_literal_df, materialize, new_work_path

HOLDOUT_START = datetime(2026, 2, 7, tzinfo=UTC)


def outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a failure forecast model on earlier runs, then score the holdout runs."""
    features_df = failures.with_history_features(
        inputs.read_connection_history(spark, data_dir)
    )
    labeled_df = materialize(label_failure_cases(features_df), "failure-cases")
    model_path = new_work_path(spark, "forecast-model")
    failures.train_forecast(labeled_df, HOLDOUT_START, model_path)
    predictions_df = failures.predict_failures(
        labeled_df.filter(col("scored_at") >= HOLDOUT_START), model_path
    )
    failures.evaluate_forecast(predictions_df)
    return predictions_df.select(
        *CONNECTION_KEY, "scored_at", "risk_score", "failed", "probability"
    )


def risk_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weight of each risk score component to observed failures."""
    return failures.fit_score_weights(inputs.read_connection_history(spark, data_dir))


def power_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's power rating, imputing missing values."""
    connections_df = inputs.read_valid_connections(spark, data_dir).filter(
        "connection_id IS NOT NULL"
    )
    estimates_df = power.estimate_power(connections_df)
    power.evaluate_power_estimates(estimates_df)
    return power.impute_power(estimates_df)


def learned_weather_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 89 weather request points, then assign each station to the nearest one."""
    valid_locations_df = filter_valid_locations(
        build_station_dimension(inputs.read_staged_stations(spark, data_dir))
    )
    stations_df = materialize(
        valid_locations_df.select("station_id", "latitude", "longitude"), "stations"
    )
    centres = request_points.fit_centres(stations_df)
    centre_rows = [(index, *centre) for index, centre in enumerate(centres)]
    centres_df = create_literal_df(spark, centre_rows, request_points.CENTRE_SCHEMA)
    centres_df.coalesce(1).write.json(new_work_path(spark, "request-points"))
    return request_points.assign_to_centres(stations_df, centres)

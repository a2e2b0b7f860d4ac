"""Predict from status history which operational connections will fail before the next run."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lag

from gridrisk.analytics.outages import label_failure_cases, connection_time_window
from gridrisk.functions.scoring import is_offline
from gridrisk.learning.logistic import (
    MODEL_SCHEMA,
    fit_logistic,
    predict_probability,
    compute_roc_auc,
)
from gridrisk.schemas import CONNECTION_KEY

log = logging.getLogger(__name__)

# Components of the rule-based score, encoded as binary features.
SCORE_TERMS = {
    "intercept": "true",
    "rain": "weather_score = 20",
    "storm_or_snow": "weather_score = 40",
    "extreme_temp": "temp_score > 0",
    "high_wind": "wind_score > 0",
    "fast_charger": "power_score > 0",
}

# The forecast also uses coarsely binned features from each connection's status history.
FORECAST_TERMS = {
    **SCORE_TERMS,
    "offline_share": "round(offline_runs / (runs + 2), 1)",
    "spotless_record": "IF(offline_runs = 0, least(floor(log2(runs)), 6), 0)",
    "just_repaired": "was_offline",
}

_FEATURES = ("weather_score", "temp_score", "wind_score", "power_score")


def fit_score_weights(history: DataFrame) -> DataFrame:
    """Fit a weight for each risk score component, to compare with its manually assigned points."""
    return fit_logistic(label_failure_cases(history), SCORE_TERMS, "failed")


def with_history_features(history: DataFrame) -> DataFrame:
    """Select the forecast inputs and add cumulative run counts and lagged status per connection."""
    cumulative_window = connection_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return history.select(
        *CONNECTION_KEY,
        "scored_at",
        "is_operational",
        "risk_score",
        *_FEATURES,
        count("*").over(cumulative_window).alias("runs"),
        count_if(is_offline()).over(cumulative_window).alias("offline_runs"),
        lag(is_offline()).over(connection_time_window()).alias("was_offline"),
    )


def train_forecast(samples: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train the forecast model on samples whose label was known before ``cutoff``, and save it."""
    training_samples = samples.filter(col("next_at") < cutoff)
    fit_logistic(training_samples, FORECAST_TERMS, "failed").coalesce(1).write.parquet(
        model_path
    )


def predict_failures(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's failure ``probability`` to a DataFrame with history features."""
    model = df.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    return df.withColumn("probability", predict_probability(model, FORECAST_TERMS))


def evaluate_forecast(holdout: DataFrame) -> dict[str, float | None]:
    """Return and log the ROC AUC of the forecast and rule-based score on the same holdout set."""
    scores = {"forecast": col("probability"), "risk_score": col("risk_score")}
    metrics = dict(compute_roc_auc(holdout, scores, "failed").collect())
    log.info("ROC AUC on held-out cases: %s", metrics)
    return metrics

"""Impute missing power ratings, without which an offline connection shows no revenue at risk.

Ratings cluster on a few standard values per equipment type, so the model predicts the median
rating of each feature group, falling back to coarser groupings where labels are scarce.
Predictions are out-of-fold: stations are split into folds, and each fold is predicted using only
labels from the other folds.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from gridrisk.operators.joins import lookup_join
from gridrisk.schemas import CONNECTION_KEY
from gridrisk.session import materialize

log = logging.getLogger(__name__)

# Equipment feature groupings, from the most specific to a single global group.
FEATURE_GROUPINGS = (
    ("amps", "voltage", "current_type_id", "level_id", "connection_type_id"),
    ("amps", "voltage", "current_type_id", "level_id"),
    ("amps", "voltage", "current_type_id"),
    ("current_type_id", "level_id"),
    ("level_id",),
    (),
)
NUM_FOLDS = 5
# A group's median is reliable if the group has many labels, or a few within a narrow range.
_RELIABLE_GROUP_CONDITION = (
    "count(*) >= 30 OR (count(*) >= 3 AND max(power_kw) <= 1.25 * min(power_kw))"
)
_BASELINE_GROUPING_INDEX = FEATURE_GROUPINGS.index(("level_id",))


def estimate_power(connections: DataFrame) -> DataFrame:
    """Return each connection's rating with ``predicted_kw`` and a level-only ``baseline_kw``."""
    features = FEATURE_GROUPINGS[0]
    ratings = materialize(
        connections.select(*CONNECTION_KEY, "power_kw", *features), "ratings"
    )
    ratings = ratings.withColumn("fold", _assign_fold(ratings)).withColumn(
        "profile", _build_group_key(features)
    )
    group_keys = posexplode(array(*map(_build_group_key, FEATURE_GROUPINGS))).alias(
        "breadth", "kind"
    )

    # percentile_approx uses a mergeable sketch, so it returns an observed label in bounded memory.
    medians = (
        ratings.filter("power_kw > 0")
        .select(group_keys, "power_kw", "fold")
        .withColumn(
            "fold", expr(f"explode(array_remove(sequence(0, {NUM_FOLDS}), fold))")
        )
        .groupBy("fold", "breadth", "kind")
        .agg(
            percentile_approx("power_kw", 0.5, 2_000).alias("median"),
            expr(f"{_RELIABLE_GROUP_CONDITION} AS is_trusted"),
        )
    )
    profiles = materialize(ratings.select("fold", *features).distinct(), "profiles")
    profile_groups = profiles.select(
        "fold", _build_group_key(features).alias("profile"), group_keys
    )
    is_usable = f"is_trusted OR breadth = {len(FEATURE_GROUPINGS) - 1}"
    estimates = (
        lookup_join(
            profile_groups,
            materialize(medians, "medians"),
            medians.columns[:3],
            ["profile"],
        )
        .filter("median IS NOT NULL")
        .groupBy("fold", "profile")
        .agg(
            expr(f"min_by(median, breadth) FILTER (WHERE {is_usable}) AS predicted_kw"),
            expr(
                f"min_by(median, breadth) FILTER (WHERE breadth >= {_BASELINE_GROUPING_INDEX}) AS baseline_kw"
            ),
        )
    )
    estimates = materialize(estimates, "estimates")
    predictions = lookup_join(ratings, estimates, ["fold", "profile"], CONNECTION_KEY)
    return predictions.select(
        *CONNECTION_KEY, "power_kw", "predicted_kw", "baseline_kw"
    )


def impute_power(predictions: DataFrame) -> DataFrame:
    """Impute null, zero or negative power ratings with the predicted value."""
    return predictions.selectExpr(
        *CONNECTION_KEY,
        "power_kw",
        "predicted_kw",
        "IF(power_kw > 0, power_kw, predicted_kw) AS filled_kw",
        "(power_kw > 0) IS NOT TRUE AS imputed",
    )


def evaluate_power_estimates(predictions: DataFrame) -> dict[str, float | None]:
    """Return and log the mean absolute error of the model and the baseline on labelled rows."""
    errors = predictions.filter("power_kw > 0").selectExpr(
        "avg(abs(predicted_kw - power_kw)) AS model",
        "avg(abs(baseline_kw - power_kw)) AS baseline",
    )
    metrics = errors.first().asDict()
    log.info("Mean absolute error in kW: %s", metrics)
    return metrics


def _assign_fold(ratings: DataFrame) -> Column:
    """Assign stations to folds by hashing their IDs.

    One labelled station gets a dedicated fold, so labels span at least two folds whenever
    multiple stations are labelled.
    """
    min_labelled_id = ratings.filter("power_kw > 0").agg(F.min("station_id")).first()[0]
    hash_fold = pmod(xxhash64("station_id"), lit(NUM_FOLDS)).cast("int")
    return when(col("station_id").eqNullSafe(min_labelled_id), NUM_FOLDS).otherwise(
        hash_fold
    )


def _build_group_key(columns: Sequence[str]) -> Column:
    """Concatenate numeric columns into a null-safe key. Adding zero normalizes -0.0 to 0.0."""
    return concat_ws(
        "|", *(expr(f"coalesce(string({name} + 0), '')") for name in columns)
    )

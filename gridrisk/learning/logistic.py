"""Logistic regression on low-cardinality features.

Samples with identical features are interchangeable, so one pass counts them per feature
combination. Each optimizer step computes the loss, gradient and Hessian from those counts alone.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from gridrisk.session import create_literal_df, materialize, runs_in_tasks

MODEL_SCHEMA = "term string, cases bigint, weight double"


def fit_logistic(
    samples: DataFrame, terms: Mapping[str, str], label_column: str
) -> DataFrame:
    """Fit an L2-regularized logistic regression model.

    Minimizes the summed log loss plus half the sum of the squared weights. ``terms`` maps names
    to SQL expressions. Returns one row per term with its weight and the number of samples in
    which it is nonzero.
    """
    features = (
        _term_to_column(term).alias(f"x{i}") for i, term in enumerate(terms.values())
    )
    counts = samples.groupBy(*features).agg(
        count("*").alias("n"), count_if(label_column).alias("hits")
    )
    counts = materialize(counts, "combinations")
    count_exprs = (
        f"coalesce(sum(n) FILTER (WHERE x{i} != 0), 0)" for i in range(len(terms))
    )
    nonzero_counts = counts.selectExpr(*count_exprs).first()
    weights = _fit_newton(counts, len(terms)).tolist()
    return create_literal_df(
        samples.sparkSession, zip(terms, nonzero_counts, weights), MODEL_SCHEMA
    )


def predict_probability(model: DataFrame, terms: Mapping[str, str]) -> Column:
    """Return a fitted model's predicted probability as a column expression."""
    weights = dict(model.select("term", "weight").collect())
    log_odds = sum(
        _term_to_column(expression) * weights[name]
        for name, expression in terms.items()
    )
    return 1 / (1 + exp(-log_odds))


def compute_roc_auc(
    samples: DataFrame, scores: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Return a (score, auc) row for each low-cardinality score; tied pairs count as 0.5."""
    score_structs = (
        struct(lit(name), score.cast("double")) for name, score in scores.items()
    )
    concordant_pairs = "sum(hits * (up_to - misses / 2))"
    total_pairs = "1D * sum(hits) * sum(misses)"
    return (
        samples.select(
            inline(array(*score_structs)).alias("score", "value"), label_column
        )
        .groupBy("score", "value")
        .agg(
            count_if(label_column).alias("hits"),
            count_if(~col(label_column)).alias("misses"),
        )
        .withColumn(
            "up_to", expr("sum(misses) OVER (PARTITION BY score ORDER BY value)")
        )
        .groupBy("score")
        .agg(try_divide(expr(concordant_pairs), expr(total_pairs)).alias("auc"))
    )


def _term_to_column(expression: str) -> Column:
    return expr(f"coalesce(CAST({expression} AS double), 0D)")


def _fit_newton(counts: DataFrame, num_terms: int) -> np.ndarray:
    """Run Newton's method with step halving. The L2 penalty makes the minimum unique and finite."""

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        partial_sums = counts.mapInArrow(
            partial(_compute_partial_sums, weights), "place bigint, part double"
        )
        totals = dict(partial_sums.groupBy("place").sum("part").collect())
        sums = np.array(
            [totals.get(i, 0.0) for i in range(1 + num_terms + num_terms**2)]
        )
        gradient = sums[1 : 1 + num_terms]
        hessian = sums[1 + num_terms :].reshape(num_terms, num_terms)
        step = np.linalg.solve(hessian + np.eye(num_terms), gradient + weights)
        return sums[0] + weights @ weights / 2, step

    weights = np.zeros(num_terms)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > 1e-6:
        next_loss, next_step = compute_loss_and_step(weights - step)
        if next_loss > loss:
            step /= 2
        else:
            weights, loss, step = weights - step, next_loss, next_step
    return weights - step


@runs_in_tasks
def _compute_partial_sums(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's loss, gradient and Hessian, flattened into (index, value) rows."""
    for batch in batches:
        matrix = np.column_stack(batch.columns)
        features = matrix[:, :-2]
        totals = matrix[:, -2]
        positives = matrix[:, -1]
        log_odds = features @ weights
        probabilities = np.exp(-np.logaddexp(0, -log_odds))
        loss = totals @ np.logaddexp(0, log_odds) - positives @ log_odds
        gradient = features.T @ (totals * probabilities - positives)
        hessian = (features.T * totals * probabilities * (1 - probabilities)) @ features
        sums = np.concatenate([[loss], gradient, hessian.ravel()])
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

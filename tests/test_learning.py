"""Tests for fitted models: convergence, holdout accuracy and data leakage."""

import random
import statistics
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from gridrisk import schemas
from gridrisk.analytics.outages import label_failure_cases
from gridrisk.learning import failures, logistic, power, request_points
from gridrisk.queries import inputs, learning
from gridrisk.session import create_literal_df
from tests.support import make_timestamp, collect_records, stations, table, values


def reference_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    pairwise_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_logistic_weights_minimize_regularized_loss(spark):
    rng = random.Random(6)
    rows = [
        (a, b, rng.random() < 0.1 + 0.5 * a)
        for a, b in list(product((0, 1), repeat=2)) * 300
    ]
    rows += [(0, None, True)] * 5
    terms = {
        "one": "true",
        "a": "a",
        "b": "b",
        "separable": "b IS NULL",
        "never": "false",
    }
    model = logistic.fit_logistic(
        create_literal_df(spark, rows, "a int, b int, y boolean"), terms, "y"
    )

    features = np.array([(1, a, b or 0, b is None, 0) for a, b, _ in rows], dtype=float)
    weights = np.array([row["weight"] for row in collect_records(model)])
    residuals = 1 / (1 + np.exp(-features @ weights)) - [y for *_, y in rows]
    assert np.abs(features.T @ residuals + weights).max() < 1e-5
    assert [row["cases"] for row in collect_records(model)] == [1205, 600, 600, 5, 0]


def make_synthetic_history(spark, days):
    """Build a history of 40 connections, with higher failure rates for low IDs and after storms."""
    rng = random.Random(7)
    rows = []
    for day, station_id in product(range(1, days + 1), range(40)):
        score = rng.choice([10, 10, 40])
        failure_prob = (
            0.05
            + 0.4 * (station_id < 10)
            + 0.2 * (day > 1 and rows[-40]["risk_score"] == 40)
        )
        rows.append(
            {
                "station_id": station_id or None,
                "scored_at": make_timestamp(day),
                "is_operational": rng.random() > failure_prob or None,
                "weather_score": score,
                "risk_score": score,
            }
        )
    return table(
        spark, schemas.HISTORY, rows, temp_score=0, wind_score=0, power_score=0
    )


def test_forecast_outperforms_risk_score_without_temporal_leakage(spark, tmp_path):
    def predict_holdout(days):
        labeled_df = label_failure_cases(
            failures.with_history_features(make_synthetic_history(spark, days))
        )
        failures.train_forecast(
            labeled_df, make_timestamp(16), str(tmp_path / f"model-{days}")
        )
        holdout_df = labeled_df.filter(labeled_df.scored_at >= make_timestamp(16))
        return failures.predict_failures(holdout_df, str(tmp_path / f"model-{days}"))

    truncated_df = predict_holdout(18)
    full_df = predict_holdout(28)
    columns = ("station_id", "scored_at", "probability")
    assert set() < set(values(truncated_df, *columns)) < set(values(full_df, *columns))

    probabilities, scores, labels = zip(
        *values(full_df, "probability", "risk_score", "failed")
    )
    metrics = failures.evaluate_forecast(full_df)
    assert metrics["forecast"] == pytest.approx(reference_auc(probabilities, labels))
    assert metrics["risk_score"] == pytest.approx(reference_auc(scores, labels))
    assert metrics["forecast"] > metrics["risk_score"] + 0.05


def test_forecast_is_calibrated_on_medium_dataset(spark, medium_data):
    result_df = learning.outage_forecast(spark, medium_data)
    probabilities, scores, labels = zip(
        *values(result_df, "probability", "risk_score", "failed")
    )
    assert 0 < min(probabilities) and max(probabilities) < 1
    assert 0.5 < statistics.mean(probabilities) / statistics.mean(labels) < 2
    assert reference_auc(probabilities, labels) > reference_auc(scores, labels) - 0.02


def impute_power_ratings(spark, *ratings):
    rows = [
        {
            "station_id": station_id,
            "connection_id": n,
            "power_kw": kw,
            "amps": amps,
            "voltage": 230.0,
        }
        for n, (station_id, kw, amps) in enumerate(ratings)
    ]
    return power.impute_power(power.estimate_power(stations(spark, rows)))


def test_station_is_never_predicted_from_its_own_ratings(spark):
    other_ratings = [(n, 7.4, 32.0) for n in range(1, 20)] + [
        (n, 3.7, 16.0) for n in range(20, 30)
    ]
    own_ratings = [(None, 999.0, 16.0)] * 50 + [(None, -1.0, 16.0), (None, None, None)]
    estimates_df = impute_power_ratings(spark, *other_ratings, *own_ratings).filter(
        "station_id IS NULL"
    )
    assert set(values(estimates_df, "predicted_kw", "filled_kw", "imputed")) == {
        (3.7, 999.0, False),
        (3.7, 3.7, True),
        (7.4, 7.4, True),
    }


def test_single_labeled_station_predicts_all_stations_except_itself(spark):
    estimates_df = impute_power_ratings(
        spark, (5, 11.0, None), *((n, 0.0, 16.0) for n in range(6, 20))
    )
    assert values(estimates_df, "station_id", "predicted_kw") == [
        (n, None if n == 5 else 11.0) for n in range(5, 20)
    ]


def test_power_estimates_outperform_per_level_median(spark, medium_data):
    keys = schemas.CONNECTION_KEY
    connections_df = inputs.read_valid_connections(spark, medium_data)
    levels = {
        (s, c): level for s, c, level in values(connections_df, *keys, "level_id")
    }
    result_df = learning.power_imputation(spark, medium_data).filter("NOT imputed")
    kw_by_level, total_error = defaultdict(list), 0
    for station_id, connection_id, kw, predicted in values(
        result_df, *keys, "power_kw", "predicted_kw"
    ):
        kw_by_level[levels[station_id, connection_id]].append(kw)
        total_error += abs(kw - predicted)
    assert (
        total_error
        < sum(np.abs(kws - np.median(kws)).sum() for kws in kw_by_level.values()) / 2
    )


def test_uninformative_features_do_not_degrade_estimates(spark):
    rng = random.Random(8)
    rows = [
        {
            "station_id": n,
            "amps": float(rng.randrange(500)),
            "power_kw": rng.uniform(1, 100),
        }
        for n in range(3_000)
    ]
    errors = power.evaluate_power_estimates(power.estimate_power(stations(spark, rows)))
    assert errors["model"] <= 1.05 * errors["baseline"]


def within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_clustering_assigns_nearest_centroid_converges_and_outperforms_grid(
    spark, medium_data
):
    result_df = learning.learned_weather_zones(spark, medium_data)
    rows = np.array(
        values(
            result_df, "latitude", "longitude", "centre_lat", "centre_lon", "zone_no"
        )
    )
    points = rows[:, :2]
    assigned_centroids = rows[:, 2:4]
    zones = rows[:, 4]
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == len(set(zones)) and set(zones) <= set(range(89))

    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        squared_distances, ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert (
        within_cluster_sum_of_squares(points, zones) >= 0.99 * squared_distances.sum()
    )
    cells = np.minimum(
        (points - points.min(axis=0)) / np.ptp(points, axis=0) * 9 // 1, 8
    )
    assert squared_distances.sum() <= within_cluster_sum_of_squares(
        points, cells @ [9, 1]
    )


def test_clustering_handles_few_or_collinear_points(spark):
    rows = [(float(n % 6 // 2 * 10 + n % 2), 5.0) for n in range(60)]
    points_df = create_literal_df(spark, rows, "latitude double, longitude double")
    assert request_points.fit_centres(points_df, 6) == sorted(set(rows))
    centroids = sorted(request_points.fit_centres(points_df, 3))
    assert np.allclose(centroids, [(0.5, 5), (10.5, 5), (20.5, 5)])


def test_null_id_station_labels_predict_other_stations_without_rounding(spark):
    rows = [
        {"station_id": None, "power_kw": 22.123456},
        *({"station_id": n} for n in range(20)),
    ]
    estimates_df = power.estimate_power(stations(spark, rows))
    assert values(estimates_df, "predicted_kw") == [22.123456] * 20 + [None]


def test_logistic_fit_supports_high_cardinality_features(spark):
    samples_df = spark.range(150_000).selectExpr(
        "id / 75000 - 1 AS x", "pmod(hash(id), 1000) AS draw"
    )
    samples_df = samples_df.selectExpr("x", "draw < 1000 / (1 + exp(-2 * x)) AS y")
    model = logistic.fit_logistic(samples_df, {"x": "x"}, "y")
    assert values(model, "weight") == [pytest.approx(2, 0.03)]

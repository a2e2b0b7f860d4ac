"""Check approximate and model-fitting queries against brute-force results on edge-case tables."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gridrisk.queries import history, learning, quality
from gridrisk.queries.catalog import get_all_queries
from gridrisk.queries.crosscheck import get_crosscheck_sql, has_crosscheck
from tests.awkward import write_tables
from tests.support import connect_duckdb, collect_records, values


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, seed=1)
    return str(data_dir)


def run_crosscheck_query(data_dir, name):
    return (
        connect_duckdb(data_dir)
        .sql(get_crosscheck_sql(name))
        .to_arrow_table()
        .to_pylist()
    )


def test_approx_station_counts_match_exact_counts_per_period(spark, awkward):
    rows = [
        row
        for row in run_crosscheck_query(awkward, "usable_runs")
        if row["station_id"] is not None
    ]
    first_day = min(row["run_at"].date() for row in rows)
    seen_ids = defaultdict(set)
    offline_ids = defaultdict(set)
    for row in rows:
        day = row["run_at"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            seen_ids[period].add(row["station_id"])
            if not row["is_operational"]:
                offline_ids[period].add(row["station_id"])
    assert values(history.approx_affected_stations(spark, awkward)) == sorted(
        (*period, len(seen_ids[period]), len(offline_ids[period]))
        for period in seen_ids
    )


def test_exposure_quantiles_are_consistent_with_observations(spark, awkward):
    rows = run_crosscheck_query(awkward, "fact_station_status")
    actual = collect_records(history.approx_exposure_quantiles(spark, awkward))
    assert len(actual) > 10
    for group in actual:
        observed = [
            row[group["measure"]]
            for row in rows
            if row["condition"] == group["condition"]
        ]
        observed = sorted(value for value in observed if value is not None)
        assert group["observations"] == len(observed)
        assert (
            observed[(len(observed) - 1) // 2]
            <= group["p50"]
            <= observed[len(observed) // 2]
        )
        assert (
            observed[0]
            <= group["p05"]
            <= group["p50"]
            <= group["p95"]
            <= group["p99"]
            <= observed[-1]
        )


def test_noisy_senders_reports_heavy_hitters_with_exact_counts(spark, awkward):
    actual = values(quality.approx_noisy_senders(spark, awkward))
    for sender_type in ("station", "operator"):
        counts = Counter(
            row[f"{sender_type}_id"]
            for row in run_crosscheck_query(awkward, "typed_records")
        )
        del counts[None]
        reported = {
            sender: rest
            for row_type, sender, *rest in actual
            if row_type == sender_type
        }
        assert reported == {
            sender: [counts[sender], counts.total()] for sender in reported
        }
        required, allowed = (
            {s for s in counts if counts[s] >= counts.total() / n} for n in (100, 200)
        )
        assert set() < required <= reported.keys() <= allowed


def test_risk_weights_minimize_regularized_logistic_loss(spark, awkward):
    samples = [
        row
        for row in run_crosscheck_query(awkward, "status_steps")
        if row["next_at"] and not row["offline"]
    ]
    features = np.array(
        [
            [True, *(sample["weather_score"] == points for points in (20, 40))]
            + [sample[f"{factor}_score"] > 0 for factor in ("temp", "wind", "power")]
            for sample in samples
        ]
    )
    model = collect_records(learning.risk_weights_fit(spark, awkward))
    weights = np.array([term["weight"] for term in model])
    residuals = 1 / (1 + np.exp(-(features @ weights))) - [
        sample["next_offline"] for sample in samples
    ]
    assert np.abs(features.T @ residuals + weights).max() < 1e-5
    assert [term["cases"] for term in model] == features.sum(axis=0).tolist()


def test_every_valid_connection_has_positive_power_after_imputation(spark, awkward):
    power_by_connection = {
        (row["station_id"], row["connection_id"]): row["power_kw"]
        for row in run_crosscheck_query(awkward, "repair_stations")
        if row["is_current"]
        and not row["data_quality_error"]
        and row["connection_id"] is not None
    }
    actual = collect_records(learning.power_imputation(spark, awkward))
    assert len(actual) == len(power_by_connection)
    for row in actual:
        original_kw = power_by_connection[row["station_id"], row["connection_id"]]
        assert row["imputed"] == (original_kw is None or original_kw <= 0)
        assert (
            row["filled_kw"]
            == (row["predicted_kw"] if row["imputed"] else original_kw)
            > 0
        )


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if not has_crosscheck(name)]
)
def test_empty_tables_produce_no_estimates(spark, tmp_path, name):
    write_tables(tmp_path, empty=True)
    rows = collect_records(get_all_queries()[name](spark, str(tmp_path)))
    if name == "risk_weights_fit":
        assert [(row["cases"], row["weight"]) for row in rows] == [(0, 0.0)] * 6
    else:
        assert rows == []

"""Tests for column functions on inputs where Spark's default behaviour would differ."""

import hashlib
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col

from gridrisk.functions import numbers, scoring, times, zones
from gridrisk.session import create_literal_df
from tests.support import make_timestamp, collect_records


def evaluate_column(spark, schema, inputs, column):
    rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
    result_df = create_literal_df(spark, rows, schema).select(column.alias("result"))
    return dict(zip(inputs, (row["result"] for row in collect_records(result_df))))


def test_parse_integer_accepts_integral_decimals_without_precision_loss(spark):
    expected = {
        "8": 8,
        "8.0": 8,
        "-8.000": -8,
        "1e3": 1000,
        "9007199254740993.0": 9007199254740993,
        "8.5": None,
        "8x": None,
        "": None,
        "99999999999999999999": None,
    }
    assert (
        evaluate_column(spark, "x string", expected, numbers.parse_integer(col("x")))
        == expected
    )


def test_parse_double_accepts_only_decimal_literals(spark):
    expected = {"1.5": 1.5, " -2e2 ": -200.0, ".5": 0.5}
    expected |= dict.fromkeys(["22f", "0x1p3", "inf", "NaN", "22 kW", ""])
    assert (
        evaluate_column(spark, "x string", expected, numbers.parse_double(col("x")))
        == expected
    )


def test_rounded_ratio_rounds_once_with_ties_away_from_zero(spark):
    expected = {
        (205, 20): 10.3,
        (-205, 20): -10.3,
        (1_024_999_999, 100_000_000): 10.2,
        (-1, 100): 0.0,
        (None, 0): None,
    }
    mean = numbers.rounded_ratio(col("total"), col("n"))
    assert evaluate_column(spark, "total bigint, n bigint", expected, mean) == expected


def test_iso_times_default_to_utc(spark):
    expected = {
        "2026-02-03T04:05:06Z": make_timestamp(3, 4, 5, 6),
        "2026-02-03T04:05:06.120Z": make_timestamp(3, 4, 5, 6, 120_000),
        "2026-02-03T04:05:06+02:00": make_timestamp(3, 2, 5, 6),
        "2026-02-03T04:05:06-0130": make_timestamp(3, 5, 35, 6),
        "2026-02-03T04:05:06": make_timestamp(3, 4, 5, 6),
        "2026-02-03 04:05Z": make_timestamp(3, 4, 5),
        "2026-02-03": make_timestamp(3),
        "20260203T040506Z": make_timestamp(3, 4, 5, 6),
        "2026-02-03T04": make_timestamp(3, 4),
        "2026-02-03T04+02": make_timestamp(3, 2),
        "2026-02-03T04:05:06,5Z": make_timestamp(3, 4, 5, 6, 500_000),
    }
    expected |= dict.fromkeys(
        ["2026-02-30", "2026", "12:00:00", "now", "pending", "", None]
    )
    assert (
        evaluate_column(spark, "x string", expected, times.parse_iso_time(col("x")))
        == expected
    )


def test_dates_and_formatted_timestamps_use_utc(spark):
    after_midnight = make_timestamp(3, 0, 0, 1, 500)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    assert evaluate_column(
        spark, "x timestamp", [after_midnight, pre_epoch], times.utc_date("x")
    ) == {
        after_midnight: date(2026, 2, 3),
        pre_epoch: date(1969, 12, 31),
    }
    formatted = array(
        times.format_iso_time("x"), times.format_iso_time("x", microseconds=True)
    )
    assert evaluate_column(spark, "x timestamp", [after_midnight], formatted) == {
        after_midnight: ["2026-02-03T00:00:01Z", "2026-02-03T00:00:01.000500Z"]
    }


def test_zone_keys_round_half_to_even_and_have_no_negative_zero(spark):
    expected = {
        0.25: "0.2",
        0.35: "0.4",
        0.45: "0.4",
        -0.25: "-0.2",
        1.15: "1.2",
        -0.04: "0.0",
    }
    key = zones.zone_key(col("x"))
    assert evaluate_column(spark, "x double", expected, key.cast("string")) == expected
    assert (
        evaluate_column(spark, "x double", expected, zones.zone_key(key).cast("string"))
        == expected
    )


def test_zone_ids_hash_both_keys_with_one_decimal(spark):
    hash_inputs = {
        (40.0, -3.6): "40.0,-3.6",
        (-0.0, 0.1 + 0.2): "0.0,0.3",
        (3.8e7, 1.0): "38000000.0,1.0",
    }
    expected = {
        keys: hashlib.md5(text.encode()).hexdigest()
        for keys, text in hash_inputs.items()
    }
    expected[None, 1.0] = None
    schema = "lat_round double, lon_round double"
    assert evaluate_column(spark, schema, expected, zones.weather_zone_id()) == expected


def score(spark, inputs, rules=scoring.STANDARD_RULES):
    schema = (
        "condition string, temperature_f double, wind_speed double, power_kw double"
    )
    row = scoring.with_scores(create_literal_df(spark, [inputs], schema), rules).first()
    return row.risk_score, row.risk_band


@pytest.mark.parametrize(
    ("inputs", "expected"),
    [
        (("Thunderstorm", 96.0, 21.0, 51.0), (90, "High")),
        (("Snow", 19.9, 0.0, 0.0), (60, "High")),
        (("Snow", 50.0, 0.0, 51.0), (50, "Medium")),
        (("Rain", 50.0, 0.0, 51.0), (30, "Medium")),
        (("Rain", 50.0, 0.0, 0.0), (20, "Low")),
        (("Clear", 95.0, 20.0, 50.0), (10, "Low")),
        (("rain", 20.0, 20.0, 50.0), (10, "Low")),
        (("Snow ", None, None, None), (10, "Low")),
        ((None, None, None, None), (10, "Low")),
    ],
)
def test_thresholds_are_exclusive_and_band_boundaries_inclusive(
    spark, inputs, expected
):
    assert score(spark, inputs) == expected


def test_score_uses_highest_power_tier_and_is_capped(spark):
    rules = replace(scoring.STANDARD_RULES, points_above_kw=((50, 20), (150, 30)))
    assert score(spark, ("Clear", 50.0, 0.0, 151.0), rules) == (40, "Medium")
    assert score(spark, ("Snow", 0.0, 30.0, 151.0), rules) == (100, "High")


def test_revenue_at_risk_rounds_half_up_to_cents(spark):
    expected = {
        (False, 50.0): 17.5,
        (None, 50.0): 17.5,
        (True, 50.0): 0.0,
        (False, None): 0.0,
        (False, 1.9): 0.67,
        (False, 0.1): 0.04,
        (False, 1e20): 1e20 * 0.35,
    }
    schema = "is_operational boolean, power_kw double"
    assert (
        evaluate_column(spark, schema, expected, scoring.revenue_at_risk()) == expected
    )

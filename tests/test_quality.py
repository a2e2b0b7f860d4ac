"""Tests for data quality rules and audits, using deliberately invalid data."""

import pytest

from gridrisk.quality import audits, drift, raw, suite
from gridrisk.session import create_literal_df
from gridrisk.sources.lake import union_sources
from tests.support import make_timestamp, lines, stations, values, weather


def test_suite_declares_twenty_five_rules():
    assert len(set(suite.RULES)) == 25
    assert len(suite.select_rules(["dim_weather"])) == 4


def test_each_rule_type_counts_its_own_failures(spark):
    rows = [
        (1, "High"),
        (1, "high"),
        (1, "high"),
        (2, ""),
        (2, None),
        (None, "Low"),
        (None, "Low"),
    ]
    models = {"m": create_literal_df(spark, rows, "id int, band string")}
    rules = [
        *suite.not_null("m", "id", "band"),
        suite.Rule("m", "id", "unique"),
        suite.Rule("m", "band", "accepted_values", ("High", "Low")),
    ]
    report = suite.check_models(models, rules)
    assert not report.passed
    assert values(report.results, "column_name", "test", "failures") == [
        ("band", "accepted_values", 2),
        ("band", "not_null", 1),
        ("id", "not_null", 2),
        ("id", "unique", 2),
    ]
    assert suite.check_models({"m": models["m"].limit(0)}, rules).passed
    with pytest.raises(ValueError, match="No such test"):
        suite.check_models(models, [suite.Rule("m", "id", "positive")])


def test_union_of_quarantined_and_valid_rows_equals_input(spark, tmp_path):
    valid_row = {"station_id": 1, "latitude": 1.0, "longitude": 1.0}
    input_df = stations(
        spark,
        [
            {"data_quality_error": True, "power_kw": -1.0},
            {"data_quality_error": True, **valid_row},
            {"data_quality_error": None},
            valid_row,
            valid_row,
        ],
    )
    quarantined_df, valid_df = audits.quarantine_flagged_rows(
        input_df, str(tmp_path / "bad"), str(tmp_path / "good")
    )
    assert values(quarantined_df, "reasons") == [[], list(audits.QUARANTINE_REASONS)]
    assert values(quarantined_df.drop("reasons").union(valid_df)) == values(input_df)


def test_column_widths_are_measured_in_bytes(spark):
    rows = [
        {"postcode": code, "run_at": make_timestamp(1)}
        for code in ("x" * 20, "é" * 11, "é" * 11)
    ]
    errors_df = audits.find_oversized_values(
        stations(spark, rows, True), weather(spark, [], True)
    )
    assert values(errors_df, "column_name", "byte_length", "max_bytes") == [
        ("postcode", 22, 20)
    ]


def test_unhealthy_runs_raise_alerts(spark):
    rows = [
        {"station_id": n, "run_at": make_timestamp(day)}
        for day in (1, 2)
        for n in range(10)
    ]
    rows.append({"run_at": make_timestamp(4), "data_quality_error": True})
    readings = [
        {"lat_round": 1.0, "lon_round": 1.0, "run_at": make_timestamp(day)}
        for day in (1, 2, 5)
    ]
    runs_df = audits.detect_run_anomalies(
        stations(spark, rows, True), weather(spark, readings, True)
    )
    assert values(runs_df, "run_at", "alerts") == [
        (make_timestamp(1), []),
        (make_timestamp(2), []),
        (
            make_timestamp(4),
            [
                "missed_run",
                "no_weather",
                "fewer_connections",
                "fewer_zones",
                "many_flagged",
            ],
        ),
        (make_timestamp(5), ["no_stations", "fewer_connections"]),
    ]


def test_field_profile_handles_arbitrary_nesting(spark):
    # The last three lines are deliberately not valid JSON objects.
    texts = [
        '{"a": [[1, 2.5], {"B": NaN}], "c": "1"}',
        '{"c": true}',
        "[{}]",
        "{",
        '{"c": 1} x',
    ]
    profile_df = drift.profile_fields(
        union_sources(lines(spark, texts), lines(spark, ["{}"]))
    )
    assert values(profile_df, "path", "json_type", "occurrences", "records") == [
        ("a", "array", 1, 1),
        ("a[]", "array", 1, 1),
        ("a[]", "object", 1, 1),
        ("a[].B", "null", 1, 1),
        ("a[][]", "number", 2, 1),
        ("c", "boolean", 1, 1),
        ("c", "string", 1, 1),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 < 5 THEN -2 WHEN id % 300 = 5 THEN -3 END"
    lines_df = spark.range(0, 90_000, 1, 2).selectExpr(
        "id AS line_id",
        "'lines.json' AS file_key",
        "timestamp_seconds(0) AS landed_at",
        f"to_json(struct(coalesce({sender_expr}, id) AS ID)) AS raw_text",
    )
    heavy_hitters = values(raw.find_heavy_hitters(lines_df))
    assert [
        (kind, sender_id, total) for kind, sender_id, _, total in heavy_hitters
    ] == [
        ("station", -2, 90_000),
        ("station", -1, 90_000),
    ]
    assert [count for _, _, count, _ in heavy_hitters] == pytest.approx(
        [900, 30_000], abs=90
    )

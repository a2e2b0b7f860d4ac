"""Tests for report ordering, estimates and geometry that the SQL cross-checks do not cover."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from gridrisk import schemas
from gridrisk.analytics import forecasts, maintenance, proximity, trends, zones
from gridrisk.plans import models
from gridrisk.queries import history, inputs, reports
from tests.support import (
    make_timestamp,
    reference_connected_components,
    haversine_metres,
    collect_records,
    stations,
    table,
    values,
    weather,
)


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (reports.risk_by_band, ["avg_risk_score"], True),
        (reports.risk_by_condition, ["avg_risk_score"], True),
        (reports.top_risk_connections, ["risk_score"], True),
        (reports.offline_connections, ["est_revenue_at_risk"], True),
        (reports.maintenance_priority, ["risk_score"], True),
        (reports.zone_coverage, ["lat_round", "lon_round"], False),
        (history.zone_footprint, ["lat_round", "lon_round"], False),
    ],
)
def test_reports_are_sorted(spark, small_data, query, columns, descending):
    actual = [
        [row[name] for name in columns]
        for row in collect_records(query(spark, small_data))
    ]
    assert actual and actual == sorted(actual, reverse=descending)


def test_shared_sites_match_brute_force(spark):
    rng = random.Random(5)
    coords = [(10 + step * 0.00045, 20.0) for step in range(60)]
    coords += [(30 + step * 0.000455, 20.0) for step in range(5)]
    coords += [(0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (89.9999, 135.0)]
    coords += [(38 + rng.random() / 100, -12 + rng.random() / 100) for _ in range(500)]
    coords += [(38.005, -12.005)] * 100
    operators = [1] * 69 + [rng.choice([1, 1, 1, None]) for _ in coords[69:]]
    rows = [
        {
            "station_id": n,
            "operator_id": operators[n],
            "latitude": lat,
            "longitude": lon,
        }
        for n, (lat, lon) in enumerate(coords)
    ]
    out_of_range_rows = [
        {"station_id": -n, "latitude": 91.0, "longitude": 0.0} for n in (1, 2)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(coords)), 2)
        if operators[a] == operators[b] and haversine_metres(coords[a], coords[b]) <= 50
    ]
    assert values(
        proximity.find_shared_sites(stations(spark, rows + out_of_range_rows))
    ) == sorted(
        (station, site[0], len(site))
        for site in reference_connected_components(edges)
        for station in site
    )


def test_storm_systems_span_tiles_and_runs_but_end_at_a_calm_run(
    spark, as_on_a_cluster
):
    def make_reading(day, lat_index, lon_index, condition="Snow", wind_speed=None):
        keys = {
            "run_at": make_timestamp(day),
            "lat_round": lat_index / 10,
            "lon_round": lon_index / 10,
        }
        return {**keys, "condition": condition, "wind_speed": wind_speed}

    first_run = [make_reading(1, step, -step) for step in range(-150, 150)]
    later_runs = [
        make_reading(3, 7, -7, "Clear", 21.0),
        make_reading(4, 7, -7, "Clear", 20.0),
        make_reading(5, 7, -7),
    ]
    assert values(
        zones.detect_storm_systems(
            weather(spark, first_run + first_run[:9] + later_runs, True)
        )
    ) == [
        (make_timestamp(1), -15.0, 15.0, make_timestamp(3), 301, 300, 21.0),
        (make_timestamp(5), 0.7, -0.7, make_timestamp(5), 1, 1, None),
    ]


def test_sketches_estimate_distinct_stations_per_period(spark):
    runs_df = spark.range(240_000).selectExpr(
        "nullif(id % 40000 + id div 80000 * 10000, 7) AS station_id",
        "timestamp_seconds(1769904000 + id div 40000 * 43200) AS run_at",
        "IF(id < 80000 OR id % 10 > 0, true, NULL) AS is_operational",
        "false AS data_quality_error",
        "true AS is_current",
    )
    actual = values(
        trends.estimate_stations_per_period(
            trends.build_daily_station_sketches(runs_df)
        )
    )
    expected = {
        ("all", date(2026, 2, 1)): [60_000, 5_000],
        ("day", date(2026, 2, 1)): [40_000, 0],
        ("day", date(2026, 2, 2)): [40_000, 4_000],
        ("day", date(2026, 2, 3)): [40_000, 4_000],
        ("week", date(2026, 1, 26)): [40_000, 0],
        ("week", date(2026, 2, 2)): [50_000, 5_000],
    }
    assert {(period, start): counts for period, start, *counts in actual} == {
        key: pytest.approx(counts, rel=0.02) for key, counts in expected.items()
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    exposure_df = spark.range(0, 60_000, 1, 5).selectExpr(
        "CASE WHEN id = 0 THEN 'Fog' WHEN id % 3 > 0 THEN 'Rain' END AS condition",
        "exp(randn(1)) AS temperature_f",
        "IF(id % 4 = 0, NULL, double(id % 7)) AS wind_speed",
        "double(NULL) AS humidity",
    )
    groups = defaultdict(list)
    for row in collect_records(exposure_df):
        for measure in trends.MEASURES:
            if row[measure] is not None:
                groups[row["condition"], measure].append(row[measure])
    actual = collect_records(trends.compute_exposure_quantiles(exposure_df))
    assert {(row["condition"], row["measure"]) for row in actual} == set(groups)
    for row in actual:
        sorted_values = sorted(groups[row["condition"], row["measure"]])
        count = len(sorted_values)
        tolerance = 0.005 * len(sorted_values) + 1
        assert row["observations"] == count
        assert (row["lowest"], row["highest"]) == (sorted_values[0], sorted_values[-1])
        for name, quantile in {
            "p05": 0.05,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_visit_plan_prioritizes_storm_exposed_stations_over_routine_work(spark):
    def make_station(station_id, lat, is_operational=True, power_kw=10.0):
        zone = {"lat_round": lat, "lon_round": 0.0}
        return {
            "station_id": station_id,
            "is_operational": is_operational,
            "power_kw": power_kw,
            **zone,
        }

    storm = {
        "lat_round": 40.0,
        "lon_round": 0.0,
        "condition": "Snow",
        "wind_speed": 30.0,
    }
    rain = {"lat_round": 40.8, "lon_round": 0.0, "condition": "Rain"}
    weather_df = weather(spark, [storm, rain])
    rows = [
        make_station(1, 40.8, power_kw=60.0),
        make_station(2, 40.2),
        make_station(3, 40.5, is_operational=None),
        make_station(4, 40.1, is_operational=False),
        make_station(5, 40.3),
        make_station(6, 40.2, power_kw=20.0),
        make_station(7, None, is_operational=False),
        make_station(None, 40.0, is_operational=False),
    ]
    risk_df = models.build_risk_table(
        stations(spark, rows), weather_df, make_timestamp(1)
    )
    plan_df = maintenance.build_visit_plan(
        risk_df, weather_df, date(2026, 2, 1), visits_per_crew=2
    )
    day1, day2 = date(2026, 2, 1), date(2026, 2, 2)
    assert values(
        plan_df, "region", "visit_date", "stop_no", "crew_no", "station_id", "task"
    ) == [
        ("40,0", day1, 1, 1, 4, "repair_before_storm"),
        ("40,0", day1, 1, 2, 6, "storm_proofing"),
        ("40,0", day1, 2, 1, 2, "storm_proofing"),
        ("40,0", day1, 2, 2, 3, "repair"),
        ("40,0", day2, 1, 1, 1, "inspection"),
        ("unlocated", day1, 1, 1, 7, "repair"),
    ]
    low_capacity_df = maintenance.build_visit_plan(
        risk_df, weather_df, day1, 1, 1
    ).filter("due_date IS NOT NULL")
    assert values(low_capacity_df, "station_id", "due_date", "is_late") == [
        (2, day2, True),
        (4, day2, False),
        (6, day2, False),
    ]


def test_crew_count_scales_with_regional_workload(spark):
    zone = {"lat_round": 40.0, "lon_round": 0.0}
    weather_df = weather(spark, [{"condition": "Snow", "wind_speed": 30.0, **zone}])
    rows = [{"station_id": station_id, **zone} for station_id in range(100)]
    risk_df = models.build_risk_table(
        stations(spark, rows), weather_df, make_timestamp(1)
    )
    plan = collect_records(
        maintenance.build_visit_plan(
            risk_df, weather_df, date(2026, 2, 1), stations_per_crew=12
        )
    )
    assert len({(v["visit_date"], v["crew_no"], v["stop_no"]) for v in plan}) == 100
    assert {visit["crew_no"] for visit in plan} == set(range(1, 10))
    assert {visit["stop_no"] for visit in plan} == set(range(1, 7))
    assert not any(visit["is_late"] for visit in plan)


def test_crew_plan_orders_visits_by_forecast_storm_date(spark):
    def make_zone(index):
        return {"lat_round": 40 + index / 10, "lon_round": -0.5}

    rows = [
        {"station_id": n, "is_operational": n != 1, **make_zone(n)}
        for n in (1, 2, 3, 4, 5, 12)
    ]
    storm_days = {2: 7, 3: 5, 4: 2, 12: 4}
    storms = [
        {"forecast_date": date(2026, 2, day), **make_zone(n)}
        for n, day in storm_days.items()
    ]
    blizzard = {"condition": "Snow", "wind_speed": 30.0}
    forecasts_df = table(
        spark, schemas.FORECASTS, storms, issued_at=make_timestamp(1), **blizzard
    )
    risk_df = models.build_risk_table(
        stations(spark, rows), weather(spark, []), make_timestamp(1)
    )
    crew_rows = [(8, 1, 40, -1), (9, 2, 40, -1), (10, 0, 41, -1), (11, 5, None, None)]
    crews_df = table(
        spark,
        schemas.CREWS,
        [dict(zip(schemas.CREWS.names, crew)) for crew in crew_rows],
    )
    outlook_df = forecasts.compute_station_outlook(
        risk_df, forecasts_df, make_timestamp(1)
    )
    day1, day2 = date(2026, 2, 1), date(2026, 2, 2)
    plan_df = maintenance.build_crew_plan(
        risk_df, outlook_df, crews_df.selectExpr("*", "NULL AS remark"), day1
    )
    assert values(
        plan_df, "visit_date", "crew_id", "stop_no", "station_id", "task", "is_late"
    ) == [
        (day1, 8, 1, 4, "storm_proofing", False),
        (day1, 9, 1, 3, "storm_proofing", False),
        (day1, 9, 2, 2, "storm_proofing", False),
        (day2, 8, 1, 1, "repair", False),
        (None, None, None, 12, "storm_proofing", True),
    ]


def test_schedule_covers_all_offline_stations_without_double_booking(
    spark, medium_data
):
    plan = collect_records(reports.maintenance_schedule(spark, medium_data))
    slot_counts = Counter(
        (v["region"], v["visit_date"], v["crew_no"], v["stop_no"]) for v in plan
    )
    visit_counts = Counter(visit["station_id"] for visit in plan)
    assert set(slot_counts.values()) == set(visit_counts.values()) == {1}
    risk_df = inputs.read_deduplicated_risk(spark, medium_data)
    needs_visit_df = risk_df.filter("is_operational IS NOT TRUE OR risk_band != 'Low'")
    assert set(values(needs_visit_df, "station_id")) - {None} <= set(visit_counts)

"""Proactive maintenance scheduling: prioritize station visits and assign crews and dates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from gridrisk.functions.numbers import sum_money
from gridrisk.functions.scoring import (
    ENERGY_RATE,
    STANDARD_RULES,
    ScoringRules,
    hourly_revenue,
    is_offline,
    with_scores,
)
from gridrisk.functions.zones import (
    GRID_KEY,
    get_neighbour_offsets,
    explode_grid_offsets,
    with_grid_steps,
)
from gridrisk.operators.joins import as_of_join, lookup_join
from gridrisk.operators.ordering import with_row_number
from gridrisk.schemas import CONNECTION_KEY, CREWS
from gridrisk.session import materialize

# Maintenance task types, most urgent first.
TASKS = ("repair_before_storm", "storm_proofing", "repair", "inspection")

_AREA_PARTITION_CLAUSE = "PARTITION BY area_lat, area_lon"


def build_visit_plan(
    risk: DataFrame,
    dim_weather: DataFrame,
    start_date: date,
    min_crews_per_region: int = 2,
    visits_per_crew: int = 6,
    radius_steps: int = 2,
    notice_days: int = 1,
    stations_per_crew: int = 36,
    energy_rate: float = ENERGY_RATE,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Assign a date, crew and stop number to every station that needs a visit.

    ``risk`` has one row per connection. ``outlook_score`` is a station's score under the worst
    weather within ``radius_steps`` zones. A station needs a visit if any connection is offline or
    its outlook reaches the medium band. Visits are queued per region (a one-degree grid cell), with
    storm tasks first. Long queues extend over more days, so no station is dropped. Storm tasks are
    due within ``notice_days`` and flagged ``is_late`` if scheduled after that. Stations without
    coordinates are assigned to the 'unlocated' region.

    Each region gets one crew per ``stations_per_crew`` stations, and at least
    ``min_crews_per_region``, so wait times do not grow with region size. Use ``build_crew_plan`` to
    schedule against an actual roster.
    """
    outlook = materialize(
        _get_max_nearby_weather_score(dim_weather, radius_steps, rules), "outlook"
    )
    connections = with_grid_steps(risk.filter("station_id IS NOT NULL"))
    outlook_score = least(
        expr("greatest(risk_score, worst + power_score)"), lit(rules.max_score)
    )
    due_date = when(
        F.max(outlook_score) >= rules.high_from,
        start_date + timedelta(days=notice_days),
    )
    stations = _stations(
        lookup_join(connections, outlook, GRID_KEY, CONNECTION_KEY),
        energy_rate,
        F.max(outlook_score).alias("outlook_score"),
        due_date.alias("due_date"),
    )
    stations = materialize(stations, "stations")
    crew_count = greatest(
        ceil(count("*") / stations_per_crew), lit(min_crews_per_region)
    )
    staffing = materialize(
        stations.groupBy("region").agg(crew_count.alias("crews")), "crews"
    )
    return _build_schedule_rows(
        lookup_join(
            _prioritize_visits(stations, rules), staffing, ["region"], ["station_id"]
        ),
        stations,
        expr(
            f"DATE'{start_date}' + int((queue_no - 1) div crews div {visits_per_crew})"
        ),
        expr("int((queue_no - 1) % crews) + 1 AS crew_no"),
        expr(f"int((queue_no - 1) div crews % {visits_per_crew}) + 1 AS stop_no"),
    )


def build_crew_plan(
    risk: DataFrame,
    outlook: DataFrame,
    crews: DataFrame,
    start_date: date,
    energy_rate: float = ENERGY_RATE,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Schedule visits like ``build_visit_plan``, using the forecast and the on-duty crew roster.

    ``outlook`` holds each station's score per forecast date. Storm tasks are due the day before the
    station's first high score. Each area's queue is assigned crew by crew, up to each crew's daily
    capacity. Stations in areas with no capacity stay in the plan with a null date and crew.
    """
    is_high = col("risk_score") >= rules.high_from
    station_outlook = outlook.groupBy("station_id").agg(
        F.max("risk_score").alias("outlook_score"),
        date_sub(F.min(when(is_high, col("forecast_date"))), 1).alias("due_date"),
    )
    stations = _stations(with_grid_steps(risk), energy_rate).join(
        station_outlook, "station_id"
    )

    # Give each crew a contiguous range of its area's daily slots to avoid generating a row per slot.
    on_duty = (
        crews.filter("visits_per_day > 0")
        .dropna(subset=CREWS.names)
        .selectExpr(
            "concat(area_lat, ',', area_lon) AS region",
            "crew_id",
            f"sum(visits_per_day) OVER ({_AREA_PARTITION_CLAUSE} ORDER BY crew_id) - visits_per_day AS first",
            f"sum(visits_per_day) OVER ({_AREA_PARTITION_CLAUSE}) AS capacity",
        )
    )
    on_duty = materialize(on_duty, "crews")
    capacities = on_duty.filter("first = 0").select("region", "capacity")
    queued = lookup_join(
        _prioritize_visits(stations, rules), capacities, ["region"], ["station_id"]
    )
    queued = queued.withColumn("slot", expr("coalesce((queue_no - 1) % capacity, 0)"))
    return _build_schedule_rows(
        as_of_join(
            queued,
            on_duty.drop("capacity"),
            ["region"],
            "slot",
            ["first"],
            ["station_id"],
        ),
        stations,
        expr(f"DATE'{start_date}' + int((queue_no - 1) div capacity)"),
        col("crew_id"),
        expr("slot - first + 1 AS stop_no"),
    )


def _stations(
    connections: DataFrame, energy_rate: float, *extra_aggs: Column
) -> DataFrame:
    region = "concat(floor(lat_step / 10), ',', floor(lon_step / 10))"
    return (
        connections.withColumn("hourly_revenue", hourly_revenue(energy_rate))
        .groupBy("station_id")
        .agg(
            expr(f"coalesce(min({region}), 'unlocated') AS region"),
            F.min("title").alias("title"),
            count("*").alias("connections"),
            count_if(is_offline()).alias("offline_connections"),
            F.max("risk_score").alias("risk_score"),
            sum_money("est_revenue_at_risk").alias("revenue_at_risk"),
            sum_money("hourly_revenue").alias("revenue_at_stake"),
            *extra_aggs,
        )
    )


def _prioritize_visits(stations: DataFrame, rules: ScoringRules) -> DataFrame:
    """Rank visits within each region by due date, task urgency, outlook score and revenue."""
    urgency = expr(f"""
        CASE WHEN due_date IS NOT NULL THEN IF(offline_connections > 0, 0, 1)
             WHEN offline_connections > 0 THEN 2
             WHEN outlook_score >= {rules.medium_from} THEN 3
        END
        """)
    visits = stations.withColumn("urgency", urgency).filter("urgency IS NOT NULL")
    impact_order = map(desc, ("outlook_score", "revenue_at_risk", "revenue_at_stake"))
    order = [asc_nulls_last("due_date"), "urgency", *impact_order, "station_id"]
    return with_row_number(visits, ["region"], order, "queue_no")


def _build_schedule_rows(
    queued: DataFrame,
    stations: DataFrame,
    visit_date: Column,
    *assignment_columns: Column,
) -> DataFrame:
    is_on_time = isnull("due_date") | coalesce(
        visit_date <= col("due_date"), lit(False)
    )
    return queued.select(
        "station_id",
        "region",
        "queue_no",
        visit_date.alias("visit_date"),
        *assignment_columns,
        get(lit(list(TASKS)), "urgency").alias("task"),
        *stations.drop("station_id", "region").columns,
        (~is_on_time).alias("is_late"),
    )


def _get_max_nearby_weather_score(
    dim_weather: DataFrame, radius_steps: int, rules: ScoringRules
) -> DataFrame:
    """Return each grid cell's maximum combined weather score over zones within ``radius_steps``."""
    scored = with_scores(dim_weather.withColumn("power_kw", lit(0.0)), rules)
    zone_scores = with_grid_steps(scored).selectExpr(
        *GRID_KEY, "weather_score + temp_score + wind_score AS points"
    )
    neighbour_scores = explode_grid_offsets(
        zone_scores, get_neighbour_offsets(radius_steps**2)
    )
    return neighbour_scores.groupBy(*GRID_KEY).agg(F.max("points").alias("worst"))

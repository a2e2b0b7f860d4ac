"""Operations dashboard reports built from the current risk table.

Apply ``filter_by_condition`` to the risk table to restrict a report to one weather condition.
"""

from collections.abc import Mapping
from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from gridrisk.functions.numbers import to_cents, rounded_mean, sum_money, rounded_ratio
from gridrisk.functions.scoring import (
    BANDS,
    STANDARD_RULES,
    ScoringRules,
    is_offline,
    with_scores,
)
from gridrisk.operators.joins import null_safe_join
from gridrisk.operators.latest import top_n_per_key
from gridrisk.operators.ordering import balanced_sort
from gridrisk.schemas import CONNECTION_KEY, ZONE_KEY

_LOCATION_COLUMNS = (*CONNECTION_KEY, "title", "town", "state_or_province")
_WEATHER_COLUMNS = ("condition", "temperature_f", "wind_speed")

SCENARIOS = {
    # Two power score tiers, with lower risk band thresholds.
    "documented": replace(
        STANDARD_RULES,
        points_above_kw=((50, 20), (150, 30)),
        high_from=40,
        medium_from=20,
    ),
    # Treat the wind threshold of 20 as mph, converted to m/s to match the readings.
    "wind_mph": replace(STANDARD_RULES, wind_above=8.9408),
}


def filter_by_condition(risk: DataFrame, condition: str | None) -> DataFrame:
    """Filter to one weather condition. Pass None to select rows without weather data."""
    return risk.filter(col("condition").eqNullSafe(condition))


def band_summary(risk: DataFrame) -> DataFrame:
    """Return connection count, mean score and revenue at risk per band, riskiest first."""
    return (
        risk.groupBy("risk_band")
        .agg(
            F.count("*").alias("stations"),
            rounded_mean("risk_score").alias("avg_risk_score"),
            sum_money("est_revenue_at_risk").alias("total_revenue_at_risk"),
        )
        .orderBy(desc("avg_risk_score"))
    )


def condition_summary(risk: DataFrame) -> DataFrame:
    """Count connections and average score, temperature and wind per condition, riskiest first."""

    def decimal_mean(name: str) -> Column:
        decimal_value = col(name).try_cast("decimal(24,12)")
        all_castable = F.count(decimal_value) == F.count(name)
        mean = rounded_ratio(F.sum(decimal_value), F.count(name))
        return when(all_castable, mean).otherwise(F.round(avg(name), 1))

    return (
        risk.groupBy("condition")
        .agg(
            F.count("*").alias("station_connections"),
            rounded_mean("risk_score").alias("avg_risk_score"),
            decimal_mean("temperature_f").alias("avg_temp_f"),
            decimal_mean("wind_speed").alias("avg_wind_speed"),
        )
        .orderBy(desc("avg_risk_score"))
    )


def riskiest_connections(risk: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` connections by risk score, with their location and weather."""
    tiebreakers = map(
        asc_nulls_last, (*_LOCATION_COLUMNS, *_WEATHER_COLUMNS, "est_revenue_at_risk")
    )
    report = risk.selectExpr(
        *_LOCATION_COLUMNS,
        *_WEATHER_COLUMNS,
        "risk_score",
        "risk_band",
        "est_revenue_at_risk",
    )
    return report.orderBy(desc("risk_score"), *tiebreakers).limit(count)


def offline_list(risk: DataFrame) -> DataFrame:
    """Return all offline connections, sorted by descending revenue at risk."""
    offline = risk.filter(is_offline()).selectExpr(
        *_LOCATION_COLUMNS, "power_kw", "condition", "risk_score", "est_revenue_at_risk"
    )
    return balanced_sort(offline, desc("est_revenue_at_risk"), *CONNECTION_KEY)


def headline_totals(risk: DataFrame) -> DataFrame:
    """Return one row with total revenue at risk and the total and offline connection counts."""
    return risk.agg(
        sum_money("est_revenue_at_risk").alias("total_revenue_at_risk"),
        F.count("*").alias("total_station_connections"),
        count_if(is_offline()).alias("offline_connections"),
    )


def priority_list(risk: DataFrame) -> DataFrame:
    """Rank and sort connections by descending risk score. Ties share the same ``priority``.

    Ranks are derived from row counts per score. Scores are integers from 0 to 100, so the rank
    lookup has at most 101 rows regardless of network size.
    """
    higher_scores_window = Window.orderBy(desc("risk_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    ranks = (
        risk.groupBy("risk_score").count().select("risk_score", rank.alias("priority"))
    )
    ranked = risk.join(broadcast(ranks), "risk_score", "left").selectExpr(
        "priority",
        *_LOCATION_COLUMNS,
        *_WEATHER_COLUMNS,
        "is_operational",
        "risk_score",
        "risk_band",
    )
    return balanced_sort(ranked, desc("risk_score"), *CONNECTION_KEY)


def compute_kpis_by_condition(risk: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute the dashboard KPIs for each weather condition, plus an unfiltered total."""
    group_keys = ["filtered", "condition"]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        stack_expr = "stack(2, true, condition, false, NULL) AS (filtered, condition)"
        return df.selectExpr(stack_expr, "* EXCEPT (condition)")

    counts = {
        "connections": F.count("*"),
        "offline_connections": count_if(is_offline()),
        **{band.lower(): count_if(col("risk_band") == band) for band in BANDS},
    }
    per_condition = risk.groupBy("condition").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum(to_cents("est_revenue_at_risk")).alias("cents"),
        F.sum("risk_score").alias("points"),
    )
    kpis = (
        expand_grouping_sets(per_condition)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (F.sum("cents") / 100).alias("total_revenue_at_risk"),
            rounded_ratio(F.sum("points"), F.sum("connections")).alias(
                "avg_risk_score"
            ),
        )
    )
    stations = (
        expand_grouping_sets(risk.filter("station_id IS NOT NULL"))
        .groupBy(*group_keys, "station_id")
        .agg((-F.max("risk_score")).alias("rank_key"))
    )
    riskiest_stations = (
        top_n_per_key(stations, group_keys, ["rank_key", "station_id"], top_n)
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_list(struct("rank_key", "station_id"))).alias("leaders")
        )
    )
    top_stations = expr("coalesce(leaders.station_id, array())")
    joined = null_safe_join(kpis, riskiest_stations, group_keys, "left")
    return joined.withColumn("top_stations", top_stations).drop("leaders")


def covered_zones(dim_weather: DataFrame) -> DataFrame:
    """Return the current conditions of each zone with weather data, sorted by zone key."""
    zones = dim_weather.select(
        "weather_zone_id", *ZONE_KEY, *_WEATHER_COLUMNS, "humidity"
    )
    return zones.orderBy(*ZONE_KEY)


def request_savings(staged: DataFrame) -> DataFrame:
    """Return the fraction of weather requests saved by querying per zone instead of per station."""
    return staged.agg(
        count_distinct("station_id").alias("stations"),
        count_distinct(*ZONE_KEY).alias("zones"),
    ).withColumn("reduction", 1 - try_divide("zones", "stations"))


def exposure_by_place(risk: DataFrame) -> DataFrame:
    """Roll up risk and revenue from town to state, country and the whole network.

    Place names are trimmed and uppercased (ASCII only) before grouping. Empty names become null.
    """
    location_columns = ("country_iso_code", "state_or_province", "town")
    normalized_columns = {
        name: nullif(translate(trim(name), ascii_lowercase, ascii_uppercase), lit(""))
        for name in location_columns
    }
    per_station = risk.groupBy(*location_columns, "station_id").agg(
        F.count("*").alias("connections"),
        count_if(col("risk_band") == "High").alias("high"),
        F.sum("risk_score").alias("points"),
        F.sum(to_cents("est_revenue_at_risk")).alias("cents"),
    )
    level = expr("elt(bit_count(grouping_id()) + 1, 'town', 'state', 'country', 'all')")
    return (
        per_station.withColumns(normalized_columns)
        .rollup(*location_columns)
        .agg(
            level.alias("level"),
            F.sum("connections").alias("connections"),
            count_distinct("station_id").alias("stations"),
            F.sum("high").alias("high_connections"),
            (F.sum("points") / F.sum("connections")).alias("avg_risk_score"),
            (F.sum("cents") / 100).alias("total_revenue_at_risk"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def count_band_changes_by_scenario(
    risk: DataFrame, scenarios: Mapping[str, ScoringRules] = SCENARIOS
) -> DataFrame:
    """Count connections by current and rescored risk band under each scoring scenario."""
    scored = risk.withColumnRenamed("risk_band", "old_band")
    outcome_columns = [f"outcome_{index}" for index in range(len(scenarios))]
    for column, (name, rules) in zip(outcome_columns, scenarios.items()):
        outcome = struct(lit(name).alias("scenario"), "risk_band", "risk_score")
        scored = with_scores(scored, rules).withColumn(column, outcome)
    return (
        scored.select("old_band", inline(array(*outcome_columns)))
        .groupBy(
            "scenario", expr("old_band AS risk_band"), expr("risk_band AS new_band")
        )
        .agg(
            F.count("*").alias("connections"), avg("risk_score").alias("avg_new_score")
        )
    )

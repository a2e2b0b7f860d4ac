"""Outage analysis: connection failures, repairs and lost revenue across runs.

Each connection's rows are ordered by time and treated as consecutive, even across missed runs. The
history has one row per connection and run, so window partition size is bounded by the run count.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    product,
)

from gridrisk.functions.scoring import is_offline, is_storm
from gridrisk.functions.times import hours_between, seconds_between
from gridrisk.plans.models import deduplicate_within_runs, stage_stations
from gridrisk.schemas import CONNECTION_KEY


def connection_time_window(timestamp_column: str = "scored_at") -> WindowSpec:
    """Return a window partitioned by connection and ordered by ascending timestamp."""
    return Window.partitionBy(*CONNECTION_KEY).orderBy(timestamp_column)


def with_previous_state(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``offline``, plus ``previous_<column>`` values from the connection's previous row."""
    lagged = {
        f"previous_{name}": lag(name).over(connection_time_window()) for name in columns
    }
    return df.withColumn("offline", is_offline()).withColumns(lagged)


def with_next_state(df: DataFrame, timestamp_column: str = "scored_at") -> DataFrame:
    """Add ``offline``, plus ``next_at`` and ``next_offline`` from the connection's next row."""
    return df.withColumn("offline", is_offline()).withColumns(
        {
            "next_at": lead(timestamp_column).over(
                connection_time_window(timestamp_column)
            ),
            "next_offline": lead("offline").over(
                connection_time_window(timestamp_column)
            ),
        }
    )


def label_failure_cases(history: DataFrame) -> DataFrame:
    """Return online rows that have a next row, labelled ``failed`` if the next row is offline."""
    cases = with_next_state(history).filter("NOT offline AND next_at IS NOT NULL")
    return cases.withColumnRenamed("next_offline", "failed")


def find_status_transitions(history: DataFrame) -> DataFrame:
    """Return each connection's online/offline transitions, with the weather before and after."""
    return (
        with_previous_state(history, "offline", "scored_at", "condition", "risk_score")
        .filter("offline != previous_offline")
        .selectExpr(
            *CONNECTION_KEY,
            "scored_at",
            "previous_scored_at AS previous_at",
            "offline AS went_offline",
            "condition",
            "previous_condition",
            "previous_risk_score",
        )
    )


def episodes(history: DataFrame) -> DataFrame:
    """Return one row per outage, defined as consecutive offline rows for a connection.

    Ongoing outages are measured up to their last observation. ``start_seen`` indicates whether the
    connection was observed online before the outage.
    """
    # Gaps and islands: rows in the same outage share the same running count of online rows.
    cumulative_window = connection_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observed_until = F.max(coalesce("next_at", "scored_at"))
    return (
        with_next_state(history)
        .withColumn("worked", count_if(~col("offline")).over(cumulative_window))
        .filter("offline")
        .groupBy(*CONNECTION_KEY, "worked")
        .agg(
            expr("min(scored_at) AS started_at"),
            expr("max(IF(NOT next_offline, next_at, NULL)) AS ended_at"),
            expr("count(*) AS offline_runs"),
            hours_between(F.min("scored_at"), observed_until).alias("hours"),
            expr("min_by(condition, scored_at) AS start_condition"),
            expr("max(risk_score) AS peak_risk_score"),
            expr("worked > 0 AS start_seen"),
        )
        .drop("worked")
    )


def estimate_survival_curves(outages: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of outage duration in days, per starting condition.

    Ongoing outages are right-censored: they count as at risk while observed, but never as repaired.
    Outages whose start was not observed are excluded.
    """
    duration_counts = (
        outages.filter("start_seen")
        .groupBy(
            "start_condition", expr("CAST(round(hours / 24) AS int) AS outage_days")
        )
        .agg(count("ended_at").alias("repaired"), count("*").alias("outages"))
        .withColumn("unfinished", expr("outages - repaired"))
    )
    condition_window = Window.partitionBy("start_condition")
    at_risk = F.sum("outages").over(condition_window.orderBy(desc("outage_days")))
    survival_probability = product(expr("1 - repaired / at_risk")).over(
        condition_window.orderBy("outage_days")
    )
    return duration_counts.select(
        "start_condition",
        "outage_days",
        at_risk.alias("at_risk"),
        "repaired",
        "unfinished",
    ).withColumn("still_offline", survival_probability)


def compute_operator_reliability(station_runs: DataFrame) -> DataFrame:
    """Compute availability, mean time between failures and mean time to repair per operator.

    Each interval between two runs is attributed to the operator and status of the earlier run.
    """
    intervals = with_next_state(
        deduplicate_within_runs(stage_stations(station_runs)), "run_at"
    )
    return (
        intervals.filter("next_at IS NOT NULL")
        .withColumn("seconds", seconds_between("run_at", "next_at"))
        .groupBy("operator_id")
        .agg(
            expr("sum(IF(offline, 0, seconds)) / 3600 AS up_hours"),
            expr("sum(IF(offline, seconds, 0)) / 3600 AS down_hours"),
            expr("count_if(next_offline AND NOT offline) AS failures"),
            expr("count_if(offline AND NOT next_offline) AS repairs"),
        )
        .selectExpr(
            "*",
            "try_divide(up_hours, up_hours + down_hours) AS availability",
            "try_divide(up_hours, failures) AS hours_between_failures",
            "try_divide(down_hours, repairs) AS hours_to_repair",
        )
    )


def losses_by_station(history: DataFrame) -> DataFrame:
    """Sum lost revenue per station as hourly revenue at risk times each offline interval."""
    return (
        with_next_state(history)
        .filter("offline AND next_at IS NOT NULL")
        .withColumns(
            {"seconds": seconds_between("scored_at", "next_at"), "in_storm": is_storm()}
        )
        .groupBy("station_id")
        .agg(
            expr("sum(seconds) / 3600 AS offline_hours"),
            expr("sum(est_revenue_at_risk * seconds) / 3600 AS lost_revenue"),
            expr(
                "sum(IF(in_storm, est_revenue_at_risk * seconds, 0)) / 3600 AS lost_in_storms"
            ),
        )
    )


def count_band_transitions(history: DataFrame) -> DataFrame:
    """Count risk band transitions between consecutive runs, including self-transitions."""
    from_band_total = F.sum("moves").over(Window.partitionBy("from_band"))
    return (
        with_previous_state(history, "risk_band", "risk_score")
        .filter("previous_risk_band IS NOT NULL")
        .groupBy(expr("previous_risk_band AS from_band"), expr("risk_band AS to_band"))
        .agg(
            expr("count(*) AS moves"),
            expr("avg(risk_score - previous_risk_score) AS avg_score_change"),
        )
        .withColumn("share", col("moves") / from_band_total)
        .select("from_band", "to_band", "moves", "share", "avg_score_change")
    )


def backtest_risk_scores(history: DataFrame) -> DataFrame:
    """Compute each score's failure rate and lift, and its precision and recall as a threshold.

    The unpartitioned windows run over one row per score, so they cover at most 101 rows.
    """
    per_score = (
        label_failure_cases(history)
        .groupBy("risk_score")
        .agg(count("*").alias("cases"), count_if("failed").alias("failures"))
    )
    threshold_window = "OVER (ORDER BY risk_score DESC)"
    return per_score.selectExpr(
        "*",
        "failures / cases AS failure_rate",
        "try_divide(failures / cases, sum(failures) OVER () / sum(cases) OVER ()) AS lift",
        f"sum(failures) {threshold_window} / sum(cases) {threshold_window} AS alert_precision",
        f"try_divide(sum(failures) {threshold_window}, sum(failures) OVER ()) AS alert_recall",
    )

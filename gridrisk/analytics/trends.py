"""Trends and correlations in downtime, risk and weather over the full status history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
)

from gridrisk.functions.numbers import to_cents
from gridrisk.functions.scoring import is_offline
from gridrisk.functions.times import utc_date
from gridrisk.functions.zones import drop_null_zone_keys
from gridrisk.operators.joins import as_of_join
from gridrisk.plans.models import (
    RUN_ZONE_KEY,
    STATUS_COLUMNS,
    stage_stations,
    build_status_history,
)
from gridrisk.schemas import CONNECTION_KEY, VALID_STATION_FILTER, ZONE_KEY
from gridrisk.session import materialize

MEASURES = ("temperature_f", "wind_speed", "humidity")

# HyperLogLog with 2**16 registers: about 0.4 percent standard error in at most 64 KB.
_HLL_PRECISION = 16


def first_page(history: DataFrame, count: int = 50) -> DataFrame:
    """Return the first ``count`` history rows, sorted by station and then latest run first."""
    report = history.selectExpr(
        *CONNECTION_KEY,
        "scored_at",
        "risk_score",
        "risk_band",
        "condition",
        "temperature_f",
        "is_operational",
        "est_revenue_at_risk",
    )
    return report.orderBy(*_page_sort_order("scored_at")).limit(count)


def get_first_page_from_runs(
    station_runs: DataFrame, weather_runs: DataFrame, count: int = 50
) -> DataFrame:
    """Compute ``first_page`` from cleaned runs, joining and scoring only the rows on the page."""
    statuses = station_runs.select(*STATUS_COLUMNS).filter(VALID_STATION_FILTER)
    order = _page_sort_order("run_at")
    # A shuffle-free top-N scan finds the page's last station ID, unless there are too many duplicates.
    candidate_keys = (
        statuses.select(*CONNECTION_KEY, "run_at").orderBy(*order).limit(4 * count)
    )
    keys = (
        candidate_keys.distinct()
        .orderBy(*order)
        .limit(count)
        .select("station_id")
        .collect()
    )
    if keys and len(keys) == count and keys[-1].station_id is not None:
        statuses = statuses.filter(col("station_id") <= keys[-1].station_id)
    page = (
        statuses.dropDuplicates([*CONNECTION_KEY, "run_at"])
        .orderBy(*order)
        .limit(count)
    )
    page = materialize(page, "page")
    weather = weather_runs.join(broadcast(page), list(RUN_ZONE_KEY), "left_semi")
    return first_page(build_status_history(page, weather), count)


def daily_downtime(history: DataFrame) -> DataFrame:
    """Return offline rate and mean risk per date and condition, plus a 7-calendar-day rate."""
    rolling_window = (
        Window.partitionBy("condition")
        .orderBy(unix_date("scored_date"))
        .rangeBetween(-6, 0)
    )
    rolling_rate = F.sum("offline").over(rolling_window) / F.sum("observations").over(
        rolling_window
    )
    return (
        history.groupBy(utc_date("scored_at").alias("scored_date"), "condition")
        .agg(
            F.count("*").alias("observations"),
            count_if(is_offline()).alias("offline"),
            (count_if(is_offline()) / F.count("*")).alias("offline_rate"),
            avg("risk_score").alias("avg_risk_score"),
        )
        .withColumn("offline_rate_7d", rolling_rate)
    )


def compare_fast_and_slow_chargers(history: DataFrame) -> DataFrame:
    """Compare fast and slow chargers per condition, including their share of revenue at risk."""
    charger_stats = history.groupBy(expr("power_score > 0 AS fast"), "condition").agg(
        F.count("*").alias("observations"),
        (count_if(is_offline()) / F.count("*")).alias("offline_rate"),
        *(
            avg(name).alias(f"avg_{name}")
            for name in ("temp_score", "wind_score", "risk_score")
        ),
        F.sum(to_cents("est_revenue_at_risk")).alias("cents"),
    )
    # The unpartitioned window covers at most two rows per weather condition.
    share = expr("try_divide(cents, sum(cents) OVER ())")
    return charger_stats.withColumn("revenue_share", share).drop("cents")


def compute_downtime_correlations(
    history: DataFrame,
    factors: Sequence[str] = (*MEASURES, "weather_score", "risk_score"),
) -> DataFrame:
    """Compute each factor's Pearson correlation with offline status; null if either is constant."""

    def build_agg_sql(factor: str) -> str:
        offline = f"IF({factor} IS NULL, NULL, CAST(offline AS double))"
        stddev_product = f"stddev_pop({factor}) * stddev_pop({offline})"
        both_vary = f"min({factor}) < max({factor}) AND min({offline}) < max({offline})"
        return f"""
            '{factor}' AS factor,
            count({factor}) AS observations,
            avg(IF(offline, {factor}, NULL)) AS mean_offline,
            avg(IF(offline, NULL, {factor})) AS mean_working,
            IF({both_vary}, try_divide(covar_pop({factor}, {offline}), {stddev_product}), NULL)
                AS correlation
        """

    return _aggregate_and_unpivot(
        history.withColumn("offline", is_offline()), [], factors, build_agg_sql
    )


def compute_exposure_quantiles(history: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the min, max, median and tail quantiles of each weather measure per condition.

    Quantiles are approximated with mergeable sketches, with a rank error of at most 1 / ``accuracy``.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles_sql = ", ".join(map(str, quantiles.values()))

    def build_agg_sql(measure: str) -> str:
        return f"""
            '{measure}' AS measure,
            count({measure}) AS observations,
            min({measure}) AS lowest,
            max({measure}) AS highest,
            percentile_approx({measure}, array({quantiles_sql}), {accuracy}) AS estimates
        """

    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    stats = _aggregate_and_unpivot(
        history, ["condition"], MEASURES, build_agg_sql
    ).filter("observations > 0")
    return stats.selectExpr("* EXCEPT (estimates)", *quantile_exprs)


def join_weather_as_of_update(
    station_runs: DataFrame, weather_runs: DataFrame
) -> DataFrame:
    """Join each station status update to its zone's latest reading as of the update time."""
    update_columns = ["station_id", *ZONE_KEY, "date_last_status_update"]
    reading_columns = [
        "ingested_at",
        "run_at",
        "condition",
        "temperature_f",
        "wind_speed",
    ]
    updates = (
        drop_null_zone_keys(stage_stations(station_runs))
        .select(*update_columns)
        .dropna()
    )
    readings = (
        drop_null_zone_keys(weather_runs)
        .filter("ingested_at IS NOT NULL")
        .select(*ZONE_KEY, *reading_columns)
    )
    return as_of_join(
        updates.distinct(),
        readings.distinct(),
        ZONE_KEY,
        at="date_last_status_update",
        known_from=["ingested_at", "run_at"],
        scatter_by=update_columns,
        key_source=updates,
    ).drop("run_at")


def build_daily_station_sketches(station_runs: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of all stations and of those with an offline connection."""
    staged = stage_stations(station_runs).filter("station_id IS NOT NULL")
    station_id = col("station_id")
    return staged.groupBy(utc_date("run_at").alias("day")).agg(
        hll_sketch_agg(station_id, _HLL_PRECISION).alias("stations"),
        hll_sketch_agg(when(is_offline(), station_id), _HLL_PRECISION).alias(
            "offline_stations"
        ),
    )


def estimate_stations_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct station counts per day, per week and overall by merging daily sketches."""
    week_start = "date_sub(day, weekday(day))"
    periods = (
        f"stack(3, 'day', day, 'week', {week_start}, 'all', NULL) AS (period, start)"
    )
    return (
        sketches.selectExpr("*", periods)
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("stations", "offline_stations")
            ),
        )
        .drop("start")
    )


def _page_sort_order(timestamp_column: str) -> list[Column]:
    return [
        asc_nulls_last("station_id"),
        desc(timestamp_column),
        asc_nulls_last("connection_id"),
    ]


def _aggregate_and_unpivot(
    df: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    build_agg_sql: Callable[[str], str],
) -> DataFrame:
    """Aggregate all ``columns`` in one pass, then unpivot the results rather than the input."""
    structs = ", ".join(f"struct({build_agg_sql(column)})" for column in columns)
    aggregated = df.groupBy(*group_keys).agg(expr(f"array({structs}) AS figures"))
    return aggregated.selectExpr(*group_keys, "inline_outer(figures)")

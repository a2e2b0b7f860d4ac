"""Rule-based risk scoring and hourly revenue at risk for offline connections."""

from dataclasses import dataclass
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, when

# Revenue per kilowatt-hour, in dollars.
ENERGY_RATE = 0.35
STORM_CONDITIONS = ("Thunderstorm", "Snow")
BANDS = ("High", "Medium", "Low")


@dataclass(frozen=True)
class ScoringRules:
    """Risk score thresholds (exclusive), point values and band lower bounds (inclusive)."""

    storm_points: int = 40
    rain_points: int = 20
    other_weather_points: int = 10
    hot_above_f: float = 95
    cold_below_f: float = 20
    temperature_points: int = 20
    wind_above: float = 20
    wind_points: int = 20
    points_above_kw: tuple[tuple[float, int], ...] = ((50, 10),)
    max_score: int = 100
    high_from: int = 60
    medium_from: int = 30


STANDARD_RULES = ScoringRules()


def is_offline() -> Column:
    """Check whether a connection is offline, treating a null status as offline."""
    return expr("is_operational IS NOT TRUE")


def is_storm() -> Column:
    """Check whether the weather condition is in ``STORM_CONDITIONS``."""
    return col("condition").isin(*STORM_CONDITIONS)


def score_to_band(score: Column, rules: ScoringRules = STANDARD_RULES) -> Column:
    """Map a score to its risk band."""
    return (
        when(score >= rules.high_from, "High")
        .when(score >= rules.medium_from, "Medium")
        .otherwise("Low")
    )


@cache
def _build_score_columns(
    rules: ScoringRules,
) -> tuple[dict[str, Column], Column, Column]:
    temperature = col("temperature_f")
    is_extreme = (temperature > rules.hot_above_f) | (temperature < rules.cold_below_f)
    is_windy = col("wind_speed") > rules.wind_above
    power_tiers = [
        when(col("power_kw") > threshold, points)
        for threshold, points in sorted(rules.points_above_kw, reverse=True)
    ]
    components = {
        "weather_score": when(is_storm(), rules.storm_points)
        .when(col("condition") == "Rain", rules.rain_points)
        .otherwise(rules.other_weather_points),
        "temp_score": when(is_extreme, rules.temperature_points).otherwise(0),
        "wind_score": when(is_windy, rules.wind_points).otherwise(0),
        "power_score": coalesce(*power_tiers, lit(0)),
    }
    total = least(expr(" + ".join(components)), lit(rules.max_score))
    return components, total, score_to_band(col("risk_score"), rules)


def with_scores(df: DataFrame, rules: ScoringRules = STANDARD_RULES) -> DataFrame:
    """Add or replace the four component scores, ``risk_score`` and ``risk_band``.

    Reads ``condition``, ``temperature_f``, ``wind_speed`` and ``power_kw``. A null input gets
    the minimum points for its component, so scores are never null.
    """
    components, total, band = _build_score_columns(rules)
    return (
        df.withColumns(components)
        .withColumn("risk_score", total)
        .withColumn("risk_band", band)
    )


@cache
def hourly_revenue(energy_rate: float = ENERGY_RATE) -> Column:
    """Return hourly revenue at full power, using decimal arithmetic so half a cent rounds up."""
    power = coalesce("power_kw", lit(0.0))
    decimal_revenue = F.round(
        power.try_cast("decimal(30,15)") * lit(Decimal(str(energy_rate))), 2
    )
    return coalesce(decimal_revenue.cast("double"), power * energy_rate)


def revenue_at_risk(energy_rate: float = ENERGY_RATE) -> Column:
    """Return the hourly revenue for an offline connection, or zero for an operational one."""
    return when(is_offline(), hourly_revenue(energy_rate)).otherwise(0.0)

"""Forecast-based station risk outlook and forecast accuracy metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gridrisk.functions.numbers import to_cents
from gridrisk.functions.scoring import (
    ENERGY_RATE,
    STANDARD_RULES,
    ScoringRules,
    score_to_band,
    hourly_revenue,
    is_storm,
    with_scores,
)
from gridrisk.functions.times import as_utc, utc_date
from gridrisk.operators.joins import lookup_join
from gridrisk.operators.latest import top_n_per_key
from gridrisk.plans.cleaning import reading_dedup_order
from gridrisk.schemas import ZONE_KEY

_MEASURES = ("condition", "temperature_f", "wind_speed")
_ZONE_DATE = (*ZONE_KEY, "forecast_date")


def compute_station_outlook(
    connections: DataFrame,
    forecasts: DataFrame,
    run_at: datetime,
    days: int = 7,
    energy_rate: float = ENERGY_RATE,
    rules: ScoringRules = STANDARD_RULES,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Score each station for the next ``days`` days using the latest forecasts as of ``run_at``.

    ``revenue_exposed`` is the hourly revenue of the station's high-risk connections. Forecasts are
    joined as one row per zone and exploded by date only after the last shuffle. See ``lookup_join``
    for ``key_source``.
    """
    dates = [
        as_utc(run_at).date() + timedelta(days=offset) for offset in range(1, days + 1)
    ]
    available_forecasts = forecasts.filter(
        (col("issued_at") <= run_at) & col("forecast_date").isin(dates)
    )
    map_entry = struct("forecast_date", struct(*_MEASURES))
    zone_forecasts = (
        top_n_per_key(available_forecasts, _ZONE_DATE, [desc("issued_at")])
        .groupBy(*ZONE_KEY)
        .agg(map_from_entries(collect_list(map_entry)).alias("by_date"))
    )
    connection_revenue = connections.filter("station_id IS NOT NULL").select(
        "station_id",
        *ZONE_KEY,
        "power_kw",
        hourly_revenue(energy_rate).alias("revenue")
    )
    daily_forecasts = (
        lookup_join(
            connection_revenue, zone_forecasts, ZONE_KEY, ["station_id"], key_source
        )
        .repartition("station_id")
        .withColumn("forecast_date", explode(lit(dates)))
        .withColumn("forecast", try_element_at("by_date", "forecast_date"))
        .select("*", "forecast.*")
    )
    is_high = col("risk_band") == "High"
    return (
        with_scores(daily_forecasts, rules)
        .groupBy("station_id", "forecast_date")
        .agg(
            count("*").alias("connections"),
            count_if(isnull("forecast")).alias("without_forecast"),
            count_if(is_high).alias("high_connections"),
            F.max("risk_score").alias("risk_score"),
            score_to_band(F.max("risk_score"), rules).alias("risk_band"),
            (F.sum(when(is_high, to_cents("revenue")).otherwise(0)) / 100).alias(
                "revenue_exposed"
            ),
        )
    )


def compute_accuracy_by_lead_time(
    forecasts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare the last forecast issued each day with the last reading on its target date.

    Returns temperature and wind errors and storm hits, misses and false alarms per lead time.
    """
    valid_readings = readings.filter("ingested_at IS NOT NULL")
    valid_readings = valid_readings.withColumn("forecast_date", utc_date("ingested_at"))
    observed = top_n_per_key(valid_readings, _ZONE_DATE, reading_dedup_order())
    forecasts_with_lead = forecasts.withColumn(
        "lead_days", datediff("forecast_date", utc_date("issued_at"))
    )
    predicted = top_n_per_key(
        forecasts_with_lead, [*_ZONE_DATE, "lead_days"], [desc("issued_at")]
    )

    weather = struct("temperature_f", "wind_speed", is_storm().alias("storm"))
    return (
        predicted.select(*_ZONE_DATE, "lead_days", weather.alias("said"))
        .join(observed.select(*_ZONE_DATE, weather.alias("came")), list(_ZONE_DATE))
        .groupBy("lead_days")
        .agg(
            expr("count(*) AS pairs"),
            expr("avg(said.temperature_f - came.temperature_f) AS temp_bias_f"),
            expr("avg(abs(said.temperature_f - came.temperature_f)) AS temp_error_f"),
            expr("avg(abs(said.wind_speed - came.wind_speed)) AS wind_error"),
            expr("count_if(said.storm AND came.storm) AS hits"),
            expr("count_if(NOT said.storm AND came.storm) AS misses"),
            expr("count_if(said.storm AND NOT came.storm) AS false_alarms"),
        )
    )

"""Warehouse models, each defined as a DataFrame transformation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc_nulls_first,
    desc_nulls_last,
    lit,
)

from gridrisk import schemas
from gridrisk.functions.scoring import (
    ENERGY_RATE,
    STANDARD_RULES,
    ScoringRules,
    revenue_at_risk,
    with_scores,
)
from gridrisk.functions.zones import weather_zone_id, normalize_negative_zeros
from gridrisk.operators.joins import deduplicate_and_join, lookup_join
from gridrisk.operators.latest import (
    deduplicate_by_key,
    top_n_per_key,
    latest_first_order,
)
from gridrisk.operators.skew import fits_broadcast, fits_one_task, compute_task_count
from gridrisk.schemas import CONNECTION_KEY, ZONE_KEY

RUN_ZONE_KEY = ("run_at", *ZONE_KEY)

# Columns of the cleaned runs needed to compute the status history.
STATUS_COLUMNS = (
    *CONNECTION_KEY,
    *RUN_ZONE_KEY,
    "is_operational",
    "power_kw",
    "date_last_status_update",
    "data_quality_error",
    "is_current",
)
CONDITION_COLUMNS = (
    *RUN_ZONE_KEY,
    "condition",
    "temperature_f",
    "wind_speed",
    "humidity",
)


def stage_stations(stations: DataFrame) -> DataFrame:
    """Keep the current station rows that passed the quality check."""
    return stations.filter(schemas.VALID_STATION_FILTER).drop("data_quality_error")


def unique_connections(stations: DataFrame) -> DataFrame:
    """Deduplicate by connection, keeping the latest row by update time, then cleaning time."""
    order = latest_first_order("date_last_status_update", "valid_from")
    return top_n_per_key(stations, CONNECTION_KEY, order)


def unique_zones(weather: DataFrame) -> DataFrame:
    """Deduplicate by zone, keeping the latest row by ingestion time, then cleaning time."""
    order = latest_first_order("ingested_at", "processed_at")
    return top_n_per_key(normalize_negative_zeros(weather), ZONE_KEY, order)


def build_station_dimension(
    staged: DataFrame, unverified_first: bool = False
) -> DataFrame:
    """Build the station dimension from each station's most recently verified row.

    ``unverified_first`` prefers rows with a null verification date instead, matching SQL dialects
    that sort nulls first in descending order.
    """
    descending = desc_nulls_first if unverified_first else desc_nulls_last
    order = [
        descending("date_last_verified"),
        *latest_first_order("date_last_status_update", "valid_from"),
        asc_nulls_last("connection_id"),
    ]
    return top_n_per_key(staged, ["station_id"], order).selectExpr(
        *schemas.DIM_STATION.names
    )


def build_weather_dimension(weather: DataFrame) -> DataFrame:
    """Return each zone's latest reading with the zone's surrogate key."""
    latest_readings = unique_zones(weather).withColumn(
        "weather_zone_id", weather_zone_id()
    )
    return latest_readings.selectExpr(*schemas.DIM_WEATHER.names)


def score_connections(
    connections: DataFrame,
    weather: DataFrame,
    join_keys: Sequence[str] = ZONE_KEY,
    energy_rate: float = ENERGY_RATE,
    rules: ScoringRules = STANDARD_RULES,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join connections to weather on ``join_keys`` and add scores, zone ID and revenue at risk.

    Unmatched connections are kept. A connection matching several weather rows is scored for each.
    """
    joined = lookup_join(connections, weather, join_keys, CONNECTION_KEY, key_source)
    return _add_risk_columns(joined, energy_rate, rules)


def build_risk_table(
    staged: DataFrame,
    weather: DataFrame,
    scored_at: datetime,
    energy_rate: float = ENERGY_RATE,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Score every staged station row using the weather for its zone."""
    readings = weather.selectExpr(*ZONE_KEY, *schemas.WEATHER_MEASURES)
    scored = score_connections(staged, readings, ZONE_KEY, energy_rate, rules)
    return scored.withColumn("scored_at", lit(scored_at)).selectExpr(
        *schemas.RISK.names
    )


def deduplicate_within_runs(station_runs: DataFrame) -> DataFrame:
    """Deduplicate station rows by connection and run."""
    return deduplicate_by_key(station_runs, [*CONNECTION_KEY, "run_at"], CONNECTION_KEY)


def join_run_readings(station_runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicate both inputs and left join connections to readings on run and zone."""
    return _join_and_deduplicate(station_runs, readings, _can_broadcast(readings))


def build_status_history(
    station_runs: DataFrame,
    weather_runs: DataFrame,
    energy_rate: float = ENERGY_RATE,
    rules: ScoringRules = STANDARD_RULES,
    by_connection: bool = False,
    for_storage: bool = False,
) -> DataFrame:
    """Score each run's connections with that run's weather: one row per connection and run.

    Station rows are shuffled once: by connection if the weather can be broadcast, otherwise by run
    and salted zone. After a salted join, ``by_connection`` repartitions by connection into
    partitions of bounded size, replacing the shuffle that a downstream window would add.
    ``for_storage`` forces the salted join for all large station tables, because files clustered by
    zone are much smaller.
    """
    staged = stage_stations(station_runs.selectExpr(*STATUS_COLUMNS))
    conditions = weather_runs.selectExpr(*CONDITION_COLUMNS)
    use_broadcast = (not for_storage or fits_broadcast(staged)) and _can_broadcast(
        conditions
    )
    scored = _add_risk_columns(
        _join_and_deduplicate(staged, conditions, use_broadcast), energy_rate, rules
    )
    if by_connection and not use_broadcast:
        scored = scored.repartition(compute_task_count(staged), *CONNECTION_KEY)
    return scored.withColumnRenamed("run_at", "scored_at").selectExpr(
        *schemas.HISTORY.names
    )


def build_all_models(
    stations: DataFrame, weather: DataFrame, scored_at: datetime
) -> dict[str, DataFrame]:
    """Return the six models of an initial build, keyed by name, without writing them."""
    staged = stage_stations(stations)
    risk = build_risk_table(staged, weather, scored_at)
    return {
        "stg_ev": staged,
        "stg_weather": weather,
        "dim_station": build_station_dimension(staged),
        "dim_weather": build_weather_dimension(weather),
        "fct_risk": risk,
        "fact_station_status": risk.selectExpr(*schemas.HISTORY.names),
    }


def _can_broadcast(readings: DataFrame) -> bool:
    """Check row count as well as byte size, since every task uses the full uncompressed broadcast."""
    return fits_broadcast(readings) and fits_one_task(readings)


def _join_and_deduplicate(
    station_runs: DataFrame, readings: DataFrame, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        broadcast_readings = broadcast(readings.distinct())
        return deduplicate_within_runs(station_runs).join(
            broadcast_readings, list(RUN_ZONE_KEY), "left"
        )
    return deduplicate_and_join(station_runs, readings, RUN_ZONE_KEY, CONNECTION_KEY)


def _add_risk_columns(
    joined: DataFrame, energy_rate: float, rules: ScoringRules
) -> DataFrame:
    return with_scores(joined, rules).withColumns(
        {
            "weather_zone_id": weather_zone_id(),
            "est_revenue_at_risk": revenue_at_risk(energy_rate),
        }
    )

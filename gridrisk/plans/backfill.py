"""Point-in-time backfill of daily risk scores from raw lines, using only data known on each date."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr
from pyspark.sql.types import DateType

from gridrisk.functions.scoring import ENERGY_RATE
from gridrisk.functions.times import get_distinct_dates, utc_date
from gridrisk.operators.latest import top_n_per_key
from gridrisk.plans import cleaning
from gridrisk.plans.models import score_connections
from gridrisk.schemas import CONNECTION_KEY, HISTORY, ZONE_KEY, schema_of
from gridrisk.session import materialize, run_concurrently
from gridrisk.sources.files import FileStore

_BACKFILL_SCHEMA = schema_of(
    [name for name in HISTORY.names if name != "scored_at"], as_of_date=DateType()
)


def backfill_risk(
    station_lines_df: DataFrame,
    weather_lines_df: DataFrame,
    target_path: str,
    days: Sequence[date] | None = None,
    energy_rate: float = ENERGY_RATE,
) -> None:
    """Write scored connections partitioned by date, overwriting only the partitions for ``days``.

    ``days`` defaults to all dates on which station files landed. The lines are parsed once,
    however many days are backfilled.
    """
    if days is None:
        days = get_distinct_dates(
            station_lines_df.filter(cleaning.is_data_file()), "landed_at"
        )
    days = sorted(set(days))
    stations_df = cleaning.parse_station_rows(
        station_lines_df, cleaning.SCORING_COLUMNS
    )
    readings_df = cleaning.parse_weather_readings(weather_lines_df)
    valid_df = _add_validity_intervals(
        stations_df, CONNECTION_KEY, cleaning.station_dedup_order()
    ).filter("NOT data_quality_error")
    conditions_df = _explode_by_day(
        _add_validity_intervals(readings_df, ZONE_KEY, cleaning.reading_dedup_order()),
        days,
    ).select(
        "as_of_date", *ZONE_KEY, "condition", "temperature_f", "wind_speed", "humidity"
    )
    connections_df, weather_df = run_concurrently(
        station_lines_df.sparkSession,
        [
            lambda: materialize(valid_df, "connections"),
            lambda: materialize(conditions_df, "weather"),
        ],
    )
    scored_df = score_connections(
        _explode_by_day(connections_df, days),
        weather_df,
        ["as_of_date", *ZONE_KEY],
        energy_rate,
    )
    staging_path = f"{target_path}/_drafts/{uuid.uuid4().hex}"
    scored_df.selectExpr(*_BACKFILL_SCHEMA.names).write.partitionBy(
        "as_of_date"
    ).parquet(staging_path)
    file_store = FileStore(scored_df.sparkSession)
    for day in days:
        file_store.publish(
            f"{staging_path}/as_of_date={day}", f"{target_path}/as_of_date={day}"
        )


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read the scored rows for all backfilled days."""
    return spark.read.schema(_BACKFILL_SCHEMA).parquet(path)


def _add_validity_intervals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add the interval in which each row is current for its key: ``landed_on`` until superseded."""
    dated_df = df.withColumn("landed_on", utc_date("landed_at"))
    window = Window.partitionBy(*keys).orderBy(*order)
    superseded_on = F.min("landed_on").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_n_per_key(dated_df, [*keys, "landed_on"], order)
        .withColumn("beaten_on", superseded_on)
        .filter("beaten_on IS NULL OR beaten_on > landed_on")
        .drop("line_id", "element_no", "landed_at")
    )


def _explode_by_day(intervals_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Emit each row once for every date in ``days`` that falls within its validity interval."""
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    in_interval = "day >= landed_on AND (day >= beaten_on) IS NOT TRUE"
    valid_days = expr(
        f"filter(CAST(array({date_literals}) AS array<date>), day -> {in_interval})"
    )
    return intervals_df.withColumn("as_of_date", explode(valid_days))

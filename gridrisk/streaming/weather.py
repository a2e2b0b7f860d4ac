"""Streaming jobs that process raw weather lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lead,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from gridrisk.functions.scoring import (
    STANDARD_RULES,
    ScoringRules,
    is_storm,
    with_scores,
)
from gridrisk.functions.times import hours_between, utc_date
from gridrisk.functions.zones import drop_null_zone_keys, weather_zone_id
from gridrisk.operators.joins import lookup_join
from gridrisk.plans import cleaning
from gridrisk.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    READING_COLUMNS,
    TIME,
    ZONE_KEY,
    schema_of,
)
from gridrisk.session import cached, materialize
from gridrisk.sources.batches import BatchStore, KeyedTable
from gridrisk.streaming.job import StreamJob

# Readings with the same values in these columns are duplicates.
_DEDUP_KEY = (*ZONE_KEY, "ingested_at", "condition", "temperature_f", "wind_speed")


class ReadingLog:
    """Tracks the distinct readings received so far, partitioned by reading date.

    A duplicate has the same date as its original, so it is detected no matter how late it arrives,
    and each batch reads only the date partitions it needs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._batches = BatchStore(spark, root, schema_of(_DEDUP_KEY))

    def add(
        self, readings_df: DataFrame, batch_id: int, margin_days: int = 0
    ) -> DataFrame:
        """Store a batch and return the distinct readings within ``margin_days`` of its dates.

        The ``is_new`` column flags readings first seen in this batch.
        """
        deduped_df = (
            readings_df.filter("ingested_at IS NOT NULL").select(*_DEDUP_KEY).distinct()
        )
        deduped_df = deduped_df.withColumn("day", unix_date(utc_date("ingested_at")))
        self._batches.write(
            deduped_df.hint("rebalance", "day"), batch_id, epoch_day=col("day")
        )
        partitions = self._batches.partitions("epoch_day")
        batch_days = [int(day) for batch, day in partitions if batch == batch_id]
        days_to_read = {
            day + offset
            for day in batch_days
            for offset in range(-margin_days, margin_days + 1)
        }
        partitions_to_read = [
            (batch, day) for batch, day in partitions if int(day) in days_to_read
        ]
        return (
            self._batches.read_partitions("epoch_day", partitions_to_read)
            .groupBy(*_DEDUP_KEY)
            .agg((F.min("batch") == batch_id).alias("is_new"))
        )


class WeatherUpsert(StreamJob):
    """Maintains the weather dimension: the latest reading and surrogate key for each zone."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schema_of(["weather_zone_id", *READING_COLUMNS, "line_id"])
        dedup_order = cleaning.reading_dedup_order()
        self._table = KeyedTable(
            spark, f"{folder}/zones", schema, ZONE_KEY, dedup_order
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch."""
        latest_df = cleaning.get_latest_readings(
            cleaning.parse_weather_readings(batch_df)
        )
        self._table.upsert(
            latest_df.withColumn("weather_zone_id", weather_zone_id()), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()


class WeatherWindows(StreamJob):
    """Maintains per-zone weather extremes over sliding windows of ``days`` days.

    A new window starts at every UTC midnight.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 3):
        super().__init__(spark, folder)
        schema = schema_of(
            ZONE_KEY,
            window_start=TIME,
            readings=BIGINT,
            storm_readings=BIGINT,
            min_temp_f=DOUBLE,
            max_temp_f=DOUBLE,
            max_wind_speed=DOUBLE,
        )
        self._days = days
        self._log = ReadingLog(spark, f"{folder}/readings")
        self._windows = KeyedTable(
            spark, f"{folder}/windows", schema, [*ZONE_KEY, "window_start"]
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the windows that contain a new reading from this micro-batch."""
        readings_df = self._log.add(
            cleaning.parse_weather_readings(batch_df), batch_id, self._days - 1
        )
        window = F.window("ingested_at", f"{self._days} days", "1 day")
        windows_df = readings_df.groupBy(*ZONE_KEY, window).agg(
            count("*").alias("readings"),
            count_if(is_storm()).alias("storm_readings"),
            F.min("temperature_f").alias("min_temp_f"),
            F.max("temperature_f").alias("max_temp_f"),
            F.max("wind_speed").alias("max_wind_speed"),
            bool_or("is_new").alias("has_changed"),
        )
        changed_df = windows_df.filter("has_changed").withColumn(
            "window_start", col("window.start")
        )
        self._windows.upsert(changed_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


class RiskAlerts(StreamJob):
    """Emits one alert for each distinct reading that puts any of ``connections`` at high risk."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        connections: DataFrame,
        rules: ScoringRules = STANDARD_RULES,
    ):
        super().__init__(spark, folder)
        schema = schema_of(
            _DEDUP_KEY, high_connections=BIGINT, high_kw=DOUBLE, peak_risk_score=INT
        )
        self._rules = rules
        self._log = ReadingLog(spark, f"{folder}/readings")
        self._alerts = BatchStore(spark, f"{folder}/alerts", schema)
        # Connections in the same zone and power tier always share a score, so pre-aggregate them.
        tier_flags = (
            expr(f"(power_kw > {threshold}) IS TRUE")
            for threshold, _ in rules.points_above_kw
        )
        groups_df = (
            drop_null_zone_keys(connections)
            .groupBy(*ZONE_KEY, *tier_flags)
            .agg(
                expr("count(*) AS connections"),
                expr("coalesce(sum(power_kw), 0) AS total_kw"),
                expr("max(power_kw) AS power_kw"),
            )
        )
        self._groups = materialize(
            groups_df.select(*ZONE_KEY, "connections", "total_kw", "power_kw"),
            "power-tiers",
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append alerts for readings first seen in this micro-batch."""
        new_readings_df = self._log.add(
            cleaning.parse_weather_readings(batch_df), batch_id
        ).filter("is_new")
        joined_df = lookup_join(
            new_readings_df, self._groups, ZONE_KEY, ["ingested_at"]
        )
        alerts_df = (
            with_scores(joined_df, self._rules)
            .filter("connections > 0 AND risk_band = 'High'")
            .groupBy(*_DEDUP_KEY)
            .agg(
                F.sum("connections").alias("high_connections"),
                F.sum("total_kw").alias("high_kw"),
                F.max("risk_score").alias("peak_risk_score"),
            )
        )
        self._alerts.write(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class SilentZones(StreamJob):
    """Maintains a table of gaps longer than ``max_gap`` in each zone's readings.

    State holds per-zone sessions rather than individual readings. A session is an interval with no
    such gap, bounded by its first and last reading. Each new reading is treated as a zero-length
    session that may extend or merge existing ones, so state grows only with the number of zones
    and gaps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=60)
    ):
        super().__init__(spark, folder)
        schema = schema_of(
            ZONE_KEY, heard_from=TIME, silent_since=TIME, resumed_at=TIME, hours=DOUBLE
        )
        self._limit = max_gap
        self._spells = BatchStore(spark, f"{folder}/spells", schema)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored sessions and compute the gap after each session."""
        readings_df = cleaning.parse_weather_readings(batch_df).filter(
            "ingested_at IS NOT NULL"
        )
        # Gaps within a time bucket cannot exceed max_gap, so keep only its min and max timestamps.
        time_bucket = floor(
            unix_seconds("ingested_at") / int(self._limit.total_seconds())
        )
        session_cols = [*ZONE_KEY, "heard_from", "silent_since"]
        new_sessions_df = readings_df.groupBy(*ZONE_KEY, time_bucket).agg(
            F.min("ingested_at").alias("heard_from"),
            F.max("ingested_at").alias("silent_since"),
        )
        with cached(new_sessions_df):
            sessions_df = new_sessions_df.select(*session_cols).union(
                self._current().select(*session_cols)
            )
            self._spells.write(self._merged(sessions_df), batch_id)

    def result(self) -> DataFrame:
        return self._current().filter(self._is_silence(col("hours"))).drop("heard_from")

    def _merged(self, sessions_df: DataFrame) -> DataFrame:
        zone_time_window = Window.partitionBy(*ZONE_KEY).orderBy(
            "heard_from", "silent_since"
        )
        previous_end = F.max("silent_since").over(
            zone_time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        latest_reading_at = sessions_df.agg(F.max("silent_since")).scalar()
        is_after_gap = self._is_silence(hours_between(previous_end, "heard_from"))
        return (
            sessions_df.withColumn("after_gap", is_after_gap)
            .withColumn("spell_no", count_if("after_gap").over(zone_time_window))
            .groupBy(*ZONE_KEY, "spell_no")
            .agg(
                F.min("heard_from").alias("heard_from"),
                F.max("silent_since").alias("silent_since"),
            )
            .withColumn("resumed_at", lead("heard_from").over(zone_time_window))
            .withColumn(
                "hours",
                hours_between(
                    "silent_since", coalesce("resumed_at", latest_reading_at)
                ),
            )
        )

    def _current(self) -> DataFrame:
        return self._spells.read(self._spells.numbers()[-1:])

    def _is_silence(self, gap_hours: Column) -> Column:
        return gap_hours > self._limit / timedelta(hours=1)

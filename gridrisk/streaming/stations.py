"""Streaming jobs that process raw station lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, greatest, min_by
from pyspark.sql.streaming import DataStreamWriter

from gridrisk.operators.joins import lookup_join
from gridrisk.operators.latest import top_n_per_key
from gridrisk.operators.ordering import with_preceding_max
from gridrisk.plans import cleaning
from gridrisk.schemas import (
    BIGINT,
    CONNECTION_KEY,
    STATION_ROW_COLUMNS,
    TEXT,
    TIME,
    schema_of,
)
from gridrisk.session import cached
from gridrisk.sources.batches import BatchStore, KeyedTable
from gridrisk.streaming.job import StreamJob

_ROW_SCHEMA = schema_of(["line_id", "element_no", *STATION_ROW_COLUMNS])
_STATUS_COLUMNS = (*CONNECTION_KEY, "date_last_status_update", "is_operational")


class StationRows(StreamJob):
    """Appends every flattened, typed station row to a table, with its data quality flag."""

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        stations_df = cleaning.parse_station_rows(raw_df).selectExpr(*_ROW_SCHEMA.names)
        return stations_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ROW_SCHEMA).parquet(f"{self.folder}/rows")


class StationUpsert(StreamJob):
    """Maintains the latest row for each connection, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        dedup_order = cleaning.station_dedup_order()
        self._table = KeyedTable(
            spark, f"{folder}/connections", _ROW_SCHEMA, CONNECTION_KEY, dedup_order
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch."""
        self._table.upsert(
            cleaning.get_latest_station_rows(cleaning.parse_station_rows(batch_df)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._table.read().selectExpr(*STATION_ROW_COLUMNS, "line_id")


class OutageAlerts(StreamJob):
    """Emits an alert when a connection fails or recovers. Input must arrive in line_id order.

    A record is accepted only if it is strictly newer than the connection's previous records, so
    duplicate and stale records are ignored. The last accepted record is therefore the newest, with
    ties broken by earliest arrival. This is a running maximum, which can be computed in parallel
    even for a hot key.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_schema = schema_of(
            CONNECTION_KEY,
            changed_at=TIME,
            previous_at=TIME,
            alert=TEXT,
            line_id=BIGINT,
        )
        self._alerts = BatchStore(spark, f"{folder}/alerts", alert_schema)
        dedup_order = [_status_report_struct().desc()]
        state_schema = schema_of([*_STATUS_COLUMNS, "line_id"])
        self._accepted = KeyedTable(
            spark, f"{folder}/accepted", state_schema, CONNECTION_KEY, dedup_order
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch's alerts, updating connection state only after that write."""
        reports_df = (
            cleaning.parse_station_rows(batch_df, _STATUS_COLUMNS)
            .dropna(subset=list(_STATUS_COLUMNS))
            .groupBy(*CONNECTION_KEY, "date_last_status_update", "line_id")
            .agg(min_by("is_operational", "element_no").alias("is_operational"))
            .withColumn("report", _status_report_struct())
        )
        with cached(reports_df):
            self._alerts.write(self._alerts_of(reports_df), batch_id)
            latest_df = top_n_per_key(reports_df, CONNECTION_KEY, [desc("report")])
            self._accepted.upsert(latest_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _alerts_of(self, reports_df: DataFrame) -> DataFrame:
        state_df = self._accepted.read(only=reports_df)
        state_df = state_df.select(
            *CONNECTION_KEY, _status_report_struct().alias("stored")
        )
        running_max_df = with_preceding_max(
            reports_df, CONNECTION_KEY, "line_id", "report", "earlier"
        )
        return (
            lookup_join(
                running_max_df,
                state_df,
                CONNECTION_KEY,
                ["line_id"],
                key_source=reports_df,
            )
            .withColumn("previous", greatest("earlier", "stored"))
            .filter("report.at > previous.at AND report.works != previous.works")
            .selectExpr(
                *CONNECTION_KEY,
                "report.at AS changed_at",
                "previous.at AS previous_at",
                "IF(report.works, 'up', 'down') AS alert",
                "line_id",
            )
        )


def _status_report_struct() -> Column:
    """Build a status struct that sorts highest for the latest timestamp, then the earliest line."""
    return expr(
        "struct(date_last_status_update AS at, ~line_id AS earliness, is_operational AS works)"
    )

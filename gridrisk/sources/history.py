"""Status history storage: an append-only table partitioned by scoring date."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridrisk.functions.times import as_utc, get_max_timestamp, utc_date
from gridrisk.operators.joins import null_safe_join
from gridrisk.operators.skew import compute_task_count
from gridrisk.schemas import CONNECTION_KEY, HISTORY
from gridrisk.sources.batches import BatchStore


class HistoryTable:
    """Scored rows of all runs. Appends are atomic."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._batches = BatchStore(spark, root, HISTORY)

    def partitions(self) -> list[tuple[int, str]]:
        """List the stored (batch ID, date) partitions, oldest first."""
        return self._batches.partitions("scored_date")

    def last_scored_at(self) -> datetime | None:
        """Return the latest ``scored_at``, scanning only the latest date's partitions."""
        if not (partitions := self.partitions()):
            return None
        latest_date = max(day for _, day in partitions)
        return get_max_timestamp(self._on_dates({latest_date}), "scored_at")

    def append_newer(
        self,
        scored_df: DataFrame,
        several_runs: bool = False,
        size_source: DataFrame | None = None,
    ) -> int:
        """Append the rows scored after the latest stored run, or all rows if the table is empty.

        With ``several_runs``, rows are range-partitioned by run so that not every task writes every
        date, and large runs are split by zone to bound task size. If ``scored_df`` is expensive to
        count, pass its input as ``size_source``. Returns the batch ID.
        """
        if (watermark := self.last_scored_at()) is not None:
            scored_df = scored_df.filter(col("scored_at") > watermark)
        if several_runs:
            num_partitions = compute_task_count(
                scored_df if size_source is None else size_source
            )
            range_columns = ["scored_at", "weather_zone_id", *CONNECTION_KEY]
            scored_df = scored_df.repartitionByRange(num_partitions, *range_columns)
        return self._write(scored_df)

    def append_missing(self, scored_df: DataFrame, runs: Collection[datetime]) -> None:
        """Append the rows of the given runs, old or new, whose keys are not yet in the table.

        Rows are not repartitioned, so each task writes a file per date: pass only a few runs.
        """
        join_keys = [*CONNECTION_KEY, "scored_at"]
        existing_df = self._on_dates(
            {as_utc(run).date().isoformat() for run in runs}
        ).select(*join_keys)
        missing_df = null_safe_join(scored_df, existing_df, join_keys, "left_anti")
        self._write(missing_df)

    def read(self) -> DataFrame:
        """Return the whole history."""
        return self._batches.read()

    def _write(self, scored_df: DataFrame) -> int:
        # The write sorts by date anyway. Adding the zone compresses its repeated ID and weather.
        dated_df = scored_df.withColumn("scored_date", utc_date("scored_at"))
        sorted_df = dated_df.sortWithinPartitions(
            "scored_date", "weather_zone_id", "station_id"
        )
        return self._batches.write(sorted_df, scored_date=col("scored_date"))

    def _on_dates(self, dates: Collection[str]) -> DataFrame:
        partitions = [
            (batch_id, day) for batch_id, day in self.partitions() if day in dates
        ]
        return self._batches.read_partitions("scored_date", partitions)

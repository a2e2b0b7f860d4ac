"""Parquet tables written in numbered batches, which makes every write idempotent."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from gridrisk.operators.joins import null_safe_join
from gridrisk.operators.latest import top_n_per_key
from gridrisk.session import create_literal_df
from gridrisk.sources.files import FileStore

# Partition directories, identified by (batch ID, partition value).
BatchPaths = list[tuple[int, str]]

_BUCKET_COLUMN = "bucket"


class BatchStore:
    """Write-once ``batch=<id>`` directories under one root, visible only after commit."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.files = FileStore(spark)

    def path(self, batch_id: int) -> str:
        """Return the directory of a batch."""
        return f"{self.root}/batch={batch_id}"

    def numbers(self) -> list[int]:
        """List the committed batch IDs, oldest first."""
        batch_dirs = self.files.complete_folders(f"{self.root}/batch=*")
        return sorted(int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs)

    def next_number(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.numbers(), default=-1) + 1

    def write(
        self, df: DataFrame, batch_id: int | None = None, **partitions: Column
    ) -> int:
        """Write ``df`` as the given batch, by default the next one, and return its ID.

        Keyword arguments map partition column names to the expressions that compute them.
        """
        if batch_id is None:
            batch_id = self.next_number()
        output_df = df.withColumns(partitions).selectExpr(
            *self.schema.names, *partitions
        )
        writer = output_df.write.format("parquet").partitionBy(*partitions)
        self.files.write_once(writer, self.path(batch_id))
        return batch_id

    def adopt(self, staging_dir: str, batch_id: int) -> None:
        """Commit a fully written staging directory as the given batch, unless already committed.

        A missing staging directory produces an empty batch.
        """
        if not self.files.is_complete(self.path(batch_id)):
            self.files.publish(staging_dir, self.path(batch_id))
            self.files.mark_complete(self.path(batch_id))

    def partitions(self, column: str) -> BatchPaths:
        """List (batch ID, value) for the ``column=<value>`` partitions of committed batches."""
        committed = set(self.numbers())
        paths = self.files.glob(f"{self.root}/batch=*/{column}=*")
        dirs = (path.split("/")[-2:] for path in paths)
        parsed = (
            (int(batch.partition("=")[2]), part.partition("=")[2])
            for batch, part in dirs
        )
        return sorted(
            (batch_id, value) for batch_id, value in parsed if batch_id in committed
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, by default all committed ones."""
        return self.read_numbered(batch_ids).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like ``read``, with each row's batch ID in a trailing ``batch`` column."""
        selected_ids = self.numbers() if batch_ids is None else batch_ids
        return self._scan([self.path(batch_id) for batch_id in selected_ids])

    def read_partitions(
        self, column: str, partitions: Sequence[tuple[int, str]]
    ) -> DataFrame:
        """Read the given (batch ID, value) partitions, including the ``batch`` column."""
        return self._scan(
            [f"{self.path(n)}/{column}={value}" for n, value in partitions]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        read_schema = StructType(
            [*self.schema.fields, StructField("batch", LongType())]
        )
        if not paths:
            return create_literal_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.root)
        return reader.parquet(*paths).selectExpr(*read_schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the input size.

    Rows are hash-partitioned into ``buckets`` directories on ``bucket_by``, a subset of the key, so
    key lookups scan only the matching buckets. Upserts are append-only. Reads deduplicate by taking
    each key's first row in ``order``, breaking ties by latest batch. Once a bucket accumulates
    ``max_batches`` batches, it is compacted into a snapshot. Compaction is staggered across buckets
    so that no upsert rewrites the whole table. The bucket count is fixed at table creation and
    defaults to one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[Column] = (),
        max_batches: int = 16,
        buckets: int | None = None,
        bucket_by: Sequence[str] | None = None,
    ):
        self._changes = BatchStore(spark, f"{root}/changes", schema)
        self._snapshots = BatchStore(spark, f"{root}/snapshots", schema)
        self._keys = keys
        self._order = order
        self._max_batches = max_batches
        file_store = self._changes.files
        config_path = f"{root}/buckets"
        if not file_store.exists(config_path):
            file_store.write_text(
                config_path, str(buckets or spark.sparkContext.defaultParallelism)
            )
        self._buckets = int(file_store.read_text(config_path))
        self._bucket = pmod(xxhash64(*bucket_by or keys), lit(self._buckets))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying a batch is a no-op."""
        batch_id = self._write(self._changes, df, batch_id)
        batch_counts = Counter(bucket for _, bucket in self._live_parts()[1])
        candidates = batch_counts.most_common(
            math.ceil(self._buckets / self._max_batches)
        )
        if to_compact := {
            bucket for bucket, count in candidates if count >= self._max_batches
        }:
            self._write(
                self._snapshots, self._current(*self._live_parts(to_compact)), batch_id
            )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the keys in ``only``."""
        return self._current(*self._live_parts(self._buckets_of(only)), only)

    def offered(self, batch_id: int) -> DataFrame:
        """Return all rows of one upsert batch, including those that deduplication discards."""
        return self._changes.read([batch_id])

    def candidates(self, near: DataFrame | None = None) -> DataFrame:
        """Scan rows before deduplication, optionally pruned to the buckets of ``near``."""
        return self._stored(*self._live_parts(self._buckets_of(near))).drop("batch")

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by each bucket's latest snapshot."""
        latest_snapshots = self._newest_snapshots()
        return [
            f"{store.path(batch_id)}/{_BUCKET_COLUMN}={bucket}"
            for store in (self._changes, self._snapshots)
            for batch_id, bucket in store.partitions(_BUCKET_COLUMN)
            if batch_id < latest_snapshots.get(bucket, -1)
        ]

    def _write(self, store: BatchStore, df: DataFrame, batch_id: int | None) -> int:
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return store.write(
            bucketed_df, batch_id, **{_BUCKET_COLUMN: col(_BUCKET_COLUMN)}
        )

    def _buckets_of(self, df: DataFrame | None) -> set[str] | None:
        if df is None:
            return None
        return {
            str(bucket) for (bucket,) in df.select(self._bucket).distinct().collect()
        }

    def _current(
        self, snapshots: BatchPaths, changes: BatchPaths, only: DataFrame | None = None
    ) -> DataFrame:
        df = self._stored(snapshots, changes)
        if only is not None:
            keys_df = only.select(*self._keys).distinct()
            df = null_safe_join(df, keys_df, self._keys, "left_semi")
        buckets = [bucket for _, bucket in snapshots + changes]
        if len(set(buckets)) < len(buckets):
            df = top_n_per_key(df, self._keys, [*self._order, desc("batch")])
        return df.drop("batch")

    def _stored(self, snapshots: BatchPaths, changes: BatchPaths) -> DataFrame:
        df = self._changes.read_partitions(_BUCKET_COLUMN, changes)
        if snapshots:
            df = df.union(self._snapshots.read_partitions(_BUCKET_COLUMN, snapshots))
        return df

    def _newest_snapshots(self) -> dict[str, int]:
        return {
            bucket: batch_id
            for batch_id, bucket in self._snapshots.partitions(_BUCKET_COLUMN)
        }

    def _live_parts(
        self, buckets: set[str] | None = None
    ) -> tuple[BatchPaths, BatchPaths]:
        """Return each bucket's latest snapshot and the change batches written after it."""
        latest, selected = self._newest_snapshots(), buckets
        if buckets is None:
            selected = set(map(str, range(self._buckets)))
        changes = [
            (batch_id, bucket)
            for batch_id, bucket in self._changes.partitions(_BUCKET_COLUMN)
            if bucket in selected and batch_id > latest.get(bucket, -1)
        ]
        return [
            (latest[bucket], bucket) for bucket in sorted(selected & latest.keys())
        ], changes

"""Shared streaming utilities: file sources, query lifecycle and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridrisk.operators.skew import estimated_bytes
from gridrisk.session import run_concurrently
from gridrisk.sources.files import FileStore

# Soft limit on the bytes read from each input per micro-batch.
BYTES_PER_BATCH = 16 << 30

# Minimum number of batches in a replay, regardless of input size.
_MIN_BATCHES = 3


def follow(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, reading each file exactly once."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(folder, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming jobs that store checkpoints, state and output under ``folder``."""

    # Whether the job's result depends on its input arriving in order.
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that processes the input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or availableNow if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def step(self, *streams: DataFrame) -> None:
        """Process one micro-batch, then stop."""
        query = self.start(*streams, every="365 days")
        while not query.awaitTermination(1) and query.lastProgress is None:
            pass
        query.stop()

    def replay_folders(
        self, paths: Sequence[str], schema: StructType, order_col: str
    ) -> None:
        """Replay stored tables through the job in several batches, restarting partway through.

        Tables are streamed in place if each has enough files and the job accepts unordered input.
        """
        sizes, file_counts = zip(*map(FileStore(self.spark).extent, paths))
        if self.needs_order or min(file_counts) <= _MIN_BATCHES:
            self.replay(
                [self.spark.read.schema(schema).parquet(path) for path in paths],
                order_col,
            )
            return
        limits = [min(BYTES_PER_BATCH, size // _MIN_BATCHES) for size in sizes]
        for run in (self.step, self.catch_up):
            run(
                *(
                    follow(self.spark, path, schema, limit)
                    for path, limit in zip(paths, limits)
                )
            )

    def replay(self, dfs: Sequence[DataFrame], order_col: str) -> None:
        """Replay DataFrames in ``order_col`` order, restarting the query between batches.

        A single pass copies the rows, unchanged, into ``delivery`` partitions of up to roughly
        ``BYTES_PER_BATCH``, which are then moved into the stream's source directory one at a time.
        """
        file_store = FileStore(self.spark)
        num_batches = max(
            _MIN_BATCHES, max(map(estimated_bytes, dfs)) // BYTES_PER_BATCH + 1
        )
        input_dirs = [f"{self.folder}/scratch/input-{i}" for i in range(len(dfs))]

        def stage_input(df: DataFrame, input_dir: str) -> None:
            _assign_delivery_numbers(df, order_col, num_batches).write.partitionBy(
                "delivery"
            ).parquet(f"{input_dir}/due")
            file_store.make_folder(f"{input_dir}/inbox")

        run_concurrently(
            self.spark, [partial(stage_input, *args) for args in zip(dfs, input_dirs)]
        )
        streams = [
            follow(self.spark, f"{input_dir}/inbox", df.schema, bytes_per_batch=2**62)
            for df, input_dir in zip(dfs, input_dirs)
        ]
        for partition in (f"delivery={i}" for i in range(num_batches)):
            for input_dir in input_dirs:
                file_store.publish(
                    f"{input_dir}/due/{partition}", f"{input_dir}/inbox/{partition}"
                )
            self.catch_up(*streams)


def _assign_delivery_numbers(
    df: DataFrame, order_col: str, num_batches: int
) -> DataFrame:
    """Bucket rows into deliveries by approximate quantiles of the non-null column ``order_col``."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    upper_bounds = df.agg(
        percentile_approx(order_col, percentiles, 30 * num_batches)
    ).scalar()
    delivery = F.size(F.filter("_ends", lambda bound: bound < col(order_col)))
    return (
        df.withColumn("_ends", upper_bounds)
        .withColumn("delivery", delivery)
        .drop("_ends")
    )

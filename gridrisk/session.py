"""SparkSession setup, shared working directories and related utilities."""

import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance settings that can be applied to a running session. They do not affect results.
TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default, INT96, has no statistics, so timestamp filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Whole-stage codegen on full station rows emits one huge method the JVM compiles very slowly.
    "spark.sql.codegen.maxFields": "24",
    # A scan that shuffles into over 200 partitions holds its whole split in memory, uncompressed.
    # Spark's default of 128 MB is about 15 million rows of cleaned runs, or 1.5 GB in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
}

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # These two settings let micro-batches and repeated jobs reuse Spark's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Set this to 'false' to disable both ``TUNING_CONFIG`` and per-job overrides for a session.
TUNING_ENABLED_KEY = "spark.gridrisk.tuning.enabled"

_SPLITS_PER_CORE = 12
_OPEN_FILES_PER_TASK = 64
_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_config_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, which ``settings`` may override."""
    builder = SparkSession.builder.appName("gridrisk")
    if master:
        builder = builder.master(master)
    return apply_tuning(
        builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    )


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_CONFIG`` unless tuning is disabled, preserving explicitly set values."""
    if not _is_tuning_enabled(spark):
        return spark
    # Local files are cheap to open, so even small ones can be split across cores.
    local_config = (
        {"spark.sql.files.openCostInBytes": "512k"} if _is_local(spark) else {}
    )
    for key, value in (TUNING_CONFIG | local_config).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use more input splits for jobs that scan one time range of a time-ordered table.

    With one split per core, only one or two cores would process that range. Tables larger than a
    few hundred megabytes per core use the session's maximum split size regardless.
    """
    min_partitions = spark.sparkContext.defaultParallelism * _SPLITS_PER_CORE
    return _override_config(spark, "spark.sql.files.minPartitionNum", min_partitions)


def use_concurrent_writers(
    spark: SparkSession, max_open_files: int = _OPEN_FILES_PER_TASK
) -> AbstractContextManager[None]:
    """Let each task keep one file open per output partition to avoid sorting and spilling.

    A task that reaches ``max_open_files`` sorts its remaining rows. The default suits text writers,
    which buffer little; Parquet writers buffer encoded rows, so use a lower limit for them.
    """
    return _override_config(
        spark, "spark.sql.maxConcurrentOutputFileWriters", max_open_files
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder, visible to every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may go without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridrisk-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``frame`` by writing it to storage that survives executor loss.

    Tables go under ``scratch/`` in the shared directory, so a retention policy can target them
    separately from results.
    """
    return write_and_read_back(
        frame, new_work_path(frame.sparkSession, f"scratch/{prefix}")
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def runs_in_tasks[Function: Callable](function: Function) -> Function:
    """Register the function's module for pickling by value, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


@contextmanager
def _override_config(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a config value, unless the user has set it or disabled tuning.

    The override is reference-counted across concurrent jobs, and the last to finish unsets it.
    """
    ref_key = (spark, key)
    with _config_lock:
        should_override = ref_key in _config_ref_counts or (
            _is_tuning_enabled(spark) and not spark.conf.get(key, None)
        )
        if should_override:
            spark.conf.set(key, value)
            _config_ref_counts[ref_key] += 1
    if not should_override:
        yield
        return
    try:
        yield
    finally:
        with _config_lock:
            _config_ref_counts[ref_key] -= 1
            if not _config_ref_counts[ref_key]:
                del _config_ref_counts[ref_key]
                spark.conf.unset(key)


def _is_tuning_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(TUNING_ENABLED_KEY, "true").lower() != "false"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")

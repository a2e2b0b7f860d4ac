"""Hot key detection and key salting for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    rand,
    when,
    xxhash64,
)

from gridrisk.session import create_literal_df

SALT_COLUMN = "_salt"

# Session config key and default for the target number of rows per task in a large shuffle.
ROWS_PER_TASK_CONF = "spark.gridrisk.shuffle.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Hot keys are detected from a sample. This affects partitioning only, never which rows are kept.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 20
_SALT_BUCKETS_PER_PARTITION = 4

# A table profile omits keys with so few rows that this many of them fit in one task.
_SMALL_KEYS_PER_TASK = 64


class TableProfile:
    """A table's row count and sampled key frequencies for several key sets, computed in one scan.

    Pass it instead of the table to ``compute_task_count`` and hot key detection to avoid a scan in
    each. As with hot keys, the number of keys retained is bounded by the number of tasks.
    """

    def __init__(self, df: DataFrame, *choices: Sequence[str]):
        self.sparkSession = spark = df.sparkSession
        hashes = array(*(xxhash64(*keys) for keys in choices))
        # Unsampled rows form a single group with a null ``pos``.
        hashes_df = df.select(
            when(rand(seed=0) < _SAMPLE_FRACTION, hashes).alias("hashes")
        )
        counts_df = (
            hashes_df.select(posexplode_outer("hashes")).groupBy("pos", "col").count()
        )
        sample_size = counts_df.agg(expr("sum(IF(pos = 0, count, 0))")).scalar()
        min_tasks = _get_partition_count(spark, spark.sparkContext.defaultParallelism)
        samples_per_task = least(
            sample_size / min_tasks, lit(_get_rows_per_task(spark) * _SAMPLE_FRACTION)
        )
        threshold = greatest(
            samples_per_task / _SMALL_KEYS_PER_TASK, lit(_MIN_SAMPLED_ROWS)
        )
        frequent_keys_df = counts_df.filter(
            isnull("pos") | (col("count") > threshold)
        ).select("*", sample_size)

        self._probed = self._unprobed = 0
        self._counts = {tuple(keys): {} for keys in choices}
        for key_set_index, key_hash, count, total_sampled in frequent_keys_df.collect():
            if key_set_index is None:
                self._probed = total_sampled
                self._unprobed = count
            else:
                self._counts[tuple(choices[key_set_index])][key_hash] = count

    def count(self) -> int:
        """Return the number of rows in the table."""
        return self._probed + self._unprobed

    def shares(self, keys: Sequence[str], num_buckets: int) -> dict[int, int]:
        """Return the salt bucket count by key hash, for keys filling more than one of ``num_buckets``."""
        bucket_size = max(self._probed / num_buckets, _MIN_SAMPLED_ROWS)
        counts = self._counts[tuple(keys)].items()
        return {
            key_hash: math.ceil(count / bucket_size)
            for key_hash, count in counts
            if count > bucket_size
        }


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within the session's broadcast threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Count the rows of ``df`` and return whether they fit in a single task."""
    return df.count() <= _get_rows_per_task(df.sparkSession)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` without scanning it."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def compute_task_count(*tables: DataFrame | TableProfile) -> int:
    """Count the rows of ``tables`` and return a shuffle task count that bounds the rows per task.

    Spark sizes tasks by compressed bytes. Rows that repeat across runs compress so well that one
    task can receive millions of them, which take gigabytes to hash or sort.
    """
    spark = tables[0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    row_count = sum(table.count() for table in tables)
    return cores * (row_count // (cores * _get_rows_per_task(spark)) + 1)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, None) or _DEFAULT_ROWS_PER_TASK)


def _get_partition_count(spark: SparkSession, num_tasks: int) -> int:
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def pre_deduplicate(df: DataFrame, keys: Sequence[str], among: Column) -> DataFrame:
    """Deduplicate the rows matching ``among`` ahead of a shuffle, and pass all others through."""
    return df.filter(~among).unionByName(df.filter(among).dropDuplicates(list(keys)))


def pre_deduplicate_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    num_tasks: int,
    profile: TableProfile | None = None,
) -> DataFrame:
    """Deduplicate only the groups that would skew a shuffle into ``num_tasks`` tasks.

    Passing a ``profile`` of ``df`` by ``group_keys`` avoids a scan to find those groups.
    """
    if hot_keys := find_hot_keys(profile or df, group_keys, num_tasks):
        return pre_deduplicate(df, keys, among=xxhash64(*group_keys).isin(*hot_keys))
    return df


def find_hot_keys(
    table: DataFrame | TableProfile, keys: Sequence[str], num_tasks: int = 0
) -> dict[int, int]:
    """Find the keys that exceed one salt bucket, which is a quarter of a shuffle partition.

    Returns a mapping of key hash to bucket count. There cannot be more hot keys than buckets, so
    the result size is bounded by the partition count rather than the data volume. Set ``num_tasks``
    to the partition count if the shuffle uses more partitions than the session default.
    """
    return _find_hot_keys_per_key_set(table, [keys], num_tasks)[0]


def _find_hot_keys_per_key_set(
    table: DataFrame | TableProfile,
    choices: Sequence[Sequence[str]],
    num_tasks: int = 0,
) -> list[dict[int, int]]:
    """Find the hot keys for each key set in ``choices``, using one scan or an existing profile."""
    num_buckets = (
        _get_partition_count(table.sparkSession, num_tasks)
        * _SALT_BUCKETS_PER_PARTITION
    )
    if isinstance(table, TableProfile):
        return [table.shares(keys, num_buckets) for keys in choices]
    hashes = array(*(xxhash64(*keys) for keys in choices))
    sample_df = table.select(hashes.alias("hashes")).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = (
        sample_df.select(posexplode_outer("hashes")).groupBy("pos", "col").count()
    )
    mean_bucket_size = F.sum("count") / len(choices) / num_buckets
    bucket_size = counts_df.agg(
        greatest(mean_bucket_size, lit(_MIN_SAMPLED_ROWS))
    ).scalar()
    bucket_counts_df = counts_df.select(
        "pos", "col", ceil(col("count") / bucket_size).alias("shares")
    )
    hot_keys = [{} for _ in choices]
    for key_set_index, key_hash, count in bucket_counts_df.filter(
        "shares > 1"
    ).collect():
        hot_keys[key_set_index][key_hash] = count
    return hot_keys


class KeySalter:
    """Splits each hot key of a table into salt buckets. The number of hot keys is bounded.

    ``has_masses`` indicates whether any combination of ``keys`` and ``salt_columns`` is still hot,
    and ``is_in_mass`` matches those heavily duplicated rows. See ``find_hot_keys`` for ``num_tasks``.
    """

    def __init__(
        self,
        table: DataFrame | TableProfile,
        keys: Sequence[str],
        salt_columns: Sequence[str] = (),
        num_tasks: int = 0,
    ):
        key_sets = [keys, [*keys, *salt_columns]] if salt_columns else [keys]
        salt_counts, *hot_duplicates = _find_hot_keys_per_key_set(
            table, key_sets, num_tasks
        )
        schema = "_hot_key bigint, _salts bigint"
        self._hot_keys = create_literal_df(
            table.sparkSession, salt_counts.items(), schema
        )
        self._key_hash = xxhash64(*keys)
        self.has_masses = any(hot_duplicates)
        self.is_in_mass = xxhash64(*keys, *salt_columns).isin(
            [key for hashes in hot_duplicates for key in hashes]
        )

    def scatter(self, df: DataFrame, salt_columns: Sequence[Column | str]) -> DataFrame:
        """Assign each row one of its key's salts. The salt is a hash, so it is stable on task retry."""
        return self._salted(
            df, pmod(xxhash64(*salt_columns), expr("coalesce(_salts, 1)"))
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._salted(
            lookup_df, expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        )

    def _salted(self, frame: DataFrame, salt: Column) -> DataFrame:
        is_hot = self._key_hash == col("_hot_key")
        joined_df = frame.join(broadcast(self._hot_keys), is_hot, "left")
        return joined_df.withColumn(SALT_COLUMN, salt).drop("_hot_key", "_salts")

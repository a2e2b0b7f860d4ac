"""Joins against a lookup side that has few rows per key, while the other side may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    last,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gridrisk.operators.latest import top_n_per_key
from gridrisk.operators.skew import (
    SALT_COLUMN,
    TableProfile,
    KeySalter,
    pre_deduplicate,
    pre_deduplicate_skewed_groups,
    fits_broadcast,
    compute_task_count,
)

# Several salt buckets can hash to the same task. Smaller buckets keep such tasks near the mean size.
_SALT_REFINEMENT_FACTOR = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    scatter_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``df``, broadcasting it if small and salting the keys otherwise.

    The salt is derived from ``scatter_by``, whose columns should vary within a key. If ``df`` comes
    from an expensive deduplication, pass its input as ``key_source`` to detect hot keys there.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    salter = (
        KeySalter(df, keys, scatter_by)
        if key_source is None
        else KeySalter(key_source, keys)
    )
    if salter.has_masses:
        # No column distinguishes duplicate rows, so also salt by input partition ID.
        scatter_by = [*scatter_by, spark_partition_id()]
    salted_df = salter.scatter(df, scatter_by)
    return salted_df.join(
        salter.replicate(lookup_df), [*keys, SALT_COLUMN], "left"
    ).drop(SALT_COLUMN)


def deduplicate_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    dedup_columns: Sequence[str],
) -> DataFrame:
    """Deduplicate ``df`` on ``keys`` and ``dedup_columns``, then left-join a large ``lookup_df``.

    Duplicates share a salted key, so deduplication and the join need only one shuffle and one sort,
    in tasks of bounded size. Only heavily duplicated rows take an extra shuffle, with map-side
    deduplication before it. ``lookup_df`` is deduplicated in the same way.
    """
    profile = TableProfile(df, keys, [*keys, *dedup_columns])
    lookup_profile = TableProfile(lookup_df, keys)
    num_tasks = compute_task_count(profile, lookup_profile)
    salter = KeySalter(
        profile, keys, dedup_columns, num_tasks * _SALT_REFINEMENT_FACTOR
    )
    # Spark normalizes double keys and then no longer recognises their partitioning, so join on their
    # hashes. The hash of a single double is collision-free, and the same for 0.0 and -0.0.
    hashed_keys = {
        f"_{key}": when(isnotnull(key), xxhash64(key))
        for key, dtype in df.select(*keys).dtypes
        if dtype == "double"
    }
    join_keys = [
        *(key for key in keys if f"_{key}" not in hashed_keys),
        *hashed_keys,
        SALT_COLUMN,
    ]
    salted_df = salter.scatter(df, dedup_columns).withColumns(hashed_keys)
    if salter.has_masses:
        salted_df = pre_deduplicate(
            salted_df, [*join_keys, *dedup_columns], among=salter.is_in_mass
        )
    lookup_df = pre_deduplicate_skewed_groups(
        lookup_df, lookup_df.columns, keys, num_tasks, lookup_profile
    )
    replicated_df = (
        salter.replicate(lookup_df)
        .withColumns(hashed_keys)
        .drop(*(name[1:] for name in hashed_keys))
    )
    payload_types = {
        name: dtype for name, dtype in replicated_df.dtypes if name not in join_keys
    }
    left_df = _sort_and_deduplicate(salted_df, join_keys, dedup_columns, num_tasks)
    right_df = _sort_and_deduplicate(
        replicated_df, join_keys, list(payload_types), num_tasks
    )
    # Duplicates may differ in the sign of a zero. Adding 0.0 normalizes -0.0 for a deterministic result.
    right_df = right_df.withColumns(
        {
            name: col(name) + 0.0
            for name, dtype in payload_types.items()
            if dtype == "double"
        }
    )
    # Without the hint, Spark would broadcast a lookup with many rows if they compress well.
    return left_df.join(right_df.hint("merge"), join_keys, "left").drop(
        *hashed_keys, SALT_COLUMN
    )


def _sort_and_deduplicate(
    df: DataFrame, keys: Sequence[str], dedup_columns: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition by ``keys`` and deduplicate using the sort that a sort-merge join needs anyway.

    ``dropDuplicates`` would keep two more copies of each task's rows in hash tables.
    """
    return top_n_per_key(
        df.repartition(num_tasks, *keys), [*keys, *dedup_columns], order=keys[:1]
    )


def as_of_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    at: str,
    known_from: Sequence[str],
    scatter_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest ``lookup_df`` row for its key as of the time in column ``at``.

    ``known_from`` lists the lookup's time column followed by any tie-breakers, where the greatest
    value wins. Keys and times must not be null. Both sides are unioned and sorted once per salted
    key, which avoids join fan-out.
    """
    salter = KeySalter(df if key_source is None else key_source, keys)
    payload_columns = [name for name in lookup_df.columns if name not in keys]
    left_df = salter.scatter(df, scatter_by).withColumn("_at", col(at))
    right_df = salter.replicate(lookup_df).select(
        *keys,
        SALT_COLUMN,
        col(known_from[0]).alias("_at"),
        struct(*payload_columns).alias("_answer"),
    )
    is_left_row = isnull("_answer")
    as_of_window = (
        Window.partitionBy(*keys, SALT_COLUMN)
        .orderBy("_at", is_left_row, *(f"_answer.{name}" for name in known_from[1:]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .withColumn("_match", last("_answer", ignorenulls=True).over(as_of_window))
        .filter(is_left_row)
        .select(*df.columns, "_match.*")
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )

"""Deduplication and top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from gridrisk.operators.skew import (
    pre_deduplicate_skewed_groups,
    fits_broadcast,
    compute_task_count,
)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order``. Null keys are treated as equal.

    Spark applies the limit within each input partition before shuffling, so even a heavily skewed
    key sends only ``n`` rows per partition to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, preparing the result for windows partitioned by ``group_keys``.

    ``group_keys`` is a subset of ``keys``. A large table is repartitioned by group into tasks of
    bounded size, so the windows need no second shuffle. Skewed groups are deduplicated first, which
    is safe however many duplicates a row has.
    """
    num_tasks = compute_task_count(df)
    # A small size does not imply few rows: some snapshot columns compress to under a byte per row.
    if (
        num_tasks > df.sparkSession.sparkContext.defaultParallelism
        or not fits_broadcast(df)
    ):
        df = pre_deduplicate_skewed_groups(df, keys, group_keys, num_tasks).repartition(
            num_tasks, *group_keys
        )
    return df.dropDuplicates(list(keys))


def latest_first_order(*columns: str) -> list[Column]:
    """Return descending sort expressions for ``columns``, with nulls last."""
    return [desc_nulls_last(name) for name in columns]

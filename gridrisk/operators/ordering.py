"""Order-dependent operators that never shuffle all rows of a key into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from gridrisk.operators.joins import lookup_join
from gridrisk.session import materialize

# A 64-bit position is split into three levels, so no window ever spans more than 2**23 rows.
_BLOCK_BITS = (18, 23)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = _BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over the key's rows with a lower ``position_col``.

    Positions must be integers, unique within a key, and keys must not be null. A running maximum
    is computed within each block of adjacent positions, then recursively across the block maxima.
    ``df`` is read twice, so it should be materialized or cached.
    """

    def preceding_max(*partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(position_col)
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    if not block_bits:
        return df.withColumn(output_col, preceding_max(*keys))
    block_col = f"_block_{len(block_bits)}"
    carry_col = f"_carried_{len(block_bits)}"
    blocks_df = df.withColumn(block_col, shiftright(position_col, block_bits[0]))
    block_max_df = blocks_df.groupBy(*keys, block_col).agg(
        F.max(value_col).alias(value_col)
    )
    carry_df = with_preceding_max(
        block_max_df, keys, block_col, value_col, carry_col, block_bits[1:]
    ).drop(value_col)
    return (
        blocks_df.withColumn(output_col, preceding_max(*keys, block_col))
        .join(carry_df, [*keys, block_col])
        .select(*df.columns, greatest(output_col, carry_col).alias(output_col))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each key, sorted by ``order``.

    Rows are split into evenly sized range partitions. Each is numbered independently and offset by
    the row counts of the preceding ones. Keys must not be null. The partitions are materialized
    first because their boundaries may change between evaluations.
    """
    sorted_df = df.orderBy(*keys, *order).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "ranges")
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(*keys).orderBy("_range")
    )
    offsets_df = sorted_df.groupBy(*keys, "_range").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    joined_df = lookup_join(
        sorted_df, materialize(offsets_df, "shifts"), [*keys, "_range"], ["_serial"]
    )
    return joined_df.selectExpr(*df.columns, f"_serial + _shift AS {output_col}")


def balanced_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, breaking ties by input partition so that equal values can span many tasks."""
    return (
        df.withColumn("_tie", spark_partition_id()).orderBy(*order, "_tie").drop("_tie")
    )

"""Compact the raw layer, which every cleaning run rereads, without changing the cleaned output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, octet_length, xxhash64

from gridrisk.functions.times import utc_date
from gridrisk.operators.latest import top_n_per_key
from gridrisk.plans.cleaning import filter_data_lines, is_data_file

_PARTITION_COLUMNS = ["source", "landed_date"]


def compact_lines(lines: DataFrame, target_path: str) -> DataFrame:
    """Write deduplicated data lines, partitioned by source and date, and read them back.

    Blank lines are dropped. Among duplicates within a partition, the last line is kept, matching
    the tie-break used in cleaning. The input is not modified, and ``target_path`` must not exist.
    """
    dated_lines = filter_data_lines(lines).withColumn(
        "landed_date", utc_date("landed_at")
    )
    # Sort by the hash first, so long strings are compared only when their hashes match.
    dedup_keys = [xxhash64("raw_text"), *_PARTITION_COLUMNS, "raw_text"]
    compacted = top_n_per_key(dated_lines, dedup_keys, [desc("line_id")])
    compacted.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(target_path)
    return lines.sparkSession.read.schema(compacted.schema).parquet(target_path)


def compute_compaction_savings(lines: DataFrame, compacted: DataFrame) -> DataFrame:
    """Compare input file and line counts with output line and byte counts, per source and date."""
    before = (
        lines.filter(is_data_file())
        .groupBy("source", utc_date("landed_at").alias("landed_date"))
        .agg(count_distinct("file_key").alias("files_in"), count("*").alias("lines_in"))
    )
    after = compacted.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("lines_out"),
        F.sum(octet_length("raw_text")).alias("bytes_out"),
    )
    return before.join(after, _PARTITION_COLUMNS, "left").fillna(
        0, ["lines_out", "bytes_out"]
    )

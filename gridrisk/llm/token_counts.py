"""Count the tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
split into blocks that tasks scan independently. A prefix scan over one summary row per block then
gives each block the number of preceding documents and the offset where the last one ended, so
neither a file nor a document has to fit in a single task.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
)

from gridrisk.session import materialize, runs_in_tasks
from gridrisk.sources.files import FileStore

# Hadoop-to-Arrow URI scheme mapping for filesystems that support byte-range reads from tasks.
_RANGE_READ_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}
_BLOCKS_PER_TASK = 32
_DOCUMENT_ENDS_SCHEMA = (
    "path string, file_tokens bigint, block bigint, ends array<bigint>"
)


def compute_document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return (path, document, start, n_tokens, terminated) for the files under ``path``.

    ``document`` is the zero-based index within the file, ``start`` is the offset of its first
    token, and ``n_tokens`` excludes the separator. ``token_type`` is a NumPy dtype. Consecutive
    separators produce an empty document. Tokens after a file's last separator form a document with
    ``terminated`` set to false. Empty files produce no rows, and a trailing partial token is
    ignored.
    """
    ends = _find_separators_by_block(
        spark, path, separator, np.dtype(token_type), block_tokens
    )
    ends = materialize(ends, "separators")
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = ends.selectExpr(
        "path", "block", "size(ends) AS ended", "array_max(ends) AS last"
    )
    block_offsets = summaries.select(
        "path",
        "block",
        coalesce(F.sum("ended").over(preceding_window), lit(0)).alias("ended_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("previous_end"),
    )
    boundaries = arrays_zip(
        array_prepend("ends", col("previous_end")).alias("after"), "ends"
    )
    return (
        ends.join(block_offsets, ["path", "block"])
        .select(
            "path",
            "file_tokens",
            "ended_before",
            posexplode(boundaries).alias("place", "pair"),
        )
        .filter("pair.ends IS NOT NULL")
        .selectExpr(
            "path",
            "ended_before + place AS document",
            "pair.after + 1 AS start",
            "pair.ends - pair.after - 1 AS n_tokens",
            "pair.ends < file_tokens AS terminated",
        )
    )


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path for use in a task."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{_RANGE_READ_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _find_separators_by_block(
    spark: SparkSession, path: str, separator: int, token: np.dtype, block_tokens: int
) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = files.withColumn("file_tokens", expr(f"length div {token.itemsize}"))
    files = files.filter("file_tokens > 0")
    blocks = expr(f"sequence(0L, (file_tokens - 1) div {block_tokens})")
    if FileStore(spark).absolute(path).partition(":")[0] in _RANGE_READ_SCHEMES:
        splits = files.select("path", "file_tokens", explode(blocks).alias("block"))
        num_partitions = max(
            spark.sparkContext.defaultParallelism, splits.count() // _BLOCKS_PER_TASK
        )
        splits = splits.repartition(num_partitions).withColumn("blocks", array("block"))
    else:
        # Only Spark can read this filesystem. It loads whole files, limited to 2 GB each.
        splits = files.select("path", "file_tokens", blocks.alias("blocks"), "content")
    return splits.mapInArrow(
        partial(_scan_blocks, separator, token, block_tokens), _DOCUMENT_ENDS_SCHEMA
    )


@runs_in_tasks
def _scan_blocks(
    separator: int,
    token: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_input_file(row) as file:
            for block in row["blocks"]:
                offset = block * block_tokens
                num_tokens = min(block_tokens, row["file_tokens"] - offset)
                data = file.read_at(
                    num_tokens * token.itemsize, offset * token.itemsize
                )
                tokens = np.frombuffer(data, token, num_tokens)
                ends = np.flatnonzero(tokens == separator) + offset
                if (
                    offset + num_tokens == row["file_tokens"]
                    and tokens[-1] != separator
                ):
                    ends = np.append(ends, row["file_tokens"])
                yield pa.record_batch(
                    {
                        "path": [row["path"]],
                        "file_tokens": [row["file_tokens"]],
                        "block": [block],
                        "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
                    }
                )


def _open_input_file(row: dict) -> pa.NativeFile:
    if "content" in row:
        return pa.BufferReader(row["content"])
    filesystem, path = resolve_arrow_path(row["path"])
    return filesystem.open_input_file(path)

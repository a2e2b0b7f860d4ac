"""Run NumPy code over Arrow batches of text, with memory use independent of partition size."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from math import prod
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this subpackage by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BATCH_BYTES = 1 << 20

_WORD_END = re.compile(r"\S(?=[ \t\n\r])")
_CELLS_PER_STRIPE = 1 << 13


def map_arrow_batches(
    df: DataFrame,
    input_cols: Sequence[str],
    batch_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    carry: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch and return the ``carry`` columns plus those in ``schema``.

    ``batch_fn`` takes one Arrow array per column in ``input_cols`` and returns the ``schema``
    columns keyed by name. The first input is the text, passed about ``batch_bytes`` at a time.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in carry if name.lower() not in added_schema.names
    ]
    arrow_schema = to_arrow_schema(added_schema)
    input_df = select_unique_columns(df, *passthrough_cols, *input_cols)
    column_names = input_df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed = (batch.rename_columns(column_names) for batch in batches)
        for batch in split_batches(renamed, input_cols[0], batch_bytes):
            outputs = batch_fn(*(batch[name] for name in input_cols))
            columns = {name: batch[name] for name in passthrough_cols}
            columns |= {
                field.name: _to_arrow_array(outputs[field.name], field.type)
                for field in arrow_schema
            }
            yield pa.record_batch(columns)

    output_schema = StructType(
        [*(input_df.schema[name] for name in passthrough_cols), *added_schema]
    )
    return input_df.toDF(*(f"c{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, output_schema
    )


def select_unique_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select each named column once, quoting the names to allow special characters."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in dict.fromkeys(names))
    )


def count_cells(
    df: DataFrame,
    input_cols: Sequence[str],
    index_fn: Callable[..., Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Build a fixed-shape histogram of the cell indices that ``index_fn`` yields over all rows.

    ``index_fn`` is called like the ``batch_fn`` of ``map_arrow_batches`` and yields flat indices.
    Each task builds a partial histogram. These are summed in parallel by stripe, and only the
    totals are collected to the driver.
    """
    n_stripes = -(-prod(shape) // _CELLS_PER_STRIPE)

    def compress_counts(histogram: np.ndarray) -> pa.RecordBatch:
        nonzero_stripes = np.flatnonzero(histogram.any(axis=1))
        compressed = [
            pa.compress(histogram[stripe], "zstd", asbytes=True)
            for stripe in nonzero_stripes
        ]
        return pa.record_batch(
            {"stripe": nonzero_stripes, "counts": pa.array(compressed, pa.binary())}
        )

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        histogram = np.zeros((n_stripes, _CELLS_PER_STRIPE), np.int64)
        for batch in batches:
            for stripe, compressed in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                decompressed = pa.decompress(
                    compressed, histogram[stripe].nbytes, "zstd"
                )
                histogram[stripe] += np.frombuffer(decompressed, np.int64)
        return histogram

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = sum_counts([])
        for batch in split_batches(batches, input_cols[0]):
            for indices in index_fn(*batch.columns):
                np.add.at(histogram.reshape(-1), indices, 1)
        yield compress_counts(histogram)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield compress_counts(sum_counts(batches))

    schema = "stripe bigint, counts binary"
    partial_counts = df.select(*input_cols).mapInArrow(count_partition, schema)
    total_counts = (
        partial_counts.repartition("stripe").mapInArrow(merge_counts, schema).toArrow()
    )
    return (
        sum_counts(total_counts.to_batches()).reshape(-1)[: prod(shape)].reshape(shape)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes or list elements of ``column``.

    An oversized row is yielded as its own batch.
    """
    for batch in batches:
        values = batch[column]
        is_list = isinstance(values, pa.ListArray)
        offsets = values.offsets.to_numpy() if is_list else to_utf8_buffers(values)[1]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, int(offsets[start]) + size, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def split_long_text(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Split a batch holding a single long text into chunks of about ``size`` characters.

    Chunks end between a word and the whitespace after it. Other batches are yielded unchanged.
    """
    if len(texts) != 1 or texts.nbytes <= size:
        yield texts
        return
    text, start = texts[0].as_py(), 0
    while start < len(text):
        boundary = _WORD_END.search(text, start + size)
        end = boundary.end() if boundary else len(text)
        yield pa.array([text[start:end]])
        start = end


def to_binary_array(texts: pa.Array) -> pa.LargeBinaryArray:
    """Return texts as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the zero-based offsets that delimit them."""
    texts = to_binary_array(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying the data; the inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )

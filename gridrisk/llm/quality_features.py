"""Extract hashed features for the text and metadata views of the quality classifiers.

The text view covers content: words, stems, and the rates of symbols, uppercase letters and repeated
words. The metadata view covers what a crawl index records: catalogue columns and the page's size,
layout and compressed size. It contains no words or characters from the text.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from gridrisk.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_long_text,
    splitmix64,
)

# Feature families and the number of hash buckets allocated to each.
WORDS, STYLE, METADATA = range(3)
FAMILY_BUCKETS = (1 << 20, 1 << 15, 1 << 17)
NUM_BUCKETS = sum(FAMILY_BUCKETS)

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_STEM_BYTES = 4
# Numeric features are binned on a log scale at each of these resolutions (bins per doubling).
_RESOLUTIONS = (0.5, 2, 8)


def extract_features(
    texts: pa.Array, metadata: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each distinct feature in each document."""
    word_keys, stats = np.zeros(0, np.int64), 0
    for chunk in split_long_text(texts):
        words, chunk_stats = _extract_text_features(chunk)
        word_keys = _deduplicate_keys(np.concatenate([word_keys, words]))
        stats = stats + chunk_stats
    histogram, (words, num_distinct, num_repeats, compressed_size) = (
        stats[:, :256],
        stats[:, 256:].T,
    )

    def count_chars(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    size = histogram.sum(axis=1)
    num_lines = count_chars("\n") + 1
    num_fields = count_chars(string.whitespace) + 1
    char_counts = map(
        count_chars, [*string.punctuation, string.ascii_uppercase, string.digits]
    )
    # Smooth the denominator so that one symbol in a very short text does not produce a high rate.
    rates = [
        count / (words + 10) for count in (*char_counts, num_distinct, num_repeats)
    ]
    layout = [
        size,
        num_lines,
        size / num_lines,
        size / num_fields,
        size / np.maximum(compressed_size, 1),
    ]
    numeric = [_to_float_array(column) for column in metadata if _is_numeric(column)]
    categorical = [column for column in metadata if not _is_numeric(column)]
    key_arrays = [
        word_keys,
        _bin_numeric_features(STYLE, rates),
        _bin_numeric_features(METADATA, layout + numeric),
    ]
    key_arrays += [
        _hash_categorical_features(index, column)
        for index, column in enumerate(categorical)
    ]
    keys = np.concatenate(key_arrays)
    return keys >> 32, keys & 0xFFFFFFFF


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word feature keys and per-text counts that can be summed across chunks."""
    raw = to_binary_array(texts).to_pylist()
    normalized = b"\0%b%b" % (b"\0".join(raw).translate(_NORMALIZATION_TABLE), bytes(8))
    starts, ends = (
        np.flatnonzero(np.diff(np.frombuffer(normalized, np.uint8) != 0))
        .reshape(-1, 2)
        .T
    )
    word_counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in raw]))
    )
    rows = np.repeat(np.arange(len(raw)), word_counts)
    lengths = ends - starts

    # Hash each word by its length and its first and last eight bytes.
    byte_windows = np.ndarray(
        len(normalized) - 8, "<u8", normalized, offset=1, strides=1
    )
    byte_masks = np.array([256**count - 1 for count in range(9)], np.uint64)
    prefixes = byte_windows[starts] & byte_masks.take(lengths, mode="clip")
    hashes = prefixes.copy()
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] ^= splitmix64(
        byte_windows[ends[long_words] - 8] + lengths[long_words].astype(np.uint64)
    )
    keys = _keys(WORDS, rows, hashes)
    stem_indices = np.flatnonzero(lengths > _STEM_BYTES)
    stem_keys = _keys(
        WORDS, rows[stem_indices], prefixes[stem_indices] | ~byte_masks[_STEM_BYTES]
    )
    distinct_keys = _deduplicate_keys(keys)

    codec = pa.Codec("zstd", 1)
    stats = [
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in raw],
        word_counts,
        np.bincount(distinct_keys >> 32, minlength=len(raw)),
        np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=len(raw)),
        [len(codec.compress(text)) for text in raw],
    ]
    return np.concatenate([distinct_keys, stem_keys]), np.column_stack(stats)


def _bin_numeric_features(family: int, features: Sequence[np.ndarray]) -> np.ndarray:
    matrix = np.column_stack(features)
    rows, cols = np.nonzero(np.isfinite(matrix) & (matrix > 0))
    bins = np.floor(np.outer(_RESOLUTIONS, np.log2(matrix[rows, cols]))).astype(
        np.int64
    )
    feature_ids = (
        cols * len(_RESOLUTIONS) + np.arange(len(_RESOLUTIONS))[:, None]
    ) << 32
    return _keys(family, rows, (feature_ids + bins).view(np.uint64)).ravel()


def _hash_categorical_features(column_index: int, column: pa.Array) -> np.ndarray:
    values = to_binary_array(column.cast(pa.large_string())).to_pylist()
    hashes = np.array(
        [xxhash.xxh64_intdigest(value, column_index) for value in values], np.uint64
    )
    return _keys(METADATA, np.arange(len(column)), hashes)


def _keys(family: int, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack row indices and hash buckets into 64-bit keys that sort by row."""
    buckets = (splitmix64(hashes) & np.uint64(FAMILY_BUCKETS[family] - 1)).view(
        np.int64
    )
    return (rows << 32) + sum(FAMILY_BUCKETS[:family]) + buckets


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _is_numeric(column: pa.Array) -> bool:
    return pa.types.is_integer(column.type) or pa.types.is_floating(column.type)


def _to_float_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(float)

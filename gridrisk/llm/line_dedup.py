"""Line-level deduplication: use winnowing to remove runs of lines seen earlier in the corpus.

A window is a minimal run that meets the removal threshold. The line with the smallest hash in each
window is its fingerprint, so duplicate runs always share one (Schleimer et al., 2003). Each
occurrence of a fingerprint is joined to its first occurrence, and the match is extended over
neighbouring lines in both directions. A common line may first occur in a different context, so a
second pass matches uncovered windows among themselves. Later occurrences are never joined pairwise.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    struct,
    unhex,
    xxhash64,
)

from gridrisk.llm.batches import (
    map_arrow_batches,
    to_binary_array,
    lengths_to_offsets,
    select_unique_columns,
)
from gridrisk.operators.joins import lookup_join
from gridrisk.session import materialize

_NULL_ID_SENTINEL = 2**63 - 1
_DOCUMENT_KEY = ["_order", "_text_hash"]
# Neighbouring line hashes are ordered nearest first; positions outside the text are null.
_ANCHORS_SCHEMA = """anchors array<struct<
    line: int, fingerprint: binary, before: array<bigint>, after: array<bigint>,
    windows: array<struct<back: int, ahead: int>>
>>"""


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove repeated runs from documents (doc_id, text) and return (text, n_lines, n_removed).

    A line is removed if it is in a run of at least ``min_lines`` lines or ``min_words`` words that
    also starts earlier in the same document or in one with a smaller id. The first occurrence of
    every line is therefore kept. Comparison ignores leading and trailing whitespace. Blank lines
    are neither counted nor compared, and are kept or removed with the preceding line.

    Null text stays null. Rows with the same id and text count as one document and get the same
    result. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word.")
    carry = [name for name in carry if name.lower() not in (*_DOCUMENT_KEY, "_runs")]
    keyed_documents = select_unique_columns(
        documents, *carry, "doc_id", "text"
    ).withColumns(
        {
            "_order": coalesce("doc_id", lit(_NULL_ID_SENTINEL)),
            "_text_hash": xxhash64("text"),
        }
    )
    anchors = map_arrow_batches(
        keyed_documents,
        ["text"],
        partial(_winnow, min_lines, min_words),
        _ANCHORS_SCHEMA,
        _DOCUMENT_KEY,
    )
    anchors = materialize(anchors.select(*_DOCUMENT_KEY, inline("anchors")), "anchors")
    matches = materialize(_extend_matches(anchors, min_lines - 1), "matches")
    uncovered_anchors = materialize(
        _anchor_uncovered_windows(matches).select(*anchors.columns), "windows"
    )

    run_bounds = struct(
        expr("line - back").alias("first"), expr("line + ahead").alias("last")
    )
    runs = (
        matches.unionByName(_extend_matches(uncovered_anchors, min_lines - 1))
        .filter(exists("windows", _is_covered))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(run_bounds).alias("_runs"))
    )
    # The runs grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    # sorting the texts, which are shuffled only here.
    documents_with_runs = keyed_documents.join(
        runs.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )
    result_schema = "text string, n_lines bigint, n_removed bigint"
    return map_arrow_batches(
        documents_with_runs,
        ["text", "_runs"],
        _remove_line_runs_batch,
        result_schema,
        carry,
    )


def _extend_matches(anchors: DataFrame, context_size: int) -> DataFrame:
    """Join repeats to their first occurrence and count matching lines ``back`` and ``ahead``."""

    def count_matching_lines(side: str) -> Column:
        mismatch_exprs = (
            f"IF({side}[{i}] = first.{side}[{i}], NULL, {i})"
            for i in range(context_size)
        )
        return coalesce(*map(expr, mismatch_exprs), lit(context_size))

    position = struct(*_DOCUMENT_KEY, "line")
    first_occurrence = F.min(struct(position.alias("position"), "before", "after"))
    first_occurrences = anchors.groupBy("fingerprint").agg(
        first_occurrence.alias("first"), count("*").alias("n")
    )
    first_occurrences = materialize(
        first_occurrences.filter("n > 1").drop("n"), "firsts"
    )
    return (
        lookup_join(
            anchors, first_occurrences, ["fingerprint"], [*_DOCUMENT_KEY, "line"]
        )
        .filter(col("first").isNotNull() & (position > col("first.position")))
        .select(
            *anchors.columns,
            count_matching_lines("before").alias("back"),
            count_matching_lines("after").alias("ahead"),
        )
    )


def _anchor_uncovered_windows(matches: DataFrame) -> DataFrame:
    """Create an anchor with a full-window fingerprint for each window not covered by its match."""
    uncovered_windows = F.filter("windows", lambda window: ~_is_covered(window))
    context_hash = xxhash64(
        "window",
        F.slice("before", 1, col("window.back")),
        F.slice("after", 1, col("window.ahead")),
    )
    window_fingerprint = concat("fingerprint", unhex(F.hex(context_hash)))
    exploded = matches.withColumn("window", explode(uncovered_windows))
    return exploded.withColumns(
        {"fingerprint": window_fingerprint, "windows": array("window")}
    )


def _is_covered(window: Column) -> Column:
    return (window["back"] <= col("back")) & (window["ahead"] <= col("ahead"))


def _winnow(min_lines: int, min_words: int, texts: pa.Array) -> dict:
    digests = bytearray()
    word_counts = []
    line_counts = []
    for text in to_binary_array(texts).to_pylist():
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        digests += b"".join(map(xxhash.xxh3_128_digest, lines))
        word_counts += (len(line.split(None, min_words)) for line in lines)
        line_counts.append(len(lines))
    digests = np.frombuffer(digests, "<i8").reshape(-1, 2)
    hashes = digests[:, 0]
    text_offsets = lengths_to_offsets(line_counts)
    text_start = np.repeat(text_offsets[:-1], line_counts)
    text_end = np.repeat(text_offsets[1:], line_counts)

    first, last = _windows(
        lengths_to_offsets(word_counts), text_start, text_end, min_lines, min_words
    )
    anchor_indices = first
    for step in range(1, min_lines):
        candidates = np.minimum(first + step, last)
        anchor_indices = np.where(
            hashes[candidates] <= hashes[anchor_indices], candidates, anchor_indices
        )
    anchor_indices, back, ahead = np.unique(
        [anchor_indices, anchor_indices - first, last - anchor_indices], axis=1
    )
    lines, window_counts = np.unique(anchor_indices, return_counts=True)

    def get_neighbour_hashes(direction: int) -> pa.ListArray:
        indices = lines[:, None] + direction * np.arange(1, min_lines)
        out_of_bounds = (indices < text_start[lines, None]) | (
            indices >= text_end[lines, None]
        )
        values = pa.array(
            hashes.take(indices.ravel(), mode="clip"), mask=out_of_bounds.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(lines) + 1) * (min_lines - 1), values
        )

    windows = pa.StructArray.from_arrays([back, ahead], ["back", "ahead"])
    anchors = {
        "line": lines - text_start[lines],
        "fingerprint": pa.array(map(bytes, digests[lines]), pa.binary()),
        "before": get_neighbour_hashes(-1),
        "after": get_neighbour_hashes(1),
        "windows": pa.ListArray.from_arrays(lengths_to_offsets(window_counts), windows),
    }
    anchors = pa.StructArray.from_arrays(anchors.values(), list(anchors))
    return {
        "anchors": pa.ListArray.from_arrays(
            np.searchsorted(lines, text_offsets), anchors
        )
    }


def _windows(
    word_offsets: np.ndarray,
    text_start: np.ndarray,
    text_end: np.ndarray,
    min_lines: int,
    min_words: int,
) -> np.ndarray:
    """Return inclusive bounds of the shortest qualifying run that starts, or ends, at each line.

    Together these windows cover every line of every run that meets either threshold.
    """
    line_indices = np.arange(len(text_start))
    min_words_bound = np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1
    last = np.minimum(line_indices + min_lines - 1, min_words_bound)
    min_words_bound = (
        np.searchsorted(word_offsets, word_offsets[1:] - min_words, "right") - 1
    )
    first = np.maximum(line_indices - min_lines + 1, min_words_bound)
    forward = np.stack([line_indices, last])
    backward = np.stack([first, line_indices])
    return np.hstack([forward[:, last < text_end], backward[:, first >= text_start]])


def _remove_line_runs_batch(texts: pa.Array, runs: pa.ListArray) -> dict:
    rows = map(
        _remove_line_runs, texts.cast(pa.large_binary()).to_pylist(), runs.to_pylist()
    )
    return dict(zip(("text", "n_lines", "n_removed"), zip(*rows)))


def _remove_line_runs(
    text: bytes | None, runs: list[dict] | None
) -> tuple[bytes | None, int, int]:
    if text is None:
        return None, 0, 0
    duplicate_indices = {
        i for run in runs or () for i in range(run["first"], run["last"] + 1)
    }
    retained_lines, line_index = [], -1
    for line in text.split(b"\n"):
        line_index += bool(line.strip())
        if line_index not in duplicate_indices:
            retained_lines.append(line)
    return b"\n".join(retained_lines), line_index + 1, len(duplicate_indices)

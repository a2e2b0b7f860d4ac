"""Detect benchmark questions and answers in training documents.

Both inputs are normalized to words: runs of ASCII letters, digits and non-ASCII characters, with
A to Z lowercased. Every word n-gram of a benchmark item is a pattern in one Aho-Corasick
automaton, which finds all matches in a single scan of a document. Documents are not shuffled.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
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

_SPAN_TYPE = "struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans array<{_SPAN_TYPE}>"
)

# Lowercases word bytes and maps all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    min_percent: int = 5,
    carry: Sequence[str] = ("doc_id",),
    max_pattern_bytes: int = 8 << 20,
) -> DataFrame:
    """Return (n_words, n_hit, item_ids, spans, contaminated) for each row's ``text``.

    ``fields`` lists the benchmark's question and answer columns. A value with fewer than
    ``window_words`` words forms a single pattern, and one without words is ignored. A word is
    matched if it lies inside an occurrence of a pattern, and a document is contaminated when at
    least ``min_percent`` percent of its words match. ``spans`` are the contiguous runs of matched
    words, with their code point offsets in the original text.

    Null text has no words. ``item_ids`` are distinct and sorted as strings; an item with a null id
    still matches but is not listed. Each pattern byte takes about 60 bytes of memory per task, so
    a benchmark whose patterns exceed ``max_pattern_bytes`` is searched in several passes.
    """
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    ).filter("text IS NOT NULL")
    pattern_bytes = window_words * (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    n_passes = pattern_bytes // max_pattern_bytes + 1

    def build_scanner(pass_index: int) -> _Scanner:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_passes)) == pass_index
        )
        return _Scanner(list(map(tuple, shard.distinct().collect())), window_words)

    carry = [name for name in carry if name.lower() not in ("_digest", "_earlier")]
    df, input_cols = select_unique_columns(documents, *carry, "text"), ["text"]
    if n_passes > 1:
        df = df.withColumn("_digest", unhex(sha2("text", 256)))
        pass_results = [
            _find_contaminated_rows(df, build_scanner(i)) for i in range(1, n_passes)
        ]
        df, input_cols = _with_previous_matches(df, pass_results), ["text", "_earlier"]
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    matches = map_arrow_batches(
        df, input_cols, build_scanner(0), _MATCHES_SCHEMA, carry
    )
    return matches.withColumn("contaminated", is_contaminated)


def _find_contaminated_rows(df: DataFrame, scanner: "_Scanner") -> DataFrame:
    matches = map_arrow_batches(df, ["text"], scanner, _MATCHES_SCHEMA, ["_digest"])
    return materialize(matches.filter("n_hit > 0"), "hits")


def _with_previous_matches(
    df: DataFrame, pass_results: Sequence[DataFrame]
) -> DataFrame:
    """Add each row's matches from previous passes as ``_earlier``. Skewed join keys are salted."""
    matches = collect_set(struct("item_ids", "spans"))
    merged = (
        reduce(DataFrame.union, pass_results)
        .groupBy("_digest")
        .agg(matches.alias("_earlier"))
    )
    packed = df.select("_digest", struct("*").alias("row"))
    joined = lookup_join(packed, materialize(merged, "hits"), ["_digest"], ["_digest"])
    return joined.select("row.*", "_earlier")


class _Scanner:
    """Match benchmark n-grams in batches of text.

    Only the item texts are serialized to tasks, as they are far smaller than the automaton.
    """

    def __init__(self, items: Sequence[tuple[str | None, str]], window_words: int):
        self._items = items
        self._window_words = window_words

    def __call__(
        self, texts: pa.Array, previous_matches: pa.Array | None = None
    ) -> dict:
        previous_by_row = (
            [None] * len(texts)
            if previous_matches is None
            else previous_matches.to_pylist()
        )
        rows = map(self._scan, to_binary_array(texts).to_pylist(), previous_by_row)
        return dict(zip(("n_words", "n_hit", "item_ids", "spans"), zip(*rows)))

    @cached_property
    def _patterns(self) -> list[tuple[str, set[str]]]:
        """Distinct n-grams and their item ids, space-padded so that only whole words match."""
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in self._items:
            words = text.encode().translate(_NORMALIZATION_TABLE).split()
            for start in range(
                max(len(words) - self._window_words + 1, 1) if words else 0
            ):
                ngram = b" ".join(words[start : start + self._window_words])
                item_ids_by_pattern[f" {ngram.decode('latin-1')} "] |= {item_id} - {
                    None
                }
        return list(item_ids_by_pattern.items())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, (pattern, _) in enumerate(self._patterns):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pattern_words(self) -> np.ndarray:
        return np.array(
            [pattern.count(" ") - 1 for pattern, _ in self._patterns], np.int64
        )

    def _scan(self, text: bytes, previous_matches: list[dict] | None) -> tuple:
        normalized = np.frombuffer(
            b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != 32
        # One character per byte, with a single space around every word.
        search_text = " " + normalized[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
            "latin-1"
        )
        n_words = search_text.count(" ") - 1
        matches = self._automaton.iter(search_text) if self._patterns else ()
        match_ends, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        if not len(match_ends) and not previous_matches:
            return n_words, 0, [], []

        word_starts, word_ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
        end_indices = np.searchsorted(
            lengths_to_offsets(word_ends - word_starts + 1), match_ends
        )
        coverage_deltas = np.bincount(
            end_indices - self._pattern_words[pattern_ids], minlength=n_words + 1
        )
        coverage_deltas -= np.bincount(end_indices, minlength=n_words + 1)
        item_ids = set().union(
            *(self._patterns[pattern_id][1] for pattern_id in np.unique(pattern_ids))
        )
        for previous_match in previous_matches or ():
            item_ids.update(previous_match["item_ids"])
            for span in previous_match["spans"]:
                coverage_deltas[span["first_word"]] += 1
                coverage_deltas[span["first_word"] + span["n_words"]] -= 1

        start_indices, end_indices = (
            np.flatnonzero(np.diff(lengths_to_offsets(coverage_deltas) > 0))
            .reshape(-1, 2)
            .T
        )
        span_offsets = np.stack(
            [word_starts[start_indices], word_ends[end_indices - 1]]
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        span_offsets -= np.searchsorted(continuation_offsets, span_offsets)
        spans = list(
            zip(
                start_indices.tolist(),
                (end_indices - start_indices).tolist(),
                *span_offsets.tolist(),
            )
        )
        return (
            n_words,
            int((end_indices - start_indices).sum()),
            sorted(item_ids),
            spans,
        )

"""Language identification for documents that may be multilingual.

Each language is modelled as a character n-gram distribution, counted over all labelled documents.
A document is split into short segments, each assumed to be monolingual. Expectation-maximisation
(EM) estimates each language's share of the segments, and a language is reported only if it improves
the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridrisk.llm.batches import (
    map_arrow_batches,
    lengths_to_offsets,
    count_cells,
    split_long_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_NGRAM_ORDERS = (2, 3, 4)
_SEGMENT_LENGTH = 32
_BATCH_BYTES = 1 << 18
# Caps the size of the model matrix, so more languages means fewer n-gram buckets per language.
_MAX_CELLS = 1 << 24
_MAX_BUCKET_BITS = 18
_MIN_SMOOTHING = 0.01
_MAX_STEPS = 30
_TOLERANCE = 1e-3

_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and n-gram bucket, against the mean over languages."""

    languages: list[str]
    evidence: np.ndarray


def train_language_model(labelled_documents: DataFrame) -> LanguageModel:
    """Train an n-gram model on (text, lang) rows, ignoring those with no label or no letters."""
    training_rows = labelled_documents.select("text", "lang").filter("lang IS NOT NULL")
    language_rows = (
        training_rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )
    languages = sorted(row.lang for row in language_rows)
    bucket_bits = min(
        _MAX_BUCKET_BITS, (_MAX_CELLS // max(len(languages), 1)).bit_length() - 1
    )

    def iter_cell_indices(texts: pa.Array, labels: pa.Array) -> Iterator[np.ndarray]:
        language_ids = (
            pc.index_in(labels, pa.array(languages)).to_numpy().astype(np.int64)
        )
        for chunk in split_long_text(texts):
            buckets, lengths = _hash_ngrams(chunk, bucket_bits)
            row_offsets = np.repeat(language_ids << bucket_bits, lengths)
            yield from (row_offsets + bucket_ids for bucket_ids in buckets)

    counts = count_cells(
        training_rows,
        ["text", "lang"],
        iter_cell_indices,
        (len(languages), 1 << bucket_bits),
    )
    counts[:, 0] = 0
    has_letters = counts.any(axis=1)
    languages, counts = list(compress(languages, has_letters)), counts[has_letters]
    totals = counts.sum(axis=1, keepdims=True)
    distinct_counts = (counts > 0).sum(axis=1, keepdims=True)
    freqs = counts / totals
    mean_freqs = freqs.sum(axis=0) / max(len(languages), 1)
    # As in Witten-Bell smoothing, languages with less training data shrink more towards the mean.
    smoothing = np.maximum(distinct_counts / (distinct_counts + totals), _MIN_SMOOTHING)
    ratio = np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
    return LanguageModel(
        languages, np.log(smoothing + (1 - smoothing) * ratio).astype(np.float32)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 10.0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return (lang_pred, score, mixture) for each row's full ``text``, without a shuffle.

    ``mixture`` lists the selected languages by descending share, then by name. Each incurs a
    log-likelihood cost of ``penalty`` plus half the log of the segment count. ``lang_pred`` is the
    top language; ``score`` is its share times its posterior probability given its segments. Returns
    'und' and 0 if the text is null or has no letters, or if the model has no languages.
    """
    batch_fn = partial(_identify_batch, model, penalty)
    return map_arrow_batches(
        documents, ["text"], batch_fn, _RESULT_SCHEMA, carry, _BATCH_BYTES
    )


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> dict:
    chunk_results = [
        _compute_segment_log_likelihoods(model, chunk)
        for chunk in split_long_text(texts)
    ]
    log_likelihoods = np.concatenate(
        [log_likelihoods for log_likelihoods, _ in chunk_results], axis=1
    )
    segment_counts = sum(segment_counts for _, segment_counts in chunk_results)
    scores = np.zeros(len(texts))
    mixtures = [[] for _ in range(len(texts))]
    if log_likelihoods.size:
        nonempty_rows = np.flatnonzero(segment_counts)
        estimator = _MixtureEstimator(log_likelihoods, segment_counts[nonempty_rows])
        shares = estimator.select(penalty + 0.5 * np.log(segment_counts[nonempty_rows]))
        scores[nonempty_rows] = np.clip(
            shares.max(axis=0) * estimator.certainty(shares), 0, 1
        )
        for row, doc_shares in zip(nonempty_rows, shares.T):
            ranked_ids = np.argsort(-doc_shares, kind="stable")[
                : np.count_nonzero(doc_shares)
            ]
            mixtures[row] = [(model.languages[i], doc_shares[i]) for i in ranked_ids]
    predictions = [mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures]
    return {"lang_pred": predictions, "score": scores, "mixture": mixtures}


class _MixtureEstimator:
    """Fits language mixtures for a batch of documents. Arrays have one row per language."""

    def __init__(self, log_likelihoods: np.ndarray, segment_counts: np.ndarray):
        self._evidence = log_likelihoods - log_likelihoods.max(axis=0)
        self._likelihood = np.exp(self._evidence)
        self._sizes = segment_counts
        self._starts = lengths_to_offsets(segment_counts)[:-1]

    def select(self, min_gain: np.ndarray) -> np.ndarray:
        """Add languages by descending unconstrained share while the gain exceeds ``min_gain``."""
        unconstrained_shares, max_loglik = self._fit(
            np.ones((len(self._evidence), len(self._sizes)))
        )
        rank = np.argsort(
            np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0
        )
        best_shares, best_loglik = self._fit(1.0 * (rank == 0))
        is_active = np.ones(len(self._sizes), bool)
        for num_languages in range(2, len(unconstrained_shares) + 1):
            is_active &= max_loglik - best_loglik > min_gain
            if not is_active.any():
                break
            shares, loglik = self._fit(unconstrained_shares * (rank < num_languages))
            is_active &= loglik - best_loglik > min_gain
            best_shares = np.where(is_active, shares, best_shares)
            best_loglik = np.where(is_active, loglik, best_loglik)
        return best_shares

    def certainty(self, shares: np.ndarray) -> np.ndarray:
        """Return the posterior of the top language, given the segments assigned to it."""
        top_language = shares.argmax(axis=0)
        joint = self._joint(shares)
        responsibilities = np.take_along_axis(
            joint, np.repeat(top_language, self._sizes)[None], 0
        ) / joint.sum(axis=0)
        weighted_loglik = self._by_document(self._evidence * responsibilities)
        odds = np.exp(weighted_loglik - weighted_loglik.max(axis=0))
        return np.take_along_axis(odds, top_language[None], 0)[0] / odds.sum(axis=0)

    def _fit(self, initial_shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return shares and log-likelihoods. Each document converges independently."""
        shares = initial_shares / initial_shares.sum(axis=0)
        is_active = np.ones(len(self._sizes), bool)
        for _ in range(_MAX_STEPS):
            joint = self._joint(shares)
            updated_shares = self._by_document(joint / joint.sum(axis=0)) / self._sizes
            max_delta = np.abs(updated_shares - shares).max(axis=0)
            shares = np.where(is_active, updated_shares, shares)
            is_active &= max_delta > _TOLERANCE
            if not is_active.any():
                break
        return shares, self._by_document(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self._likelihood * np.repeat(shares, self._sizes, axis=1)

    def _by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts, axis=-1)


def _compute_segment_log_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods per language and segment, and the segment count per text."""
    buckets, lengths = _hash_ngrams(texts, model.evidence.shape[1].bit_length() - 1)
    segment_counts = -(-lengths // _SEGMENT_LENGTH)
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)
    segment_indices = (
        np.arange(len(text_indices)) - lengths_to_offsets(segment_counts)[text_indices]
    )
    segment_starts = (
        lengths_to_offsets(lengths)[text_indices]
        + segment_indices * lengths[text_indices] // segment_counts[text_indices]
    )
    log_likelihoods = np.zeros((len(model.languages), len(segment_starts)))
    for row, weights in zip(log_likelihoods, model.evidence):
        row += np.add.reduceat(
            sum(weights.take(bucket_ids) for bucket_ids in buckets), segment_starts
        )
    # N-grams overlap, so divide by the number of times each character was counted.
    return log_likelihoods / sum(_NGRAM_ORDERS), segment_counts


def _hash_ngrams(
    texts: pa.Array, bucket_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket per n-gram order and position, and each text's normalised length.

    N-grams that would run past the end of their text are assigned to bucket 0.
    """
    symbols, lengths = _normalize_texts(texts)
    end_offsets = np.cumsum(lengths)[lengths > 0]
    hashes, buckets = np.zeros_like(symbols), []
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        hashes[: len(symbols) - order + 1] += symbols[order - 1 :]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if order in _NGRAM_ORDERS:
            buckets.append((hashes >> (32 - bucket_bits)).astype(np.int64))
            buckets[-1][end_offsets[:, None] - np.arange(1, order)] = 0
    return buckets, lengths


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with words delimited by single zeros, and per-text lengths."""
    padded_texts = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    alphabet = np.flatnonzero(np.bincount(code_points)).tolist()
    lowercase_map = np.zeros(alphabet[-1] + 1, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet:
        major_category = category(chr(code_point))[0]
        if major_category in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                major_category == "L",
            )
    symbols = lowercase_map.take(code_points)
    offsets = lengths_to_offsets(list(map(len, padded_texts)))
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    keep_mask[offsets[:-1]] = True
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    keep_indices = np.flatnonzero(keep_mask & np.repeat(has_letter, np.diff(offsets)))
    return symbols[keep_indices], np.diff(np.searchsorted(keep_indices, offsets))

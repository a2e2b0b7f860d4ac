"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth).

A page is a token sequence in which words have positive scores and tags negative ones. The article
is the maximum-sum span, found in one linear scan. A token's score magnitude is a product of one
factor per feature, so training on labelled pages can change magnitudes but never signs.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    inline,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_substr,
    when,
)

from gridrisk.llm.batches import map_arrow_batches, lengths_to_offsets
from gridrisk.llm.markup import (
    CONTAINERS,
    LANDMARKS,
    DomContext,
    Token,
    render_plain_text,
    tokenize,
    without_hints,
)
from gridrisk.llm.sampling import bounded_sample

# Initial factors for training. Unlisted features default to 1.
INITIAL_FACTORS = {
    "word:link": 0.5,
    "word:furniture": 0.001,
    "tag:landmark": 40.0,
    "article:inner": 0.1,
    "article:layout": 0.1,
    "furniture:inner": 0.03,
    "furniture:layout": 0.3,
    "elsewhere:inner": 0.15,
    "elsewhere:layout": 1.5,
}

_EXAMPLES_SCHEMA = """examples array<struct<
    tokens: array<struct<features: string, amount: int>>, first: int, last: int
>>"""
_TRAINING_STEPS = 40
_REGULARIZATION_STRENGTH = 1.0
_MAX_CACHE_ENTRIES = 100_000


def label_pages_from_markup(pages: DataFrame) -> DataFrame:
    """Return (html, article), labelling each page with its sole <article> or <main>, or null."""

    def extract_unique_element(tag: str) -> Column:
        is_unique = regexp_count("html", lit(rf"(?i)</?{tag}[\s>]")) == 2
        element = regexp_substr("html", lit(rf"(?is)<{tag}[\s>].*</{tag}\s*>"))
        return when(is_unique, element)

    return pages.select(
        "html",
        coalesce(
            extract_unique_element("article"), extract_unique_element("main")
        ).alias("article"),
    )


def learn_factors(
    labelled_pages: DataFrame, max_pages: int = 500, max_page_length: int = 200_000
) -> dict[str, float]:
    """Fit feature factors to pages (html, article), where ``article`` is a substring of ``html``.

    Training samples at most ``max_pages`` pages of up to ``max_page_length`` characters. It
    maximises the likelihood of the labelled spans under a softmax over span scores. Each page is
    augmented with a copy stripped of semantic tag and class names, so the factors generalise to
    pages without them. Pages whose article is missing or has no words are skipped; if none remain,
    the initial factors are returned.
    """
    is_eligible = (length("html") <= max_page_length) & isnotnull("article")
    sample = bounded_sample(
        labelled_pages.select("html", "article"), is_eligible, ["html"], max_pages
    )
    examples = map_arrow_batches(
        sample, ["html", "article"], _build_training_examples, _EXAMPLES_SCHEMA, []
    )
    pages = examples.select(inline("examples")).toArrow()
    return INITIAL_FACTORS | (_fit(pages) if len(pages) else {})


def extract_text(
    pages: DataFrame,
    factors: Mapping[str, float],
    carry: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract (text, n_chars) from each row's full ``html``, without a shuffle.

    Within the highest-scoring span, character references are decoded, whitespace is collapsed, and
    blocks are joined by a blank line. Embedded boilerplate such as adverts and forms is dropped.
    Ties go to the earliest span. A null page, or one without content, yields ''.
    """
    extracted = map_arrow_batches(
        pages,
        ["html"],
        partial(_extract_text_batch, _ScoreCache(factors)),
        "text string",
        carry,
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no sum is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


class _ScoreCache(dict):
    """A lazily populated cache of score magnitudes, keyed by (tag, DOM context)."""

    def __init__(self, factors: Mapping[str, float]):
        self._factors = dict(factors)

    def __missing__(self, kind: tuple[str, DomContext]) -> float:
        if len(self) > _MAX_CACHE_ENTRIES:
            self.clear()
        self[kind] = math.prod(
            self._factors.get(feature, 1.0) for feature in _extract_features(*kind)
        )
        return self[kind]


def _extract_features(tag: str, context: DomContext) -> list[str]:
    if not tag:
        flags = ["word:link"] * context.in_link + [
            "word:furniture"
        ] * context.is_furniture
        block_feature = (
            "word:article" if context.in_article else f"word<{context.block}>"
        )
        return [block_feature, *flags, *(f"word.{name}" for name in context.names)]
    if tag.lstrip("/") in LANDMARKS and not context.is_furniture:
        return ["tag:landmark"]
    region = (
        "furniture"
        if context.is_furniture
        else "article" if context.in_article else "elsewhere"
    )
    tag_group = "layout" if tag.lstrip("/") in CONTAINERS else "inner"
    return [
        f"{region}:{tag_group}",
        f"{region}<{tag}>",
        *(f"tag.{name}" for name in context.names),
    ]


def _token_weight(token: Token) -> int:
    return -1 if token.tag else len(token.text.split())


def _extract_text_batch(sizes: _ScoreCache, pages: pa.Array) -> dict:
    texts = []
    for html in pages.to_pylist():
        tokens = list(tokenize(html or ""))
        scores = [
            _token_weight(token) * sizes[token.tag, token.place] for token in tokens
        ]
        texts.append(render_plain_text(tokens[find_max_subarray(scores)]))
    return {"text": texts}


def _build_training_examples(pages: pa.Array, articles: pa.Array) -> dict:
    examples = []
    for html, article in zip(pages.to_pylist(), articles.to_pylist()):
        start = html.find(article) if article else -1
        article_span = range(start, start + len(article)) if start >= 0 else ()
        tokens = [token for token in tokenize(html) if _token_weight(token)]
        content_indices = [
            i
            for i, (offset, tag, _, context) in enumerate(tokens)
            if offset in article_span and not tag and not context.is_furniture
        ]
        variants = (tokens, map(without_hints, tokens)) if content_indices else ()
        examples.append(
            [
                (
                    list(map(_featurize_token, variant)),
                    content_indices[0],
                    content_indices[-1],
                )
                for variant in variants
            ]
        )
    return {"examples": examples}


def _featurize_token(token: Token) -> tuple[str, int]:
    return " ".join(_extract_features(token.tag, token.place)), _token_weight(token)


def _fit(pages: pa.Table) -> dict[str, float]:
    """Maximise the regularised log-likelihood over log-factors by resilient propagation (Rprop)."""
    tokens = pages["tokens"].combine_chunks()
    page_offsets = lengths_to_offsets(tokens.value_lengths())
    token_weights = tokens.flatten().field("amount").to_numpy()
    feature_sets = tokens.flatten().field("features").dictionary_encode()
    feature_lists = pc.split_pattern(feature_sets.dictionary, " ")
    features = feature_lists.flatten().dictionary_encode()
    token_set_ids = feature_sets.indices.to_numpy()
    parent_set_ids = feature_lists.value_parent_indices().to_numpy()
    feature_names = features.dictionary.to_pylist()
    feature_ids = features.indices.to_numpy()

    is_content = np.zeros(len(token_weights))
    for start, first, last in zip(
        page_offsets, pages["first"].to_numpy(), pages["last"].to_numpy()
    ):
        is_content[start + first : start + last + 1] = 1

    start = np.log([INITIAL_FACTORS.get(name, 1.0) for name in feature_names])
    log_factors = start.copy()
    step_sizes = np.full(len(feature_names), 0.1)
    prev_gradient = np.zeros(len(feature_names))
    for _ in range(_TRAINING_STEPS):
        scores = (
            token_weights
            * np.exp(np.bincount(parent_set_ids, log_factors[feature_ids]))[
                token_set_ids
            ]
        )
        marginals = np.concatenate(
            [
                _compute_token_marginals(page_scores)
                for page_scores in np.split(scores, page_offsets[1:-1])
            ]
        )
        gradient_by_set = np.bincount(token_set_ids, (is_content - marginals) * scores)
        gradient = np.bincount(
            feature_ids, gradient_by_set[parent_set_ids]
        ) - _REGULARIZATION_STRENGTH * (log_factors - start)
        step_sizes = np.minimum(
            step_sizes * np.where(gradient * prev_gradient < 0, 0.5, 1.2), 0.3
        )
        log_factors = log_factors + step_sizes * np.sign(gradient)
        prev_gradient = gradient
    return dict(zip(feature_names, np.exp(log_factors).tolist()))


def _compute_token_marginals(scores: np.ndarray) -> np.ndarray:
    """Return each token's probability of being in the article, over all spans bounded by words."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    word_log_mask = np.where(scores > 0, 0, -np.inf)
    log_forward = prefix_sums[1:] + np.logaddexp.accumulate(
        word_log_mask - prefix_sums[:-1]
    )
    log_backward = (
        np.logaddexp.accumulate((word_log_mask + prefix_sums[1:])[::-1])[::-1]
        - prefix_sums[:-1]
    )
    return np.exp(
        np.minimum(
            log_forward
            + log_backward
            - scores
            - np.logaddexp.reduce(log_forward + word_log_mask),
            0,
        )
    )

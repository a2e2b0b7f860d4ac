"""Helpers for building small text DataFrames in tests. All text is synthetic."""

import random

from gridrisk.session import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "kept digest fingerprint component component_id length copies ids n_tokens n_words n_hit "
    "contaminated n_lines n_removed score lang_pred quality toxic quality_score row identity "
    "text_hash part depth article _labels _order _runs _digest _salt _place a.b c0"
).split()


def make_documents(spark, texts):
    """Build a 3-partition documents DataFrame from texts (IDs from 0) or (doc_id, text) pairs."""
    pairs = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return add_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def add_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(
    seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz", vocabulary=3000
):
    """Generate text by sampling words from a fixed random vocabulary over ``alphabet``."""
    rng = random.Random(seed)

    def make_word(word_id):
        word_rng = random.Random(f"{alphabet}{word_id}")
        return "".join(word_rng.choices(alphabet, k=word_rng.randint(2, 8)))

    return " ".join(make_word(int(vocabulary ** rng.random())) for _ in range(n_words))


def collect_by_id(df, id_column="doc_id"):
    """Collect rows as dicts keyed by ``id_column``, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}

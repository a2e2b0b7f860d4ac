import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from gridrisk.llm.decontamination import find_contamination
from gridrisk.session import create_literal_df
from tests.llm.support import collect_by_id, make_documents, generate_text
from tests.support import values

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def compute_expected_overlap(text, items, window_words):
    doc_words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(window_words, len(item))
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(doc_words)):
            if doc_words[start : start + ngram_size] in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return len(doc_words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("max_pattern_bytes", [1 << 20, 600])
def test_single_and_multi_pass_match_brute_force(spark, max_pattern_bytes):
    rng = random.Random(2)

    def make_text(n_words):
        words = rng.choices(["a", "A", "ab", "b", "é", "É", "7", "a\xa0b"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n\0"]) for word in words)

    items = [(item_id, make_text(rng.randint(2, 8))) for item_id in range(15)] + [
        (15, None),
        (16, "?!"),
    ]
    texts = [make_text(rng.randint(0, 80)) for _ in range(120)] + [None]
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items + items[:2]),
        window_words=4,
        max_pattern_bytes=max_pattern_bytes,
    )
    rows = collect_by_id(result_df)
    assert len(rows) == len(texts)
    for doc_id, row in rows.items():
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == compute_expected_overlap(texts[doc_id], items, 4)
        for span in row["spans"]:
            span_text = texts[doc_id][span["start"] : span["end"]]
            assert (
                tokenize_words(span_text)
                == tokenize_words(texts[doc_id])[span["first_word"] :][
                    : span["n_words"]
                ]
            )
            assert tokenize_words(span_text[0]) and tokenize_words(span_text[-1])


def test_contamination_threshold_and_edge_case_rows(spark):
    benchmark_df = make_benchmark(spark, [(None, "Needle!")])
    texts = [
        (0, "x " * 19 + "needle"),
        (1, "x " * 20 + "needle"),
        (2, "needles"),
        (3, ""),
        (3, ""),
    ]
    texts += [(None, "NEEDLE"), (4, "x " * 2_000_000 + "needle")]
    result_df = find_contamination(make_documents(spark, texts), benchmark_df)
    assert values(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (0, 20, 1, [], True),
        (1, 21, 1, [], False),
        (2, 1, 0, [], False),
        (3, 0, 0, [], False),
        (3, 0, 0, [], False),
        (4, 2_000_001, 1, [], False),
        (None, 1, 1, [], True),
    ]


def test_duplicate_texts_do_not_skew_partitions_between_passes(spark, as_on_a_cluster):
    duplicates_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "id AS _salt", "'a needle here' AS text"
    )
    benchmark_df = make_benchmark(spark, [(1, "needle"), (2, "here"), (3, "absent")])
    result_df = find_contamination(
        duplicates_df, benchmark_df, carry=["_salt"], max_pattern_bytes=100
    )
    partition_stats = (
        result_df.groupBy(spark_partition_id(), "n_hit", "item_ids").count().collect()
    )
    assert all((row.n_hit, row.item_ids) == (2, ["1", "2"]) for row in partition_stats)
    partition_sizes = [row["count"] for row in partition_stats]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 15_000


def test_question_and_answer_columns_are_matched_separately(spark):
    question = generate_text(1, 20)
    answer = generate_text(2, 5)
    schema = "item_id int, question string, answer string"
    benchmark_df = create_literal_df(spark, [(1, question, answer)], schema)
    result_df = find_contamination(
        make_documents(spark, [question, answer]), benchmark_df, ["question", "answer"]
    )
    assert values(result_df, "n_hit") == [5, 20]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert values(result_df, "n_words", "contaminated") == [(2, False)]

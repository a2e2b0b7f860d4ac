import random

import pytest

from gridrisk.llm.line_dedup import remove_repeated_runs
from tests.llm.support import make_documents
from tests.support import values


def reference_line_dedup(texts, min_lines, min_words):
    """Deduplicate lines by brute force, checking every run of consecutive lines."""
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_threshold and run in seen:
                    removed_indices |= set(range(start, end))
                seen.add(run)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(removed_indices)


@pytest.mark.parametrize("min_lines, min_words", [(3, 7), (5, 1000), (1, 1000)])
def test_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(4)
    line_pool = [" ".join([f"w{i}"] * (1 + i % 8)) for i in range(24)]
    weights = [1 / (1 + i) ** 1.5 for i in range(24)]
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.randint(1, 14)))
        for _ in range(250)
    ]
    deduplicated_df = remove_repeated_runs(
        make_documents(spark, texts), min_lines, min_words
    )
    assert values(deduplicated_df) == list(
        reference_line_dedup(texts, min_lines, min_words)
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000, 250_000)))
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "x\n\n a\r\n\nb\nc\n\ny"),
        (3, "a\nb"),
        (4, None),
    ]
    rows += [
        (5, ""),
        (6, "\n\n\n\n"),
        (7, f"{long_text}\na\nb\nc"),
        (8, "z\n" * 9),
        (None, "a\nb\nc\n"),
    ]
    assert values(remove_repeated_runs(make_documents(spark, rows))) == [
        (1, "a\nb\nc", 3, 0),
        (1, "a\nb\nc", 3, 0),
        (2, "x\n\ny", 5, 3),
        (3, "a\nb", 2, 0),
        (4, None, 0, 0),
        (5, "", 0, 0),
        (6, "\n\n\n\n", 0, 0),
        (7, long_text, 150_003, 3),
        (8, "z", 9, 8),
        (None, "", 3, 3),
    ]


def test_deduplicates_run_shared_by_all_documents(spark, as_on_a_cluster):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", r"concat(id, '\na\nb\nc') AS text"
    )
    counts_df = remove_repeated_runs(docs_df).groupBy("n_removed").count()
    assert values(counts_df) == [(0, 1), (3, 19_999)]


def test_empty_input(spark):
    assert remove_repeated_runs(make_documents(spark, [])).count() == 0

import numpy as np
import pytest

from gridrisk.llm import exact_dedup
from gridrisk.llm.exact_dedup import DigestIndex, deduplicate, deduplicate_corpus
from gridrisk.llm.perfect_hash import PerfectHash
from tests.llm.support import make_documents
from tests.support import values

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_hash_is_minimal_and_perfect_for_near_identical_keys(size):
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 4 * size + 32
    assert all(-1 <= slot < size for slot in perfect_hash.slots(keys + np.uint64(size)))


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.over(np.zeros((2, 4), np.uint64))


@pytest.mark.parametrize("last_historical_id", [-1, None, 99])
def test_edge_case_rows_for_any_history_cutoff(spark, last_historical_id):
    long_text = "word " * 400_000
    texts = [
        (0, None),
        (1, ""),
        (7, " \t\n"),
        (2, "a b"),
        (2, "a b"),
        (8, "ab "),
        (None, "a\rb"),
    ]
    texts += [(3, long_text), (9, long_text + "!"), (4, "a\xa0b"), (5, "AB")]
    assert values(
        deduplicate_corpus(make_documents(spark, texts), last_historical_id),
        *RESULT_COLUMNS,
    ) == [
        (0, 7, 3, False),
        (1, 7, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (7, 7, 3, True),
        (8, 2, 3, False),
        (9, 9, 1, True),
        (None, 2, 3, False),
    ]


def test_persisted_index_finds_duplicates_without_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_PROBES_PER_CALL", 10)
    history_df = make_documents(spark, [f"old {i}" for i in range(1000)])
    DigestIndex.build(history_df, str(tmp_path / "first"))
    index = DigestIndex.load(spark, str(tmp_path / "first"))
    new_docs = [(2000 + i, f"new {i}") for i in range(1000)]
    batch_df = make_documents(
        spark, [(1000, "old7"), (1001, " old 8 "), (1002, "new 0"), *new_docs]
    )
    rows = values(deduplicate(batch_df, index), *RESULT_COLUMNS, "repeats_history")
    assert rows[:4] == [
        (1000, 7, 2, False, True),
        (1001, 1001, 2, True, True),
        (1002, 1002, 2, True, False),
        (2000, 1002, 2, False, False),
    ]
    assert rows[4:] == [(doc_id, doc_id, 1, True, False) for doc_id, _ in new_docs[1:]]

    index = index.extended(batch_df, str(tmp_path / "second"))
    next_result_df = deduplicate(
        make_documents(spark, [(5000, "old 8"), (5001, "new 5")]), index
    )
    assert values(next_result_df, *RESULT_COLUMNS) == [
        (5000, 1001, 3, False),
        (5001, 2005, 2, False),
    ]


def test_deduplicates_skewed_corpus(spark, as_on_a_cluster):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    counts_df = deduplicate_corpus(docs_df).groupBy("group_size", "kept").count()
    assert values(counts_df) == [
        (1, True, 20_000),
        (10_000, False, 9999),
        (10_000, True, 1),
    ]


def test_empty_input(spark):
    assert deduplicate_corpus(make_documents(spark, [])).count() == 0

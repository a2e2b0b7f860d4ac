import random

import numpy as np
import pytest
import xxhash

from gridrisk.llm import queries
from gridrisk.llm.simhash import drop_near_duplicates, fingerprints, find_spanning_edges
from gridrisk.session import create_literal_df, write_and_read_back
from tests.llm.support import collect_by_id, make_documents, generate_text
from tests.support import reference_connected_components, physical_plan, values


def by_hand(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(hashes, max_distance):
    hashes = np.array(hashes, np.uint64)
    return zip(*np.nonzero(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance))


def test_fingerprints_match_reference_for_edge_cases(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [
        None,
        "",
        " \t",
        "One",
        "a B\x0bc",
        "a b c d e",
        "É\xa0é x y z",
        "a " * 9,
        long_text,
    ]
    rows = collect_by_id(fingerprints(make_documents(spark, texts)))
    assert [rows[doc_id]["fingerprint"] % 2**64 for doc_id in sorted(rows)] == list(
        map(by_hand, texts)
    )


@pytest.mark.parametrize(
    "distance, cell_size", [(4, 2048), (4, 8), (1, 2), (9, 2048), (0, 2048)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, cell_size):
    rng, hashes = random.Random(3), set()
    for _ in range(150):
        current = rng.getrandbits(64)
        for _ in range(8):
            hashes.add(
                current := current
                ^ sum(1 << bit for bit in rng.sample(range(64), distance))
            )
            hashes.add(
                current ^ sum(1 << bit for bit in rng.sample(range(64), distance + 1))
            )
    # Add a dense cluster that varies in only a few bits, so no chain of blocking keys splits it up.
    hashes |= {rng.getrandbits(20) for _ in range(120)} | set(range(8))
    hashes = sorted(hashes)
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_literal_df(spark, zip(signed), "fingerprint bigint")
    edges = values(find_spanning_edges(fingerprints_df, distance, cell_size))
    expected = [
        (signed[a], signed[b])
        for a, b in find_pairs_within_distance(hashes, distance)
        if a != b
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_near_duplicates_query_matches_brute_force(spark, medium_data, as_on_a_cluster):
    documents = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    ids = list(documents)
    hashes = [by_hand(row["text"]) for row in documents.values()]
    clusters = reference_connected_components(
        (ids[a], ids[b]) for a, b in find_pairs_within_distance(hashes, 4)
    )
    canonical_ids = {doc_id: cluster[0] for cluster in clusters for doc_id in cluster}
    expected = [
        (k, f"{h:016x}", canonical_ids[k], k == canonical_ids[k])
        for k, h in zip(ids, hashes)
    ]
    assert values(queries.near_duplicates(spark, medium_data)) == sorted(expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} more"),
        (None, text_a),
        (None, text_b),
        (5, text_c),
    ]
    corpus_df = make_documents(spark, [*rows, (7, None), (8, ""), (9, " ")])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert "Partial" in physical_plan(deduplicated_df)
    expected = {(5, text_a), (5, text_c), (None, text_b), (7, None)}
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("repeats", [1, 3, 5000])
def test_keeps_one_row_per_cluster_regardless_of_duplicate_count(spark, repeats):
    rows = [
        (1, generate_text(1, 40)),
        (2, generate_text(1, 40).upper()),
        (None, generate_text(2, 40)),
        (4, None),
    ]
    repeated_df = make_documents(spark, rows).selectExpr(
        "*", f"explode(sequence(1, {repeats})) AS copy"
    )
    corpus_df = repeated_df.drop("copy").union(
        make_documents(spark, [(3, generate_text(3, 40)), (5, " ")])
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert set(collect_by_id(deduplicated_df)) == {1, 3, 4, None}


def test_avoids_sort_when_no_row_is_repeated(spark, tmp_path, as_on_a_cluster):
    corpus_df = make_documents(
        spark, [generate_text(doc_id % 40, 30) for doc_id in range(50)]
    )
    deduplicated_df = drop_near_duplicates(
        write_and_read_back(corpus_df, str(tmp_path / "corpus"))
    )
    assert "Sort" not in physical_plan(deduplicated_df)
    assert values(deduplicated_df, "doc_id") == list(range(40))

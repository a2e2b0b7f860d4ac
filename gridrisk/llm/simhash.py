"""Group near-duplicate documents by SimHash, with pigeonring filtering (Qin and Xiao, 2018).

For Hamming distance d, the 64 bits form a ring of m = d + 1 segments. If two fingerprints differ in
at most d bits, there is a start segment from which every chain of l segments contains at most
l * d / m differing bits. The chain of length one must therefore match exactly and serves as the
bucket key. Longer chains split oversized buckets and prune candidate pairs before the full-length
chain verifies the distance. The filter has no false negatives, and tasks emit spanning edges rather
than all matching pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from gridrisk.llm.batches import map_arrow_batches, to_binary_array, split_long_text
from gridrisk.operators.components import connected_components, find_component_roots
from gridrisk.operators.joins import lookup_join
from gridrisk.operators.latest import top_n_per_key
from gridrisk.session import create_literal_df, materialize

_NULL_ID_SENTINEL = 2**63 - 1
# Splitting on a chain of l segments replicates each row l times, so longer chains cost too much.
_MAX_SPLIT_CHAIN_LENGTH = 5
_ROWS_PER_SWEEP = 50_000


def fingerprints(
    documents: DataFrame,
    shingle_words: int = 4,
    seed: int = 42,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the SimHash ``fingerprint`` of each row's full ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, including duplicates. Text with fewer than
    ``shingle_words`` words is treated as one shingle; null or blank text has fingerprint 0.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words, seed)
    return map_arrow_batches(
        documents, ["text"], fingerprint_batch, "fingerprint bigint", carry
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 2048,
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, n_rows, component_id, kept) for (doc_id, text).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Rows with the same id and text are collapsed into one and counted in ``n_rows``. Null
    ids sort last, and ties are broken by ``text_hash``.
    """
    rows = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    rows = fingerprints(rows, shingle_words, carry=["doc_id", "text_hash"])
    rows = rows.groupBy(*rows.columns).agg(count("*").alias("n_rows"))
    rows = materialize(rows, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    # Collapse all documents with the same fingerprint into a single graph node.
    nodes = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    nodes = materialize(nodes, "classes")

    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance, cell_size)
    labels = connected_components(edges.withColumn("tile", col("b")))
    labelled = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = labelled.filter("n > 1 OR component IS NOT NULL").select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )
    grouped = materialize(grouped, "grouped")
    canonical_docs = grouped.groupBy("component").agg(F.min("first").alias("winner"))
    canonical_docs = lookup_join(
        grouped, canonical_docs, ["component"], ["fingerprint"], key_source=grouped
    )
    canonical_docs = materialize(
        canonical_docs.select("fingerprint", "winner"), "winners"
    )
    canonical_key = coalesce("winner", sort_key)
    return lookup_join(
        rows, canonical_docs, ["fingerprint"], ["doc_id", "text_hash"], rows
    ).select(
        *rows.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    Texts are shuffled once for a hash anti join against the documents to drop. They are sorted only
    if the input contains rows with the same id and text.
    """
    non_null_id = coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("identity")
    join_keys = ["identity", "text_hash"]
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicates = groups.filter("NOT kept OR n_rows > 1").select(
        non_null_id, "text_hash", "kept", "n_rows"
    )
    duplicates = materialize(duplicates, "duplicates")
    rows = documents.select(
        non_null_id, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    if not duplicates.filter("n_rows > 1").isEmpty():
        # Duplicate rows are collapsed map-side, before the single shuffle shared with the join.
        rows = top_n_per_key(rows, join_keys, [lit(0)])
    to_drop = duplicates.filter("NOT kept").hint("shuffle_hash")
    return rows.join(to_drop, join_keys, "left_anti").select("row.*")


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int = 4, cell_size: int = 2048
) -> DataFrame:
    """Return edges (a, b) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprint`` values are compared within cells of roughly one to two times ``cell_size`` rows.
    Oversized buckets are split on successively longer chains. Any that remain oversized after the
    longest chain are tiled and compared one pair of tiles at a time.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    ring = _Ring(max_distance)
    masks = [(start, ring.chain(start, 1)) for start in range(ring.size)]
    stack_args = ", ".join(
        f"{start}, {_to_signed_int64(mask)}L" for start, mask in masks
    )
    rows = distinct_fingerprints.selectExpr(
        "fingerprint", f"stack({ring.size}, {stack_args}) AS (start, mask)"
    )
    cell_dfs = []
    max_length = min(ring.size, _MAX_SPLIT_CHAIN_LENGTH)
    for length in range(1, max_length + 1):
        rows = rows.withColumn(
            "cell", expr("xxhash64(start, mask, fingerprint & mask)")
        )
        sizes = rows.groupBy("cell").agg(count("*").alias("size"))
        oversized = materialize(sizes.filter(col("size") > cell_size), "crowded")
        if oversized.isEmpty():
            cell_dfs.append(rows)
            break
        rows = lookup_join(rows, oversized, ["cell"], ["fingerprint"], key_source=rows)
        cell_dfs.append(rows.filter("size IS NULL"))
        rows = materialize(rows.filter("size IS NOT NULL"), "crowded")
        if length == max_length:
            cell_dfs.append(_tile_buckets(rows, cell_size))
        else:
            rows, masks = _split_buckets(rows, masks, ring, length + 1)
    assignments = reduce(
        DataFrame.union, (df.select("cell", "start", "fingerprint") for df in cell_dfs)
    )
    ordered = assignments.repartition("cell").sortWithinPartitions(
        "cell", "fingerprint"
    )
    return ordered.mapInArrow(partial(_find_edges_in_cells, ring), "a bigint, b bigint")


@dataclass(frozen=True)
class _Ring:
    max_distance: int

    @property
    def size(self) -> int:
        return self.max_distance + 1

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at ``start``."""
        chain_bits = (
            bit
            for bit in range(64)
            if (bit * self.size // 64 - start) % self.size < length
        )
        return sum(1 << bit for bit in chain_bits)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def wider_masks(self, start: int, mask: int, length: int) -> list[int]:
        """Split the chain's remaining bits into parts and return ``mask`` extended by each part.

        There are ``budget(length) + 1`` parts, so at least one must match exactly.
        """
        remaining_bits = [
            bit for bit in range(64) if (self.chain(start, length) & ~mask) >> bit & 1
        ]
        num_parts = self.budget(length) + 1
        return [
            mask | sum(1 << bit for bit in remaining_bits[part::num_parts])
            for part in range(num_parts)
        ]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _split_buckets(
    df: DataFrame, masks: Sequence[tuple[int, int]], ring: _Ring, length: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    expansions = {
        (start, mask, wider)
        for start, mask in masks
        for wider in ring.wider_masks(start, mask, length)
    }
    # Safe to broadcast: at most 120 rows per segment, regardless of the input data.
    lookup = [
        (start, _to_signed_int64(mask), _to_signed_int64(wider))
        for start, mask, wider in sorted(expansions)
    ]
    lookup = create_literal_df(
        df.sparkSession, lookup, "start int, mask bigint, wider bigint"
    )
    expanded = df.join(broadcast(lookup), ["start", "mask"])
    wider_masks = [(start, wider) for start, _, wider in expansions]
    return expanded.selectExpr("fingerprint", "start", "wider AS mask"), wider_masks


def _tile_buckets(df: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each bucket into tiles and create one cell per pair of distinct tiles."""
    return (
        df.withColumn("tiles", ceil(col("size") / cell_size))
        .withColumn("own", expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("other", expr("explode(sequence(0L, tiles - 1))"))
        .filter("own != other")
        .withColumn(
            "cell", expr("xxhash64(cell, least(own, other), greatest(own, other))")
        )
    )


def _compute_fingerprints(shingle_words: int, seed: int, texts: pa.Array) -> dict:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros(len(texts), np.int64)
    trailing_words = [[] for _ in range(len(texts))]
    for chunk in split_long_text(texts):
        for row, text in enumerate(to_binary_array(chunk).to_pylist()):
            words = trailing_words[row] + text.lower().split()
            shingles = map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts[row] += bits.sum(axis=0, dtype=np.int32)
            shingle_counts[row] += len(hashes)
            trailing_words[row] = words[len(hashes) :]
    simhashes = np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<u8")
    for row in np.flatnonzero(shingle_counts == 0):
        simhashes[row] = (
            xxhash.xxh64_intdigest(b" ".join(trailing_words[row]), seed)
            if trailing_words[row]
            else 0
        )
    return {"fingerprint": simhashes.view(np.int64)}


def _find_edges_in_cells(
    ring: _Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_SWEEP:
            complete_cells, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield _compare_cell_pairs(ring, *complete_cells)
    yield _compare_cell_pairs(ring, *buffer)


def _compare_cell_pairs(
    ring: _Ring, cells: np.ndarray, starts: np.ndarray, simhashes: np.ndarray
) -> pa.RecordBatch:
    """Return spanning edges by comparing rows at increasing offsets, vectorized across cells."""
    sizes = np.unique(cells, return_counts=True)[1]
    sizes = np.repeat(sizes, sizes)
    # Sort by descending size so that cells with pairs left to compare always form a prefix.
    order = np.argsort(-sizes, kind="stable")
    negated_sizes = -sizes[order]
    starts = starts[order]
    simhashes = simhashes[order].view(np.uint64)
    lengths = range(min(2, ring.size), ring.size + 1)
    chains = [
        [ring.chain(start, length) for start in range(ring.size)] for length in lengths
    ]
    first_filter, *remaining_filters = zip(
        np.array(chains, np.uint64)[:, starts], map(ring.budget, lengths)
    )

    roots = np.arange(len(simhashes))
    pending_edges = []
    num_pending = 0
    max_offset = sizes.max(initial=0) - 1
    for offset in range(1, max_offset + 1):
        end = np.searchsorted(negated_sizes, -offset)
        diff_bits = simhashes[: end - offset] ^ simhashes[offset:end]
        is_candidate = (
            np.bitwise_count(diff_bits & first_filter[0][: end - offset])
            <= first_filter[1]
        )
        left = np.flatnonzero(
            is_candidate & (roots[: end - offset] != roots[offset:end])
        )
        for masks, budget in remaining_filters:
            left = left[np.bitwise_count(diff_bits[left] & masks[left]) <= budget]
        pending_edges.append([roots[left], roots[left + offset]])
        num_pending += len(left)
        if num_pending > len(simhashes) or offset == max_offset:
            roots = find_component_roots(*np.hstack(pending_edges), len(simhashes))[
                roots
            ]
            pending_edges, num_pending = [], 0
    simhashes = simhashes.view(np.int64)
    has_edge = simhashes != simhashes[roots]
    return pa.record_batch({"a": simhashes[has_edge], "b": simhashes[roots][has_edge]})

"""Exact deduplication against an index of previously seen documents.

Texts are duplicates if they match after removing ASCII whitespace. The longest original is kept,
with ties broken by smallest id. The index is hash-partitioned by digest into small shards. Each
shard is one row: a minimal perfect hash, and one slot per distinct text holding its full digest,
canonical document and occurrence count. Texts are read once and never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridrisk.llm.batches import to_utf8_buffers
from gridrisk.llm.perfect_hash import PerfectHash
from gridrisk.operators.joins import lookup_join
from gridrisk.session import materialize, write_and_read_back, new_work_path

_SLOT_TYPE = "struct<digest: binary, doc_id: bigint, length: bigint, copies: bigint>"
_SHARD_SCHEMA = (
    f"shard bigint, widths array<bigint>, bits binary, slots array<{_SLOT_TYPE}>"
)

_SLOTS_PER_SHARD = 4096
_SHARDS_PER_PARTITION = 4
_PROBES_PER_CALL = 100_000


@dataclass(frozen=True)
class DigestIndex:
    """An index of distinct historical texts, persisted as a table of shards."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, history: DataFrame, path: str) -> "DigestIndex":
        """Index the documents (doc_id, text) and write the index to a new directory."""
        return cls._of_groups(_groups(_compute_digests(history)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an existing index from ``path``."""
        shards = spark.read.parquet(path)
        first_row = shards.select("shard_count").first()
        return cls(shards, first_row[0] if first_row else 1)

    def extended(self, documents: DataFrame, path: str) -> "DigestIndex":
        """Write a new index with ``documents`` merged in, without rereading historical texts."""
        entries = self.shards.select(inline("slots")).unionByName(
            _compute_digests(documents)
        )
        return self._of_groups(_groups(entries), path)

    def look_up(self, groups: DataFrame, max_groups: int) -> DataFrame:
        """Return each group as ``probe``, with its matching slot or null as ``stored``.

        ``max_groups`` is an upper bound on the group count, used to size shard replication.
        """
        # Salt the probes and replicate the shards to spread large lookups against a small index.
        num_replicas = max_groups // (self.shard_count * _PROBES_PER_CALL) + 1
        salted_key = pmod(xxhash64("digest"), lit(self.shard_count * num_replicas))
        probes = groups.select(salted_key.alias("call"), _slot_struct().alias("probe"))
        replica_keys = f"sequence(shard, {self.shard_count * num_replicas - 1}L, {self.shard_count}L)"
        shards = self.shards.selectExpr(
            f"explode({replica_keys}) AS call", "widths", "bits", "slots"
        )
        cogrouped = probes.groupBy("call").cogroup(shards.groupBy("call"))
        return cogrouped.applyInArrow(
            _probe_shard, f"probe {_SLOT_TYPE}, stored {_SLOT_TYPE}"
        )

    @classmethod
    def _of_groups(cls, groups: DataFrame, path: str) -> "DigestIndex":
        num_partitions = int(
            groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_count = max(
            groups.count() // _SLOTS_PER_SHARD, num_partitions * _SHARDS_PER_PARTITION
        )
        shard_id = pmod(xxhash64("digest"), lit(shard_count)).alias("shard")
        slots_by_shard = groups.select(shard_id, _slot_struct().alias("slot")).groupBy(
            "shard"
        )
        shards = slots_by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA).withColumn(
            "shard_count", lit(shard_count)
        )
        return cls(write_and_read_back(shards, path), shard_count)


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Flag duplicates in new documents (doc_id, text), against the index and within the batch.

    Returns (doc_id, keep_id, group_size, kept, digest, repeats_history). Null or blank text is
    treated as empty. Rows with the same id, length and digest count as one document, and null ids
    sort last in ties. A new document supersedes the stored canonical document if it is longer.
    """
    digests = materialize(_compute_digests(documents), "digests")
    return _resolve_duplicates(digests, index, is_indexed=lit(False))


def deduplicate_corpus(
    documents: DataFrame, last_historical_id: int | None = None
) -> DataFrame:
    """Flag duplicates in an unindexed corpus, with the output schema and rules of ``deduplicate``.

    Documents up to ``last_historical_id``, by default the older half, are indexed as the history.
    The cutoff affects only ``repeats_history``.
    """
    digests = materialize(_compute_digests(documents), "digests")
    if last_historical_id is None:
        last_historical_id = digests.agg(percentile_approx("doc_id", 0.5, 100)).first()[
            0
        ]
    is_indexed = coalesce(col("doc_id") <= lit(last_historical_id), lit(False))
    path = new_work_path(documents.sparkSession, "digest-index")
    index = DigestIndex._of_groups(_groups(digests.filter(is_indexed)), path)
    return _resolve_duplicates(digests, index, is_indexed)


def _resolve_duplicates(
    rows: DataFrame, index: DigestIndex, is_indexed: Column
) -> DataFrame:
    # Aggregate by digest before probing. Indexed rows add no copies, as the index counts them.
    indexed_probes = rows.filter(is_indexed).selectExpr(
        "digest", "-1L AS length", "0L AS copies"
    )
    probes = _groups(
        rows.filter(~is_indexed).unionByName(indexed_probes, allowMissingColumns=True)
    )
    lookup_results = index.look_up(probes, rows.count())

    is_member = isnotnull("stored")
    probe_sort_key = _dedup_sort_key("probe.length", "probe.doc_id")
    stored_sort_key = when(is_member, _dedup_sort_key("stored.length", "stored.doc_id"))
    groups = lookup_results.select(
        "probe.digest",
        least(probe_sort_key, stored_sort_key).alias("winner"),
        expr("probe.copies + coalesce(stored.copies, 0)").alias("group_size"),
        is_member.alias("is_member"),
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "copies")
    row_sort_key = _dedup_sort_key("length", "doc_id")
    canonical_sort_key = coalesce("winner", row_sort_key)
    return lookup_join(
        rows, duplicate_groups, ["digest"], ["doc_id", "length"], key_source=rows
    ).select(
        "doc_id",
        canonical_sort_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_sort_key == row_sort_key).alias("kept"),
        "digest",
        (coalesce("is_member", lit(False)) & ~is_indexed).alias("repeats_history"),
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return documents.select(
        unhex(sha2(regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
        col("doc_id").cast("bigint"),
        length(text).cast("bigint").alias("length"),
        lit(1).cast("bigint").alias("copies"),
    ).distinct()


def _groups(rows: DataFrame) -> DataFrame:
    min_sort_key = F.min(_dedup_sort_key("length", "doc_id"))
    return rows.groupBy("digest").agg(
        min_sort_key["doc_id"].alias("doc_id"),
        (-min_sort_key["shortness"]).alias("length"),
        F.sum("copies").alias("copies"),
    )


def _dedup_sort_key(length_col: str, doc_id: str) -> Column:
    """Build a sort key that orders by length descending, then id ascending with nulls last."""
    return struct(
        (-col(length_col)).alias("shortness"),
        isnull(doc_id).alias("has_no_id"),
        col(doc_id).alias("doc_id"),
    )


def _slot_struct() -> Column:
    return struct("digest", "doc_id", "length", "copies").cast(_SLOT_TYPE)


def _keys(slots: pa.StructArray) -> np.ndarray:
    return to_utf8_buffers(slots.field("digest"))[0].view("<u8").reshape(-1, 4)


def _build_shard(rows: pa.Table) -> pa.Table:
    slots = rows["slot"].combine_chunks()
    keys = _keys(slots)
    perfect_hash = PerfectHash.over(keys)
    ordered_slots = slots.take(np.argsort(perfect_hash.slots(keys)))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "widths": [perfect_hash.widths],
            "bits": [perfect_hash.bits],
            "slots": pa.ListArray.from_arrays([0, len(slots)], ordered_slots),
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    probes = asked["probe"].combine_chunks()
    if not len(shard) or not len(probes):
        return pa.table({"probe": probes, "stored": pa.nulls(len(probes), probes.type)})
    slots = shard["slots"][0].values
    keys = _keys(probes)
    slot_indices = PerfectHash(
        shard["widths"][0].as_py(), shard["bits"][0].as_py()
    ).slots(keys)
    # Unknown keys can also hash to a slot, so compare all 32 digest bytes to confirm membership.
    is_member = (slot_indices >= 0) & (_keys(slots)[slot_indices] == keys).all(axis=1)
    return pa.table(
        {"probe": probes, "stored": slots.take(pa.array(slot_indices, mask=~is_member))}
    )

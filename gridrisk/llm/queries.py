"""Predefined text queries, each applying one operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from gridrisk.llm import bpe, extraction
from gridrisk.llm.chat import format_chats
from gridrisk.llm.decontamination import find_contamination
from gridrisk.llm.exact_dedup import deduplicate_corpus
from gridrisk.llm.language import identify_languages, train_language_model
from gridrisk.llm.line_dedup import remove_repeated_runs
from gridrisk.llm.quality import score_quality, train_quality_model
from gridrisk.llm.simhash import find_near_duplicate_groups
from gridrisk.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(
        documents, train_quality_model(documents, read_table(spark, data_dir, "labels"))
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding duplicates and snapshots of other conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    dedup_results = deduplicate_corpus(read_table(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using a model fitted on an 80% training split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model, carry=["doc_id", "held_out"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    output_cols = ["n_tokens", "packed_ids", "decoded", "n_split"]
    return bpe.encode(documents, bpe.Vocabulary.from_ranks(), output_cols).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_split",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using scores learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_text(
        pages, extraction.learn_factors(extraction.label_pages_from_markup(pages))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words from each document."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")

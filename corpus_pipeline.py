"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last return the ``documents`` schema and drop any extra columns. See each operator for how it
handles nulls, duplicate rows and very long texts. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gridrisk.llm import bpe
from gridrisk.llm.decontamination import find_contamination
from gridrisk.llm.line_dedup import remove_repeated_runs
from gridrisk.llm.quality import score_quality, train_quality_model
from gridrisk.llm.simhash import drop_near_duplicates
from gridrisk.session import materialize
from gridrisk.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic.

    All documents are kept if there are no labels.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model, carry=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, drop documents this empties, and recompute ``n_chars``."""
    cleaned = remove_repeated_runs(docs, carry=DOCUMENT_COLUMNS)
    cleaned = cleaned.filter("n_removed = 0 OR n_removed < n_lines")
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty documents are kept."""
    flagged = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), carry=DOCUMENT_COLUMNS
    )
    return flagged.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with BPE and check that its token IDs decode to the original text."""
    output_columns = ["n_tokens", "ids", "lossless"]
    return bpe.encode(
        docs, bpe.Vocabulary.from_ranks(), output_columns, ["doc_id", "lang", "source"]
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)

import pyarrow as pa
import pytest

import corpus_pipeline
from gridrisk.llm.bpe import Vocabulary
from gridrisk.session import create_literal_df, materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents,
    add_conflicting_columns,
)
from tests.support import collect_records, values


@pytest.fixture(scope="module")
def sample(spark, medium_data):
    return spark.read.parquet(f"{medium_data}/documents.parquet")


def test_each_stage_removes_expected_documents(spark, medium_data, sample):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_df = sample.join(labels_df, "doc_id").filter("n_chars > 3000 AND lang = 'en'")
    base_text = clean_df.orderBy("doc_id").first().text
    new_text = " ".join(reversed(base_text.split()))
    benchmark_text = spark.read.parquet(f"{medium_data}/benchmark.parquet").first().text
    # Synthetic rows: new text, spam, exact duplicate, near duplicate, contaminated text, edge cases.
    contaminated_text = " ".join([*benchmark_text.split(), *base_text.split()[::7]])
    texts = [
        new_text,
        "FREE!! STUFF!! NOW!! " * 60,
        base_text,
        f"{new_text} the",
        contaminated_text,
        None,
        "",
    ]
    rows = [(-1, "Only a few words.", None, None, None)] * 2 + [
        (None, None, None, None, None)
    ]
    rows += [
        (10**6 + i, text, "en", "src0", len(text or "")) for i, text in enumerate(texts)
    ]
    docs_df = sample.union(create_literal_df(spark, rows, DOCUMENTS_SCHEMA))

    expected_indices = set(range(5))
    for removed_index, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = materialize(
            stage(spark, add_conflicting_columns(docs_df), medium_data), name
        )
        expected_indices.remove(removed_index)
        assert docs_df.dtypes == sample.dtypes
        assert {
            doc_id - 10**6 for doc_id in values(docs_df, "doc_id") if doc_id
        } & set(range(5)) == expected_indices
    retained_docs = collect_by_id(docs_df)
    assert len(retained_docs) > 0.55 * sample.count()
    assert all(
        row["n_chars"] == len(row["text"])
        for row in retained_docs.values()
        if row["text"]
    )

    token_rows = collect_records(
        corpus_pipeline.tokenize(spark, add_conflicting_columns(docs_df), medium_data)
    )
    ids = pa.array([row["ids"] for row in token_rows], pa.list_(pa.int32()))
    decoded = Vocabulary.from_ranks().decode(ids).to_pylist()
    assert decoded == [
        (retained_docs[row["doc_id"]]["text"] or "").encode() for row in token_rows
    ]
    assert len(token_rows) == len(retained_docs) and all(
        row["lossless"] for row in token_rows
    )


def test_empty_tables(spark, tmp_path, small_data):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{small_data}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0

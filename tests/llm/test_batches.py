"""Tests for invariants shared by all operators that process text in batches."""

from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridrisk.llm import bpe, language, quality
from gridrisk.llm.__main__ import main
from gridrisk.llm.batches import split_long_text
from gridrisk.llm.decontamination import find_contamination
from gridrisk.llm.line_dedup import remove_repeated_runs
from gridrisk.llm.simhash import fingerprints
from gridrisk.sources.tables import read_table
from tests.llm.support import make_documents, generate_text
from tests.support import assert_same_rows, values

TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "é",
    "\0",
    "a\nb\nc",
    generate_text(1, 40),
    generate_text(2, 400),
    "a\nb\nc",
]


@pytest.fixture(
    scope="module", params=["bpe", "language", "quality", "leaks", "lines", "simhash"]
)
def operator(request, spark, small_data):
    load_table = partial(read_table, spark, small_data)
    match request.param:
        case "bpe":
            return partial(bpe.encode, vocabulary=bpe.Vocabulary.from_ranks())
        case "language":
            model = language.train_language_model(load_table("documents"))
            return partial(language.identify_languages, model=model)
        case "quality":
            model = quality.train_quality_model(
                load_table("documents"), load_table("labels"), exchanges=0
            )
            return partial(quality.score_quality, model=model)
        case "leaks":
            return partial(find_contamination, benchmark=load_table("benchmark"))
    return remove_repeated_runs if request.param == "lines" else fingerprints


def test_results_are_independent_of_batch_size_and_passthrough_columns(
    spark, configure, operator
):
    docs_df = make_documents(spark, TEXTS)
    single_batch_result = operator(docs_df.coalesce(1)).toArrow()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    per_row_result = operator(docs_df, carry=docs_df.columns).toArrow()
    assert_same_rows(
        per_row_result.select(single_batch_result.column_names), single_batch_result
    )
    assert set(per_row_result["a.b"].to_pylist()) == {"clash"}


@given(st.text(" \nab\xa0é", min_size=1), st.integers(1, 5))
def test_split_long_text_preserves_content_and_word_boundaries(text, chunk_size):
    chunks = [
        chunk[0].as_py() for chunk in split_long_text(pa.array([text]), chunk_size)
    ]
    assert "".join(chunks) == text
    assert [word for chunk in chunks for word in chunk.split()] == text.split()


def test_cli_writes_complete_output(spark, small_data, tmp_path):
    main(
        [
            "benchmark_overlap",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert values(output_df, "doc_id") == values(
        read_table(spark, small_data, "documents"), "doc_id"
    )

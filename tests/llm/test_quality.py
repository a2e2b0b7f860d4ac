"""Tests for quality and toxicity scoring. The spam and insults defined here are synthetic."""

import pytest
from pyspark.sql.functions import avg, col, concat_ws, get, lit

from gridrisk.llm.quality import score_quality, train_quality_model
from gridrisk.session import create_literal_df
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import collect_records, values

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    table_names = ("documents", "labels")
    return [
        spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
        for name in table_names
    ]


@pytest.fixture(scope="module")
def model(corpus):
    docs_df, labels_df = corpus
    return train_quality_model(
        docs_df, labels_df.where("doc_id % 4 != 0"), max_labels=2500
    )


def test_held_out_accuracy_and_calibration(corpus, model):
    docs_df, labels_df = corpus
    held_out_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    scores_pdf = score_quality(
        held_out_df, model, carry=["quality", "toxic"]
    ).toPandas()
    for target in ("quality", "toxic"):
        assert (scores_pdf[f"{target}_pred"] == scores_pdf[target]).mean() > 0.97
        for suffix in ("score", "text_score", "metadata_score"):
            assert scores_pdf[f"{target}_{suffix}"].mean() == pytest.approx(
                scores_pdf[target].mean(), abs=0.04
            )
    assert scores_pdf.kept.equals(
        (scores_pdf.quality_pred == 1) & (scores_pdf.toxic_pred == 0)
    )


def test_co_training_learns_new_spam_from_unlabelled_documents(spark):
    def make_row(doc_id):
        category = doc_id % 2 + 2 * (doc_id >= 900) * (doc_id % 4 > 1)
        keywords = ["plain honest", "casino pills", "plain honest", "lottery crypto"][
            category
        ]
        source = ["journal", "farm", "archive", "farm"][category]
        return (
            doc_id,
            f"{generate_text(doc_id, 20 + doc_id % 37)} {keywords}",
            "en",
            source,
            None,
        )

    docs_df = create_literal_df(
        spark, map(make_row, range(2400)), DOCUMENTS_SCHEMA
    ).repartition(3)
    # The second spam category is absent from the labelled documents, except a few held-out ones.
    held_out_df = docs_df.where(
        "doc_id >= 900 AND doc_id < 1100 AND pmod(xxhash64(text), 3) = 0"
    )
    labelled_df = docs_df.where("doc_id < 900").union(held_out_df)
    labels_df = labelled_df.select("doc_id", (1 - col("doc_id") % 2).alias("quality"))
    new_spam_df = docs_df.where("doc_id >= 1100 AND doc_id % 4 = 3")

    def compute_mean_text_score(n_rounds):
        model = train_quality_model(docs_df, labels_df, ["quality"], exchanges=n_rounds)
        return (
            score_quality(new_spam_df, model).agg(avg("quality_text_score")).first()[0]
        )

    assert compute_mean_text_score(2) < 0.5 * compute_mean_text_score(0)


def test_training_uses_labels_from_all_folds(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30), "en", "forum", None)
        for doc_id in range(1800)
    ]
    docs_df = create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    # Three insults occur in one fold each, and the fourth in all of them.
    insults = ["grumbot", "snarkle", "wozzock", "dunderpate"]
    insult_col = get(lit(insults), (col("doc_id") % 12).cast("int"))
    docs_df = docs_df.withColumn("text", concat_ws(" ", "text", insult_col))
    docs_df = docs_df.withColumn("toxic", insult_col.isNotNull().cast("int"))
    train_df = docs_df.where("doc_id % 12 > 2 OR doc_id % 12 = pmod(xxhash64(text), 3)")
    model = train_quality_model(train_df, train_df, ["toxic"], exchanges=0)
    held_out_scores_df = score_quality(
        docs_df.join(train_df, "doc_id", "left_anti"), model
    )
    recall_df = held_out_scores_df.groupBy(insult_col).agg(
        avg("toxic_pred").alias("share")
    )
    assert [recall > 0.9 for recall in values(recall_df, "share")] == [True] * 3


def test_model_is_independent_of_row_order_with_duplicate_ids(spark):
    rows = [(i // 2, generate_text(i, 30), "en", "forum", None) for i in range(120)]
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2, 0) for doc_id in range(60)], LABELS_SCHEMA
    )
    forward_model, reversed_model = (
        train_quality_model(
            create_literal_df(spark, ordered_rows, DOCUMENTS_SCHEMA),
            labels_df,
            exchanges=0,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert (forward_model.levels == reversed_model.levels).all()


def test_edge_case_rows_are_scored_on_full_text(spark, corpus, model):
    docs_df, labels_df = corpus
    clean_df = docs_df.join(
        labels_df.where("quality = 1 AND toxic = 0"), "doc_id"
    ).where("n_chars > 3000")
    text = clean_df.orderBy("doc_id").first().text
    texts = [
        (0, text),
        (1, f"{text} {'BUY!! NOW!! ' * 200_000}"),
        (2, None),
        (3, ""),
        (None, "\0"),
    ]
    rows = collect_by_id(score_quality(make_documents(spark, texts), model))
    assert rows[0]["kept"] and not rows[1]["kept"]
    assert rows[2] | {"doc_id": 3} == pytest.approx(rows[3])
    assert 0 <= rows[None]["quality_score"] <= 1
    first, second = collect_records(
        score_quality(make_documents(spark, [(0, text)] * 2), model)
    )
    assert first == pytest.approx(second)


def test_keeps_all_documents_when_no_labels_are_usable(spark):
    docs_df = make_documents(spark, [(0, "one"), (0, "one"), (1, None), (None, "two")])
    labels = [(0, 0, 1), (0, 1, 0), (1, None, None), (None, 0, 1), (77, 0, 1)]
    scores_df = score_quality(
        docs_df,
        train_quality_model(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA)),
    )
    assert (
        values(scores_df, "quality_score", "toxic_score", "kept")
        == [(0.5, 0.5, True)] * 4
    )


def test_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert (
        score_quality(
            docs_df,
            train_quality_model(docs_df, create_literal_df(spark, [], LABELS_SCHEMA)),
        ).count()
        == 0
    )

import zlib

import pytest

from gridrisk.llm import queries
from gridrisk.llm.language import identify_languages, train_language_model
from gridrisk.session import create_literal_df
from tests.llm.support import collect_by_id, make_documents, generate_text
from tests.support import values

# Three synthetic languages; the first two share most of their letters.
ALPHABETS = {"aa": "aeioubcdfg", "bb": "aeioubcdkl", "cc": "абвгдеиклм"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 300, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(10)
    ]
    rows += [(None, "dd"), ("123", "ee"), ("unlabelled", None)]
    return train_language_model(
        create_literal_df(spark, rows, "text string, lang string").repartition(3)
    )


def test_estimates_language_shares_in_mixed_text(spark, model):
    segments = [
        generate_text(50, n_words, alphabet)
        for n_words, alphabet in zip((600, 300, 100), ALPHABETS.values())
    ]
    texts = [
        " ".join(segments),
        segments[1],
        f"{segments[0]} {generate_text(51, 1, ALPHABETS['bb'])} {segments[0]}",
    ]
    rows = collect_by_id(identify_languages(make_documents(spark, texts), model))
    assert (
        model.languages
        == [component["lang"] for component in rows[0]["mixture"]]
        == list(ALPHABETS)
    )
    shares = [component["share"] for component in rows[0]["mixture"]]
    assert shares == pytest.approx(
        [len(segment) / len(texts[0]) for segment in segments], abs=0.03
    )
    assert rows[1]["mixture"] == [{"lang": "bb", "share": 1.0}]
    assert rows[2]["mixture"] == [{"lang": "aa", "share": 1.0}]


def test_edge_case_rows(spark, model):
    long_text = (
        f"{generate_text(1, 500, ALPHABETS['aa'])} " * 400
        + f"{generate_text(1, 500, ALPHABETS['cc'])} " * 800
    )
    texts = [
        (0, None),
        (1, ""),
        (2, "12 + 3!"),
        (3, "́"),
        (4, "Б"),
        (4, "Б"),
        (None, long_text),
    ]
    result_df = identify_languages(make_documents(spark, [*texts, (5, "字")]), model)
    *undetermined, first, second, unseen_script, mixed = values(
        result_df, "doc_id", "lang_pred", "score"
    )
    assert undetermined == [(doc_id, "und", 0) for doc_id in range(4)]
    assert first == second and first[1] == mixed[1] == "cc"
    assert unseen_script[1] in ALPHABETS and unseen_script[2] < 0.5
    assert 0.5 < mixed[2] < 0.8


def test_empty_tables(spark, model):
    assert identify_languages(make_documents(spark, []), model).count() == 0
    untrained_model = train_language_model(make_documents(spark, []))
    assert values(
        identify_languages(make_documents(spark, ["abc"]), untrained_model), "lang_pred"
    ) == ["und"]


def test_held_out_accuracy(spark, medium_data):
    ground_truth = collect_by_id(spark.read.parquet(f"{medium_data}/documents.parquet"))
    rows = collect_by_id(queries.document_languages(spark, medium_data))
    assert rows.keys() == ground_truth.keys()
    held_out_ids = [
        doc_id for doc_id in rows if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert held_out_ids == [doc_id for doc_id, row in rows.items() if row["held_out"]]
    n_correct = sum(
        rows[doc_id]["lang_pred"] == ground_truth[doc_id]["lang"]
        for doc_id in held_out_ids
    )
    assert n_correct >= 0.97 * len(held_out_ids)

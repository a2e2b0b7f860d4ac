"""Tests for HTML text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from gridrisk.llm import queries
from gridrisk.llm.extraction import (
    INITIAL_FACTORS,
    find_max_subarray,
    extract_text,
    learn_factors,
    label_pages_from_markup,
)
from gridrisk.session import create_literal_df
from tests.llm.support import collect_by_id, generate_text, add_conflicting_columns
from tests.support import values

BODY = generate_text(1, 60)
ASIDE = generate_text(2, 90)
NAV_MENU_HTML = "".join(
    f'<div><a href="/{word}">{word}</a></div>' for word in generate_text(3, 8).split()
)

EXTRACTION_CASES = {
    "<p>a &amp; b&nbsp;&#233;&#x41;\n <i>c</i>d": "a & b éA cd",
    "<p>d<br>e<br> <br>f</p><p>1 < 2": "d e\n\nf\n\n1 < 2",
    "<title>t</title><script>'</p>x'</script><!-- <p>y --><P title='>'>z<style>q": "z",
    f"{NAV_MENU_HTML}<div><p>{BODY}<p>{BODY}</div>{NAV_MENU_HTML}": f"{BODY}\n\n{BODY}",
    f"<header>{ASIDE}</header><article><header><h1>T</h1></header><p>{BODY}</p>"
    f"<div class='adSlot'><p>{ASIDE}</div><form>{ASIDE}<input></form><ul><li>x<li>y z</ul>"
    f"<p>{BODY}<footer>{ASIDE}</footer></article>"
    f"<section id=comments><article>{ASIDE}</article>": f"T\n\n{BODY}\n\nx\n\ny z\n\n{BODY}",
    f"<form><div class='has-sidebar'><main>{BODY}</main><aside>{ASIDE}</aside></div></form>": BODY,
    f"<p class=cookie-notice>{ASIDE}<p>{BODY}<span hidden>no</span>": BODY,
    f"{NAV_MENU_HTML}<div class=post><div class=post-header><h1>T</h1></div><div>{BODY}</div><div>end</div>"
    f"</div><div class=sidebar><p>{ASIDE}</div>": f"T\n\n{BODY}\n\nend",
    f"<nav>{NAV_MENU_HTML}</nav><footer>{ASIDE}</footer>": "",
    f"x&#{'9' * 5000};": "x�",
    '<a b="' * 20_000: "",
    "<div>" * 20_000 + "deep": "deep",
    f"<p>{BODY}" * 5000: "\n\n".join([BODY] * 5000),
    "": "",
    None: "",
}


def make_pages_df(spark, html_sources):
    rows = [(page_id, None, source) for page_id, source in enumerate(html_sources)]
    return add_conflicting_columns(
        create_literal_df(spark, rows, "page_id bigint, url string, html string")
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize("trained", [False, True])
def test_handles_unseen_layouts_and_malformed_html(spark, small_data, trained):
    sample_df = spark.read.parquet(f"{small_data}/pages.parquet")
    factors = (
        learn_factors(label_pages_from_markup(sample_df))
        if trained
        else INITIAL_FACTORS
    )
    pages_df = make_pages_df(spark, EXTRACTION_CASES)
    actual = values(
        extract_text(pages_df.union(pages_df), factors), "page_id", "text", "n_chars"
    )
    expected = [
        (page_id, text, len(text))
        for page_id, text in enumerate(EXTRACTION_CASES.values())
    ]
    assert actual[::2] == actual[1::2] == expected


def test_learns_layout_with_opaque_class_names_from_labelled_pages(spark):
    def make_page(seed):
        article = f"<div class=qq><p>{generate_text(seed, 40)}</p></div>"
        return (
            f"<div class=zz><p>{generate_text(-seed, 70)}</p></div>{article}",
            article,
        )

    labelled_pages = [
        *map(make_page, range(1, 40)),
        (None, "x"),
        ("x", None),
        ("x", "y"),
    ]
    factors = learn_factors(
        create_literal_df(spark, labelled_pages, "html string, article string"), 30
    )
    held_out_df = make_pages_df(spark, [make_page(99)[0]])
    assert values(extract_text(held_out_df, INITIAL_FACTORS), "text") != [
        generate_text(99, 40)
    ]
    assert values(extract_text(held_out_df, factors), "text") == [generate_text(99, 40)]


def test_held_out_pages_without_semantic_markup_require_learned_factors(
    spark, medium_data
):
    sample_df = spark.read.parquet(f"{medium_data}/pages.parquet")
    factors = learn_factors(
        label_pages_from_markup(sample_df.filter("page_id % 2 = 0"))
    )
    held_out_df = sample_df.filter("page_id % 2 = 1")
    non_semantic_html = regexp_replace(
        "html", "<(/?)(article|div|footer|nav)[^>]*>", "<$1div>"
    )
    expected = set(values(extract_text(held_out_df, factors)))

    def compute_accuracy(candidate_factors):
        actual = values(
            extract_text(
                held_out_df.withColumn("html", non_semantic_html), candidate_factors
            )
        )
        return len(expected.intersection(actual)) / len(expected)

    assert compute_accuracy(INITIAL_FACTORS) < 0.1 and compute_accuracy(factors) > 0.95


def test_empty_input(spark):
    assert (
        learn_factors(label_pages_from_markup(make_pages_df(spark, [])))
        == INITIAL_FACTORS
    )
    assert extract_text(make_pages_df(spark, []), INITIAL_FACTORS).count() == 0


def test_page_texts_extracts_articles_from_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page_id, row in collect_by_id(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    ).items():
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", row["html"], re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert actual[page_id]["text"] == "\n\n".join(filter(None, texts))

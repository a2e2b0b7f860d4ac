"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random

import pytest

from gridrisk.llm import queries
from gridrisk.llm.chat import ChatTemplate, format_chats
from gridrisk.session import create_literal_df
from tests.llm.support import collect_by_id, add_conflicting_columns
from tests.support import physical_plan, collect_records, values

PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def make_turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return add_conflicting_columns(
        create_literal_df(spark, rows, schema).repartition(3)
    )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_drops_duplicate_and_prefix_conversations(
    spark, as_on_a_cluster, turns_per_part
):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [rng.choices(turn_choices, k=rng.randint(1, 6)) for _ in range(400)]
    rows = [
        (conv_id, conv_id % 3 - 4 + position * (1 + conv_id % 5), *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    expected = {
        conv_id: ("".join(f"[{role}]{text};" for role, text in chat), chats.count(chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other != chat and other[: len(chat)] == chat for other in chats)
    }
    actual = {}
    parts_df = format_chats(make_turns(spark, rows), PLAIN_TEMPLATE, turns_per_part)
    for conv_id, _, n_turns, n_copies, text in values(parts_df.drop("trained_spans")):
        assert n_turns <= turns_per_part
        actual[conv_id] = (actual.get(conv_id, [""])[0] + text, n_copies)
    assert actual == expected


def test_edge_case_rows_and_trained_spans(spark):
    long_text = "🙂" * 1_000_000
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, "assistant", "bye")]
    rows += [
        (1, 5, None, None),
        (1, 6, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "x"),
        (2, 0, "user", "y"),
        (3, 7, "user", "y"),
        (3, 7, "user", "x"),
    ]
    actual = collect_by_id(
        format_chats(make_turns(spark, rows), PLAIN_TEMPLATE), "conv_id"
    )
    assert (
        actual.keys() == {1, 2} and actual[2]["n_copies"] == actual[2]["n_turns"] == 2
    )
    text = actual[1]["text"]
    spans = actual[1]["trained_spans"]
    assert text == f"[user]hi;[unknown];[assistant]{long_text};[assistant]bye;"
    assert [text[span["start"] : span["end"]] for span in spans] == [
        f"{long_text};",
        "bye;",
    ]


def test_deduplicates_before_anti_join(spark, small_data):
    plan = physical_plan(queries.chat_transcripts(spark, small_data))
    post_join_plan, anti_join, _ = plan.partition("LeftAnti")
    assert anti_join and "min(conv_id" not in post_join_plan


def test_empty_input(spark):
    assert format_chats(make_turns(spark, [])).count() == 0


def test_chat_transcripts_renders_all_turns_without_python_udfs(spark, small_data):
    result_df = queries.chat_transcripts(spark, small_data)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    n_rendered_turns = sum(
        row["text"].count("<|im_start|>") for row in collect_records(result_df)
    )
    assert (
        n_rendered_turns
        == spark.read.parquet(f"{small_data}/conversations.parquet").count()
    )

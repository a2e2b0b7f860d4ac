"""Deduplicate chat logs and render them for training, using only DataFrame operations.

A chat service often logs the whole conversation again after every turn. Each turn gets a rolling
128-bit hash of the conversation so far, so a snapshot is detected when its final hash matches a
proper prefix of another conversation. Prefix matching uses only digests.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from gridrisk.operators.joins import lookup_join
from gridrisk.session import materialize

_NULL_TURN_SENTINEL = 2**63 - 1
_PREFIX_KEY = ["depth", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations (conv_id, turn, role, text) that are not a prefix of a longer one.

    Returns (conv_id, part, n_turns, n_copies, text, trained_spans). Among ``n_copies`` duplicate
    conversations the smallest id is kept. Spans are zero-based code point offsets covering each
    message of the trained role and its closing delimiter. A conversation with more than
    ``turns_per_part`` turns is split across rows; concatenate them by ``part`` for the full text.

    Turn numbers are used only for ordering: nulls sort last and ties are broken by digest.
    Duplicate rows count once, a null role becomes 'unknown' and null text becomes empty. Text is
    copied verbatim. Turns with a null ``conv_id`` are dropped.
    """
    turns = _clean_turns(turns)
    numbered_turns = materialize(_with_depth(turns, turns_per_part), "turns")
    maximal_conversations = _find_maximal_conversations(numbered_turns)

    join_keys = ["conv_id", "turn", "digest"]
    overflow = materialize(
        numbered_turns.filter("part > 0").select(*join_keys, "part"), "overflow"
    )
    grouped_turns = (
        lookup_join(turns, overflow, join_keys, ["role"])
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(
            array_sort(collect_set(struct("turn", "digest", "role", "text"))).alias(
                "turns"
            )
        )
    )
    parts = explode(sequence(lit(0).cast("bigint"), "last_part")).alias("part")
    return grouped_turns.join(
        maximal_conversations.select("conv_id", "n_copies", parts), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        *_render_turns(col("turns"), template),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    # Length-prefix the role so that ('ab', 'c') and ('a', 'bc') hash differently.
    hash_input = concat(length(role).cast("string"), lit(":"), role, text)
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce("turn", lit(_NULL_TURN_SENTINEL)).alias("turn"),
        role.alias("role"),
        text.alias("text"),
        unhex(substring(sha2(hash_input, 256), 1, 32)).alias("digest"),
    )


def _with_depth(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Number each conversation's distinct turns from 1 and assign each to a part."""
    blocked_turns = turns.selectExpr(
        "conv_id", "turn", "digest", f"turn div {turns_per_part} AS block"
    )
    numbered_turns = _with_running_totals(
        blocked_turns.distinct(),
        "block",
        ["turn", "digest"],
        {"depth": lit(1)},
        F.sum,
        lambda a, b: a + b,
    )
    return numbered_turns.withColumn(
        "part", expr(f"(depth - 1) div {turns_per_part}")
    ).drop("block")


def _find_maximal_conversations(numbered_turns: DataFrame) -> DataFrame:
    """Return (conv_id, last_part, n_copies) for conversations that are not a proper prefix."""
    # The rolling hash is the XOR of the per-turn hashes of (depth, digest).
    turn_hashes = {
        "high": xxhash64("depth", substring("digest", 1, 8)),
        "low": xxhash64("depth", substring("digest", 9, 8)),
    }
    prefixes = _with_running_totals(
        numbered_turns,
        "part",
        ["depth"],
        turn_hashes,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    previous_hashes = (
        col(name).bitwiseXOR(value).alias(name) for name, value in turn_hashes.items()
    )
    proper_prefixes = prefixes.filter("depth > 1").select(
        expr("depth - 1 AS depth"), *previous_hashes
    )
    conversation_hashes = numbered_turns.groupBy("conv_id").agg(
        *(F.max(name).alias(name) for name in ("depth", "part")),
        *(bit_xor(value).alias(name) for name, value in turn_hashes.items()),
    )
    deduplicated = conversation_hashes.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("part").alias("last_part"),
        count("*").alias("n_copies"),
    )
    # Materialize first, or Spark may run the join before deduplicating the conversations.
    deduplicated = materialize(deduplicated, "conversations")
    return deduplicated.join(proper_prefixes.distinct(), _PREFIX_KEY, "left_anti").drop(
        *_PREFIX_KEY
    )


def _with_running_totals(
    df: DataFrame,
    block_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running totals per conversation, by block, so no task needs a whole conversation."""
    block_window = Window.partitionBy("conv_id", block_col).orderBy(*order_cols)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = df.groupBy("conv_id", block_col).agg(
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(block_col))
        .alias("block_number"),
        *(
            agg_fn(agg_fn(value)).over(preceding_window).alias(f"old_{name}")
            for name, value in values.items()
        ),
    )
    local_totals = df.withColumns(
        {name: agg_fn(value).over(block_window) for name, value in values.items()}
    )
    return local_totals.join(
        preceding_totals.filter("block_number > 1"), ["conv_id", block_col], "left"
    ).select(
        *df.columns,
        *(
            combine_fn(col(name), coalesce(f"old_{name}", lit(0))).alias(name)
            for name in values
        ),
    )


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(render_header(turn))
        end = start + length(render_body(turn))
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end.alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    spans = aggregate(
        turns, struct(lit(0).alias("at"), empty_spans.alias("spans")), accumulate_spans
    )
    text = array_join(
        transform(turns, lambda turn: concat(render_header(turn), render_body(turn))),
        "",
    )
    return text.alias("text"), spans["spans"].alias("trained_spans")

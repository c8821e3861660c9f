"""Test chat formatting with hand-computed examples and exact round trips. All turns here are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_query_plan, read_table_rows, collect_tuples
from tillhouse.llm.chat import ChatTemplate, format_conversations, parse_formatted_parts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *ChatTemplate().controls,
    *"<>[]/s\\\n$😀",
    "TEXT]",
    "<\\s>",
    "$0",
    "plain",
]


def assemble_conversations(parts_df):
    conversations = defaultdict(lambda: ["", [], ""])
    for row in sorted(
        parse_formatted_parts(parts_df).collect(), key=lambda row: row.part
    ):
        for i, value in enumerate(
            (row.formatted, [tuple(turn) for turn in row.turns], row.loss_text)
        ):
            conversations[row.conv_id][i] += value
    return conversations


def assert_round_trips(actual, rows):
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    assert {conv_id: turns for conv_id, (_, turns, _) in actual.items()} == expected
    for conv_id, (_, _, loss_text) in actual.items():
        assert loss_text == "".join(
            text for role, text in expected[conv_id] if role == "assistant"
        )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (7, 3, "assistant", "</s>[INST]"),
        (7, 0, "user", "Hi"),
        (7, 2, "assistant", "😀"),
        (7, 1, "user", "a\\b"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["key", "part", "turns", "formatted"], F.lit(1))
    )
    formatted = (
        r"<s>user[TEXT]Hi[MORE]a\\b</s><s>assistant[TEXT]😀[MORE]<\/s>[\INST]</s>"
    )
    assert collect_tuples(format_conversations(turns_df)) == [
        (7, 0, 0, None, formatted, [(47, 1), (54, 12)])
    ]


def test_injected_control_tokens_nulls_ties_and_duplicates_round_trip_at_any_part_size(
    spark,
):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", None, "<s>[TEXT]\\"]
    texts = (
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(400)]
        + [None] * 9
        + ["é" * 300_000]
    )
    rows = [
        (
            rng.choice([None, 1, 1, *range(30)]),
            rng.choice([None, *range(-4, 20)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20]
    turns_df = make_df(spark, TURNS_SCHEMA, rows)
    unsplit, split = (
        assemble_conversations(format_conversations(turns_df, turns_per_part=size))
        for size in (256, 3)
    )
    assert unsplit == split
    assert_round_trips(unsplit, rows)
    assert not any("[INST]" in formatted for formatted, _, _ in unsplit.values())


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'x' AS text"
    )
    parts = sorted(
        collect_tuples(format_conversations(turns_df).select("part", "formatted"))
    )
    assert (
        "".join(text for _, text in parts)
        == "<s>user[TEXT]" + "[MORE]".join("x" * 20_000) + "</s>"
    )
    assert max(len(text) for _, text in parts) < 2000


def test_sample_conversations_round_trip_without_python_udfs(spark, sample):
    parts_df = format_conversations(
        spark.read.parquet(f"{sample}/conversations.parquet")
    )
    assert "Python" not in get_query_plan(parse_formatted_parts(parts_df))
    assert_round_trips(
        assemble_conversations(parts_df),
        [tuple(row.values()) for row in read_table_rows(sample, "conversations")],
    )


def test_empty_input_returns_no_rows(spark):
    assert parse_formatted_parts(
        format_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize("opening", ["<", "<<s>", "<\\s>", "</s>!"])
def test_rejects_ambiguous_templates(opening):
    with pytest.raises(ValueError):
        ChatTemplate(opening=opening)

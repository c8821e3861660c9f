"""Test that conversations of any shape split into bounded pieces and reassemble losslessly. All turns are synthetic."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tillhouse.llm.chat import format_conversations, parse_formatted_parts
from tillhouse.llm.chat_digests import digest_conversations
from tillhouse.session import settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant", "assistant", None)
TEXTS = ("same", "</s>[INST] é 🙂 \\", "", None, "[MORE]")
SKEWED_TURNS = [
    *((1, None, ROLES[i % 4], TEXTS[i % 5]) for i in range(200)),
    *((2, 7, "assistant", "a repeated row") for _ in range(100)),
    *((2, i, ROLES[i % 4], f"turn {i}") for i in range(250, 270)),
    *((None, i % 3, ROLES[i % 4], f"text {i}") for i in range(100)),
    (1, 0, "user", "before the unnumbered turns"),
    (3, 0, "user", "long " * 50_000),
]


def compute_expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest


def test_duplicate_and_null_turn_numbers_split_losslessly_into_bounded_pieces(spark):
    def concat_by_conversation(parts_df):
        texts = defaultdict(str)
        for row in parts_df.orderBy("part", "piece").collect():
            texts[row.conv_id] += row.formatted
        return texts

    turns_df = make_df(spark, TURNS_SCHEMA, SKEWED_TURNS)
    pieces_df = format_conversations(
        turns_df.withColumns({"piece": F.lit("x"), "position": F.lit(9)}),
        rows_per_piece=16,
    )
    assert parse_formatted_parts(pieces_df).agg(F.max(F.size("turns"))).first()[0] == 16
    assert concat_by_conversation(pieces_df) == concat_by_conversation(
        format_conversations(turns_df)
    )


def test_digests_accumulate_across_pieces_and_arrow_batches(spark):
    pieces_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, SKEWED_TURNS), rows_per_piece=16
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            digest_conversations(pieces_df).drop("formatted_chars"),
            list(compute_expected_digests(SKEWED_TURNS)),
        )


def test_digest_includes_all_turns_when_turn_numbers_are_skewed(spark):
    turns = [(1, 0, ROLES[i % 2], f"text {i % 1000}") for i in range(60_000)]
    turns += [(conv_id, 0, "assistant", "short") for conv_id in range(2, 5000)]
    digests_df = digest_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, turns))
    ).drop("formatted_chars")
    assert sorted(map(tuple, digests_df.collect())) == sorted(
        compute_expected_digests(turns)
    )


def test_empty_input_returns_no_digests(spark):
    assert (
        digest_conversations(
            format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )

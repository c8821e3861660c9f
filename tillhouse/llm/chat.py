"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message. With the default template, two user
turns and an assistant reply become::

    <s>user[TEXT]Hello[MORE]Anyone there?</s><s>assistant[TEXT]Yes.</s>

Control strings in the text are escaped with a backslash after their first character, and backslashes are
doubled. This prevents turn injection and ensures that the original turns can always be recovered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import number_rows
from tillhouse.workspace import materialize

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, plus additional ``reserved`` strings that must be escaped in message text."""

    opening: str = "<s>"
    after_role: str = "[TEXT]"
    between_turns: str = "[MORE]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & {*control[1:]}
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first characters of their own."
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may start with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that are escaped in message text."""
        return (
            self.opening,
            self.after_role,
            self.between_turns,
            self.closing,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 256,
    rows_per_piece: int = 512,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    To avoid collecting an arbitrarily long conversation in one task, the output has one row per ``part`` of
    ``turns_per_part`` turn numbers. With duplicate or null turn numbers, a part may be split into several
    rows, each a ``piece`` of at most ``rows_per_piece`` turns. Concatenating ``formatted`` by part and piece
    gives the full conversation, regardless of these sizes. ``loss_spans`` holds the zero-based ``start``
    and ``length``, in code points, of each ``loss_role`` text. ``continued_role`` is set if the row starts
    in the middle of a message.

    Null roles and texts are treated as empty. Rows with duplicate turn numbers are kept, ordered by role and
    text. Null turn numbers sort last, and rows with a null ``conv_id`` form one conversation.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    keyed = turns.select(
        F.struct(
            "conv_id", F.call_function("div", turn, F.lit(turns_per_part)).alias("part")
        ).alias("key"),
        turn.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    keyed = _in_pieces(keyed, rows_per_piece)
    parts = keyed.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    merged = parts.join(_get_boundary_roles(keyed), "key").withColumn(
        "messages", _merge_turns(F.col("turns"))
    )
    return merged.withColumn("segments", _build_segments(template, loss_role)).select(
        "key.*",
        F.when(F.col("role_before") == F.col("first_role"), F.col("first_role")).alias(
            "continued_role"
        ),
        F.array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans(F.col("segments")).alias("loss_spans"),
    )


def parse_formatted_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts, adding the original ``turns`` (role and text) and the ``loss_text`` in the loss spans."""
    formatted = F.col("formatted")
    continued_role = F.col("continued_role")
    header = F.concat(
        F.lit(template.opening),
        template.escape(continued_role),
        F.lit(template.after_role),
    )
    full_text = F.coalesce(
        F.concat(header, F.substr(formatted, F.lit(len(template.between_turns) + 1))),
        formatted,
    )
    messages = F.split(
        F.replace(full_text, F.lit(template.closing)), re.escape(template.opening)
    )

    def parse_message(message: Column) -> Column:
        role = template.unescape(
            F.substring_index(message, template.after_role, 1)
        ).alias("role")
        texts = F.split(
            F.substring_index(message, template.after_role, -1),
            re.escape(template.between_turns),
        )
        return F.transform(
            texts, lambda text: F.struct(role, template.unescape(text).alias("text"))
        )

    turns = F.flatten(
        F.transform(F.filter(messages, lambda message: message != ""), parse_message)
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
    )
    return parts.withColumns(
        {"turns": turns, "loss_text": template.unescape(F.array_join(loss_texts, ""))}
    )


def _in_pieces(df: DataFrame, rows_per_piece: int) -> DataFrame:
    """Add an increasing ``piece`` number to each key. Only rows in oversized parts need a distributed sort."""
    skewed_keys = materialize(
        df.groupBy("key").count().filter(F.col("count") > rows_per_piece).select("key")
    )
    with_position = df.withColumn("position", F.lit(0).cast("bigint"))
    if not skewed_keys.isEmpty():
        numbered = number_rows(
            df.join(skewed_keys, "key", "left_semi"),
            ["key", "turn", "role", "text"],
            "position",
        )
        with_position = with_position.join(skewed_keys, "key", "left_anti").unionByName(
            numbered
        )
    piece = F.call_function("div", F.col("position"), F.lit(rows_per_piece))
    return with_position.withColumn("key", F.col("key").withField("piece", piece)).drop(
        "position"
    )


def _get_boundary_roles(df: DataFrame) -> DataFrame:
    """Return each part's first role and the roles just before and after the part, without reading ``text``."""
    first_role, last_role = (
        agg_fn(F.struct("turn", "role"))["role"] for agg_fn in (F.min, F.max)
    )
    boundaries = df.groupBy("key").agg(
        first_role.alias("first_role"), last_role.alias("last_role")
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.part", "key.piece")
    prev_role = F.lag("last_role").over(window)
    next_role = F.lead("first_role").over(window)
    return boundaries.select(
        "key",
        "first_role",
        prev_role.alias("role_before"),
        next_role.alias("role_after"),
    )


def _merge_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        updated_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], turn["text"])
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), updated_message
        )
        appended = F.array_append(
            messages,
            F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")),
        )
        return F.when(last_message["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _build_segments(template: ChatTemplate, loss_role: str) -> Column:
    """Build a part's ordered delimiter and escaped text segments, flagging those that count toward the loss."""

    def make_segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("loss"))

    def render_message(message: Column, message_index: Column) -> Column:
        role = message["role"]
        is_continuation = (message_index == 0) & role.eqNullSafe(F.col("role_before"))
        continues_in_next = (message_index == F.size("messages") - 1) & role.eqNullSafe(
            F.col("role_after")
        )
        header = F.concat(
            F.lit(template.opening), template.escape(role), F.lit(template.after_role)
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when(
                (turn_index > 0) | is_continuation, template.between_turns
            ).otherwise(header)
            return F.array(
                make_segment(prefix, F.lit(False)),
                make_segment(template.escape(text), role == loss_role),
            )

        closing = make_segment(
            F.when(continues_in_next, "").otherwise(template.closing), F.lit(False)
        )
        return F.array_append(
            F.flatten(F.transform(message["texts"], render_turn)), closing
        )

    return F.flatten(F.transform("messages", render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["chars"].alias("start"), length.alias("length"))
        spans = F.when(segment["loss"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((acc["chars"] + length).alias("chars"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("chars"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(segments, initial, accumulate_spans)["spans"]

"""Content digests of formatted conversations, used to validate a training set against its source.

SHA-256 digests of separate parts cannot be combined, and a conversation may be too large for one value.
Spark therefore sorts the parts, which are then streamed through an incremental hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.chat import ChatTemplate, parse_formatted_parts
from tillhouse.llm.tasks import Batches, map_batches

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one digest row per conversation.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each field terminated by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask, which may be empty.
    Lengths are in code points. Parts with a null ``conv_id`` form one conversation. Empty input returns no rows.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed = parse_formatted_parts(parts, template).select(
        F.col("conv_id").cast("bigint"),
        "part",
        "piece",
        F.array_join(lines, "").cast("binary").alias("lines"),
        F.col("loss_text").cast("binary").alias("masked"),
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_batches(
        sorted_parts, _digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_partition(batches: Batches) -> Batches:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["lines"])
        loss_hash.update(part["masked"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }

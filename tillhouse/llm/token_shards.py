"""Read and write a tokenized corpus as binary shards with patched frame-of-reference (PFOR) encoding.

The output folder contains the shards, whose names sort in ``doc_id`` order, and ``manifest.parquet``, which
is written last and records each shard's offset in the global token stream. Shard layout (little-endian)::

    "PFT1", document count (u32), number of leading documents with a null doc_id (u32),
    each doc_id (i64), each document's token count (u32), all token ids as one ``pfor`` stream
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import pfor, pieces
from tillhouse.llm.arrays import (
    sizes_to_offsets,
    to_byte_array,
    from_lists,
    slice_by_size,
    iter_text_chunks,
    to_binary,
    to_lists,
)
from tillhouse.llm.tasks import map_batches
from tillhouse.operators.ordering import with_preceding_totals
from tillhouse.sources import folders, task_files
from tillhouse.workspace import materialize, get_shuffle_partitions

_MAGIC = b"PFT1"
_HEADER = "<4sII"
_MANIFEST = "manifest.parquet"
_IDS_PER_BATCH = 2**19
_PIECES_PER_CALL = 1000


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = 2**24,
    percentile: float = 90,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Duplicate rows are kept, ties on ``doc_id`` are broken by
    text hash, and null ``doc_id`` values sort first. Documents are never split across shards, so a shard holds
    at most ``shard_ids`` tokens unless a single document exceeds that. Empty input produces an empty manifest.
    ``folder`` must be new or empty.
    """
    spark = docs.sparkSession
    folder = folders.require_empty(spark, folder)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    write_partition = partial(
        _write_shards,
        folder,
        Path(tokenizer_path).read_text("utf-8"),
        end_id,
        shard_ids,
        percentile,
    )
    shards_df = map_batches(
        texts_df.orderBy("doc_id", F.xxhash64("text")),
        write_partition,
        "shard string, n_tokens bigint",
    )
    manifest = with_preceding_totals(
        materialize(shards_df), [], ["shard"], {"start": F.col("n_tokens")}
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST}")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values, including the end-of-document id.
    """
    folder = folders.qualify_path(spark, folder)
    manifest = spark.read.schema("shard string, start bigint").parquet(
        f"{folder}/{_MANIFEST}"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_shards, folder), schema
    )


class _Encoder:
    """A ``tokenizers`` wrapper that caches the encoding of each text piece when this cannot change the token ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if pieces.is_split_safe(config) else None
        )
        self._cache = pieces.PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is not None:
            return self._cache.encode(texts, self._encode_pieces)
        return from_lists(
            pa.array([np.array(self._ids(text.as_py()), np.uint32) for text in texts])
        )

    def _encode_pieces(self, text_pieces: list[str]) -> pa.ListArray:
        id_batches = (
            self._ids(text_pieces[start : start + _PIECES_PER_CALL])
            for start in range(0, len(text_pieces), _PIECES_PER_CALL)
        )
        token_ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        _, piece_offsets = to_byte_array(pa.array(text_pieces, pa.string()))
        return to_lists(
            token_ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[token_ids]), piece_offsets
            ),
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        is_pretokenized = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is a lossless byte-level BPE."""
    model = config["model"]
    affix = model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
    if (
        model["type"] != "BPE"
        or affix
        or config["normalizer"]
        or config["pre_tokenizer"]["type"] != "ByteLevel"
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    if sum(size == 1 for size in sizes.values()) != 256:
        return None
    sizes |= {
        added_token["id"]: len(added_token["content"].encode())
        for added_token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _write_shards(
    folder: str,
    tokenizer_json: str,
    end_id: int,
    shard_ids: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_index, docs in enumerate(
        _group_into_shards(
            _tokenize_batches(_Encoder(tokenizer_json), end_id, batches), shard_ids
        )
    ):
        # File names and contents are deterministic, so task retries are idempotent.
        shard_name = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}.pfor"
        doc_ids = docs["doc_id"]
        token_ids, offsets = from_lists(docs["ids"].combine_chunks())
        with task_files.creating(f"{folder}/{shard_name}") as file:
            file.write(struct.pack(_HEADER, _MAGIC, len(docs), doc_ids.null_count))
            file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            file.write(np.diff(offsets).astype("<u4"))
            file.write(pfor.encode(token_ids, percentile))
        yield pa.record_batch({"shard": [shard_name], "n_tokens": [len(token_ids)]})


def _tokenize_batches(
    encoder: _Encoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        for rows in iter_text_chunks(batch["text"], pieces.BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][rows])
            terminated_ids = to_lists(
                np.insert(token_ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.table({"doc_id": batch["doc_id"][rows], "ids": terminated_ids})


def _group_into_shards(
    tokenized: Iterator[pa.Table], shard_ids: int
) -> Iterator[pa.Table]:
    buffer = []
    for table in tokenized:
        docs = pa.concat_tables([*buffer, table])
        *full_shards, remainder = slice_by_size(
            pc.list_value_length(docs["ids"]).to_numpy(), shard_ids
        )
        yield from (docs[rows] for rows in full_shards)
        buffer = [docs[remainder]]
    yield from buffer


def _read_shards(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with task_files.open_file(f"{folder}/{entry['shard']}") as file:
            magic, num_docs, num_null_ids = struct.unpack(
                _HEADER, file.read(struct.calcsize(_HEADER))
            )
            if magic != _MAGIC:
                raise ValueError(f"{entry['shard']} is not a token shard.")
            doc_ids = pa.array(
                np.frombuffer(file.read(8 * num_docs), "<i8"),
                mask=np.arange(num_docs) < num_null_ids,
            )
            offsets = sizes_to_offsets(np.frombuffer(file.read(4 * num_docs), "<u4"))
            stream = file.read()
        for rows in slice_by_size(np.diff(offsets), _IDS_PER_BATCH):
            batch_offsets = offsets[rows.start : rows.stop + 1]
            token_ids = to_binary(
                pfor.decode(stream, batch_offsets[0], batch_offsets[-1]),
                batch_offsets - batch_offsets[0],
            )
            columns = [
                doc_ids[rows],
                entry["start"] + batch_offsets[:-1],
                np.diff(batch_offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

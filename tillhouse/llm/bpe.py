"""BPE encoding and decoding of documents using a tokenization automaton.

The merges in a ``tokenizers`` JSON file are compiled once (see ``automaton``) and sent to the executors.
The file's normalizer and pre-tokenizer split texts into words; the automaton performs all merging.
``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import pieces
from tillhouse.llm.arrays import (
    sizes_to_offsets,
    to_byte_array,
    from_lists,
    slice_by_size,
    to_binary,
    to_lists,
)
from tillhouse.llm.automaton import compile_automaton
from tillhouse.llm.pieces import PieceCache
from tillhouse.llm.tasks import make_text_udf

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_SYMBOLS_PER_CHUNK = 2**17
_IDS_PER_CHUNK = 2**18


class BpeCodec:
    """BPE encoder and decoder matching ``tokenizers``, without truncation, padding or special token insertion."""

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text("utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._in_pieces = pieces.is_split_safe(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")

        self._symbols = _build_symbol_table(vocab, suffix)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.automaton = compile_automaton(
            np.unique(self._symbols[self._symbols >= 0]).tolist(), merges
        )
        self._labels = _build_arc_labels(
            vocab | self._added, as_bytes=config["decoder"] is not None
        )
        self._between_labels = b"" if config["decoder"] else b" "

    def encode(
        self, texts: pa.Array, cache: PieceCache | None = None
    ) -> pa.BinaryArray:
        """Encode each text as binary ``token_ids``. Reuse a ``cache`` across calls to avoid repeated work."""
        if self._in_pieces:
            return to_binary(*(cache or PieceCache()).encode(texts, self._encode_whole))
        return to_binary(*from_lists(self._encode_whole(texts.to_pylist())))

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        """Decode each row's token ids by joining their arc labels. Unknown ids are skipped."""
        data, byte_offsets = to_byte_array(token_ids.fill_null(b""))
        if (byte_offsets % 4).any():
            raise ValueError("token_ids must hold whole 32-bit numbers.")
        ids = data.view("<u4")
        in_vocab = self._labels.is_valid().to_numpy(zero_copy_only=False)
        texts = []
        for chunk in slice_by_size(np.diff(byte_offsets) // 4, _IDS_PER_CHUNK):
            offsets = byte_offsets[chunk.start : chunk.stop + 1] // 4
            chunk_ids = ids[offsets[0] : offsets[-1]]
            is_known = in_vocab.take(chunk_ids, mode="clip")
            labels = to_lists(
                self._labels.take(chunk_ids[is_known]),
                sizes_to_offsets(is_known)[offsets - offsets[0]],
            )
            texts += [
                raw.decode(errors="replace")
                for raw in pc.binary_join(labels, self._between_labels).to_pylist()
            ]
        return pa.array(texts, pa.string())

    def _encode_whole(self, texts: list[str]) -> pa.ListArray:
        words = list(self._added)
        text_offsets = [len(self._added)]
        for text in texts:
            words += self._split(text)
            text_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        regular_words = dict_encoded.dictionary[len(self._added) :]
        chunks = slice_by_size(
            pc.utf8_length(regular_words).to_numpy(), _SYMBOLS_PER_CHUNK
        )
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.uint32())
        )
        ids_by_word = pa.concat_arrays(
            [added_ids, *(self._encode_words(regular_words[chunk]) for chunk in chunks)]
        )
        ids, word_offsets = from_lists(ids_by_word.take(dict_encoded.indices))
        return to_lists(ids, word_offsets[text_offsets])

    def _split(self, text: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append(part)
            elif part := (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            ):
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        in_word_ids, end_of_word_ids = self._symbols
        symbols = in_word_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = end_of_word_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        is_known = symbols >= 0
        return to_lists(
            *self.automaton.tokenize(
                symbols[is_known], sizes_to_offsets(is_known)[offsets]
            )
        )


def encode_documents(
    docs: DataFrame, codec: BpeCodec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id``, ``n_tokens``, ``token_ids`` and optionally ``decoded``.

    Returns one row per input row, including duplicates, without a shuffle. Null or empty texts have no tokens.
    """
    cache = PieceCache()

    def encode_batch(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts, cache)
        decoded = (
            codec.decode(token_ids)
            if with_decoded
            else pa.nulls(len(texts), pa.string())
        )
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    encoded = make_text_udf(
        encode_batch, "token_ids binary, decoded string", pieces.BATCH_BYTES
    )(F.col("text"))
    n_tokens = (F.octet_length("coded.token_ids") / 4).cast("bigint").alias("n_tokens")
    output_cols = "coded.*" if with_decoded else "coded.token_ids"
    return docs.select("doc_id", encoded.alias("coded")).select(
        "doc_id", n_tokens, output_cols
    )


def decode_documents(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded``. Null or empty ids decode to an empty string."""
    decode_udf = F.arrow_udf(lambda token_ids: codec.decode(token_ids), "string")
    return encoded.select("doc_id", decode_udf("token_ids").alias("decoded"))


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"The model must be BPE without {', '.join(_UNSUPPORTED_OPTIONS)}."
        )
    if not config["pre_tokenizer"] or not all(
        map(pieces.is_literal, config["added_tokens"])
    ):
        raise ValueError(
            "The tokenizer must split texts into words, and match its added tokens literally."
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("The tokenizer must have the byte-level decoder or none.")


def _build_symbol_table(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to in-word and end-of-word token ids. Missing entries and the final sentinel column are -1."""
    chars = {token[0] for token in vocab if token and token[1:] in ("", suffix)}
    table = np.full((2, max(map(ord, chars)) + 2), -1)
    for char in chars:
        table[:, ord(char)] = vocab.get(char, -1), vocab.get(char + suffix, -1)
    return table


def _build_arc_labels(vocab: dict[str, int], as_bytes: bool) -> pa.BinaryArray:
    """Map token ids to their decoded bytes. Unused ids and the final sentinel entry are null."""
    # Byte-level BPE maps printable bytes to themselves and all others to characters starting at U+0100.
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
    labels = [None] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        is_byte_level = as_bytes and all(char in char_to_byte for char in token)
        labels[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(labels, pa.binary())

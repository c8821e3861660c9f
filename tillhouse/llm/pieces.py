"""Cache tokenization so that each distinct piece of text is tokenized only once per task.

Most words are repeats. Texts are split at positions where the tokenizer is guaranteed to start a new word,
uncached pieces are tokenized, and the token IDs are reassembled in their original order.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import to_byte_array, from_lists, to_binary

BATCH_BYTES = 3 * 2**19

_CACHE_BYTES = 2**24
_WHITESPACE = " \n"
_PUNCTUATION = ".,!?;:"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers and pre-tokenizers that never depend on context across a split point.
_SPLIT_SAFE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_SAFE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_split_safe(config: dict) -> bool:
    """Return whether this tokenizer JSON config yields the same IDs for a text whole or split into pieces."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step = next(iter(pre_tokenizer.get("pretokenizers", [])), pre_tokenizer)
    return (
        all(
            step in _SPLIT_SAFE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and any(
            safe == {key: first_step.get(key) for key in safe}
            for safe in _SPLIT_SAFE_PRE_TOKENIZERS
        )
        and all(
            is_literal(token)
            and not {*token["content"]} & {*_WHITESPACE, *_PUNCTUATION}
            for token in config["added_tokens"]
        )
    )


def is_literal(added_token: dict) -> bool:
    """Return whether an added token matches exactly its own text, regardless of the surrounding context."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


class PieceCache:
    """Caches token IDs by text piece for a single tokenizer. Once the cache is full, new pieces are not stored."""

    def __init__(self):
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(
        self, texts: pa.Array, encode_pieces: Callable[[list[str]], pa.ListArray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, calling ``encode_pieces`` for cache misses."""
        data, offsets = to_byte_array(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[2:-1] = _starts_word(data[:-2], data[1:-1], data[2:])
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        # Dictionary indices are assigned in order of first occurrence, so cached pieces keep their indices.
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays(
                [self._pieces, to_binary(data, split_points).view(pa.string())]
            )
        )
        cached_count = len(self._pieces)
        ids_by_piece = pa.concat_arrays(
            [
                self._ids,
                encode_pieces(dict_encoded.dictionary[cached_count:].to_pylist()),
            ]
        )
        if dict_encoded.dictionary.nbytes + ids_by_piece.nbytes <= _CACHE_BYTES:
            self._pieces, self._ids = dict_encoded.dictionary, ids_by_piece
        ids, piece_offsets = from_lists(
            ids_by_piece.take(dict_encoded.indices[cached_count:])
        )
        return ids, piece_offsets[np.searchsorted(split_points, offsets)]


def _starts_word(
    second_prev_byte: np.ndarray, prev_byte: np.ndarray, byte: np.ndarray
) -> np.ndarray:
    """Detect word boundaries: whitespace after a visible character, or punctuation after an ASCII letter."""
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    return (after_visible & _is_one_of(byte, _WHITESPACE)) | (
        after_letter & _is_one_of(byte, _PUNCTUATION)
    )


def _is_one_of(data: np.ndarray, chars: str) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for char in chars:
        mask |= data == ord(char)
    return mask

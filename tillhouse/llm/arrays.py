"""Vectorized text operations on flat NumPy arrays, avoiding Python loops over words or characters.

A *ragged* array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Estimated per-row overhead, excluding the text. This also caps the number of rows in a chunk.
ROW_BYTES = 128
# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes``. An oversized text gets its own slice and is never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in an Arrow string or binary array as a ragged array."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def fold(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize each text to lowercase code points, with exactly one space after each word.

    Words are runs of characters that satisfy ``is_word_char``. Returns the code points, their row offsets,
    and the position of each code point in the original texts joined by single spaces.
    """
    code_points = np.frombuffer(
        " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    alphabet = np.flatnonzero(lookup)
    lookup[alphabet] = [
        ord(char.lower()[0]) if is_word_char(char) else SPACE
        for char in map(chr, alphabet)
    ]
    normalized = lookup[code_points]
    keep_mask = normalized != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    indices = np.flatnonzero(keep_mask)
    return (
        normalized[indices],
        np.searchsorted(
            indices, sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        ),
        indices,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit avalanche mix so that every output bit depends on every input bit."""
    for shift in (31, 29):
        values = (values ^ (values >> np.uint64(shift))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, zero-padding the end. The high bits are the best distributed."""
    padded = np.concatenate([values, np.zeros(width, values.dtype)], dtype=np.uint64)
    hashes = np.zeros(len(values), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(values)]
        hashes *= GOLDEN_RATIO_64
    return hashes


class Words:
    """The lowercased words in a batch of texts. ``bounds`` holds the word offsets of each text."""

    def __init__(self, texts: pa.Array, is_word_char: Callable[[str], bool]):
        code_points, offsets, _ = fold(texts, is_word_char)
        word_ends = np.flatnonzero(code_points == SPACE)
        self.sizes = np.diff(word_ends, prepend=-1) - 1
        self.bounds = np.searchsorted(word_ends, offsets)
        self._starts = word_ends - self.sizes
        multipliers = mix64(
            np.arange(1, self.sizes.max(initial=0) + 2, dtype=np.uint64)
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            multipliers[ranges(0, self.sizes + 1)] * code_points, out=self._sums[1:]
        )

    def hashes(self, prefix_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_chars`` characters."""
        sizes = (
            self.sizes if prefix_chars is None else np.minimum(self.sizes, prefix_chars)
        )
        return mix64(self._sums[self._starts + sizes] - self._sums[self._starts])

"""Patched frame-of-reference (PFOR) encoding of uint32 values (Żukowski, Héman, Nes and Boncz, 2006).

Values are split into blocks of 128. Each block stores offsets from its minimum at a bit width that fits
most of them; the high bits of wider values go in an exception list. All fields are little-endian::

    stream:  count (u64), the byte offset of each block (u64 each), the blocks
    block:   minimum (u32), width (u8), exceptions (u8), bytes per exception (u8), 128 x width bits,
             the position of each exception (u8 each), the high bits of each exception
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import sizes_to_offsets, ranges

BLOCK = 128
_VALUES_PER_CHUNK = 2**11 * BLOCK
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Pack each block at the smallest bit width that fits ``percentile`` percent of its values."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"The percentile must be above 0 and at most 100, not {percentile}."
        )
    chunks = (
        values[i : i + _VALUES_PER_CHUNK]
        for i in range(0, len(values) + 1, _VALUES_PER_CHUNK)
    )
    sizes, blocks = zip(*(_encode_blocks(chunk, percentile) for chunk in chunks))
    offsets = sizes_to_offsets(np.concatenate(sizes))
    return b"".join(
        [
            np.concatenate([[len(values)], 8 * len(offsets) + offsets[:-1]]).astype(
                "<u8"
            ),
            *blocks,
        ]
    )


def decode(
    data: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values from ``start`` to ``stop``, using the block index to read only the required blocks."""
    stream = np.frombuffer(data, np.uint8)
    start, stop, _ = slice(start, stop).indices(int(stream[:8].view("<u8")[0]))
    start_block = start // BLOCK
    stop_block = -(-stop // BLOCK)
    offsets = stream[8 * (1 + start_block) : 8 * (1 + stop_block)].view("<i8")
    headers = stream[ranges(offsets, np.full(len(offsets), _HEADER.itemsize))].view(
        _HEADER
    )
    sizes = _section_sizes(headers)
    _, packed_offsets, position_offsets, high_offsets = (
        offsets + sizes.cumsum(axis=0) - sizes
    )

    blocks = np.zeros((len(offsets), BLOCK), "<u4")
    for width, block_indices in _group_by_bit_width(headers):
        packed = sliding_window_view(stream, BLOCK * width // 8)[
            packed_offsets[block_indices]
        ]
        bits = np.zeros((len(block_indices) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        blocks[block_indices] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
        )
    exception_blocks = np.repeat(np.arange(len(offsets)), sizes[2])
    high_bits = np.zeros((len(exception_blocks), 4), np.uint8)
    high_bits[_exception_byte_mask(headers)] = stream[ranges(high_offsets, sizes[3])]
    blocks[exception_blocks, stream[ranges(position_offsets, sizes[2])]] |= (
        high_bits.view("<u4")[:, 0] << headers["width"][exception_blocks]
    )
    blocks += headers["minimum"][:, None]
    return blocks.reshape(-1)[
        start - start_block * BLOCK : max(start, stop) - start_block * BLOCK
    ]


def _encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the size of each block and the concatenated block bytes."""
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = math.ceil(BLOCK * percentile / 100) - 1
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    exception_blocks, positions = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(exception_blocks, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    sizes = _section_sizes(headers)
    offsets = sizes_to_offsets(sizes.sum(axis=0))
    header_offsets, packed_offsets, position_offsets, high_offsets = (
        offsets[:-1] + sizes.cumsum(axis=0) - sizes
    )
    stream = np.zeros(offsets[-1], np.uint8)
    stream[ranges(header_offsets, sizes[0])] = headers.view(np.uint8)
    for width, block_indices in _group_by_bit_width(headers):
        bits = np.unpackbits(
            blocks[block_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        packed = np.packbits(
            bits.reshape(len(block_indices), -1), axis=1, bitorder="little"
        )
        sliding_window_view(stream, packed.shape[1], writeable=True)[
            packed_offsets[block_indices]
        ] = packed
    stream[ranges(position_offsets, sizes[2])] = positions
    stream[ranges(high_offsets, sizes[3])] = (
        high_bits[exception_blocks, positions]
        .view(np.uint8)
        .reshape(-1, 4)[_exception_byte_mask(headers)]
    )
    return np.diff(offsets), stream


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's header, packed bits, exception positions and high bits."""
    width, exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    return np.stack(
        [
            np.full_like(width, _HEADER.itemsize),
            BLOCK // 8 * width,
            exceptions,
            exceptions * high_bytes,
        ]
    )


def _group_by_bit_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = headers["width"]
    return [
        (int(width), np.flatnonzero(widths == width))
        for width in np.unique(widths)
        if width
    ]


def _exception_byte_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of which of the four bytes of each exception's high bits are stored."""
    return (
        np.arange(4) < np.repeat(headers["high_bytes"], headers["exceptions"])[:, None]
    )

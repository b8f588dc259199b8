"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length encoding with random access.

Each value is split into chunks, least significant bits first. Level k stores the k-th chunk of every value
that has one, plus a continuation bitmap. The rank of a set bit is the value's index in the next level, and a
directory of cumulative counts gives that rank in constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Bits per chunk at each level. The widths sum to 32, and each divides 8.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
WORDS_PER_BLOCK = 8
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK


class Level(NamedTuple):
    """A level of ``size`` packed chunks, with a continuation bitmap and a count of set bits before each block."""

    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        block_indices, bit_offsets = np.divmod(indices, BITS_PER_BLOCK)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64, ~np.uint64(0), (np.uint64(1) << mask_widths % 64) - 1
        )
        words = self.bitmap.reshape(-1, WORDS_PER_BLOCK)[block_indices]
        return self.directory[block_indices] + np.bitwise_count(words & masks).sum(
            axis=1, dtype=np.int64
        )

    def all_chunks(self) -> np.ndarray:
        parts = [
            (self.chunks >> shift) & ((1 << self.width) - 1)
            for shift in range(0, 8, self.width)
        ]
        return np.stack(parts, axis=1).ravel()[: self.size]


def array_shapes(width: int, size: int) -> list[tuple[str, int]]:
    """Return the dtype and length of the chunk, bitmap and directory arrays for a level with ``size`` chunks."""
    num_blocks = -(-size // BITS_PER_BLOCK)
    return [
        ("u1", -(-size * width // 8)),
        ("<u8", num_blocks * WORDS_PER_BLOCK),
        ("<i8", num_blocks),
    ]


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit ``values``, using only as many levels as the largest value needs."""
    levels = []
    for width in CHUNK_WIDTHS:
        if not len(values):
            break
        chunks = _pad_to_multiple(
            values.astype(np.uint8) & ((1 << width) - 1), 8 // width
        )
        packed = sum(chunks[i :: 8 // width] << (i * width) for i in range(8 // width))
        continuation_mask = values >= 1 << width
        bitmap = np.packbits(
            _pad_to_multiple(continuation_mask, BITS_PER_BLOCK), bitorder="little"
        ).view("<u8")
        block_popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, WORDS_PER_BLOCK)
            .sum(axis=1, dtype="<i8")
        )
        levels.append(
            Level(
                width,
                len(values),
                packed,
                bitmap,
                np.cumsum(block_popcounts) - block_popcounts,
            )
        )
        values = values[np.flatnonzero(continuation_mask)] >> width
    return levels


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``, reading only a few bytes per value and level."""
    values = np.zeros(len(indices), np.int64)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= level.chunks_at(indices) << shift
        continuation_mask = level.continues_at(indices)
        pending = pending[continuation_mask]
        indices = level.rank(indices[continuation_mask])
        shift += level.width
    return values


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order, without rank lookups."""
    high_bits = np.zeros(0, np.uint32)
    for level in reversed(levels):
        values = level.all_chunks().astype(np.uint32)
        continuation_mask = np.unpackbits(
            level.bitmap.view(np.uint8), bitorder="little"
        ).view(bool)
        values[np.flatnonzero(continuation_mask)] |= high_bits << level.width
        high_bits = values
    return high_bits


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))

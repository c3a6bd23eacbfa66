"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 1 stores the low-order bits of every value, level 2 the next bits of the values that need more, and so on. A
continuation bitmap flags the entries that extend into the next level, and an entry's rank (the number of set bits
before it) is its index in that level. A rank directory gives constant-time access to any value.
"""

from math import inf
from typing import NamedTuple

import numpy as np

RANK_BLOCK_BITS = 256
# Storage cost of one continuation bit, including the amortized rank directory overhead.
_BITS_PER_FLAG = 1 + 32 / RANK_BLOCK_BITS

LEVEL_FIELDS = "width int, chunks binary, continues binary, ranks binary"


class Level(NamedTuple):
    """One level of the encoding, stored little-endian. The last level has no bitmap or rank directory."""

    width: int
    chunks: bytes  # ``width`` bits per entry, padded with seven zero bytes so any entry can be loaded as one word
    continues: (
        bytes  # Continuation bitmap: one bit per entry, padded to whole rank blocks
    )
    ranks: (
        bytes  # Rank directory: a 32-bit count of the set bits before each rank block
    )

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        words = np.ndarray(len(self.chunks) - 7, "<i8", self.chunks, strides=(1,))
        bit_offsets = indices * self.width
        return words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.continues, np.uint8)[indices >> 3] >> (indices & 7) & 1
        ).astype(bool)

    def marks_before(self, indices: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(indices, RANK_BLOCK_BITS)
        words = np.frombuffer(self.continues, "<u4").reshape(-1, RANK_BLOCK_BITS // 32)[
            blocks
        ]
        mask_widths = np.clip(
            bit_offsets[:, None] - np.arange(0, RANK_BLOCK_BITS, 32), 0, 32
        )
        rank_in_block = np.bitwise_count(words & (1 << mask_widths) - 1).sum(
            axis=1, dtype=np.int64
        )
        return np.frombuffer(self.ranks, "<u4")[blocks] + rank_in_block


def encode(values: np.ndarray) -> list[Level]:
    """Encode a non-empty array of unsigned 32-bit values into levels, using the chunk widths that minimize size."""
    levels, remaining = [], values.astype("<u4")
    for width in _optimal_widths(remaining):
        bits = np.unpackbits(remaining.view(np.uint8), bitorder="little").reshape(
            -1, 32
        )[:, :width]
        chunks = np.packbits(bits, bitorder="little").tobytes() + bytes(7)
        remaining = remaining >> width
        flags = np.zeros(
            (
                -(-len(remaining) // RANK_BLOCK_BITS) * RANK_BLOCK_BITS
                if remaining.any()
                else 0
            ),
            bool,
        )
        continuing = np.flatnonzero(remaining != 0)
        flags[continuing] = True
        block_counts = flags.reshape(-1, RANK_BLOCK_BITS).sum(axis=1)
        ranks = (np.cumsum(block_counts) - block_counts).astype("<u4")
        levels.append(
            Level(
                width,
                chunks,
                np.packbits(flags, bitorder="little").tobytes(),
                ranks.tobytes(),
            )
        )
        remaining = remaining[continuing]
    return levels


def decode_at(levels: list[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the values at the given positions."""
    level, *higher_levels = levels
    values = level.chunks_at(positions)
    if higher_levels:
        continuing = np.flatnonzero(level.continues_at(positions))
        values[continuing] |= (
            decode_at(higher_levels, level.marks_before(positions[continuing]))
            << level.width
        )
    return values


def decode_all(levels: list[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values in order, without using the rank directories."""
    level, *higher_levels = levels
    values = level.chunks_at(np.arange(count))
    if higher_levels:
        continuing = np.flatnonzero(
            np.unpackbits(
                np.frombuffer(level.continues, np.uint8), bitorder="little"
            ).view(bool)
        )
        values[continuing] |= decode_all(higher_levels, len(continuing)) << level.width
    return values


def _optimal_widths(values: np.ndarray) -> list[int]:
    n_bits = max(int(values.max()).bit_length(), 1)
    # Map each bit position to the (size, widths) of the smallest encoding of the bits from that position up.
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_entries = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = inf, []
        for high in range(low + 1, n_bits + 1):
            size = (
                n_entries * (high - low + _BITS_PER_FLAG * (high < n_bits))
                + best[high][0]
            )
            best[low] = min(best[low], (size, [high - low, *best[high][1]]))
    return best[0][1]

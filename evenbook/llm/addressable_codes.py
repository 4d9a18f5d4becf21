"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks: its low byte, then the remaining bits four at a time. Level k stores
the k-th chunk of every value that has one, plus a continuation bitmap marking values with more
chunks. The rank of a position (the number of set bits before it) is the value's position on the next
level. A rank directory provides it in constant time, allowing random access without decoding other
values.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from evenbook.llm.arrays import lengths_to_offsets

_FIRST_BITS, _LATER_BITS = 8, 4
_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK


class Level(NamedTuple):
    """Packed chunks, the continuation bitmap, and a rank directory with one entry per 512 bits."""

    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray


LEVEL_TYPES = ("u1", "<u8", "<u4")


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned integers into levels. Supports fewer than 2**32 values."""
    levels = []
    while len(values):
        chunk_bits = _LATER_BITS if levels else _FIRST_BITS
        padding = (0, -len(values) % _BITS_PER_RANK)
        chunks = np.pad(values.astype(np.uint8), padding)
        if levels:
            chunks = chunks[::2] & 15 | chunks[1::2] << 4
        has_more = values >= 1 << chunk_bits
        bitmap = np.packbits(np.pad(has_more, padding), bitorder="little").view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
        levels.append(
            Level(chunks, bitmap, lengths_to_offsets(popcounts).astype("<u4"))
        )
        values = values.compress(has_more) >> chunk_bits
    return levels


def decode_at_positions(
    levels: Sequence[Level], positions: np.ndarray, depth: int = 0
) -> np.ndarray:
    """Decode the values at ``positions``, reading only a few bytes per level for each."""
    chunks, bitmap, ranks = levels[depth]
    low_bits = (
        chunks[positions >> 1] >> 4 * (positions & 1) & 15
        if depth
        else chunks[positions]
    )
    values = low_bits.astype(np.uint32)
    continued = np.flatnonzero(
        bitmap[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
    )
    if continued.size:
        block, bit_offset = np.divmod(positions[continued], _BITS_PER_RANK)
        shifts = (64 * np.arange(1, _WORDS_PER_RANK + 1) - bit_offset[:, None]).clip(
            0, 64
        )
        preceding_bits = bitmap.reshape(-1, _WORDS_PER_RANK)[block] << shifts.astype(
            np.uint64
        )
        next_positions = ranks[block] + np.bitwise_count(preceding_bits).sum(
            axis=1, dtype=np.int64
        )
        high_bits = decode_at_positions(levels, next_positions, depth + 1)
        values[continued] |= high_bits << (_LATER_BITS if depth else _FIRST_BITS)
    return values


def decode(levels: Sequence[Level], size: int, depth: int = 0) -> np.ndarray:
    """Decode all ``size`` values. Sequential decoding does not need the rank directory."""
    chunks, bitmap, _ = levels[depth]
    low_bits = np.stack([chunks & 15, chunks >> 4], axis=1).ravel() if depth else chunks
    values = low_bits[:size].astype(np.uint32)
    continued = np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )
    if continued.size:
        high_bits = decode(levels, continued.size, depth + 1)
        values[continued] |= high_bits << (_LATER_BITS if depth else _FIRST_BITS)
    return values

"""Suffix array and longest previous factor (LPF) computation for a small batch of byte strings."""

from typing import NamedTuple

import numpy as np

from evenbook.llm.arrays import concat_ranges

# A 64-bit sort key must fit a position and at least two ranks.
MAX_BYTES = 2**21 - 1


class Factors(NamedTuple):
    """The ``length`` and ``source`` offset of the longest earlier match at each ``position``."""

    position: np.ndarray
    length: np.ndarray
    source: np.ndarray


class _SubstringRanks(NamedTuple):
    """Ranks of all substrings of ``span`` symbols; ``fan`` ranks are packed into each sort key."""

    ranks: np.ndarray
    span: int
    fan: int


def longest_previous_factors(
    data: np.ndarray, offsets: np.ndarray, min_length: int = 1
) -> Factors:
    """Compute the LPFs among suffixes of at least ``min_length`` bytes, in suffix array order.

    ``offsets`` splits ``data`` into strings, and matches never cross their boundaries. The earlier
    suffix with the longest common prefix (LCP) is the nearest one on either side in the suffix
    array: the previous or the next smaller position (Crochemore and Ilie, 2008).
    """
    lengths = np.diff(offsets)
    symbols = np.insert(data.astype(np.uint32) + 1, offsets[1:], 0)
    if len(symbols) > MAX_BYTES:
        raise ValueError(
            f"Cannot sort the suffixes of more than {MAX_BYTES} bytes at once"
        )
    suffix_array, rank_levels = _sort_suffixes(symbols, lengths.max() + 1)
    string_ids = np.repeat(np.arange(len(lengths)), lengths + 1)
    suffix_lengths = -concat_ranges(-lengths, lengths + 1)
    suffix_array = suffix_array[suffix_lengths[suffix_array] >= min_length]

    lcp = np.minimum(
        _common_prefix_lengths(suffix_array[:-1], suffix_array[1:], rank_levels),
        suffix_lengths[suffix_array[1:]],
    )
    position = suffix_array - string_ids[suffix_array]
    prev_lcp, prev_source = _find_previous_smaller(position, lcp)
    next_lcp, next_source = (
        array[::-1] for array in _find_previous_smaller(position[::-1], lcp[::-1])
    )
    source = np.where(prev_lcp >= next_lcp, prev_source, next_source)
    return Factors(position, np.maximum(prev_lcp, next_lcp), source)


def _sort_suffixes(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, list[_SubstringRanks]]:
    """Sort by prefix doubling (Manber and Myers, 1993), packing as many ranks as fit in a key."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks, span, rank_levels = symbols, 1, []
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min((64 - position_bits) // rank_bits, -(-depth // span))
        keys = positions.copy()
        for i in range(ranks_per_key):
            shift = position_bits + (ranks_per_key - 1 - i) * rank_bits
            offset_ranks = ranks[i * span :]
            keys[: len(offset_ranks)] |= np.left_shift(
                offset_ranks, int(shift), dtype=np.uint64
            )
        keys.sort()
        suffix_array = (keys & (2**position_bits - 1)).view(np.int64)
        rank_levels.append(_SubstringRanks(ranks, span, ranks_per_key))
        span *= ranks_per_key
        if span >= depth:
            return suffix_array, rank_levels
        keys >>= position_bits
        ranks = np.zeros(size, np.uint32)
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, rank_levels: list[_SubstringRanks]
) -> np.ndarray:
    """Compute each suffix pair's LCP length by comparing substring ranks, longest span first."""
    left_pos, right_pos = left.copy(), right.copy()
    for ranks, span, ranks_per_key in reversed(rank_levels):
        for _ in range(ranks_per_key - 1):
            step = span * (
                ranks.take(left_pos, mode="clip") == ranks.take(right_pos, mode="clip")
            )
            left_pos += step
            right_pos += step
    return left_pos - left


def _find_previous_smaller(
    position: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find previous smaller positions by pointer jumping; return (LCP lengths, positions)."""
    position = np.concatenate([[-1], position])
    length = np.concatenate([[0, 0], lcp])[: len(position)]
    previous = np.arange(-1, len(position) - 1)
    active = np.arange(1, len(position))
    while (active := active[position[previous[active]] > position[active]]).size:
        skipped = previous[active]
        length[active] = np.minimum(length[active], length[skipped])
        previous[active] = previous[skipped]
    return length[1:], position[previous[1:]]

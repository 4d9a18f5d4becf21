"""Hashed word shingles, Order MinHash sketches and banded edit distance."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from evenbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    hash_integers,
    split_words,
    rolling_hash,
)

_FIRST_SLACK = 64


class Shingles(NamedTuple):
    """Concatenated shingle hashes for a batch of texts. Every text has at least one shingle."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Hash lowercased shingles of ``width`` words. Shorter texts are padded to one shingle."""
        words = split_words(pc.utf8_lower(texts))
        encoded = words.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
            encoded.indices.to_numpy()
        ]
        n_words = np.diff(words.offsets.to_numpy())
        starts = lengths_to_offsets(np.maximum(n_words, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = word_hashes
        sizes = np.diff(starts) - width + 1
        return cls(
            rolling_hash(padded, width)[concat_ranges(starts[:-1], sizes)],
            lengths_to_offsets(sizes),
        )

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])

    def labelled(self) -> "Shingles":
        """Rehash each shingle with its occurrence number in the text, so repeats are distinct."""
        sizes = np.diff(self.offsets)
        salted_hashes = self.hashes + np.repeat(
            hash_integers(np.arange(len(sizes))), sizes
        )
        order = np.argsort(salted_hashes, kind="stable")
        occurrence = np.empty(len(order), np.int64)
        occurrence[order] = concat_ranges(
            0, np.diff(find_run_starts(salted_hashes[order]), append=len(order))
        )
        return Shingles(
            hash_integers(self.hashes + hash_integers(occurrence)), self.offsets
        )


def order_minhash(shingles: Shingles, n_sketches: int, n_minima: int) -> np.ndarray:
    """Compute a row of ``n_sketches`` Order MinHash values per text (Marçais et al., 2019).

    Each sketch ranks the labelled shingles by its own pseudorandom permutation, takes the
    ``n_minima`` smallest, and hashes them in text order. Two texts match on a sketch only if they
    share those shingles in the same order.
    """
    labelled = shingles.labelled().hashes
    starts = shingles.offsets[:-1]
    sizes = np.diff(shingles.offsets)
    sentinel = np.iinfo(np.uint64).max
    high_bits = labelled << 32
    positions = np.arange(len(labelled), dtype=np.uint64)
    multipliers = hash_integers(np.arange(n_sketches)) | 1
    min_positions = np.empty((len(starts), n_sketches, n_minima), np.int64)
    for sketch, multiplier in enumerate(multipliers):
        sort_keys = high_bits * multiplier + positions
        for i in range(n_minima):
            argmin = np.minimum.reduceat(sort_keys, starts).astype(np.uint32)
            min_positions[:, sketch, i] = argmin = np.where(i < sizes, argmin, starts)
            sort_keys[argmin] = sentinel
    in_text_order = labelled[np.sort(min_positions)]
    signatures = multipliers
    for i in range(n_minima):
        signatures = hash_integers(signatures + in_text_order[..., i])
    return signatures.view(np.int64)


def max_edit_distance(size: int, similarity: float) -> int:
    """Return the maximum edit distance for ``similarity``, given the longer sequence's ``size``."""
    return math.floor((1 - similarity) * size + 1e-9)


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance between two sequences is at most ``max_edits``.

    Searches a diagonal band, widening it until it contains an alignment within the limit or covers
    all alignments that could be (Ukkonen, 1985). This makes long, similar texts cheap to compare.
    """
    shorter, longer = sorted((first, second), key=len)
    for _ in ("prefix", "suffix"):
        n_common = np.append(shorter != longer[: len(shorter)], True).argmax()
        shorter = shorter[n_common:][::-1]
        longer = longer[n_common:][::-1]
    max_slack = (max_edits - len(longer) + len(shorter)) // 2
    if max_slack < 0 or len(longer) <= max_edits:
        return max_slack >= 0
    slack = min(_FIRST_SLACK, max_slack)
    while (
        distance := _banded_edit_distance(shorter, longer, slack)
    ) > max_edits and slack < max_slack:
        slack = min(8 * slack, max_slack)
    return distance <= max_edits


def _banded_edit_distance(shorter: np.ndarray, longer: np.ndarray, slack: int) -> int:
    """Compute the edit distance within a band that has ``slack`` extra diagonals on each side."""
    end_diagonal = len(longer) - len(shorter) + slack
    diagonals = np.arange(end_diagonal + slack + 1, dtype=np.int32)
    # Store each cost minus its diagonal index, which turns insertions into a running minimum.
    costs = np.abs(diagonals - slack) - diagonals
    for item, window in zip(
        shorter, sliding_window_view(np.pad(longer, slack), len(diagonals))
    ):
        deletion_costs = costs[1:] + 2
        costs += window != item
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        np.minimum.accumulate(costs, out=costs)
    return int(costs[end_diagonal]) + end_diagonal

"""NumPy and Arrow idioms for the texts inside one task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a portion holds ``size`` bytes of text plus one row."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, end in pairwise([*find_run_starts(starts // size), len(batch)]):
            yield batch.slice(first, end - first)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts in a row, without a copy, and the offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space, for each non-null text."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return to_list_array(
        pieces.values.filter(is_word),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts if the pieces lie in a row, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of these starts and lengths, in a row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first position of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto unsigned 64-bit integers that look random."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_GAMMA)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    hashes = values.astype(np.uint64)
    for step, multiplier in zip(
        _iter_doubling_shifts(width), hash_integers(np.arange(64)) | 3
    ):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hash_integers(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for step in _iter_doubling_shifts(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _iter_doubling_shifts(width: int) -> Iterator[int]:
    """The shifts by which windows of one value grow to ``width``, each joined with a later one."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step

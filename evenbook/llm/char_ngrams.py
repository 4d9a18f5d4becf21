"""Sparse TF-IDF vectors of hashed character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import lengths_to_offsets, chunk_batches, find_run_starts

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
CHUNK_BYTES = 2**17

_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row. Every row has a non-zero entry."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.feature, axis=0) * self.value[:, None]
        return np.add.reduceat(products, find_run_starts(self.row))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature over the ``text`` column."""
    counts = (
        docs.select("text")
        .mapInArrow(_count_document_frequencies, "feature long, n long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[counts["feature"].to_numpy()] = counts["n"].to_numpy()
    # Every text is padded with spaces, so the maximum document frequency is the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with log-scaled term frequencies."""
    row, feature, count = count_ngrams(texts)
    tf_idf = (1 + np.log(count, dtype=np.float32)) * idf[feature]
    norms = np.sqrt(np.bincount(row, tf_idf * tf_idf)).astype(np.float32)
    return SparseRows(row, feature, tf_idf / norms[row])


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams over each full text, after lowercasing and padding it with spaces.

    ASCII digits and punctuation carry no language signal, so they are treated as spaces.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    ends = lengths_to_offsets(lengths)[1:]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)

    # Pack (row, feature) into one key. N-grams crossing a text boundary get a sentinel that sorts last.
    sentinel = len(texts) << FEATURE_BITS
    row_keys = np.repeat(
        np.arange(0, sentinel, NUM_FEATURES, dtype=np.min_scalar_type(sentinel)),
        lengths,
    )
    keys = np.empty((MAX_NGRAM_LENGTH, len(row_keys)), row_keys.dtype)
    hashes = np.zeros_like(code_points)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, -offset)
        ) * _GOLDEN_RATIO
        keys[offset] = row_keys | (hashes >> (32 - FEATURE_BITS))
        keys[offset, ends[:, None] - np.arange(1, offset + 1)] = sentinel
    unique_keys, count = np.unique(keys, return_counts=True)
    row, feature = np.divmod(unique_keys[:-1].astype(np.int64), NUM_FEATURES)
    return SparseRows(row, feature, count[:-1])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(NUM_FEATURES, np.int64)
    for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
        np.add.at(doc_freqs, count_ngrams(chunk["text"]).feature, 1)
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": seen_features, "n": doc_freqs[seen_features]})

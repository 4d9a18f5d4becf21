"""Exact substring deduplication using suffix arrays and longest previous factors.

A corpus is too large for a single suffix array, so the search is partitioned. A *window* is the
first ``min_bytes`` of a suffix, and its *anchor* (minimizer) is the fixed-length substring with the
smallest hash. Equal windows have equal anchors, so suffixes only need sorting within an anchor, and
unique anchors can be skipped. Adjacent windows usually share an anchor and are shuffled together
as one *segment* of text.

An anchor with more segments than fit in a batch is *hot* (``is_crowded``). Its segments are
deduplicated, keeping the first, then re-anchored on longer substrings and finally on whole windows.
Hashes only select candidates; matches are always verified against the bytes themselves.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    chunk_batches,
    concat_ranges,
    find_run_starts,
    rolling_hash,
    rolling_min,
)
from evenbook.llm.frames import split_by_candidate_keys
from evenbook.llm.suffix_order import longest_previous_factors
from evenbook.llm.text import DOCUMENT_KEY_SCHEMA, document_key, let, text_or_empty
from evenbook.session.scratch import materialize, temporary_steps

MIN_BYTES_UPPER_BOUND = 2**16

_PASSAGE_BYTES = 2**18
_CHUNK_BYTES = 2**16
_BATCH_BYTES = 2**15 + 2**14
_HOT_ANCHOR_BYTES = 2**19
_ANCHORED_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start long, first int, length int, anchor long, recurs boolean"
_SPANS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start long, end long"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    keep_first: bool = True,
    crowd: int = 1_000,
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` bytes.

    A byte is removed if it is in a substring of ``min_bytes`` UTF-8 bytes that also starts earlier
    in the corpus, or anywhere else with ``keep_first=False``. Matches may overlap and occur within
    one document, but never cross document boundaries. ``spans`` holds the maximal removed ranges
    ``[start, end)``. They may split a character: use ``make_valid_utf8`` to convert ``kept`` back
    to text.

    Documents are ordered by id (nulls first), then by text hash. Rows with the same id and text tie
    and get the same result, but count as duplicates of each other with ``keep_first=False``. Null
    text is treated as empty, long texts are searched in full, and empty input gives empty output.
    An anchor with more than ``crowd`` segments is hot, which affects execution but not the result.
    """
    if not 1 <= min_bytes <= MIN_BYTES_UPPER_BOUND:
        raise ValueError(
            f"min_bytes must be from 1 to {MIN_BYTES_UPPER_BOUND}, not {min_bytes}"
        )
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))
    crowd = min(crowd, _HOT_ANCHOR_BYTES // (2 * min_bytes))
    with temporary_steps(docs.sparkSession) as persist:
        spans = persist(
            _merge_spans(_find_repeated_spans(texts, min_bytes, keep_first, crowd))
        )

    candidates, unaffected = split_by_candidate_keys(texts, "doc", spans)
    return (
        candidates.join(spans, "doc", "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("n_bytes", F.length("bytes").cast("long"))
        .select(
            "doc.doc_id",
            "n_bytes",
            "spans",
            let(F.col("bytes"), _remove_spans).alias("kept"),
        )
    )


def _remove_spans(data: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.col("n_bytes")),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _find_repeated_spans(
    texts: DataFrame, window: int, keep_first: bool, crowd: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the windows to remove."""
    # Split long texts into overlapping passages so that each window falls in exactly one.
    starts = f"sequence(0L, greatest(length(bytes) - {window}, 0), {_PASSAGE_BYTES})"
    passages = texts.withColumn("start", F.explode(F.expr(starts))).withColumn(
        "bytes", F.expr(f"substring(bytes, start + 1, {_PASSAGE_BYTES + window - 1})")
    )
    segment_dfs, span_dfs = [], []
    for anchor_bytes in sorted({-(-window // 3), window - window // 6, window}):
        with temporary_steps(texts.sparkSession) as persist:
            segments = persist(
                _find_shared_anchor_segments(passages, window, anchor_bytes, crowd)
            )
        segment_dfs.append(segments.filter("NOT is_crowded").drop("is_crowded"))
        hot_segments = segments.filter("is_crowded")
        if hot_segments.isEmpty():
            break
        passages, duplicate_spans = _deduplicate_segments(hot_segments, keep_first)
        span_dfs.append(duplicate_spans)

    partitioned = reduce(DataFrame.union, segment_dfs).repartition("anchor")
    partitioned = partitioned.distinct() if keep_first else partitioned
    ordered = partitioned.sortWithinPartitions("anchor", "doc", "start")
    matched = ordered.mapInArrow(
        partial(_match_suffixes, window, keep_first), _SPANS_SCHEMA
    )
    return reduce(DataFrame.union, span_dfs, matched)


def _find_shared_anchor_segments(
    passages: DataFrame, window: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once. Only their bytes are extracted."""
    anchored = materialize(
        passages.mapInArrow(
            partial(_split_anchored_segments, window, anchor_bytes), _ANCHORED_SCHEMA
        )
    )
    shared_anchors = materialize(
        anchored.groupBy("anchor")
        .agg(F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("n"))
        .filter("n > 1")
        .select("anchor", (F.col("n") > crowd).alias("is_crowded"))
    )
    segment_bounds = materialize(
        anchored.join(shared_anchors, "anchor")
        .groupBy("doc", "start")
        .agg(
            F.collect_set(F.struct("first", "length", "anchor", "is_crowded")).alias(
                "cuts"
            )
        )
    )
    candidates, _ = split_by_candidate_keys(passages, "doc", segment_bounds)
    # Spark copies a binary column on every reference, so bind it once to avoid a copy per segment.
    segments = let(F.col("bytes"), _extract_segments)
    return candidates.join(segment_bounds, ["doc", "start"]).select(
        "doc", F.inline(segments)
    )


def _extract_segments(passage: Column) -> Column:
    def extract_segment(bounds: Column) -> Column:
        return F.struct(
            (F.col("start") + bounds["first"]).alias("start"),
            F.substring(passage, bounds["first"] + 1, bounds["length"]).alias("bytes"),
            bounds["anchor"].alias("anchor"),
            bounds["is_crowded"].alias("is_crowded"),
        )

    return F.transform(F.sort_array("cuts"), extract_segment)


def _deduplicate_segments(
    segments: DataFrame, keep_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct segment's first occurrence, and the spans of duplicates to remove."""
    position = F.struct("doc", "start")
    groups = segments.groupBy("anchor", "bytes")
    groups = materialize(
        groups.agg(F.min(position).alias("first"), F.count("*").alias("n"))
    )
    duplicates = segments.join(groups.filter("n > 1"), ["anchor", "bytes"])
    if keep_first:
        duplicates = duplicates.filter(position != F.col("first"))
    spans = duplicates.selectExpr("doc", "start", "start + length(bytes) AS end")
    return groups.select("first.*", "bytes"), spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans, finding gaps by sorting starts and ends independently."""
    merge_expr = """arrays_zip(
        filter(starts, (start, at) -> at = 0 OR start > get(ends, at - 1)),
        filter(ends, (end, at) -> at = size(ends) - 1 OR end < get(starts, at + 1)))"""
    return (
        spans.groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end")).alias("found"))
        .selectExpr(
            "doc", "sort_array(found.start) AS starts", "sort_array(found.end) AS ends"
        )
        .select(
            "doc",
            F.expr(merge_expr)
            .cast("array<struct<start long, end long>>")
            .alias("spans"),
        )
    )


def _split_anchored_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments shorter than two windows.

    ``recurs`` flags an anchor that repeats within its segment.
    """
    anchors_per_window = window - anchor_bytes + 1
    for chunk in chunk_batches(batches, "bytes", _CHUNK_BYTES):
        data, offsets = get_bytes_and_offsets(chunk["bytes"])
        hashes = rolling_hash(data, anchor_bytes)
        sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        anchor_positions = rolling_min(sort_keys, anchors_per_window).astype(np.uint32)

        # Runs of windows end where the anchor changes, or where a passage's windows start or end.
        position_changes = find_run_starts(anchor_positions)
        hash_changes = position_changes[
            find_run_starts(hashes[anchor_positions[position_changes]])
        ]
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([hash_changes, offsets, window_ends]))
        row = np.searchsorted(offsets, bounds[:-1], "right") - 1
        n_segments = np.where(
            bounds[:-1] < window_ends[row], -(-np.diff(bounds) // anchors_per_window), 0
        )
        first = np.repeat(bounds[:-1], n_segments) + anchors_per_window * concat_ranges(
            0, n_segments
        )
        last = (
            np.minimum(first + anchors_per_window, np.repeat(bounds[1:], n_segments))
            - 1
        )
        row = np.repeat(row, n_segments)
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(row),
                "start": chunk["start"].take(row),
                "first": (first - offsets[row]).astype(np.int32),
                "length": (last - first + window).astype(np.int32),
                "anchor": hashes[anchor_positions[first]].view(np.int64),
                "recurs": anchor_positions[first] != anchor_positions[last],
            }
        )


def _match_suffixes(
    window: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of windows that match an earlier one, and their sources unless ``keep_first``."""
    for batch in _rebatch_by_anchor(batches):
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        factors = longest_previous_factors(data, offsets, window)
        is_duplicate = factors.length >= window
        remove_mask = np.zeros(len(data), bool)
        remove_mask[factors.position[is_duplicate]] = True
        if not keep_first:
            remove_mask[factors.source[is_duplicate]] = True

        positions = np.flatnonzero(remove_mask)
        row = np.searchsorted(offsets, positions, "right") - 1
        runs = find_run_starts(positions - np.arange(len(positions)) + row)
        start = (
            batch["start"].to_numpy()[row[runs]] + positions[runs] - offsets[row[runs]]
        )
        end = start + np.diff(runs, append=len(positions)) + window - 1
        yield pa.record_batch(
            {"doc": batch["doc"].take(row[runs]), "start": start, "end": end}
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments to fit the CPU cache without splitting an anchor across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(batch["anchor"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[
            group_starts
        ]
        split_points = group_starts[find_run_starts(byte_offsets // _BATCH_BYTES)]
        yield from (
            batch[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = [batch[split_points[-1] :]]
    yield from pending

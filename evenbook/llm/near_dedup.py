"""Find near-duplicates with Order MinHash, verify them by banded alignment, and cluster them.

The similarity of two texts is ``1 - edit_distance / max_length`` over their word shingle sequences.
Exact duplicates are first collapsed into a single *node*. Nodes with a matching sketch share a
*bucket* and are aligned only with its lowest-id member, which avoids an all-pairs comparison.

A bucket is resolved if all its members end up in one cluster. In other buckets, members may be
similar to each other but not to the representative. These go through an exact search using prefix
filtering: similar texts must share one of their rarest shingles (Chaudhuri, Ganti and Kaushik,
2006), whereas the boilerplate that fills large buckets with dissimilar texts is frequent. Buckets
therefore need no size cap, and no match within a bucket is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.llm.arrays import to_list_array, chunk_batches
from evenbook.llm.frames import materialize_with_row_id, split_by_candidate_keys
from evenbook.llm.shingles import (
    Shingles,
    max_edit_distance,
    order_minhash,
    is_within_edit_distance,
)
from evenbook.llm.text import digest, doc_id, text_or_empty, row_as_struct
from evenbook.operators.graph import connected_components
from evenbook.session.scratch import materialize, temporary_steps

_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts at the threshold match on a sketch of three minima with probability about 0.3, so 24
    sketches give a false negative rate of 1 in 5,000. At a similarity of 0.9 it is 1 in 10**8.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    sketches: int = 24

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.minima, self.sketches) < 1
        ):
            raise ValueError(
                f"Need a similarity up to 1, and all values above 0: {self}"
            )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's ``text`` with its MinHash ``buckets``."""
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            shingles = Shingles.of(chunk["text"], self.shingle_words)
            signatures = order_minhash(shingles, self.sketches, self.minima)
            buckets = to_list_array(
                signatures.ravel(), self.sketches * np.arange(len(signatures) + 1)
            )
            yield chunk.drop_columns("text").append_column("buckets", buckets)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the candidate pairs that meet the similarity threshold."""
        chunks = chunk_batches(batches, "text", _CHUNK_BYTES)
        for pairs in chunk_batches(chunks, "other_text", _CHUNK_BYTES):
            shingles = [
                Shingles.of(pairs[name], self.shingle_words)
                for name in ("text", "other_text")
            ]
            pair_shingles = zip(
                *map(Shingles.by_text, [*shingles, *map(Shingles.labelled, shingles)])
            )
            yield pairs.select(["node", "other"]).filter(
                list(starmap(self._are_similar, pair_shingles))
            )

    def itemize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each node's labelled ``shingles`` and minimum overlap for a match (``needs``)."""
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            hashes, offsets = Shingles.of(chunk["text"], self.shingle_words).labelled()
            min_overlaps = [
                size - max_edit_distance(size, self.similarity)
                for size in np.diff(offsets)
            ]
            shingles = to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                {"node": chunk["node"], "needs": min_overlaps, "shingles": shingles}
            )

    def _are_similar(
        self, first: np.ndarray, second: np.ndarray, *labelled: np.ndarray
    ) -> bool:
        """Check similarity, skipping alignment if the unordered shingle overlap is too small."""
        size = max(len(first), len(second))
        max_distance = max_edit_distance(size, self.similarity)
        overlap = len(np.intersect1d(*labelled, assume_unique=True))
        return size - overlap <= max_distance and is_within_edit_distance(
            first, second, max_distance
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size``, ``kept`` and text ``digest``.

    A cluster is a connected component of similar pairs, and ``class_id`` is its smallest id.
    Exactly one row per cluster is kept: the one with that id, with null ids ranked last and ties
    broken by the smallest digest. Case and whitespace are ignored. A text shorter than one shingle
    only matches texts with the same words, so all null and blank texts form one cluster. Long texts
    are sketched and aligned without truncation. Empty input produces an empty result.
    """
    texts = _with_digest(docs).drop("row")
    sketch_schema = "doc_id long, digest binary, buckets array<long>"
    rows = materialize_with_row_id(texts.mapInArrow(config.sketch, sketch_schema))
    rank = F.struct(F.isnull("doc_id"), "doc_id", "digest", "row_no")
    nodes = rows.groupBy("digest").agg(
        F.min(rank).alias("rank"),
        F.count("*").alias("n"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize_with_row_id(nodes, "node")

    with temporary_steps(docs.sparkSession) as materialize_result:
        labelled = materialize_result(
            _with_component(
                nodes.drop("buckets"), _find_components(nodes, texts, config)
            )
        )
    clusters = labelled.groupBy("component").agg(
        F.min("rank").alias("keeper"), F.sum("n").alias("class_size")
    )
    # Materializing both sides lets AQE split join partitions skewed by large clusters.
    members = labelled.select("digest", "component").join(
        materialize(clusters), "component"
    )
    cluster_columns = [
        "keeper.doc_id AS class_id",
        "class_size",
        "row_no = keeper.row_no AS kept",
    ]
    return rows.join(members, "digest").selectExpr("doc_id", *cluster_columns, "digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that :func:`cluster_near_duplicates` marks as kept, unchanged."""
    clusters = materialize(cluster_near_duplicates(docs, config))
    candidates, singletons = split_by_candidate_keys(
        _with_digest(docs), "digest", clusters.filter("class_size > 1")
    )
    key = F.struct("digest", "doc_id").alias("key")
    representatives = candidates.select(key, "row").dropDuplicates(["key"])
    representatives = representatives.join(clusters.filter("kept").select(key), "key")
    return representatives.select("row.*").union(singletons.select("row.*"))


def _with_digest(docs: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(
        row_as_struct(), doc_id(), digest(text_or_empty()).alias("digest"), text
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that shares a bucket with another node."""
    entries = nodes.select("node", "rank.doc_id", F.explode("buckets").alias("bucket"))
    representative = F.min_by("node", F.coalesce("doc_id", "node")).alias("other")
    buckets = (
        entries.groupBy("bucket")
        .agg(representative, F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(entries.drop("doc_id").join(materialize(buckets), "bucket"))
    candidate_nodes = (
        members.select("node").distinct().join(nodes.select("node", "digest"), "node")
    )
    candidate_texts, _ = split_by_candidate_keys(
        texts.select("digest", "text"), "digest", candidate_nodes
    )
    texts = materialize(
        candidate_texts.dropDuplicates(["digest"])
        .join(candidate_nodes, "digest")
        .drop("digest")
    )

    candidate_pairs = members.filter("node <> other")
    edges = _verify_pairs(candidate_pairs, texts, config)
    # Most clusters are stars around one representative and need no graph traversal.
    initial_labels = edges.groupBy("node").agg(F.min("other").alias("component"))
    components = _merge_components(
        materialize(_with_component(texts.select("node"), initial_labels)), edges
    )

    candidate_pairs = candidate_pairs.filter("size > 2").join(components, "node")
    unresolved = candidate_pairs.join(
        materialize(_find_multi_component_keys(candidate_pairs, "bucket")),
        "bucket",
        "semi",
    )
    unresolved_texts = texts.join(unresolved.select("node").distinct(), "node")
    extra_edges = _verify_pairs(
        _find_cross_cluster_pairs(unresolved_texts, components, config), texts, config
    )
    return (
        components
        if extra_edges.isEmpty()
        else _merge_components(components, extra_edges)
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components linked by ``edges`` and materialize, traversing only cross-component edges."""
    others = components.selectExpr("node AS other", "component AS other_component")
    component_edges = (
        edges.join(components, "node").join(others, "other").drop("node", "other")
    )
    merged = connected_components(
        component_edges.filter("component <> other_component").distinct()
    )
    renamed = components.selectExpr("node AS member", "component AS node")
    return materialize(
        _with_component(renamed, merged).selectExpr("member AS node", "component")
    )


def _find_cross_cluster_pairs(
    texts: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs that share a shingle among the rarest of both texts."""
    shingle_sets = texts.mapInArrow(
        config.itemize, "node long, needs long, shingles array<long>"
    )
    postings = materialize(shingle_sets).select(
        "node", "needs", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    # Prefix filter: similar texts share at least ``needs`` shingles, so their rarest shared
    # shingle has rank >= ``needs`` in descending frequency order.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = (
        postings.join(shared_shingles, "shingle")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= needs")
    )
    prefixes = materialize(prefixes.drop("count").join(components, "node"))

    # Exclude each shingle's largest cluster from the probes to avoid generating pairs within it.
    largest_clusters = (
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("component", "count").alias("largest"))
    )
    probes = materialize(
        prefixes.join(materialize(largest_clusters), "shingle").filter(
            "component <> largest"
        )
    )
    others = prefixes.toDF(
        *[name if name == "shingle" else f"other_{name}" for name in prefixes.columns]
    )
    return (
        probes.join(others, "shingle")
        .filter("other_component = largest OR other_component < component")
        .filter("place >= other_needs AND other_place >= needs")
        .selectExpr(
            "greatest(node, other_node) AS node", "least(node, other_node) AS other"
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    others = texts.selectExpr("node AS other", "text AS other_text")
    text_pairs = (
        pairs.select("node", "other")
        .distinct()
        .join(texts, "node")
        .join(others, "other")
    )
    return materialize(text_pairs.mapInArrow(config.verify, "node long, other long"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``. Isolated nodes form their own component."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows span more than one component."""
    spans_components = F.min("component") != F.max("component")
    return df.groupBy(key).agg(spans_components.alias("is_mixed")).filter("is_mixed")

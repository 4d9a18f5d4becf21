"""Connected components and chain traversal over 64-bit node ids, in O(log n) iterations."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.operators.skew import salted_lookup_join
from evenbook.operators.tasks import runs_in_tasks
from evenbook.session.scratch import materialize, temporary_steps

_ARROW_BATCHES_PER_PIECE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column undirected edge list.

    The edges are sorted and split into chunks of bounded size, so even a high-degree node is
    spread over many tasks. Each chunk contracts its local components to one label each. Labels
    that share a node form the next, smaller graph. Because each iteration picks labels with a
    different hash, it is expected to eliminate a constant fraction of the nodes, regardless of
    topology (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with temporary_steps(edges.sparkSession) as keep_result:
        return keep_result(
            reduce(_propagate_components, reversed(_contract_graph(edges)))
        )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    levels = []
    for iteration in count():
        directed_edges = edges.toDF("a", "b").selectExpr(
            "stack(2, a, b, b, a) AS (node, other)"
        )
        labels = (
            directed_edges.repartitionByRange("node", "other")
            .sortWithinPartitions("node", "other")
            .selectExpr(
                "*",
                *[
                    f"xxhash64({name}, {iteration}) AS {name}_rank"
                    for name in directed_edges.columns
                ],
            )
            .mapInArrow(
                partial(_label_edge_chunks, _ARROW_BATCHES_PER_PIECE),
                "node long, label long",
            )
        )
        # A node has one label per chunk it appears in, so the window partitions stay small.
        min_label = F.min("label").over(Window.partitionBy("node"))
        level = materialize(labels.withColumn("component", min_label).distinct())
        levels.append(level.filter("label = component").select("node", "component"))
        edges = (
            level.filter("label <> component").select("label", "component").distinct()
        )
        if edges.isEmpty():
            return levels


def _propagate_components(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Propagate component labels from a contracted graph to the nodes of the previous level."""
    merged = salted_lookup_join(
        fine, materialize(coarse.toDF("component", "merged")), ["component"], "left"
    )
    return merged.select("node", F.coalesce("merged", "component").alias("component"))


@runs_in_tasks
def _label_edge_chunks(
    piece_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each chunk, label every node with the minimum-rank node of its local component."""
    while chunk := list(islice(batches, piece_size)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["node"], edges["other"]])
        ranks = np.concatenate([edges["node_rank"], edges["other_rank"]])
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "label": nodes[_find_roots(endpoints, len(nodes))]}
        )


def _find_roots(endpoints: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node in each node's component, given a 2 x E array of 0-based ids."""
    parent = np.arange(size)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return parent


def follow_chains(links: DataFrame) -> DataFrame:
    """Find each node's terminal node, given a two-column DataFrame with one successor per node.

    Returns ``node``, ``end``, ``hops`` and ``in_cycle``. A path that enters a cycle has null
    ``hops``, and its ``end`` is the smallest node in that cycle.

    Uses pointer jumping: each iteration doubles the length of every active path. Each path also
    tracks the smallest node it has visited. If two consecutive paths share that node, the segment
    between the two visits covers the whole cycle, and the node is the cycle's minimum.
    """
    with temporary_steps(links.sparkSession) as keep_result:
        return keep_result(_traverse_links(links))


def _traverse_links(links: DataFrame) -> DataFrame:
    # A path is active while ``in_cycle`` is null.
    paths = links.toDF("node", "end").selectExpr(
        "*",
        "CAST(1 AS bigint) AS hops",
        "node AS smallest",
        "CAST(NULL AS boolean) AS in_cycle",
    )
    active, finished = materialize(paths), []
    while True:
        all_paths = reduce(DataFrame.union, finished, active)
        successors = all_paths.selectExpr(
            "node AS end", "struct(end, hops, smallest, in_cycle) AS next"
        )
        cycle_detected = "next.in_cycle IS NULL AND next.smallest = smallest"
        paths = materialize(
            salted_lookup_join(active, successors, ["end"], "left").selectExpr(
                "node",
                f"IF({cycle_detected}, smallest, coalesce(next.end, end)) AS end",
                "hops + coalesce(next.hops, 0) AS hops",
                "least(smallest, next.smallest) AS smallest",
                f"""CASE WHEN next IS NULL THEN false WHEN {cycle_detected} THEN true
                    ELSE next.in_cycle END AS in_cycle""",
            )
        )
        finished.append(paths.filter("in_cycle IS NOT NULL"))
        active = paths.filter("in_cycle IS NULL")
        if active.isEmpty():
            return reduce(DataFrame.union, finished).selectExpr(
                "node", "end", "IF(in_cycle, NULL, hops) AS hops", "in_cycle"
            )

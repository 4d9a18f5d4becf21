"""Tests for connected components and chain traversal against plain Python references."""

import random

from evenbook.operators import graph
from tests.support import collect_row_counts, create_df, settings


def reference_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


def follow_successors(successors, node):
    seen = []
    while node in successors and node not in seen:
        seen.append(node)
        node = successors[node]
    return (
        (min(seen[seen.index(node) :]), None, True)
        if node in seen
        else (node, len(seen), False)
    )


def test_connected_components_across_many_chunks(
    spark, small_keys_are_hot, monkeypatch
):
    rng = random.Random(0)
    path = rng.sample(range(1000, 2000), 150)
    edges = [
        *zip(path, path[1:]),
        *[(-(2**63), leaf) for leaf in range(3000, 3120)],
        *[(rng.randrange(150), rng.randrange(150)) for _ in range(100)],
        (2**63 - 1, 2**63 - 1),
    ]
    monkeypatch.setattr(graph, "_ARROW_BATCHES_PER_PIECE", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result_rows = graph.connected_components(
            create_df(spark, "a long, b long", edges * 2)
        ).collect()
    components = {}
    for node, component_id in result_rows:
        components.setdefault(component_id, set()).add(node)
    assert set(map(frozenset, components.values())) == reference_connected_components(
        edges
    )
    assert len(result_rows) == len({node for edge in edges for node in edge})


def test_chains_resolve_to_terminal_node_or_cycle(spark):
    rng = random.Random(0)
    successors = {node: rng.randrange(130) for node in range(120)}
    successors |= {node: node + 1 for node in range(200, 270)}
    successors |= {node: node + 1 for node in range(300, 340)} | {340: 317, 500: 500}
    result_df = graph.follow_chains(
        create_df(spark, "node long, next long", successors.items())
    )
    assert collect_row_counts(result_df) == {
        (node, *follow_successors(successors, node)): 1 for node in successors
    }

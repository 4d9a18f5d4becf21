import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenbook.llm import queries
from evenbook.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.llm.corpus import make_docs_df, read_documents, with_clashing_columns
from tests.support import collect_row_counts, create_df

COST_BY_CAPACITY = {4: 6, 10: 11, 20: 30}


def reference_best_fit(lengths: list[int]) -> list[tuple]:
    capacities, loads, placements = [], [], []
    for length in lengths:
        candidates = [
            i for i in range(len(capacities)) if loads[i] + length <= capacities[i]
        ]
        if not candidates:
            candidates, capacities, loads = (
                [len(capacities)],
                [*capacities, 10 if length <= 10 else 20],
                [*loads, 0],
            )
        best_bin = min(candidates, key=lambda i: capacities[i] - loads[i])
        placements.append((best_bin, loads[best_bin]))
        loads[best_bin] += length
    return [
        (i, min(c for c in COST_BY_CAPACITY if c >= loads[i]), offset)
        for i, offset in placements
    ]


def validate_packing_and_get_fill_ratio(chunks: list, costs: dict) -> float:
    """Assert that each sequence has no gaps and minimal capacity, then return the fill ratio."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, load = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets
        assert {chunk.capacity for chunk in sequence} == {
            min(c for c in costs if c >= load)
        }
    return sum(chunk.length for chunk in chunks) / sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def test_best_fit_matches_hand_computed_example():
    assert pack_best_fit([13, 8, 6, 3, 2], COST_BY_CAPACITY) == [
        (0, 20, 0),
        (1, 10, 0),
        (0, 20, 13),
        (2, 4, 0),
        (1, 10, 8),
    ]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_linear_scan_reference(lengths):
    assert pack_best_fit(lengths, COST_BY_CAPACITY) == reference_best_fit(lengths)


def test_packs_every_token_once_and_splits_only_oversized_texts(spark, corpus_dir):
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    rows = read_documents(corpus_dir)
    doc_sizes = [
        (doc_id, len((text or "").encode().split()) + 1) for doc_id, text, *_ in rows
    ]
    assert Counter(chunk[3:] for chunk in chunks) == Counter(
        (doc_id, start, min(8_192, size - start))
        for doc_id, size in doc_sizes
        for start in range(0, size, 8_192)
    )
    assert validate_packing_and_get_fill_ratio(chunks, SEQUENCE_COSTS) > 0.99


def test_sharded_packing_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = (
        [(doc_id, rng.randint(0, 45)) for doc_id in range(400)]
        + [(7, 5)] * 300
        + [(1, None)]
    )
    docs_df = with_clashing_columns(create_df(spark, "doc_id long, tokens int", rows))
    options = {"n_tokens": F.col("tokens"), "pieces_per_shard": 100}
    packed_df = pack_sequences(docs_df, COST_BY_CAPACITY, **options)
    chunks = packed_df.collect()
    assert sum(chunk.length for chunk in chunks) == sum(size or 0 for _, size in rows)
    assert max(Counter(chunk.sequence_id // 100 for chunk in chunks).values()) == 100
    assert validate_packing_and_get_fill_ratio(chunks, COST_BY_CAPACITY) > 0.9
    assert collect_row_counts(
        pack_sequences(docs_df.repartition(7), COST_BY_CAPACITY, **options)
    ) == collect_row_counts(packed_df)


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(make_docs_df(spark, [])).count() == 0

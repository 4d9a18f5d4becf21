"""Best-fit packing of documents into training sequences of several allowed lengths.

Implements best-fit decreasing for variable cost and size bin packing (Crainic et al., 2011).
Document chunks are assigned to fixed-size shards in pseudorandom order, so each shard reflects the
corpus length distribution and per-shard packing wastes little more space than global packing.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm.frames import materialize_with_row_id, with_start_offset
from evenbook.llm.text import doc_id, text_or_empty, word_count

# Training cost per sequence, in tokens: fixed overhead + length + a quadratic attention term.
SEQUENCE_COSTS = {
    n: 128 + n + n * n / 32_768 for n in (512, 1_024, 2_048, 4_096, 8_192)
}

_PLACEMENT_SCHEMA = (
    "sequence_id long, capacity long, offset long, doc_id long, first long, length long"
)


class Placement(NamedTuple):
    sequence: int
    capacity: int
    offset: int


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    n_tokens: Column | None = None,
    pieces_per_shard: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into sequences; ``costs`` maps each allowed length to its cost.

    Each output row places ``length`` tokens of ``doc_id``, starting from token ``first``, at
    ``offset`` in sequence ``sequence_id`` of length ``capacity``. Only documents that exceed the
    maximum sequence length are split, into full sequences and a remainder.

    ``n_tokens`` defaults to the word count plus an end token, so a null or empty text occupies one
    token. Documents where it is null or 0 are skipped. Rows with null or duplicate ids are packed
    separately. Length ties are broken deterministically by id and seed. Empty input produces an
    empty result.
    """
    if not costs or min(costs) < 1 or pieces_per_shard < 1:
        raise ValueError(
            "Packing needs positive sequence lengths and a positive shard size"
        )
    max_length = max(costs)
    size = word_count(text_or_empty()) + 1 if n_tokens is None else n_tokens
    chunks = (
        materialize_with_row_id(docs.select(doc_id(), size.cast("long").alias("size")))
        .filter("size > 0")
        .withColumn("first", F.expr(f"explode(sequence(0L, size - 1, {max_length}))"))
        .selectExpr(
            "row_no", "doc_id", "first", f"least(size - first, {max_length}) AS length"
        )
    )
    chunk_columns = ["doc_id", "first", "length"]
    indexed = with_start_offset(
        chunks,
        [F.xxhash64(F.lit(seed), *chunk_columns), *chunk_columns, "row_no"],
        F.lit(1),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("start", "ascending")])
        sequence, capacity, offset = np.array(
            pack_best_fit(shard["length"].to_pylist(), costs)
        ).T
        # A shard has at most one sequence per chunk, so ids cannot collide with the next shard's.
        sequence_ids = shard["start"].to_numpy().min() + sequence
        placements = {
            "sequence_id": sequence_ids,
            "capacity": capacity,
            "offset": offset,
        }
        return pa.table(placements | {name: shard[name] for name in chunk_columns})

    shards = indexed.withColumn(
        "shard", F.expr(f"start div {pieces_per_shard}")
    ).groupBy("shard")
    return shards.applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[Placement]:
    """Assign each chunk, in input order, to the open sequence with the tightest fit.

    If none has enough space, open a sequence of the size with the lowest cost per token that fits
    the chunk. Finally, shrink each sequence to the cheapest size that fits its contents.
    """

    def get_feasible_capacities(n_tokens: int) -> list[int]:
        return [capacity for capacity in sorted(costs) if capacity >= n_tokens]

    open_bins: list[tuple[int, int]] = []
    loads, placements = [], []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, sequence = open_bins.pop(best_fit_index)
        else:
            free_space = min(
                reversed(get_feasible_capacities(length)),
                key=lambda capacity: costs[capacity] / capacity,
            )
            sequence = len(loads)
            loads.append(0)
        placements.append((sequence, loads[sequence]))
        loads[sequence] += length
        insort(open_bins, (free_space - length, sequence))
    capacities = [min(get_feasible_capacities(load), key=costs.get) for load in loads]
    return [
        Placement(sequence, capacities[sequence], offset)
        for sequence, offset in placements
    ]

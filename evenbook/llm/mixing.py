"""Mix sources according to target weights, using fixed-size token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples how many of its slots go to each source. A source's slots are numbered consecutively
across shards, and a permutation per source and epoch maps each slot to a block index, so blocks are
sampled without replacement within an epoch. Each shard computes this independently from the seed.
Only positions are shuffled, and large sources are distributed across tasks according to their size.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import lengths_to_offsets, concat_ranges, hash_integers
from evenbook.llm.frames import materialize_with_row_id, with_start_offset
from evenbook.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    let,
    text_or_empty,
    row_as_struct,
    word_count,
)

SourceWeights = Mapping[str | None, float]

MAX_SOURCES = 1_000_000

_FEISTEL_ROUNDS = 4
_SLOTS_SCHEMA = (
    "shard long, position long, source_no long, epoch long, block long, n_tokens long"
)


@dataclass(frozen=True)
class Mixture:
    """The sampled blocks of a mixture and their source documents.

    ``documents`` has ``row_no``, ``doc``, ``source``, ``size``, ``source_size`` and ``target``.
    ``blocks`` has ``shard``, ``position``, ``source``, ``epoch``, ``block``, ``n_tokens`` and
    ``spans``. Each span has ``row_no``, ``doc_id``, ``first`` (token offset) and ``length``.
    """

    documents: DataFrame
    blocks: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with ``taken``, its sampled token count including repeats."""
        spans = self.blocks.select(F.inline("spans"))
        token_counts = spans.groupBy("row_no").agg(F.sum("length").alias("taken"))
        return self.documents.join(token_counts, "row_no", "left").selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "source",
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of ``docs``, one per document and epoch that samples it.

        For a partially sampled document, ``text`` is reduced to the sampled spans and ``n_chars``
        is updated if present. Rows with the same id, source and text are interchangeable.
        """
        key = F.struct("doc", "source").alias("key")
        samples = (
            self.blocks.select("epoch", F.inline("spans"))
            .groupBy("row_no", "epoch")
            .agg(
                F.sum("length").alias("taken"),
                F.sort_array(F.collect_list(F.struct("first", "length"))).alias(
                    "spans"
                ),
            )
            .join(self.documents, "row_no")
            .select(key, F.expr("IF(taken < size, spans, NULL) AS cuts"))
        )
        originals = docs.select(
            row_as_struct(), document_key(), _source_column()
        ).select(key, "row")
        mixed = samples.join(originals.dropDuplicates(["key"]), "key")
        mixed = mixed.withColumn(
            "cut", _extract_word_spans(F.col("row.text"), F.col("cuts"))
        )
        columns = {name: F.col("row")[name] for name in docs.columns}
        for name, override in (("text", F.col("cut")), ("n_chars", F.length("cut"))):
            if name in columns:
                columns[name] = F.coalesce(override, columns[name])
        return mixed.select(*[column.alias(name) for name, column in columns.items()])


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 2_048,
    blocks_per_shard: int = 1_024,
    seed: int = 0,
) -> Mixture:
    """Sample ``scale`` times the corpus token count, split by :func:`allocate_capped_targets`.

    Tokens are words. Each source meets its target to the nearest token: only its last block and its
    last sampled block may be partial. Texts longer than a block span several blocks; null or empty
    texts have no tokens and are never sampled. A null source uses the weight keyed by ``None``, and
    sources without a weight are not sampled. Rows with null or duplicate ids count separately.
    The result depends only on the rows and the seed, not on partitioning. Empty input produces no
    blocks. The weights are sent to every task, so exceeding :data:`MAX_SOURCES` raises
    ``ValueError``.
    """
    if (
        min(max_epochs, block_tokens, blocks_per_shard) < 1
        or min([scale, *weights.values()]) < 0
    ):
        raise ValueError(
            "Epochs, blocks and shards need a size, and no weight may be negative"
        )
    spark = docs.sparkSession
    names = _sort_sources(weights)
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize_with_row_id(
        docs.select(document_key(), _source_column(), size)
    )

    # The lookup tables and collected sizes are small: one row per entry in ``weights``.
    def build_lookup(**columns: np.ndarray | pa.Array) -> DataFrame:
        table = pa.table({"source_no": np.arange(len(names)), **columns})
        return F.broadcast(spark.createDataFrame(table))

    join_condition = F.col("source").eqNullSafe(F.col("name"))
    doc_sizes = doc_sizes.join(
        build_lookup(name=pa.array(names, pa.string())), join_condition, "left"
    ).drop("name")
    tokens_by_source = dict(doc_sizes.groupBy("source_no").sum("size").collect())
    sizes = np.array(
        [tokens_by_source.get(source_no, 0) for source_no in range(len(names))],
        np.int64,
    )
    targets = allocate_capped_targets(
        [weights[name] for name in names],
        max_epochs * sizes,
        scale * sum(tokens_by_source.values()),
    )
    sources = build_lookup(
        source_size=sizes, target=targets, source_start=lengths_to_offsets(sizes)[:-1]
    )

    sort_keys = ["source_no", F.xxhash64(F.lit(seed), "doc"), "doc", "row_no"]
    doc_offsets = (
        with_start_offset(
            doc_sizes.filter("source_no IS NOT NULL AND size > 0"),
            sort_keys,
            F.col("size"),
        )
        .join(sources, "source_no")
        .withColumn("start", F.col("start") - F.col("source_start"))
    )
    plan = _MixPlan(
        sizes, np.rint(targets).astype(np.int64), block_tokens, blocks_per_shard, seed
    )
    # Force a sort-merge join: Spark estimates one slot row per shard and would broadcast the slots.
    slots = spark.range(plan.shards).mapInArrow(plan.fill, _SLOTS_SCHEMA).hint("merge")
    spans = """transform(filter(pieces, piece -> piece.offset < n_tokens), piece -> named_struct(
        'row_no', piece.row_no, 'doc_id', piece.doc_id, 'first', piece.first,
        'length', least(piece.length, n_tokens - piece.offset))) AS spans"""
    blocks = slots.join(
        _split_into_blocks(doc_offsets, block_tokens), ["source_no", "block"]
    ).selectExpr("shard", "position", "source", "epoch", "block", "n_tokens", spans)
    documents = doc_sizes.join(sources, "source_no", "left").fillna({"target": 0.0})
    return Mixture(documents.drop("source_no", "source_start"), blocks)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> SourceWeights:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, null last."""
    source_rows = docs.select(_source_column()).distinct().take(MAX_SOURCES + 1)
    return dict(zip(_sort_sources([row.source for row in source_rows]), cycle(pattern)))


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    targets = np.zeros(len(weights))
    saturation_order = sorted(
        np.flatnonzero(weights), key=lambda i: caps[i] / weights[i]
    )
    remaining_weight = math.fsum(weights)
    for i in saturation_order:
        targets[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` elementwise through the permutation of ``range(size)`` seeded by ``key``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    Out-of-range indices are returned unchanged.
    """
    result = index.copy()
    half_bits = (np.frexp(size)[1].astype(np.int64) + 1) // 2
    pending = np.flatnonzero(index < size)
    while pending.size:
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            round_hash = hash_integers(
                key[pending] + hash_integers(right * _FEISTEL_ROUNDS + round_no)
            )
            left, right = right, left ^ (round_hash.view(np.int64) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result


@dataclass(frozen=True)
class _MixPlan:
    """Available and target token counts per source, used to generate any shard independently."""

    sizes: np.ndarray
    targets: np.ndarray
    block_tokens: int
    blocks_per_shard: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.blocks_per_shard)

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._slots, batch["id"].to_pylist())

    def _blocks(self, tokens: np.ndarray) -> np.ndarray:
        return -(-tokens // self.block_tokens)

    def _slots(self, shard: int) -> pa.RecordBatch:
        offsets, counts = self._source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        target = self.targets[source]
        epoch, epoch_slot = np.divmod(
            concat_ranges(offsets, counts), self._blocks(size)
        )
        key = hash_integers(
            hash_integers(hash_integers(source) + self.seed) + epoch.astype(np.uint64)
        )
        remaining_tokens = (
            np.minimum(size, target - epoch * size) - epoch_slot * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "position": np.random.default_rng([self.seed, shard]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                # Keep each source's trailing partial block last so that token totals are exact.
                "block": permute(epoch_slot, size // self.block_tokens, key),
                "n_tokens": np.minimum(remaining_tokens, self.block_tokens),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot counts before this shard and within it.

        Bisects the shard range until one shard remains. The left half's counts are sampled from a
        multinomial over the range's counts, resampling draws that exceed a source's available slots.
        """
        counts = self.quotas
        offsets = np.zeros_like(counts)
        low = 0
        high = self.shards
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = np.zeros_like(counts)
            while shortfall := (mid - low) * self.blocks_per_shard - left_counts.sum():
                available = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(shortfall, available / available.sum()), available
                )
            if shard < mid:
                counts, high = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = mid
        return offsets, counts


def _split_into_blocks(doc_offsets: DataFrame, block_tokens: int) -> DataFrame:
    """Collect the document ``pieces`` in each block, using document offsets within each source."""
    block_index = F.expr(
        f"explode(sequence(start div {block_tokens}, (start + size - 1) div {block_tokens}))"
    )
    piece = F.expr(
        f"""struct(greatest(shift, 0) AS offset, row_no, doc.doc_id, greatest(-shift, 0) AS first,
            least(shift + size, {block_tokens}) - greatest(shift, 0) AS length)"""
    )
    return (
        doc_offsets.withColumn("block", block_index)
        .withColumn("shift", F.col("start") - F.col("block") * block_tokens)
        .repartition("source_no", "block")
        .groupBy("source_no", "block", "source")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words in ``spans`` with their trailing whitespace; null for null spans."""

    def slice_spans(tokens: Column) -> Column:
        return F.transform(
            spans, lambda span: F.slice(tokens, span["first"] + 1, span["length"])
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return F.when(
        spans.isNotNull(), F.array_join(F.flatten(let(tokens, slice_spans)), "")
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sort_sources(names: Collection[str | None]) -> list[str | None]:
    """Sort sources by code point, null last. Raise if there are too many to broadcast."""
    if len(names) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES:,} sources; group them more coarsely"
        )
    return sorted(names, key=lambda name: (name is None, name or ""))

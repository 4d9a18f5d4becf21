"""Score texts with a pretrained prediction by partial matching model (Moffat's PPMC, 1990).

Each byte is predicted from the longest context in which it occurred during training. Every longer
context seen without that byte incurs an escape, and that context's symbols are excluded from the
next shorter one. The context trie is stored as two tables covering all corpus counts, unpruned.

A symbol sequence is packed into one integer, nine bits per symbol, with the most recent symbol in
the lowest bits. Symbols are nonzero, so sequences of different lengths never collide. A *gram* is a
context followed by a symbol.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import get_bytes_and_offsets, to_list_array, split_words
from evenbook.llm.units import (
    MAX_COMMON_UNITS,
    UnitSplitter,
    count_units,
    sum_over_units,
)
from evenbook.session.scratch import materialize, materialize_all

MAX_ORDER = 6

# Symbols 1 to 256 encode bytes, followed by the end-of-text marker and start-of-text padding.
_BITS, _END, _START = 9, 257, 258
_ALPHABET_SIZE = 257


@dataclass(frozen=True)
class PpmModel:
    """Highest-order n-gram counts, plus the trie's edges and nodes with log10 probabilities.

    An edge's ``log_hit`` is the log probability of its ``gram``'s last symbol given the context,
    without exclusions. A node's ``log_escape`` is the log probability of escaping its ``context``,
    plus the renormalization for excluding its symbols from the next shorter context. A symbol's
    code length therefore reduces to a sum.
    """

    order: int
    counts: DataFrame
    edges: DataFrame
    nodes: DataFrame

    def score(self, docs: DataFrame, common_units: int = MAX_COMMON_UNITS) -> DataFrame:
        """Return each row's ``doc`` key, ``n_symbols``, log10 probability ``score`` and code length.

        The symbols are the bytes of the full text, ASCII-lowercased with words joined by single
        spaces, plus an end marker. A null or empty text has only the end marker. Rows with null or
        duplicate ids are scored separately. Empty input produces an empty result.
        """
        totals = sum_over_units(
            docs,
            _make_ngram_splitter(self.order),
            self.counts,
            self._priced,
            common_units,
        )
        bits_per_symbol = -F.col("score") / math.log10(2) / F.col("n_units")
        return totals.select(
            "doc",
            F.col("n_units").alias("n_symbols"),
            "score",
            bits_per_symbol.alias("bits_per_symbol"),
        )

    def _priced(self, ngrams: DataFrame) -> DataFrame:
        """Add the ``score`` of each ``unit`` by looking up all its suffixes in the trie."""
        suffixes = [
            _last_symbols(F.col("unit"), length) for length in range(1, self.order + 2)
        ]
        backoff_steps = (
            ngrams.select("unit")
            .distinct()
            .withColumn("gram", F.explode(F.array(*suffixes)))
            .join(self.edges, "gram", "left")
            .withColumn("context", _context(F.col("gram")))
            .join(self.nodes, "context", "left")
        )
        is_hit = F.col("log_hit").isNotNull()
        hit_log_prob = F.max_by("log_hit", F.when(is_hit, F.col("gram")))
        escape_log_prob = F.zeroifnull(F.sum(F.when(~is_hit, F.col("log_escape"))))
        score = escape_log_prob + F.coalesce(
            hit_log_prob, F.lit(-math.log10(_ALPHABET_SIZE))
        )
        return ngrams.join(
            materialize(backoff_steps.groupBy("unit").agg(score.alias("score"))), "unit"
        )


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model by building the trie of all contexts of up to ``order`` bytes.

    Duplicate rows count separately. An empty corpus produces a uniform distribution over symbols.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
    counts = count_units(docs, _make_ngram_splitter(order))
    levels = [counts.select(F.col("unit").alias("gram"), "n")]
    for length in range(order, 0, -1):
        # Update exclusion: a context counts a symbol only when it is new to a longer context.
        by_suffix = levels[-1].groupBy(
            _last_symbols(F.col("gram"), length).alias("gram")
        )
        levels.append(materialize(by_suffix.agg(F.count("*").alias("n"))))
    ngrams = reduce(
        DataFrame.union,
        [
            level.withColumn("shorter", _last_symbols(F.col("gram"), order - i))
            for i, level in enumerate(levels)
        ],
    ).withColumn("context", _context(F.col("gram")))

    # The empty context backs off to order -1, where every symbol has a count of one.
    lower_order_counts = ngrams.selectExpr("gram AS shorter", "n AS n_below")
    parent = F.when(F.col("context") > 0, _context(F.col("shorter"))).alias("parent")
    contexts = materialize(
        ngrams.join(lower_order_counts, "shorter", "left")
        .groupBy("context", parent)
        .agg(
            F.count("*").alias("escapes"),
            F.sum(F.col("n") + 1).alias("total"),
            F.sum(F.coalesce("n_below", F.lit(1))).alias("excluded"),
        )
    )
    parents = contexts.selectExpr("context AS parent", "total AS parent_total")
    parent_total = F.coalesce("parent_total", F.lit(_ALPHABET_SIZE))
    backoff_weight = (
        F.col("escapes")
        / F.col("total")
        * parent_total
        / (parent_total - F.col("excluded"))
    )
    edges, nodes = materialize_all(
        ngrams.join(contexts, "context").selectExpr(
            "gram", "log10(n / total) AS log_hit"
        ),
        contexts.join(parents, "parent", "left").select(
            "context", F.log10(backoff_weight).alias("log_escape")
        ),
    )
    return PpmModel(order, counts, edges, nodes)


def _make_ngram_splitter(order: int) -> UnitSplitter:
    return UnitSplitter("long", partial(_split_ngrams, order))


def _split_ngrams(order: int, texts: pa.Array) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(
        pc.binary_join(split_words(pc.ascii_lower(texts)), " ")
    )
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], _END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = _START
        ngrams |= np.left_shift(symbols, _BITS * lag, dtype=np.int64)
    return to_list_array(ngrams, offsets)


def _last_symbols(symbols: Column, length: int) -> Column:
    return symbols.bitwiseAND(F.lit((1 << _BITS * length) - 1).cast("long"))


def _context(ngram: Column) -> Column:
    return F.shiftright(ngram, _BITS)

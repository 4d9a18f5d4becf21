"""Suggest the most likely matches for each unmatched left entry, for analyst review.

Match rates are estimated from past reviews, conditioned on the most selective blocking rule a pair
satisfies and the time lag between its entries. The top-k search is exact for these rates; see
:mod:`evenbook.learning.views`. Pairs that satisfy no blocking rule are not scored.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.learning.features import with_entry_features
from evenbook.learning.views import (
    falling_rates,
    apply_blocking_rules,
    find_nearest_candidates,
)
from evenbook.reconcile import cascade
from evenbook.reconcile.passes import EXACT_PASS
from evenbook.session.scratch import materialize

# Most selective first. A break changes the card or the amount but rarely both, and not the place.
BLOCKING_RULES = {
    0: ("ends", "magnitude", "place"),
    1: ("ends", "magnitude"),
    2: ("ends", "place"),
    3: ("magnitude", "place"),
    4: ("ends",),
    5: ("magnitude",),
}
# Lag buckets double in width, starting at one minute.
NUM_LAG_BUCKETS = 20
_LAG_BUCKET = f"int(least(floor(log2(1 + abs(lag) / 60e6)), {NUM_LAG_BUCKETS - 1}))"
_CELL_INDEX = f"(2 * view + int(lag >= 0)) * {NUM_LAG_BUCKETS} + {_LAG_BUCKET}"
# Pseudocount of non-matches added to every bucket, so buckets with few reviews get a low rate.
_DOUBT = 0.5


@dataclass(frozen=True)
class MatchRates:
    """Match rates indexed by blocking rule, lag direction and lag bucket, in that order."""

    rates: list[float]

    @classmethod
    def fit(cls, reviewed_pairs: DataFrame) -> "MatchRates":
        """Fit on pairs with an ``is_match`` label and ``left`` and ``right`` feature structs."""
        when_clauses = " ".join(
            f"WHEN {' AND '.join(f'left.{key} = right.{key}' for key in keys)} THEN {rule_id}"
            for rule_id, keys in BLOCKING_RULES.items()
        )
        pairs_df = reviewed_pairs.selectExpr(
            "is_match",
            f"CASE {when_clauses} END AS view",
            "right.moment - left.moment AS lag",
        )
        counts_df = (
            pairs_df.dropna()
            .groupBy(F.expr(_CELL_INDEX))
            .agg(F.count_if("is_match"), F.count("*"))
        )
        matches, totals = np.zeros((2, 2 * len(BLOCKING_RULES), NUM_LAG_BUCKETS))
        for cell, *counts in counts_df.collect():
            matches.flat[cell], totals.flat[cell] = counts
        return cls(
            np.concatenate(list(map(falling_rates, matches, totals + _DOUBT))).tolist()
        )

    def suggest(self, unmatched_df: DataFrame, top_k: int = 3) -> DataFrame:
        """Return the ``top_k`` right entries per left entry, with rank (``place``) and ``score``."""
        pairs_df = find_nearest_candidates(
            apply_blocking_rules(unmatched_df, BLOCKING_RULES, "moment"),
            "moment",
            top_k,
        )
        rate = F.get(F.lit(np.array(self.rates)), F.expr(_CELL_INDEX))
        order_by = [F.desc("score"), F.abs("lag"), "right_id"]
        rank_window = Window.partitionBy("left_id").orderBy(*order_by)
        return (
            pairs_df.repartition("left_id")
            .groupBy("left_id", "right_id", "lag")
            .agg(F.max(rate).alias("score"))
            .select(
                "left_id",
                F.row_number().over(rank_window).alias("place"),
                "right_id",
                "score",
            )
            .filter(F.col("place") <= top_k)
        )


def unmatched_entries(ledgers: DataFrame) -> DataFrame:
    """Return entries with no exact card, date and amount match in the other ledger, with features."""
    marked_df = cascade.mark_matches(ledgers, [EXACT_PASS], distinct=True)
    return materialize(with_entry_features(cascade.get_unmatched_rows(marked_df)))

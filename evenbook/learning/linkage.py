"""Unsupervised record linkage (Fellegi and Sunter, "A theory for record linkage", 1969).

Each left-right pair has an *agreement pattern*: its agreement levels on card, amount and date.
Spark computes exact pattern counts by multiplying the sizes of agreeing groups, without generating
or sampling pairs. There are 75 patterns regardless of data size, and expectation-maximisation (EM)
estimates each level's match weight from their counts. Entries within a block are then paired by
rank and linked in descending order of match probability.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbook.learning.features import with_fuzzy_keys
from evenbook.learning.views import falling_rates, apply_blocking_rules
from evenbook.operators.hot_keys import HotKeys
from evenbook.operators.ordered import zip_sides
from evenbook.operators.skew import salted_lookup_join
from evenbook.session.scratch import delete_materialized, materialize, temporary_steps
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    ENTRY_KEY,
    EXACT_KEY,
    LEFT,
    RIGHT,
    entries,
    in_ledger,
    explode_pair_members,
)

# Agreement on a common value, such as the settlement card or a round amount, is weaker evidence.
_VALUE_LEVELS = ("same", "similar", "same_common", "similar_common", "other")
LEVELS = {
    "card": _VALUE_LEVELS,
    "amount": _VALUE_LEVELS,
    "date": ("same", "near", "other"),
}
_MAX_NEAR_DAYS = 3
_COMMON_SHARE, _COMMON_MIN_ENTRIES = 0.001, 20

# A blocking rule uses a field's exact key, fuzzy key or neither. Exact agreement implies fuzzy.
_BLOCKING_COLUMNS = {
    "card": ("digits", "ends", None),
    "amount": ("amount", "magnitude", None),
}
_BLOCKING_RULES = {
    rule_id: list(filter(None, keys))
    for rule_id, keys in enumerate(product(*_BLOCKING_COLUMNS.values()))
}
_BLOCKING_COLUMN_INDEX = {"card": "view DIV 3", "amount": "view % 3"}
# Row i marks the levels included in the cumulative pair count for level i.
_VALUE_LEVEL_CONTAINMENT = np.array(
    [
        [1, 0, 0, 0, 0],
        [1, 1, 0, 0, 0],
        [0, 0, 1, 0, 0],
        [0, 0, 1, 1, 0],
        [1, 1, 1, 1, 1],
    ]
)
_LEVEL_CONTAINMENT = (
    _VALUE_LEVEL_CONTAINMENT,
    _VALUE_LEVEL_CONTAINMENT,
    np.tri(3, dtype=int),
)

_EM_ITERATIONS = 200
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class MatchWeights:
    """Prior log2 odds of a match, and the log2 likelihood ratio per field and agreement level."""

    prior: float
    by_field: dict[str, list[float]]


def link(pools: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Greedily link entries one-to-one until no unmatched pair reaches ``min_probability``.

    Returns ``left_id``, ``right_id``, ``probability``, and each field's agreement and weight.

    Each iteration accepts the candidate pairs that rank best for both entries. Candidates with the
    same pattern and lag never conflict, so each iteration exhausts at least the most probable of
    the few hundred pattern-lag combinations.
    """
    with temporary_steps(pools.sparkSession) as persist_result:
        blocked_df = assign_linkage_blocks(pools)
        weights = estimate_match_weights(count_patterns(blocked_df))
        weight_columns = {
            f"{name}_weight": F.get(F.lit(weights.by_field[name]), name)
            for name in LEVELS
        }
        agreement_columns = {
            f"{name}_agreement": F.get(F.lit(list(LEVELS[name])), name)
            for name in LEVELS
        }
        probability = 1 / (
            1 + F.pow(2.0, -sum(weight_columns.values(), F.lit(weights.prior)))
        )
        meets_threshold = probability >= min_probability

        # Prune blocks that would fall below the threshold even with equal dates.
        unmatched, link_batches = (
            _filter_two_sided_blocks(
                blocked_df.withColumn("date", F.lit(0)).filter(meets_threshold)
            ),
            [],
        )
        while True:
            candidates = _propose_pairs_by_rank(unmatched, meets_threshold).withColumn(
                "probability", probability
            )
            link_batches.append(materialize(_select_mutual_best(candidates)))
            if link_batches[-1].isEmpty():
                break
            previous, unmatched = unmatched, _filter_two_sided_blocks(
                unmatched.join(
                    explode_pair_members(link_batches[-1]), list(ENTRY_KEY), "anti"
                )
            )
            delete_materialized(previous)
        links = reduce(DataFrame.union, link_batches).withColumns(
            agreement_columns | weight_columns
        )
        return persist_result(
            links.select(
                "left_id",
                "right_id",
                "probability",
                *agreement_columns,
                *weight_columns,
            )
        )


def _filter_two_sided_blocks(blocked_df: DataFrame) -> DataFrame:
    blocks = blocked_df.groupBy("block").agg(
        F.expr("min(ledger) <> max(ledger) AS has_both")
    )
    return materialize(
        salted_lookup_join(blocked_df, blocks.filter("has_both"), ["block"], "semi")
    )


def _propose_pairs_by_rank(unmatched: DataFrame, meets_threshold: Column) -> DataFrame:
    """Pair the n-th left entry with the n-th right entry for each block and ``lag`` in days.

    A lag of ``_MAX_NEAR_DAYS + 1`` is a sentinel that matches any dates.
    """
    wildcard_lag = _MAX_NEAR_DAYS + 1
    lagged_df = (
        unmatched.withColumn(
            "lag", F.explode(F.lit(list(range(-_MAX_NEAR_DAYS, wildcard_lag + 1))))
        )
        .withColumn(
            "date",
            F.expr(f"CASE lag WHEN 0 THEN 0 WHEN {wildcard_lag} THEN 2 ELSE 1 END"),
        )
        .filter(meets_threshold)
        .withColumn(
            "queue", F.expr(f"IF(date = 2, 0, IF(ledger = '{LEFT}', day + lag, day))")
        )
    )
    id_columns = {"first": {"left_id": "id"}, "second": {"right_id": "id"}}
    group_keys = ["block", *LEVELS, "lag", "queue"]
    return zip_sides(
        lagged_df, group_keys, ["day", "id"], in_ledger(LEFT), **id_columns
    ).dropna()


def _select_mutual_best(candidates: DataFrame) -> DataFrame:
    """Keep the candidate pairs that rank best for both their left and right entries.

    Window partitions are small: an entry has at most one candidate per blocking rule and lag.
    """
    sort_key = F.struct(-F.col("probability"), F.abs("lag"), *LEVELS, -F.col("lag"))
    ranked = candidates.withColumn("preference", sort_key)
    for ledger in BOTH_SIDES:
        best = F.min("preference").over(Window.partitionBy(f"{ledger}_id"))
        ranked = ranked.withColumn(f"suits_{ledger}", F.col("preference") == best)
    accepted = ranked.filter("suits_left AND suits_right")
    return accepted.select("left_id", "right_id", "probability", *LEVELS)


def assign_linkage_blocks(pools: DataFrame) -> DataFrame:
    """Assign entries to blocks per rule, with the implied ``card`` and ``amount`` levels."""
    dated_entries = entries(pools.dropna(subset="business_date"), *EXACT_KEY)
    keyed_df = materialize(
        with_fuzzy_keys(dated_entries).withColumn("day", F.unix_date("business_date"))
    )
    common_flags = {
        f"common_{field}": _is_common(keyed_df, keys[1])
        for field, keys in _BLOCKING_COLUMNS.items()
    }
    # Key indexes 0 (exact) and 1 (fuzzy) map to levels 0 and 1, or 2 and 3 for a common value.
    level_exprs = [
        f"IF({key_index} = 2, 4, int({key_index}) + IF(common_{field}, 2, 0)) AS {field}"
        for field, key_index in _BLOCKING_COLUMN_INDEX.items()
    ]
    blocked_df = apply_blocking_rules(
        keyed_df.withColumns(common_flags), _BLOCKING_RULES, "day", *common_flags
    )
    return blocked_df.selectExpr("ledger", "id", "day", "block", *level_exprs)


def _is_common(df: DataFrame, column_name: str) -> Column:
    """True for high-frequency values. The threshold limits the collected values to 1,000."""
    min_count = max(_COMMON_MIN_ENTRIES, _COMMON_SHARE * df.count())
    frequent = (
        df.groupBy(F.xxhash64(column_name)).count().filter(F.col("count") >= min_count)
    )
    return HotKeys(tuple(key_hash for key_hash, _ in frequent.collect())).cover(
        [column_name]
    )


def count_patterns(blocked_df: DataFrame) -> np.ndarray:
    """Count all left-right pairs by their card, amount and date agreement levels.

    The windows run over a block's daily counts, so each partition has one row per calendar day.
    """
    ledger_counts = [
        F.count_if(in_ledger(ledger)).alias(ledger) for ledger in BOTH_SIDES
    ]
    daily_counts = blocked_df.groupBy("card", "amount", "block", "day").agg(
        *ledger_counts
    )
    block_window = Window.partitionBy("block").orderBy("day")
    near_window = block_window.rangeBetween(-_MAX_NEAR_DAYS, _MAX_NEAR_DAYS)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    right_counts = F.array(
        RIGHT, F.sum(RIGHT).over(near_window), F.sum(RIGHT).over(full_window)
    )
    cumulative_counts = (
        daily_counts.withColumn("partners", right_counts)
        .selectExpr("card", "amount", LEFT, "posexplode(partners) AS (date, partners)")
        .groupBy(*LEVELS)
        .agg(F.sum(F.col(LEFT).cast("decimal(18,0)") * F.col("partners")))
    )
    # Use Python integers so subtraction stays exact when pair counts exceed 64 bits.
    counts = np.zeros([len(levels) for levels in LEVELS.values()], dtype=object)
    for *pattern, pair_count in cumulative_counts.collect():
        counts[tuple(pattern)] = int(pair_count)
    # Each level's count still includes the stricter levels. Subtract them one field at a time.
    for containment in _LEVEL_CONTAINMENT:
        inverse = np.linalg.inv(containment).round().astype(int).astype(object)
        counts = np.tensordot(counts, inverse, axes=(0, 1))
    return counts.astype(float)


def estimate_match_weights(counts: np.ndarray) -> MatchWeights:
    """Estimate match weights with EM, assuming fields are independent given match status."""

    def estimate_marginals(
        pair_counts: np.ndarray, priors: list[np.ndarray]
    ) -> list[np.ndarray]:
        marginals = [
            pair_counts.sum(axis=other_axes) for other_axes in ((1, 2), (0, 2), (0, 1))
        ]
        smoothed = [
            marginal + _PSEUDO_COUNT * base
            for marginal, base in zip(marginals, priors, strict=True)
        ]
        return [marginal / marginal.sum() for marginal in smoothed]

    # Initially assume half of the pairs with the same or a similar rare card and amount match.
    match_counts = np.zeros_like(counts)
    match_counts[:2, :2] = counts[:2, :2] / 2
    for _ in range(_EM_ITERATIONS):
        u_probs = estimate_marginals(
            counts - match_counts, [np.ones(size) for size in counts.shape]
        )
        m_probs = estimate_marginals(match_counts, u_probs)
        field_weights = list(map(_compute_level_weights, m_probs, u_probs))
        expected_matches = match_counts.sum() + _PSEUDO_COUNT
        prior = np.log2(expected_matches / (counts.sum() + 1 - expected_matches))
        match_counts = counts / (
            1 + np.exp2(-prior - reduce(np.add.outer, field_weights))
        )
    return MatchWeights(
        float(prior),
        {name: weights.tolist() for name, weights in zip(LEVELS, field_weights)},
    )


def _compute_level_weights(if_true: np.ndarray, by_chance: np.ndarray) -> np.ndarray:
    """Compute each level's log2 weight from its m (``if_true``) and u (``by_chance``) probability.

    The search requires monotonic weights: closer agreement never has a lower weight. Levels come
    in (exact, fuzzy) pairs, followed by a final level for no agreement.
    """
    paired_ratios = map(
        falling_rates, if_true[:-1].reshape(-1, 2), by_chance[:-1].reshape(-1, 2)
    )
    ratios = np.concatenate(list(paired_ratios))
    return np.log2([*ratios, min(*ratios, if_true[-1] / by_chance[-1])])

"""Exact top-k match search that uses blocking to avoid comparing all pairs.

A *blocking rule* is a list of columns; a pair satisfies it if both entries agree on all of them.
Models that use this search score a pair by the best rule it satisfies, and within a rule the score
never increases with distance in time. A left entry's top k matches are therefore among its k nearest
earlier and k nearest later candidates under some rule, which sorting finds at any block size.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.operators.ordered import with_neighbours
from evenbook.sources.ledgers import LEFT, RIGHT, in_ledger

BlockingRules = Mapping[int, Sequence[str]]


def apply_blocking_rules(
    ledger_entries: DataFrame, rules: BlockingRules, *columns: str
) -> DataFrame:
    """Return one row per entry and rule, with the rule id (``view``) and blocking key (``block``).

    A rule is skipped for entries with a null in any of its columns.
    """
    block_exprs = []
    for rule_id, keys in rules.items():
        all_not_null = " AND ".join(["true", *[f"{key} IS NOT NULL" for key in keys]])
        block_exprs.append(
            f"{rule_id}, IF({all_not_null}, xxhash64({', '.join([str(rule_id), *keys])}), NULL)"
        )
    stack_expr = f"stack({len(block_exprs)}, {', '.join(block_exprs)}) AS (view, block)"
    return ledger_entries.selectExpr("ledger", "id", *columns, stack_expr).dropna(
        subset="block"
    )


def find_nearest_candidates(
    blocked_df: DataFrame, time_col: str, top_k: int
) -> DataFrame:
    """Generate candidate pairs that include each left entry's ``top_k`` matches.

    ``blocked_df`` is the output of :func:`apply_blocking_rules`. Returns ``left_id``, ``right_id``,
    ``lag`` (right minus left ``time_col``) and the left row's other columns. A pair appears once
    for each blocking rule that selects it.
    """
    # Left sorts before right, so a right entry with the same timestamp counts as later.
    candidate = F.when(in_ledger(RIGHT), F.struct("id", time_col))
    neighbours_df = with_neighbours(
        blocked_df.withColumn("offer", candidate),
        ["block"],
        [time_col, "ledger", "id"],
        before={"earlier": "offer"},
        after={"later": "offer"},
        depth=top_k,
    )
    pairs_df = neighbours_df.filter(in_ledger(LEFT)).withColumn(
        "offer", F.explode(F.concat("earlier", "later"))
    )
    return pairs_df.selectExpr(
        "id AS left_id",
        "offer.id AS right_id",
        f"offer.{time_col} - {time_col} AS lag",
        f"* EXCEPT (ledger, id, block, {time_col}, offer, earlier, later)",
    )


def falling_rates(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Fit non-increasing rates to ``hits / trials`` by isotonic regression (pool adjacent violators)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([hits, trials, np.ones(len(hits))]):
        while pools and pools[-1][0] / pools[-1][1] < pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_hits, pooled_trials, widths = np.transpose(pools)
    return np.repeat(pooled_hits / pooled_trials, widths.astype(int))

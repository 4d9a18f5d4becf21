"""Optimal one-to-one assignment of recurring equal charges: most pairs, then smallest total lag.

Entries with the same card, amount and date are interchangeable, so the problem is solved on daily
counts. This bounds its size by the number of calendar days, however many entries a card has.
Individual entries are then assigned by rank.
"""

import math
from collections import Counter, deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbook.operators.ordered import with_position
from evenbook.operators.skew import salted_lookup_join
from evenbook.operators.tasks import runs_in_tasks
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    LEFT,
    RIGHT,
    filter_complete_rows,
    in_ledger,
    side,
)

_CHARGE_KEY = ["card", "amount"]
_FLOWS_TYPE = "array<struct<left_day: int, right_day: int, pairs: bigint>>"

DayCounts = dict[int, int]


def plan_flows(pools: DataFrame, max_days: int = 3) -> DataFrame:
    """Compute an optimal assignment for each card and amount with entries on both sides.

    Returns each side's entry count, ``pairs``, ``total_days`` and ``flows``, which holds the
    number of pairs between each left day and right day.
    """
    daily_counts = (
        _select_dated_rows(pools)
        .distinct()
        .groupBy(*_CHARGE_KEY, "ledger", "day")
        .count()
    )
    # Each collected map has one item per day, regardless of the number of entries.
    aggregations = []
    for ledger in BOTH_SIDES:
        day_count = F.when(in_ledger(ledger), F.struct("day", "count"))
        aggregations.append(F.map_from_entries(F.collect_list(day_count)).alias(ledger))
        aggregations.append(F.sum(day_count["count"]).alias(f"{ledger}_entries"))
    charges = materialize(
        daily_counts.groupBy(*_CHARGE_KEY).agg(*aggregations).dropna()
    )

    # Most charges have a single day on one side, so they need no search and skip the Python solver.
    has_single_day = (F.size(LEFT) == 1) | (F.size(RIGHT) == 1)
    greedy_flows = F.when(
        F.size(LEFT) == 1, _assign_nearest_first(LEFT, RIGHT, max_days)
    )
    greedy_flows = greedy_flows.otherwise(_assign_nearest_first(RIGHT, LEFT, max_days))
    solved = charges.filter(has_single_day).withColumn(
        "flows", greedy_flows.cast(_FLOWS_TYPE)
    )
    solved_multi_day = charges.filter(~has_single_day).mapInArrow(
        partial(_solve_flow_batches, max_days), solved.schema
    )
    solved = solved.union(solved_multi_day)
    cost_sql = "flow.pairs * abs(flow.left_day - flow.right_day)"
    return materialize(
        solved.selectExpr(
            f"* EXCEPT ({LEFT}, {RIGHT})",
            "reduce(flows, 0L, (sum, flow) -> sum + flow.pairs) AS pairs",
            f"reduce(flows, 0L, (sum, flow) -> sum + {cost_sql}) AS total_days",
        )
    )


def build_assigned_pairs(pools: DataFrame, plan: DataFrame) -> DataFrame:
    """Expand a plan into pairs: the right entry's ``business_date``, ``left_id`` and ``right_id``.

    The plan fixes how many entries of each day are used. Pairing them in date order minimizes
    both the total and the maximum lag.
    """
    ledger_day_key = [*_CHARGE_KEY, "ledger", "day"]
    running_window = Window.partitionBy(*_CHARGE_KEY, "ledger").orderBy("day")
    quotas = (
        plan.selectExpr(*_CHARGE_KEY, "inline(flows)")
        .selectExpr(
            "*", f"stack(2, '{LEFT}', left_day, '{RIGHT}', right_day) AS (ledger, day)"
        )
        .groupBy(*ledger_day_key)
        .agg(F.sum("pairs").alias("quota"))
        .withColumn("dealt", F.sum("quota").over(running_window) - F.col("quota"))
    )
    eligible = materialize(
        salted_lookup_join(_select_dated_rows(pools), quotas, ledger_day_key).distinct()
    )
    selected = with_position(eligible, ledger_day_key, ["id"]).filter(
        "position <= quota"
    )
    pair_rank = (F.col("dealt") + F.col("position")).alias("turn")
    right_date = F.date_from_unix_date("day").alias("business_date")
    return (
        side(selected, LEFT, *_CHARGE_KEY, pair_rank)
        .join(
            side(selected, RIGHT, *_CHARGE_KEY, pair_rank, right_date),
            [*_CHARGE_KEY, "turn"],
        )
        .select("business_date", "left_id", "right_id")
    )


def _select_dated_rows(pools: DataFrame) -> DataFrame:
    day = F.unix_date("business_date").alias("day")
    return filter_complete_rows(pools).select("ledger", "id", *_CHARGE_KEY, day)


def _assign_nearest_first(
    single_day_side: str, other_side: str, max_days: int
) -> Column:
    """Build flows that greedily match a single-day side to the other side's nearest days."""
    day_sql = f"map_keys({single_day_side})[0]"
    day_sql_by_side = {other_side: "near.day"}
    candidates_sql = f"""sort_array(filter(
        transform(map_entries({other_side}), e -> struct(abs(e.key - {day_sql}) gap, e.key day, e.value n)),
        near -> near.gap <= {max_days}))"""
    remaining_sql = f"{single_day_side}_entries - reduce(flows, 0L, (sum, flow) -> sum + flow.pairs)"
    flow_sql = f"""struct({day_sql_by_side.get(LEFT, day_sql)} AS left_day, {day_sql_by_side.get(RIGHT, day_sql)} AS right_day,
                      least(near.n, {remaining_sql}) AS pairs)"""
    merge_sql = f"IF({remaining_sql} > 0, array_append(flows, {flow_sql}), flows)"
    return F.expr(
        f"reduce({candidates_sql}, CAST(array() AS {_FLOWS_TYPE}), (flows, near) -> {merge_sql})"
    )


@runs_in_tasks
def _solve_flow_batches(
    max_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    flow_type = pa.struct(
        {"left_day": pa.int32(), "right_day": pa.int32(), "pairs": pa.int64()}
    )
    for batch in batches:
        day_counts = zip(batch[LEFT].to_pylist(), batch[RIGHT].to_pylist(), strict=True)
        flows = [
            solve_min_cost_flow(dict(left), dict(right), max_days)
            for left, right in day_counts
        ]
        yield batch.append_column("flows", pa.array(flows, pa.list_(flow_type)))


def solve_min_cost_flow(
    left: DayCounts, right: DayCounts, max_days: int
) -> list[tuple[int, int, int]]:
    """Compute a min-cost max flow from left days to right days by successive shortest paths."""
    remaining_left = dict(sorted(left.items()))
    remaining_right = dict(right)
    flow: Counter = Counter()
    while True:
        cost, right_parent, left_parent = _find_augmenting_paths(
            remaining_left, remaining_right, flow, max_days
        )
        sinks = [day for day in cost if remaining_right[day]]
        if not sinks:
            return [(*edge, pairs) for edge, pairs in sorted(flow.items()) if pairs]
        min_cost = min(cost[day] for day in sinks)
        for sink in (day for day in sinks if cost[day] == min_cost):
            forward_edges, reverse_edges = [(right_parent[sink], sink)], []
            while (source := forward_edges[-1][0]) in left_parent:
                reverse_edges.append((source, left_parent[source]))
                forward_edges.append(
                    (right_parent[left_parent[source]], left_parent[source])
                )
            pairs = min(
                remaining_left[source],
                remaining_right[sink],
                *[flow[edge] for edge in reverse_edges],
            )
            remaining_left[source] -= pairs
            remaining_right[sink] -= pairs
            flow.update(dict.fromkeys(forward_edges, pairs))
            flow.subtract(dict.fromkeys(reverse_edges, pairs))


def _find_augmenting_paths(
    remaining_left: DayCounts, right: DayCounts, flow: Counter, max_days: int
):
    """Find the shortest path to each right day in the residual graph.

    Returns each right day's path cost, its parent left day and, for each left day without
    remaining entries, the parent right day whose pair with it is undone.
    """
    left_cost = {day: 0 for day, remaining in remaining_left.items() if remaining}
    right_cost, right_parent, left_parent = {}, {}, {}
    queue = deque(left_cost)
    offsets = range(-max_days, max_days + 1)
    while queue:
        source = queue.popleft()
        for day in (source + offset for offset in offsets if source + offset in right):
            path_cost = left_cost[source] + abs(day - source)
            if path_cost >= right_cost.get(day, math.inf):
                continue
            right_cost[day], right_parent[day] = path_cost, source
            for left_day in (
                day + offset for offset in offsets if flow[day + offset, day]
            ):
                if path_cost - abs(day - left_day) < left_cost.get(left_day, math.inf):
                    left_cost[left_day], left_parent[left_day] = (
                        path_cost - abs(day - left_day),
                        day,
                    )
                    queue.append(left_day)
    return right_cost, right_parent, left_parent

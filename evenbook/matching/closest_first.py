"""Greedy one-to-one matching that accepts the closest candidate pairs first.

A candidate pair has equal amounts, and its left card is the right entry's card or reissued card.
Candidates are ordered by days apart, then own card before reissued, then left id, then right id.
Each combination of days and key is a *tier*. Within a tier, left entries are processed in id order
and each takes the smallest unmatched right id. Queues avoid enumerating the candidate pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import to_cents
from evenbook.operators.graph import connected_components
from evenbook.operators.ordered import with_position, zip_sides
from evenbook.operators.skew import salted_lookup_join, with_group_totals
from evenbook.operators.tasks import apply_to_group_batches, runs_in_tasks
from evenbook.session.scratch import delete_materialized, materialize, temporary_steps
from evenbook.sources.ledgers import LEFT, RIGHT, filter_complete_rows, in_ledger

_QUEUE_KEY = ["card", "cents", "day"]
_PAIRS_SCHEMA = "left_id long, right_id long, lag_days int"


class Tier(NamedTuple):
    """Candidate pairs that are ``days`` apart and match on the right entry's ``key`` column."""

    days: int
    key: str


def closest_first(
    ledgers: DataFrame, max_days: int = 5, task_entries: int = 500_000
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``lag_days`` of the accepted pairs.

    The first tier, which clears most entries, simply pairs by rank. The remaining entries are
    split into independent conflict groups. Groups of up to ``task_entries`` entries are matched in
    one pass, and larger ones iteratively across many tasks; the result is the same.
    """
    with temporary_steps(ledgers.sparkSession) as keep:
        return keep(_find_accepted_pairs(ledgers, max_days, task_entries))


def _find_accepted_pairs(
    ledgers: DataFrame, max_days: int, task_entries: int
) -> DataFrame:
    has_reissued_card = in_ledger(RIGHT) & cards.is_present("reissued")
    valid_entries = filter_complete_rows(ledgers, "reissued").select(
        in_ledger(LEFT).alias("is_left"),
        "id",
        "card",
        F.when(has_reissued_card, F.col("reissued")).alias("reissued"),
        to_cents("amount").alias("cents"),
        F.unix_date("business_date").alias("day"),
    )
    side_columns = {
        "first": {"left_id": "id"},
        "second": {"right_id": "id", "reissued": "reissued"},
    }
    zipped = zip_sides(
        valid_entries,
        _QUEUE_KEY,
        ["id"],
        F.col("is_left"),
        distinct=True,
        **side_columns,
    )
    zipped = materialize(zipped)
    exact_pairs = zipped.select(
        "left_id", "right_id", F.lit(0).alias("lag_days")
    ).dropna()
    unmatched = zipped.filter("left_id IS NULL OR right_id IS NULL").selectExpr(
        "right_id IS NULL AS is_left",
        "coalesce(left_id, right_id) AS id",
        "reissued",
        *_QUEUE_KEY,
    )

    tiers = [
        Tier(days, key) for days in range(max_days + 1) for key in ("card", "reissued")
    ][1:]
    groups = _build_conflict_groups(unmatched, max_days)
    fits_in_task = F.col("contest_entries") <= task_entries
    match_all_tiers = partial(_take_turns, tiers)
    small_group_pairs = apply_to_group_batches(
        groups.filter(fits_in_task), ["contest"], match_all_tiers, _PAIRS_SCHEMA
    )
    large_group_pairs = _match_by_tier(
        groups.filter(~fits_in_task), tiers, task_entries
    )
    return reduce(
        DataFrame.union, large_group_pairs, exact_pairs.union(small_group_pairs)
    )


def _build_conflict_groups(unmatched: DataFrame, max_days: int) -> DataFrame:
    """Label entries that compete for the same matches with a group id, ``contest``.

    A group covers the cards of one amount that right entries connect, and is split at date gaps of
    more than ``max_days``. A hash collision would only merge two groups, which changes no result.
    """
    nodes = unmatched.withColumn("node", F.xxhash64("card", "cents"))
    edges = nodes.dropna(subset="reissued").select(
        F.col("node").alias("own"), F.xxhash64("reissued", "cents").alias("node")
    )
    edges_to_left = salted_lookup_join(edges, nodes.filter("is_left"), ["node"], "semi")
    components = connected_components(materialize(edges_to_left.distinct()))
    with_component = materialize(
        salted_lookup_join(nodes, components, ["node"], "left").select(
            *unmatched.columns, F.coalesce("component", "node").alias("bridged")
        )
    )
    # Each window partition has at most one row per calendar day.
    day_window = Window.partitionBy("bridged").orderBy("day")
    day_groups = (
        with_component.select("bridged", "day")
        .distinct()
        .withColumn(
            "after_gap", F.col("day") - F.lag("day").over(day_window) > max_days
        )
        .withColumn(
            "contest", F.xxhash64("bridged", F.count_if("after_gap").over(day_window))
        )
    )
    grouped = salted_lookup_join(with_component, day_groups, ["bridged", "day"]).select(
        *unmatched.columns, "contest"
    )
    aggregations = {
        "contest_entries": F.count("*"),
        "left_entries": F.count_if("is_left"),
    }
    with_counts = with_group_totals(materialize(grouped), ["contest"], aggregations)
    return materialize(
        with_counts.filter("left_entries BETWEEN 1 AND contest_entries - 1")
    )


def _match_by_tier(
    large_groups: DataFrame, tiers: Sequence[Tier], portion: int
) -> Iterator[DataFrame]:
    """Match conflict groups of any size tier by tier: by rank where possible, otherwise in chunks.

    Chunks only include entries that still have a candidate in the current tier.
    """
    if large_groups.isEmpty():
        return
    unmatched = materialize(large_groups)
    for tier in tiers:
        eligible = _filter_entries_with_candidates(unmatched, tier)
        accepted = []
        while not eligible.isEmpty():
            match_step = (
                partial(_match_next_chunk, portion=portion)
                if accepted
                else _match_hubs_by_rank
            )
            with temporary_steps(large_groups.sparkSession) as keep:
                accepted.append(keep(match_step(eligible, tier)))
            stale = eligible
            eligible = _filter_entries_with_candidates(
                _drop_matched_entries(eligible, accepted[-1]), tier
            )
            delete_materialized(stale)
        delete_materialized(eligible)
        if accepted:
            tier_pairs = reduce(DataFrame.union, accepted)
            stale = unmatched
            unmatched = materialize(_drop_matched_entries(unmatched, tier_pairs))
            delete_materialized(stale)
        yield from accepted


def _drop_matched_entries(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    matched_ids = pairs.selectExpr(
        "stack(2, true, left_id, false, right_id) AS (is_left, id)"
    )
    return entries.join(matched_ids, ["is_left", "id"], "anti")


def _filter_entries_with_candidates(waiting: DataFrame, tier: Tier) -> DataFrame:
    """Materialize and return the entries that have a candidate in ``tier``."""
    probes = _build_left_probes(waiting, tier)
    right_queues = _build_right_queues(waiting, tier)
    left_entries = salted_lookup_join(
        probes, right_queues, _QUEUE_KEY, "semi"
    ).withColumn("day", F.col("own_day"))
    right_entries = salted_lookup_join(right_queues, probes, _QUEUE_KEY, "semi")
    return materialize(
        left_entries.drop("own_day").distinct().unionByName(right_entries)
    )


def _match_hubs_by_rank(waiting: DataFrame, tier: Tier) -> DataFrame:
    """Return the pairs of a tier that need no sequential processing.

    A *hub* is a day on one side whose candidate days link to no other day. Within a hub, every left
    entry can match every right entry, so they are paired in id order regardless of their number.
    """
    entries = waiting.filter("is_left").union(_build_right_queues(waiting, tier))
    queues = entries.select("is_left", *_QUEUE_KEY).distinct()
    edges = _build_left_probes(queues, tier).join(
        queues.filter("NOT is_left"), _QUEUE_KEY, "semi"
    )
    left_window, right_window = (
        Window.partitionBy("card", "cents", day) for day in ("own_day", "day")
    )
    degrees = {
        "choices": F.count("*").over(left_window),
        "rivals": F.count("*").over(right_window),
    }
    # Both left and right hubs are identified by their earliest right day.
    is_hub_edge = (F.max("choices").over(right_window) == 1) | (
        F.max("rivals").over(left_window) == 1
    )
    hubs = (
        edges.withColumns(degrees)
        .withColumn("hub", F.when(is_hub_edge, F.min("day").over(left_window)))
        .selectExpr(
            "card",
            "cents",
            "hub",
            "stack(2, true, own_day, false, day) AS (is_left, day)",
        )
        .dropna()
        .distinct()
    )
    zipped = zip_sides(
        materialize(salted_lookup_join(entries, hubs, ["is_left", *_QUEUE_KEY])),
        ["card", "cents", "hub"],
        ["id"],
        F.col("is_left"),
        first={"left_id": "id", "left_day": "day"},
        second={"right_id": "id", "right_day": "day"},
    )
    lag_days = "right_day - left_day AS lag_days"
    return zipped.dropna().selectExpr("left_id", "right_id", lag_days)


def _match_next_chunk(waiting: DataFrame, tier: Tier, portion: int) -> DataFrame:
    """Match the next ``portion`` left entries of each card and amount.

    All entries must have a candidate in ``tier``. A chunk cannot consume more ids from a queue than
    it has entries probing that queue, so a task receives only that many of the queue's first ids.
    """
    right_queues = _build_right_queues(waiting, tier)
    left_chunk = with_position(waiting.filter("is_left"), ["card", "cents"], ["id"])
    left_chunk = materialize(
        left_chunk.filter(F.col("position") <= portion).select(*waiting.columns)
    )
    probe_counts = _build_left_probes(left_chunk, tier).groupBy(*_QUEUE_KEY).count()
    ranked_right = with_position(
        materialize(salted_lookup_join(right_queues, probe_counts, _QUEUE_KEY)),
        _QUEUE_KEY,
        ["id"],
    )
    chunk = materialize(
        left_chunk.union(
            ranked_right.filter("position <= count").select(*waiting.columns)
        )
    )
    match_tier = partial(_take_turns, [tier._replace(key="card")])
    return apply_to_group_batches(chunk, ["card", "cents"], match_tier, _PAIRS_SCHEMA)


def _build_left_probes(waiting: DataFrame, tier: Tier) -> DataFrame:
    """Explode left rows to one per ``day`` probed in ``tier``, keeping the original as ``own_day``."""
    probe_days = F.array_distinct(
        F.array(F.col("day") - tier.days, F.col("day") + tier.days)
    )
    left_entries = waiting.filter("is_left").withColumn("own_day", F.col("day"))
    return left_entries.withColumn("day", F.explode(probe_days))


def _build_right_queues(waiting: DataFrame, tier: Tier) -> DataFrame:
    """Return the right rows with ``card`` set to the tier's join key, dropping null keys."""
    return (
        waiting.filter("NOT is_left")
        .withColumn("card", F.col(tier.key))
        .dropna(subset="card")
    )


@runs_in_tasks
def _take_turns(tiers: Sequence[Tier], contests: pa.Table) -> pa.Table:
    """For each tier, match left entries in id order to the smallest unmatched right id.

    Queues are ranges of one sorted array. Left entries with no queue to probe are skipped.
    """
    entries = contests.sort_by("id")
    ids = entries["id"].to_numpy()
    is_left = entries["is_left"].to_numpy()
    days = entries["day"].to_numpy().astype(np.int64)
    all_cards = pa.chunked_array([*entries["card"].chunks, *entries["reissued"].chunks])
    card_codes = (
        all_cards.combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    amount_codes = np.unique(entries["cents"].to_numpy(), return_inverse=True)[1]
    charge_codes = np.unique(
        np.tile(amount_codes, 2) << 32 | card_codes, return_inverse=True
    )[1]
    queue_keys = dict(
        zip(("card", "reissued"), (charge_codes << 32).reshape(2, -1) + days)
    )

    is_unmatched = np.ones(len(ids), bool)
    matched_left = []
    matched_right = []
    for days_apart, key in tiers:
        right_indices = np.flatnonzero(is_unmatched & ~is_left)
        right_indices = right_indices[
            np.argsort(queue_keys[key][right_indices], kind="stable")
        ]
        left_indices = np.flatnonzero(is_unmatched & is_left)
        probe_keys = queue_keys["card"][left_indices, None] + sorted(
            {-days_apart, days_apart}
        )
        starts, ends = queue_keys[key][right_indices].searchsorted(
            [probe_keys, probe_keys + 1]
        )
        heads = np.arange(len(right_indices) + 1)
        for i in np.flatnonzero((starts < ends).any(axis=1)):
            if nonempty_queues := [
                offset for offset, end in zip(starts[i], ends[i]) if heads[offset] < end
            ]:
                right_index, start = min(
                    (right_indices[heads[start]], start) for start in nonempty_queues
                )
                heads[start] += 1
                matched_left.append(left_indices[i])
                matched_right.append(right_index)
        is_unmatched[matched_left] = is_unmatched[matched_right] = False
    lags = (days[matched_right] - days[matched_left]).astype(np.int32)
    return pa.table(
        {"left_id": ids[matched_left], "right_id": ids[matched_right], "lag_days": lags}
    )

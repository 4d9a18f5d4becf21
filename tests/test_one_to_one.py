"""Test matching rules that SQL cannot express against brute-force results on edge-case data."""

from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenbook.matching import assignment
from evenbook.matching.closest_first import closest_first
from evenbook.matching.queries import match_closest_first, match_optimal_assignment
from evenbook.session.scratch import get_shared_folder
from evenbook.sources.ledgers import BOTH_SIDES, LEFT, RIGHT, read_ledgers, read_pools
from tests.support import collect_row_counts, list_files, row, create_stacked_df


def get_usable_entries_by_side(df) -> list[list]:
    usable = {
        r for r in df.collect() if r.card and r.business_date and r.amount is not None
    }
    return [
        [entry for entry in usable if entry.ledger == ledger] for ledger in BOTH_SIDES
    ]


def match_greedily(df, max_days) -> Counter:
    left_entries, right_entries = get_usable_entries_by_side(df)
    candidates = [
        (abs(lag), left.card != right.card, left.id, right.id, lag)
        for left in left_entries
        for right in right_entries
        if left.amount == right.amount and left.card in (right.card, right.reissued)
        if abs(lag := (right.business_date - left.business_date).days) <= max_days
    ]
    matches, matched_keys = Counter(), set()
    for *_, left_id, right_id, lag in sorted(candidates):
        if matched_keys.isdisjoint(pair_keys := {(LEFT, left_id), (RIGHT, right_id)}):
            matches[left_id, right_id, lag] = 1
            matched_keys |= pair_keys
    return matches


def solve_matching_brute_force(left_days, right_days, max_days=3) -> tuple[int, int]:
    """Return the maximum pair count and its minimum total lag in days, by exhaustive search."""

    @cache
    def search(left_index: int, unmatched_days: tuple) -> tuple[int, int]:
        if left_index == len(left_days):
            return 0, 0
        options = [search(left_index + 1, unmatched_days)]
        for i, day in enumerate(unmatched_days):
            if (lag := abs(day - left_days[left_index])) <= max_days:
                neg_pair_count, total_lag = search(
                    left_index + 1, unmatched_days[:i] + unmatched_days[i + 1 :]
                )
                options.append((neg_pair_count - 1, total_lag + lag))
        return min(options)

    neg_pair_count, total_lag = search(0, tuple(sorted(right_days)))
    return -neg_pair_count, total_lag


def solve_matching_by_alignment(left_days, right_days, max_days=3) -> tuple[int, int]:
    """Return the maximum pair count and its minimum total lag by aligning the sorted days.

    Uses dynamic programming, so it is fast enough for large groups.
    """
    dp = defaultdict(lambda: (0, 0))
    for i, left in enumerate(sorted(left_days)):
        for j, right in enumerate(sorted(right_days)):
            neg_pair_count, total_lag = dp[i - 1, j - 1]
            match_cost = (neg_pair_count - 1, total_lag + abs(left - right))
            match_options = [match_cost] if abs(left - right) <= max_days else []
            dp[i, j] = min(dp[i - 1, j], dp[i, j - 1], *match_options)
    neg_pair_count, total_lag = dp[len(left_days) - 1, len(right_days) - 1]
    return -neg_pair_count, total_lag


def test_closest_first_matches_greedy_reference(spark, tangled_dir, either_route):
    expected = match_greedily(read_ledgers(spark, tangled_dir, BOTH_SIDES), max_days=5)
    assert collect_row_counts(match_closest_first(spark, tangled_dir)) == expected


def test_oversized_group_matches_reference_and_cleans_up_intermediate_files(spark):
    rows = [
        row(LEFT, entry_id, "AB"[entry_id % 2], 5, day=entry_id % 3 * 2)
        for entry_id in range(12)
    ]
    rows += [
        row(RIGHT, entry_id, "A", 5, day=3 - entry_id % 4, reissued="B")
        for entry_id in range(11)
    ]
    ledgers_df = create_stacked_df(spark, *rows)
    files_before = list_files(get_shared_folder(spark))
    assert collect_row_counts(
        closest_first(ledgers_df, max_days=1, task_entries=3)
    ) == match_greedily(ledgers_df, 1)
    assert (
        len(
            {
                path.parent
                for path in list_files(get_shared_folder(spark)) - files_before
            }
        )
        == 1
    )


def test_oversized_group_with_single_date_on_one_side_skips_python_matching(
    spark, monkeypatch
):
    days_by_card = {
        "one each": ([0], [1]),
        "two right": ([1], [0, 2]),
        "two left": ([0, 2], [1]),
    }
    entries = [
        (ledger, card, side_days[i % len(side_days)])
        for i in range(9)
        for card, sides in days_by_card.items()
        for ledger, side_days in zip(BOTH_SIDES, sides)
    ]
    rows = [
        row(ledger, n, card, 5, day) for n, (ledger, card, day) in enumerate(entries)
    ]
    ledgers_df = create_stacked_df(spark, *rows[1:])
    monkeypatch.setattr("evenbook.matching.closest_first._take_turns", lambda *_: 1 / 0)
    assert collect_row_counts(
        closest_first(ledgers_df, max_days=1, task_entries=1)
    ) == match_greedily(ledgers_df, 1)


@settings(deadline=None, max_examples=300, database=None)
@given(*[st.lists(st.integers(0, 14), min_size=1, max_size=7)] * 2)
def test_min_cost_flow_is_optimal(left_days, right_days):
    flows = assignment.solve_min_cost_flow(
        Counter(left_days), Counter(right_days), max_days=3
    )
    actual = sum(n for *_, n in flows), sum(
        n * abs(left - right) for left, right, n in flows
    )
    assert actual == solve_matching_brute_force(left_days, right_days)
    assert actual == solve_matching_by_alignment(left_days, right_days)


def test_assigned_pairs_are_optimal(spark, tangled_dir, either_route):
    pools_df = read_pools(spark, tangled_dir)
    left_by_id, right_by_id = (
        {entry.id: entry for entry in entries}
        for entries in get_usable_entries_by_side(pools_df)
    )
    days_by_key = defaultdict(lambda: ([], []))
    for entry in (*left_by_id.values(), *right_by_id.values()):
        side_days = days_by_key[entry.card, entry.amount][entry.ledger == RIGHT]
        side_days.append(entry.business_date.toordinal())
    optimal = {
        key: solve_matching_by_alignment(*sides)
        for key, sides in days_by_key.items()
        if all(sides)
    }

    plan_df = assignment.plan_flows(pools_df)
    summaries = [(*key, *map(len, days_by_key[key]), *optimal[key]) for key in optimal]
    assert collect_row_counts(plan_df.drop("flows")) == Counter(summaries)

    lags = defaultdict(list)
    for pair in assignment.build_assigned_pairs(pools_df, plan_df).collect():
        left = left_by_id.pop(pair.left_id)
        right = right_by_id.pop(pair.right_id)
        assert (left.card, left.amount) == (right.card, right.amount)
        lags[left.card, left.amount].append(
            abs((left.business_date - right.business_date).days)
        )
    assert max(map(max, lags.values())) <= 3
    assert {key: (len(lags[key]), sum(lags[key])) for key in optimal} == optimal


@pytest.mark.parametrize("query", [match_closest_first, match_optimal_assignment])
def test_empty_tables_produce_no_pairs(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

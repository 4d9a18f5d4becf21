"""Tests that rows with skewed amounts are shuffled on every pass only if their cards are linked."""

import pytest

from evenbook.reconcile import cascade
from evenbook.sources.ledgers import LEFT, RIGHT
from tests.support import (
    SMALL_TASKS_CONF,
    collect_row_counts,
    row,
    settings,
    create_stacked_df,
)
from tests.test_large_inputs import RULE_SETS, generate_random_entries


@pytest.mark.parametrize("rules", RULE_SETS)
def test_skew_handling_preserves_match_results(spark, rules):
    incoming_df, pool_df = (
        generate_random_entries(spark, seed, 500, amounts=2, cards=100)
        for seed in (3, 4)
    )
    expected = collect_row_counts(
        cascade.mark_matches(incoming_df, RULE_SETS[rules], pool_df)
    )
    with settings(spark, SMALL_TASKS_CONF):
        assert (
            collect_row_counts(
                cascade.mark_matches(incoming_df, RULE_SETS[rules], pool_df)
            )
            == expected
        )


def test_only_linked_cards_are_shuffled_for_every_pass(spark, monkeypatch):
    rows = [
        row(ledger, n, f"card {n}", 5) for ledger in (LEFT, RIGHT) for n in range(100)
    ]
    rows += [
        row(RIGHT, 100, "card 0", 5, day=1, reissued="new"),
        row(LEFT, 100, "new", 5, day=1),
    ]
    rows += [row(RIGHT, 101, "card 1", 5, guarantor="absent")]
    shuffled_counts = []
    original_mark_crowded = cascade._mark_crowded

    def spy_mark_crowded(skewed_df, passes):
        shuffled_counts.append(collect_row_counts(skewed_df, "card"))
        return original_mark_crowded(skewed_df, passes)

    monkeypatch.setattr(cascade, "_mark_crowded", spy_mark_crowded)
    with settings(spark, SMALL_TASKS_CONF):
        assert collect_row_counts(
            cascade.mark_matches(create_stacked_df(spark, *rows)), "pass_no"
        ) == {(1,): 201, (2,): 2}
    assert shuffled_counts == [{("card 0",): 3, ("new",): 1}]

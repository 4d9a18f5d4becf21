"""Tests that the large-input code paths reproduce the window-based results with less sorting."""

import random
from dataclasses import replace

import pytest

from evenbook.reconcile import cascade
from evenbook.reconcile.passes import (
    STANDARD_PASSES,
    get_standard_passes,
    with_enable_flags,
)
from evenbook.sources.ledgers import ALL_LEDGERS
from tests.support import (
    SMALL_TASKS_CONF,
    collect_row_counts,
    get_executed_plan,
    row,
    settings,
    create_stacked_df,
)

RULE_SETS = {
    "standard": STANDARD_PASSES,
    "first off": with_enable_flags(
        STANDARD_PASSES, dict.fromkeys((3, 5, 8, 9), "true")
    ),
    "blanks pair": [
        replace(rule, blank_pairs=True) for rule in get_standard_passes(6, 4, 9, 1)
    ],
}


def generate_random_entries(spark, seed, num_rows, amounts, cards):
    """Generate rows with nulls, blanks and duplicates, using low-cardinality keys so many collide."""
    choice = random.Random(seed).choice
    cards = [None, "", " ", "é", *map(str, range(cards))]
    alternate_cards = cards + [None, ""] * len(cards)
    column_values = (
        cards,
        [None, *range(amounts)],
        [None, 0, 0, 1],
        alternate_cards,
        alternate_cards,
    )
    rows = [
        row(choice(ALL_LEDGERS), entry_id, *map(choice, column_values))
        for entry_id in range(num_rows)
    ]
    return create_stacked_df(spark, *rows, *rows[::20])


@pytest.mark.parametrize("rules", RULE_SETS)
def test_large_input_path_gives_same_matches_without_sort(spark, rules):
    incoming_df, pool_df = (
        generate_random_entries(spark, seed, 1_200, amounts=60, cards=2)
        for seed in (1, 2)
    )
    expected_df = cascade.mark_matches(incoming_df, RULE_SETS[rules], pool_df)
    with settings(spark, SMALL_TASKS_CONF):
        actual_df = cascade.mark_matches(incoming_df, RULE_SETS[rules], pool_df)
    assert "Sort" not in get_executed_plan(actual_df)
    assert actual_df.dtypes == expected_df.dtypes and collect_row_counts(
        actual_df
    ) == collect_row_counts(expected_df)

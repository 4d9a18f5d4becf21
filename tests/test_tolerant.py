"""Test that date-window matching does not load an entire join side into a single task."""

from evenbook.matching.tolerant import match_within_days
from evenbook.sources.ledgers import LEFT, RIGHT
from tests.support import collect_row_counts, get_executed_plan, row, create_stacked_df


def test_rows_replicated_per_lag_are_not_broadcast(spark):
    right_rows = [row(RIGHT, day, "A", 5, day) for day in (-2, -1, 3, 4)]
    pairs_df = match_within_days(
        create_stacked_df(spark, row(LEFT, 1, "A", 5), *right_rows)
    )
    assert collect_row_counts(pairs_df, "left_id", "right_id", "lag_days") == {
        (1, -1, -1): 1,
        (1, 3, 3): 1,
    }
    assert "Broadcast" not in get_executed_plan(pairs_df)

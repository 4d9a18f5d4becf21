"""Check that card typo matching does not load all card variants into a single task."""

from evenbook.matching import card_text
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import LEFT, RIGHT
from tests.support import collect_row_counts, get_executed_plan, row, create_stacked_df


def test_card_variants_are_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(card_text, "materialize", capture_plan_and_materialize)
    # The card numbers are synthetic.
    rows = row(LEFT, 1, "9900000000000012", 5), row(RIGHT, 2, "9900000000000021", 5)
    assert collect_row_counts(
        card_text.match_mistyped_cards(create_stacked_df(spark, *rows))
    ) == {(1, 2, "swap", 15): 1}
    (variant_join_plan,) = [plan for plan in plans if "stack(" in plan]
    assert "Join" in variant_join_plan and "Broadcast" not in variant_join_plan

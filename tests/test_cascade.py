"""Tests for the matching rules of each pass in the cascade."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from evenbook.operators.hot_keys import SMALL_INPUT_SETTING
from evenbook.period import FIRST_DATE
from evenbook.reconcile import cascade
from evenbook.reconcile.passes import (
    EXACT_PASS,
    LEFT_RIGHT_PASSES,
    STANDARD_PASSES,
    enabled,
    get_active_ledgers,
    get_standard_passes,
    with_enable_flags,
)
from evenbook.sources.ledgers import LEFT, RIGHT, THIRD, read_ledgers
from tests.support import (
    SMALL_TASKS_CONF,
    collect_row_counts,
    get_executed_plan,
    get_max_partition_share,
    row,
    settings,
    create_stacked_df,
)

# Each case is (left row, right row, expected pass); rows are (card, day, reissued, guarantor).
CASES = {
    "all equal": (("A", 0), ("A", 0), 1),
    "reissued on the right": (("A", 0), ("B", 0, "A"), 2),
    "guarantor on the right": (("A", 0), ("B", 0, None, "A"), 3),
    "guarantor on the left": (("A", 0, None, "B"), ("B", 0), 4),
    "other date": (("A", 0), ("A", 1), 5),
    "reissued, other date": (("A", 0), ("B", 1, "A"), 6),
    "guarantor on the right, other date": (("A", 0), ("B", 1, None, "A"), 7),
    "guarantor on the left, other date": (("A", 0, None, "B"), ("B", 1), 8),
    "the earlier pass wins": (("A", 0, None, "B"), ("B", 0, "A", "A"), 2),
    "no pass for a reissue on the left": (("A", 0, "B"), ("B", 0), None),
    "empty cards": (("", 0), ("", 0), 1),
    "empty alternative cards": (("", 0), ("B", 0, "", ""), None),
    "a space is a card": ((" ", 0), ("B", 0, " "), 2),
    "null cards": ((None, 0), (None, 0), None),
    "null card with a fitting alternative": (("A", 0), (None, 0, "A"), None),
    "null dates": (("A", None), ("A", None), 5),
    "case matters": (("a", 0), ("A", 0), None),
}


def test_cases_match_in_expected_pass_with_destination_date(spark):
    rows, expected = [], {}
    for case_id, (left, right, pass_no) in enumerate(CASES.values()):
        rows.append(row(LEFT, case_id, left[0], case_id, *left[1:]))
        rows.append(row(RIGHT, 100 + case_id, right[0], case_id, *right[1:]))
        if pass_no:
            day_offset = (left if pass_no in (2, 3, 6, 7) else right)[1]
            business_date = (
                None if day_offset is None else FIRST_DATE + timedelta(day_offset)
            )
            expected[pass_no, case_id, 100 + case_id, business_date] = 1
    pairs_df = cascade.pairs(
        cascade.run_cascade(create_stacked_df(spark, *rows)), LEFT_RIGHT_PASSES
    )
    assert (
        collect_row_counts(pairs_df, "pass_no", "left_id", "right_id", "business_date")
        == expected
    )


def test_duplicates_match_many_to_many_and_null_amounts_stay_unmatched(spark):
    rows = [row(LEFT, 1, "A", 5)] * 2 + [row(RIGHT, 1, "A", 5)] * 3
    rows += [row(LEFT, 2, "A", None), row(RIGHT, 2, "A", None)]
    marked_df = cascade.run_cascade(create_stacked_df(spark, *rows), [EXACT_PASS])
    assert collect_row_counts(
        cascade.pairs(marked_df, [EXACT_PASS]), "left_id", "right_id"
    ) == {(1, 1): 6}
    assert collect_row_counts(
        cascade.get_unmatched_rows(marked_df), "ledger", "id"
    ) == {(LEFT, 2): 1, (RIGHT, 2): 1}


def test_carried_over_rows_skip_first_pass(spark):
    incoming_df = create_stacked_df(spark, row(LEFT, 1, "A", 5), row(THIRD, 1, "B", 5))
    carried_over_df = create_stacked_df(
        spark, row(RIGHT, 1, "A", 5), row(RIGHT, 2, "B", 5)
    )
    marked_df = cascade.mark_matches(incoming_df, STANDARD_PASSES, carried_over_df)
    assert collect_row_counts(marked_df, "card", "pass_no") == {
        ("A", 5): 2,
        ("B", 9): 2,
    }


def test_passes_share_one_shuffle_and_prune_unused_columns(spark, small_dir):
    plan = get_executed_plan(cascade.mark_matches(read_ledgers(spark, small_dir)))
    assert (plan.count("- Exchange "), plan.count("- ReusedExchange ")) == (1, 1)
    assert "Join" not in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    ("size", "distinct"), [(8_000, False), (24_000, False), (24_000, True)]
)
def test_partition_size_stays_bounded_as_input_grows(spark, size, distinct):
    template_df = create_stacked_df(
        spark, row(LEFT, 1, "A", 1), row(RIGHT, 1, "A", 1, day=1)
    )
    amounts_df = spark.range(size // 2).selectExpr(
        "id", "CAST(id AS decimal(18,2)) AS amount"
    )
    with settings(spark, SMALL_TASKS_CONF):
        marked_df = cascade.mark_matches(
            amounts_df.crossJoin(template_df.drop("id", "amount")), distinct=distinct
        )
        partition_counts = collect_row_counts(
            marked_df.filter("pass_no = 5").select(F.spark_partition_id())
        )
    assert partition_counts.total() == size and max(partition_counts.values()) < 1_250


def test_hot_key_is_marked_and_paired_across_partitions(spark, small_keys_are_hot):
    rows = [
        row(ledger, entry_id, "A", 5)
        for ledger in (LEFT, RIGHT)
        for entry_id in range(80)
    ]
    marked_df = cascade.mark_matches(create_stacked_df(spark, *rows), [EXACT_PASS])
    pairs_df = cascade.pairs(marked_df, [EXACT_PASS])
    assert collect_row_counts(pairs_df, "left_id", "right_id") == {
        (left_id, right_id): 1 for left_id in range(80) for right_id in range(80)
    }
    assert get_max_partition_share(cascade.paired(marked_df)) < 0.5
    assert get_max_partition_share(pairs_df) < 0.5


def test_aqe_does_not_coalesce_hot_key_partitions(spark):
    rows = [
        row(ledger, entry_id, "A", 5)
        for ledger in (LEFT, RIGHT)
        for entry_id in range(6_000)
    ]
    marked_df = cascade.run_cascade(create_stacked_df(spark, *rows), [EXACT_PASS])
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        partition_counts_df = (
            cascade.pairs(marked_df, [EXACT_PASS])
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert (
        sum(partition_sizes) == 6_000**2
        and max(partition_sizes) <= sum(partition_sizes) / 10
    )


def test_highly_compressible_duplicates_are_spread_across_partitions(spark):
    df = create_stacked_df(spark, row(LEFT, 1, "A", 5), row(RIGHT, 1, "A", 5))
    df = df.union(spark.range(100_000).select(*map(F.lit, row(LEFT, 1, "A", 5))))
    with settings(spark, {SMALL_INPUT_SETTING: str(2**20)}):
        marked_df = cascade.mark_matches(df, [EXACT_PASS])
    assert collect_row_counts(marked_df, "ledger", "partners") == {
        (LEFT, 1): 100_001,
        (RIGHT, 100_001): 1,
    }
    assert get_max_partition_share(cascade.paired(marked_df)) < 0.6


def test_all_cards_sharing_a_guarantor_are_matched(spark, small_keys_are_hot):
    guaranteed_rows = [
        row(RIGHT, entry_id, f"card {entry_id}", 5, guarantor="G")
        for entry_id in range(60)
    ]
    df = create_stacked_df(
        spark,
        *guaranteed_rows,
        guaranteed_rows[0],
        row(LEFT, 1, "G", 5),
        row(LEFT, 2, "card 2", 5),
    )
    passes = get_standard_passes(1, 3)
    pairs_df = cascade.pairs(cascade.run_cascade(df, passes), passes)
    expected = {(3, 1, entry_id): 1 for entry_id in range(60) if entry_id != 2}
    assert collect_row_counts(
        pairs_df, "pass_no", "left_id", "right_id"
    ) == expected | {(3, 1, 0): 2, (1, 2, 2): 1}


def test_only_lowercase_true_enables_pass():
    passes = with_enable_flags(
        STANDARD_PASSES, {1: "true", 2: "TRUE", 3: "false", 5: "true"}
    )
    assert [rule.number for rule in enabled(passes)] == [1, 5]
    assert get_active_ledgers(passes) == [LEFT, RIGHT]


def test_rejects_invalid_pass_config():
    with pytest.raises(ValueError, match="key must be"):
        replace(EXACT_PASS, key="amount")
    with pytest.raises(ValueError, match="ledgers must be"):
        replace(EXACT_PASS, destination=THIRD)
    with pytest.raises(ValueError, match="number of its own"):
        enabled([EXACT_PASS, replace(EXACT_PASS, same_date=False)])
    with pytest.raises(ValueError, match="No pass"):
        get_active_ledgers(with_enable_flags(STANDARD_PASSES, {}))

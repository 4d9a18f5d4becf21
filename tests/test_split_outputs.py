"""Test that a multi-output join is split and counted during the write that materializes it."""

import logging

import pytest

from evenbook.operators import relational
from evenbook.plans.job import OutputMethod, Output
from evenbook.plans.workspace import Workspace
from tests.support import collect_row_counts, create_df, count_scanned_rows, stop

SPLIT_OUTPUTS = [
    Output("paired", filters=["a_card = b_card"]),
    Output("a_alone", filters=["b_id IS NULL"]),
    Output("b_alone", filters=["a_id IS NULL"]),
]
# Synthetic rows with duplicates, empty strings and nulls.
LEFT_ROWS = [(1, "A"), (1, "A"), (0, ""), (2, None), (3, "C"), (None, "D")]
RIGHT_ROWS = [(11, "A"), (11, "A"), (12, ""), (13, None), (14, "E")]


def joined(spark, left_rows=LEFT_ROWS, right_rows=RIGHT_ROWS):
    input_dfs = [
        create_df(spark, "id int, card string", rows)
        for rows in (left_rows, right_rows)
    ]
    return relational.join_prefixed(*input_dfs, ("a", "b"), [("card", "card")])


def test_output_scans_only_its_rows_and_counts_need_no_scan(
    spark, database, monkeypatch
):
    monkeypatch.setattr("evenbook.plans.workspace.count_rows", stop)
    with Workspace(database, "one") as workspace:
        workspace.route(joined(spark), SPLIT_OUTPUTS, costly=True)
        scanned_counts = {
            output.table: count_scanned_rows(workspace.read(output.table))
            for output in SPLIT_OUTPUTS
        }
        assert scanned_counts == {"paired": 5, "a_alone": 3, "b_alone": 3}
        assert workspace.row_counts() == scanned_counts


@pytest.mark.parametrize("sides", [(LEFT_ROWS, RIGHT_ROWS), (LEFT_ROWS, []), ([], [])])
@pytest.mark.parametrize("order", [1, -1])
def test_outputs_contain_exactly_the_rows_matching_their_filters(
    spark, database, sides, order
):
    extra_outputs = [
        Output("everything"),
        Output("nothing", filters=["a_id > 99"]),
        Output("guarded", filters=["a_id <> 0", "2 / a_id >= 1"]),
    ]
    joined_df = joined(spark, *sides)
    outputs = [*SPLIT_OUTPUTS, *extra_outputs][::order]
    expected = {
        output.table: collect_row_counts(
            relational.apply_filters(joined_df, output.filters)
        )
        for output in outputs
    }
    with Workspace(database, "one") as workspace:
        workspace.route(joined_df, outputs, costly=True)
        assert {
            name: collect_row_counts(workspace.read(name)) for name in expected
        } == expected
        assert all(workspace.read(name).dtypes == joined_df.dtypes for name in expected)
        assert workspace.row_counts() == {
            name: counts.total() for name, counts in expected.items()
        }


def test_row_counts_include_only_current_in_memory_tables(spark, database):
    outputs = [*SPLIT_OUTPUTS[:2], Output("found", OutputMethod.APPEND, ["b_id = 12"])]
    with Workspace(database, "one") as workspace:
        workspace.route(joined(spark), outputs, costly=True)
        workspace.keep("PAIRED", workspace.read("paired").distinct())
        assert workspace.row_counts() == {"paired": 2, "a_alone": 3}
    assert collect_row_counts(database.read("found")) == {(0, "", 12, ""): 1}


def test_debug_logging_reports_filter_counts_against_total_join_rows(
    spark, database, caplog
):
    with caplog.at_level(logging.DEBUG, "evenbook"), Workspace(
        database, "one"
    ) as workspace:
        workspace.route(joined(spark), SPLIT_OUTPUTS, costly=True)
    assert "paired: a_card = b_card keeps 5 of 10 rows" in caplog.messages

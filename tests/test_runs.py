"""Test the output tables of runs outside the daily schedule."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from evenbook.matching.in_order import net_pools
from evenbook.period import FIRST_DATE
from evenbook.reconcile import runs
from evenbook.reconcile.books import Books
from evenbook.reconcile.passes import get_standard_passes
from evenbook.reconcile.restate import restate
from evenbook.reconcile.verdicts import reconcile_with_verdicts
from evenbook.session.scratch import get_shared_folder
from evenbook.sources.feed import FEED_SCHEMA
from evenbook.sources.ledgers import ALL_LEDGERS, LEFT, RIGHT
from tests.support import (
    collect_row_counts,
    list_files,
    create_df,
    row,
    create_stacked_df,
)


def get_pooled_ids(books: Books) -> list[int]:
    return sorted(entry.id for entry in books.pools(ALL_LEDGERS).collect())


def test_opening_pass_appends_unmatched_rows_to_pools_and_trace_tables(spark, database):
    books = Books(database, create_stacked_df(spark, row(LEFT, 9, "Z", 9)))
    rows = [row(LEFT, 1, "A", 1), row(RIGHT, 11, "A", 1), row(LEFT, 2, "B", 2)]
    rows += [row(RIGHT, 12, None, 2), row(RIGHT, 13, "C", 3, day=None)]
    runs.opening_pass(books, "opening", create_stacked_df(spark, *rows))
    assert collect_row_counts(
        database.read("match_left_right"), "left_id", "right_id"
    ) == {(1, 11): 1}
    assert get_pooled_ids(books) == [2, 9]
    assert collect_row_counts(database.read("open_pool_left_trace"), "id", "stage") == {
        (2, "TFV_INICIAL"): 1
    }
    assert database.read("open_pool_right_trace").isEmpty()

    files_before = list_files(database.folder("open_pool_left"))
    runs.opening_pass(books, "next", create_stacked_df(spark, row(LEFT, 3, "C", 3)))
    assert get_pooled_ids(books) == [2, 3, 9]
    assert list_files(database.folder("open_pool_left")) > files_before


def test_sweep_keeps_bypassed_rows_and_is_idempotent(spark, database):
    rows = [row(LEFT, 1, "A", 1), row(RIGHT, 11, "B", 1, day=3, reissued="A")]
    rows += [row(RIGHT, 12, "C", 1, reissued="")] * 2
    books = Books(database, create_stacked_df(spark, *rows))
    for run_id in ("first", "second"):
        runs.sweep(books, run_id, get_standard_passes(6))
    assert collect_row_counts(books.pairs(), "run_id", "left_id", "right_id") == {
        ("first", 1, 11): 1
    }
    assert get_pooled_ids(books) == [12, 12]
    assert runs.sweep(books, "first", get_standard_passes(6)) is None


def test_run_with_commit_conflict_changes_nothing(spark, database):
    initial_pools_df = create_stacked_df(
        spark, row(LEFT, 1, "A", 1), row(RIGHT, 11, "A", 1)
    )
    slow_books = Books(database, initial_pools_df)
    fast_books = Books(database, initial_pools_df)
    assert slow_books.begin("slow")
    runs.sweep(fast_books, "fast", get_standard_passes(5))
    with pytest.raises(ValueError, match="fast has finished meanwhile"):
        slow_books.close("slow", initial_pools_df, [LEFT, RIGHT])
    assert get_pooled_ids(slow_books) == []


def test_late_feed_clears_right_pool_and_adds_unmatched_rows_to_third_pool(
    spark, database
):
    def make_feed_line(entry_id, card):
        values = {
            "numtarjeta_mov": card,
            "fechacomprobanteok": str(FIRST_DATE),
            "valorok": 1,
        }
        return json.dumps({"idconsecutivo": entry_id, **values})

    bodies = [
        make_feed_line(21, "B"),
        make_feed_line(21, "A"),
        make_feed_line(22, "C"),
        make_feed_line(23, ""),
        "END",
    ]
    feed_df = create_df(
        spark, FEED_SCHEMA, [(n, "late.json", body) for n, body in enumerate(bodies)]
    )
    books = Books(
        database,
        create_stacked_df(spark, row(RIGHT, 11, "A", 1), row(RIGHT, 12, "B", 1)),
    )
    runs.clear_late_feed(books, "late", feed_df)
    assert collect_row_counts(books.pairs(), "right_id", "third_id") == {(11, 21): 1}
    assert get_pooled_ids(books) == [12, 22]


def test_restatement_updates_pairs_and_pools_for_affected_amounts_only(spark, database):
    books = Books(database)
    passes = get_standard_passes(1)
    old_row = row(RIGHT, 11, "A", 1)
    new_row = row(RIGHT, 11, "A", 2)
    left_rows = [row(LEFT, 1, "A", 1), row(LEFT, 2, "A", 2)]
    unaffected_rows = [
        row(LEFT, 3, "B", 3),
        row(RIGHT, 13, "B", 3),
        row(LEFT, 4, "C", 4),
    ]
    runs.catch_up(
        books,
        "first",
        create_stacked_df(spark, *left_rows, *unaffected_rows, old_row),
        passes,
    )
    # Omit rows with unaffected amounts, so reprocessing those amounts would change the result.
    corrected_df = create_stacked_df(spark, *left_rows, new_row)
    for _ in range(2):
        changes_df = restate(
            books,
            "corrected",
            "first",
            corrected_df,
            create_stacked_df(spark, old_row, new_row),
            passes,
        )
        assert collect_row_counts(changes_df) == {
            ("withdrawn", 1, 1, 11): 1,
            ("added", 1, 2, 11): 1,
        }
    assert collect_row_counts(
        database.read("match_left_right"), "left_id", "right_id"
    ) == {(2, 11): 1, (3, 13): 1}
    assert get_pooled_ids(books) == [1, 4]


def test_rejected_pair_entries_are_rematched_or_stay_open(spark, database):
    rows = [row(LEFT, 1, "A", 1), row(RIGHT, 11, "A", 1), row(RIGHT, 12, "A", 1, day=1)]
    rows += [row(LEFT, 3, "B", 3), row(RIGHT, 13, "B", 3), row(RIGHT, 14, None, 4)]
    verdicts = [
        (1, 11, True),
        (1, 11, False),
        (3, 14, True),
        (3, 14, None),
        (1, 99, True),
    ]
    reviews_df = create_df(
        spark,
        "review_id long, left_id long, right_id long, is_match boolean, reviewed_at timestamp_ntz",
        [
            (review_id, *verdict, datetime(2024, 3, 1))
            for review_id, verdict in enumerate(verdicts)
        ],
    )
    books = Books(database)
    reconcile_with_verdicts(
        books,
        "reviewed",
        create_stacked_df(spark, *rows),
        reviews_df,
        get_standard_passes(1, 5),
    )
    assert collect_row_counts(books.pairs(), "left_id", "right_id", "pass_no") == {
        (1, 12, 5): 1,
        (3, 14, 0): 1,
    }
    assert get_pooled_ids(books) == [11, 13]


def test_unreviewed_entries_are_materialized_only_before_and_after_passes(
    spark, database
):
    rows = [row(ledger, n, "A", n) for ledger in (LEFT, RIGHT) for n in range(500)]
    reviews_df = create_df(
        spark,
        "review_id long, left_id long, right_id long, is_match boolean, reviewed_at timestamp_ntz",
        [(1, 7, 7, True, datetime(2024, 3, 1))],
    )
    books = Books(database)
    files_before = list_files(get_shared_folder(spark))
    reconcile_with_verdicts(
        books, "reviewed", create_stacked_df(spark, *rows), reviews_df
    )
    new_files = list_files(get_shared_folder(spark)) - files_before
    step_files = [path for path in new_files if path.match("evenbook-step-*/part-*")]
    assert collect_row_counts(books.pairs(), "pass_no") == {(0,): 1, (1,): 499}
    assert (
        len(rows)
        <= sum(pq.read_metadata(path).num_rows for path in step_files)
        < 2.1 * len(rows)
    )


def test_netting_removes_netted_entries_and_their_duplicates_from_pool(spark, database):
    rows = [row(LEFT, 1, "A", 5)] * 2 + [
        row(LEFT, 2, "A", -5),
        row(LEFT, 3, "A", 5, day=1),
    ]
    books = Books(database, create_stacked_df(spark, *rows, row(RIGHT, 2, "A", -5)))
    assert collect_row_counts(
        net_pools(books, "netting"), "charge_id", "reversal_id"
    ) == {(1, 2): 1}
    assert collect_row_counts(books.pools(), "ledger", "id") == {
        (LEFT, 3): 1,
        (RIGHT, 2): 1,
    }

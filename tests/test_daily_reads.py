"""Tests that each output table of a daily run scans only the marked rows it needs."""

from evenbook.period import FIRST_DATE
from evenbook.reconcile.books import Books
from evenbook.reconcile.daily import DailyJob
from evenbook.reconcile.passes import LEFT_RIGHT, get_standard_passes
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    LEFT,
    RIGHT,
    THIRD,
    LedgerSpec,
    in_ledger,
)
from tests.support import collect_row_counts, row, count_scanned_rows, create_stacked_df


def make_daily_job(
    database, incoming_rows: list[tuple], pool_rows: list[tuple]
) -> DailyJob:
    def write_ledger(prefix: str, ledger: str, rows: list[tuple]) -> LedgerSpec:
        ledger_rows = [entry for entry in rows if entry[0] == ledger]
        database.append(
            f"{prefix}_{ledger}",
            create_stacked_df(database.spark, *ledger_rows).coalesce(1),
        )
        return LedgerSpec(f"{prefix}_{ledger}", *CANONICAL_COLUMNS)

    ledgers = {
        ledger: write_ledger("new", ledger, incoming_rows) for ledger in ALL_LEDGERS
    }
    pools = {ledger: write_ledger("old", ledger, pool_rows) for ledger in BOTH_SIDES}
    return DailyJob(database, ledgers, pools, get_standard_passes(1, 5, 9))


def test_pools_scan_only_own_rows_and_pairs_skip_open_rows(database, monkeypatch):
    incoming_rows = [row(ledger, n, "A", n) for ledger in BOTH_SIDES for n in range(10)]
    incoming_rows += [row(RIGHT, 50, "B", 0), row(RIGHT, 51, None, 0)]
    pool_rows = [row(LEFT, 100 + n, "B", n, day=-1) for n in range(101)]
    rows_scanned, original_stage = {}, Books.stage

    def spy_stage(books, run_id, open_rows, ledgers, pairs, others):
        output_dfs = {ledger: open_rows.filter(in_ledger(ledger)) for ledger in ledgers}
        output_dfs |= {"pairs": pairs[LEFT_RIGHT], **others}
        rows_scanned.update(
            {name: count_scanned_rows(df) for name, df in output_dfs.items()}
        )
        return original_stage(books, run_id, open_rows, ledgers, pairs, others)

    monkeypatch.setattr(Books, "stage", spy_stage)
    make_daily_job(database, incoming_rows, pool_rows).run(FIRST_DATE)
    assert [rows_scanned[ledger] for ledger in ALL_LEDGERS] == [100, 0, 0]
    assert rows_scanned["pairs"] <= 23 and rows_scanned["open_pool_left_trace"] <= 103
    for table in ("open_pool_right_trace", "pool_exits", "dropped_rows"):
        assert rows_scanned[table] <= 3


def test_routes_nulls_blanks_and_duplicates_to_expected_tables(database, either_route):
    # Synthetic rows: duplicates that match in the first or a later pass, and each kind of missing value.
    incoming_rows = 2 * [
        row(LEFT, 1, "A", 1),
        row(RIGHT, 11, "A", 1),
        row(RIGHT, 12, "B", 2),
    ]
    incoming_rows += [row(LEFT, 3, "", 3), row(RIGHT, 13, "", 3), row(THIRD, 23, "", 3)]
    incoming_rows += [
        row(LEFT, 4, None, 4),
        row(LEFT, 5, "E", None),
        row(RIGHT, 15, "E", None),
    ]
    incoming_rows += [row(RIGHT, 16, "F", 6), *2 * [row(THIRD, 26, "F", 6)]]
    incoming_rows += 30 * [row(THIRD, 27, "G", 7)]
    pool_rows = [
        row(LEFT, 2, "B", 2, day=None),
        row(LEFT, 8, None, 8),
        row(RIGHT, 19, "I", 9, day=-1),
    ]
    job = make_daily_job(database, incoming_rows, pool_rows)
    job.run(FIRST_DATE)

    assert collect_row_counts(
        job.books.pairs(), "pass_no", "left_id", "right_id", "third_id"
    ) == {
        (1, 1, 11, None): 4,
        (1, 3, 13, None): 1,
        (5, 2, 12, None): 2,
        (9, None, 16, 26): 2,
    }
    expected_pools = {(LEFT, 5): 1, (RIGHT, 15): 1, (THIRD, 27): 30}
    assert (
        collect_row_counts(job.books.pools(ALL_LEDGERS), "ledger", "id")
        == expected_pools
    )
    assert collect_row_counts(database.read("open_pool_left_trace"), "id") == {(5,): 1}
    assert collect_row_counts(database.read("open_pool_right_trace"), "id") == {
        (12,): 2,
        (15,): 1,
        (16,): 1,
    }
    matched = {(2, "matched"): 1, (12, "matched"): 2, (16, "matched"): 1}
    dropped_from_pool = {(8, "unkeyed"): 1, (19, "expired"): 1}
    dropped_on_load = {(4, "unkeyed"): 1, (23, "unkeyed"): 1}
    assert (
        collect_row_counts(database.read("pool_exits"), "id", "fate")
        == matched | dropped_from_pool
    )
    assert (
        collect_row_counts(job.dropped(FIRST_DATE), "id", "fate")
        == dropped_from_pool | dropped_on_load
    )

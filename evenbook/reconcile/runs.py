"""Ad hoc reconciliation runs that use the same books as the daily job.

Each function takes a caller-supplied ``run_id`` and returns its rows marked with match results.
Reusing an id resumes an interrupted run; for a finished run it is a no-op that returns None.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenbook.functions import cards
from evenbook.reconcile import cascade, outcomes
from evenbook.reconcile.books import Books
from evenbook.reconcile.passes import (
    EXACT_PASS,
    STANDARD_PASSES,
    THIRD_PASS,
    Pass,
    get_active_ledgers,
)
from evenbook.session.scratch import materialize
from evenbook.sources import feed
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    RIGHT,
    THIRD,
    in_ledger,
    union_with_label,
)


def catch_up(
    books: Books,
    run_id: str,
    ledgers: DataFrame,
    passes: Sequence[Pass] = STANDARD_PASSES,
) -> DataFrame | None:
    """Reconcile rows of any date against each other and the pools, then pool all open rows."""
    if not books.begin(run_id):
        return None
    marked_df = cascade.run_cascade(ledgers, passes, books.pools(ALL_LEDGERS))
    return _commit_results(books, run_id, marked_df, passes, ALL_LEDGERS)


def opening_pass(books: Books, run_id: str, ledgers: DataFrame) -> DataFrame | None:
    """Book the exact left-right matches and append the unmatched rows to the pools.

    Rows with a null card or date are excluded. Each pool's trace table records the appended rows.
    """
    if not books.begin(run_id):
        return None
    valid_df = ledgers.dropna(subset=["card", "business_date"])
    marked_df = cascade.run_cascade(valid_df, [EXACT_PASS])
    unmatched_df = cascade.get_unmatched_rows(marked_df)
    appends_by_table = books.pool_traces(unmatched_df, EXACT_PASS.stage)
    pools_to_create = []
    for ledger in BOTH_SIDES:
        pool_spec = books.layout.pool(ledger)
        ledger_df = unmatched_df.filter(in_ledger(ledger))
        if books.database.exists(pool_spec.table):
            appends_by_table[pool_spec.table] = pool_spec.to_stored(
                ledger_df.select(*CANONICAL_COLUMNS)
            )
        else:
            pools_to_create.append(ledger)
    updated_pools = books.pools(BOTH_SIDES).unionByName(unmatched_df)
    books.close(
        run_id,
        updated_pools,
        pools_to_create,
        cascade.build_pairs_by_ledgers(marked_df, [EXACT_PASS]),
        appends_by_table,
    )
    return marked_df


def sweep(books: Books, run_id: str, passes: Sequence[Pass]) -> DataFrame | None:
    """Run the passes on the stored pools only and remove the matched rows from them."""
    if not books.begin(run_id):
        return None
    ledgers = get_active_ledgers(passes)
    marked_df = cascade.run_cascade(books.pools(ledgers), passes)
    return _commit_results(books, run_id, marked_df, passes, ledgers)


def clear_late_feed(books: Books, run_id: str, feed_df: DataFrame) -> DataFrame | None:
    """Match late feed lines against the entire right pool; unmatched lines form the third pool."""
    if not books.begin(run_id):
        return None
    late_df = materialize(
        feed.latest_lines(feed.parse_lines(feed_df)).filter(cards.is_present("card"))
    )
    input_df = books.pools([RIGHT]).unionByName(
        union_with_label({THIRD: late_df}), allowMissingColumns=True
    )
    marked_df = cascade.run_cascade(input_df, [THIRD_PASS])
    return _commit_results(books, run_id, marked_df, [THIRD_PASS], THIRD_PASS.ledgers)


def _commit_results(
    books: Books,
    run_id: str,
    marked_df: DataFrame,
    passes: Sequence[Pass],
    ledgers: Sequence[str],
) -> DataFrame:
    pairs = cascade.build_pairs_by_ledgers(marked_df, passes)
    books.close(run_id, outcomes.get_open_rows(marked_df), ledgers, pairs)
    return marked_df

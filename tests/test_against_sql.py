"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB.

Queries run on the sample dataset, the generated edge-case dataset ("tangled") with a low hot key
threshold, and empty tables. Spark planning dominates at this size, so queries run concurrently.
"""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from evenbook.cards import queries as cards
from evenbook.cards import sql as cards_sql
from evenbook.matching import queries as matching
from evenbook.matching import sql as matching_sql
from evenbook.plans import queries as plans
from evenbook.plans import sql as plans_sql
from evenbook.reconcile import queries as reconcile
from evenbook.reconcile import sql as reconcile_sql
from evenbook.reports import queries as reports
from evenbook.reports import sql as reports_sql
from evenbook.streaming import queries as streaming
from evenbook.streaming import sql as streaming_sql
from evenbook.upkeep import queries as upkeep
from evenbook.upkeep import sql as upkeep_sql
from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONF,
    collect_row_counts,
    run_sql,
    settings,
)

REFERENCE_SQL = {
    reconcile.reconcile_day: reconcile_sql.DAY_PAIRS,
    reconcile.reconcile_day_pools: reconcile_sql.DAY_UNMATCHED_ROWS,
    reconcile.reconcile_day_audit: reconcile_sql.DAY_PASS_COUNTS,
    reconcile.reconcile_day_restart: reconcile_sql.DAY_ROWS_PER_ID,
    reconcile.reconcile_week: reconcile_sql.WEEK_PAIRS,
    reconcile.reconcile_week_roll_forward: reconcile_sql.WEEK_ROLL_FORWARD,
    reconcile.pool_trace_history: reconcile_sql.POOL_ROW_OUTCOMES,
    reconcile.reconcile_with_cutoffs: reconcile_sql.ON_TIME_AND_LATE_PAIRS,
    reconcile.roll_back_runs: reconcile_sql.ROLLBACK_EFFECTS,
    reconcile.reconcile_into_existing_tables: reconcile_sql.EXTENDED_HISTORY_COUNTS,
    reconcile.reconcile_all_dates: reconcile_sql.ALL_PAIRS,
    reconcile.reconcile_selected_passes: reconcile_sql.PAIRS_WITHOUT_GUARANTORS,
    reconcile.reconcile_late_arrivals: reconcile_sql.LATE_ARRIVAL_PAIRS,
    reconcile.reconcile_entry_status: reconcile_sql.ENTRY_STATUS,
    reconcile.reconcile_after_corrections: reconcile_sql.PAIR_CHANGES,
    reconcile.reconcile_with_reviews: reconcile_sql.PAIRS_WITH_VERDICTS,
    reconcile.reconcile_late_feed: reconcile_sql.LATE_FEED_PAIRS,
    reconcile.first_pass: reconcile_sql.EXACT_SPLIT,
    reconcile.reissued_card_pass: reconcile_sql.REISSUED_SPLIT,
    reconcile.guarantor_card_passes: reconcile_sql.GUARANTOR_PAIRS,
    reconcile.date_free_passes: reconcile_sql.DATE_FREE_PAIRS,
    plans.run_configured_job: plans_sql.LOOKUP_TRACE,
    plans.reconcile_day_configured: reconcile_sql.DAY_PAIRS,
    plans.configured_job_carry_over: reconcile_sql.WEEK_TRACES_AND_POOLS,
    plans.merge_ledgers: plans_sql.MERGED_TABLES,
    plans.join_full_prefixed: plans_sql.POOLS_FULL_JOIN,
    plans.join_by_type: plans_sql.JOINS_BY_TYPE,
    plans.filter_chain_audit: plans_sql.FILTER_COUNTS,
    plans.route_outputs: plans_sql.ROUTED_ROWS,
    plans.sql_source: plans_sql.UNKNOWN_CARDS,
    plans.append_with_trace: plans_sql.EXTENDED_TRACE,
    plans.json_table_round_trip: plans_sql.LEFT_LEDGER_VALUES,
    upkeep.ingest_feed: upkeep_sql.FEED_LINE_STATUS,
    upkeep.merge_feed: upkeep_sql.MERGED_THIRD_LEDGER,
    upkeep.validate_ledgers: upkeep_sql.RULE_VIOLATIONS,
    upkeep.apply_corrections: upkeep_sql.CORRECTED_RIGHT_LEDGER,
    upkeep.repair_match_history: upkeep_sql.REPAIRED_HISTORY,
    upkeep.repair_pools: upkeep_sql.REPAIRED_POOLS,
    upkeep.replace_pool_in_place: upkeep_sql.POOL_AND_ARCHIVE,
    matching.match_one_to_one: matching_sql.ONE_TO_ONE,
    matching.match_by_family: matching_sql.FAMILY_PAIRS,
    matching.net_reversals: matching_sql.NETTED_REVERSALS,
    matching.allocate_oldest_first: matching_sql.SETTLEMENTS,
    matching.match_date_window: matching_sql.PAIRS_WITHIN_DAYS,
    matching.match_nearest_amount: matching_sql.NEAREST_AMOUNTS,
    matching.match_split_payments: matching_sql.SPLIT_PAYMENTS,
    matching.match_normalized_cards: matching_sql.REFORMATTED_CARDS,
    matching.match_masked_cards: matching_sql.MASKED_CARDS,
    matching.match_card_typos: matching_sql.MISTYPED_CARDS,
    matching.match_groups: matching_sql.TANGLED_GROUPS,
    reports.daily_control_totals: reports_sql.DAILY_TOTALS,
    reports.match_three_way: reports_sql.THREE_WAY_COUNTS,
    reports.card_running_difference: reports_sql.RUNNING_DIFFERENCES,
    reports.id_gaps: reports_sql.ID_GAPS,
    reports.double_postings: reports_sql.DUPLICATE_POSTINGS,
    reports.late_arrivals: reports_sql.LATE_ARRIVALS,
    reports.match_rate_report: reports_sql.MATCH_RATES,
    reports.pass_overlap: reports_sql.RULE_PATTERNS,
    reports.ambiguous_match_keys: reports_sql.AMBIGUOUS_KEYS,
    reports.break_causes: reports_sql.BREAK_CAUSES,
    reports.pool_aging: reports_sql.POOL_AGES,
    reports.top_open_cards: reports_sql.LARGEST_DIFFERENCES,
    reports.audit_sample: reports_sql.MONETARY_UNIT_SAMPLE,
    cards.card_families: cards_sql.CARD_FAMILIES,
    cards.latest_card: cards_sql.CURRENT_CARDS,
    cards.guarantor_exposure: cards_sql.GUARANTOR_EXPOSURE,
    streaming.stream_feed_ingest: streaming_sql.LOAD_REPORT,
    streaming.stream_control_totals: streaming_sql.HOURLY_TOTALS,
    streaming.stream_open_keys: streaming_sql.OPEN_KEYS,
    streaming.stream_exact_match: streaming_sql.INTRADAY_PAIRS,
    streaming.stream_pool_clearing: streaming_sql.CLEARED_ENTRIES,
    streaming.stream_overdue_entries: streaming_sql.OVERDUE_ENTRIES,
}
# Sample data only: each runs a week of daily jobs, which other queries cover on all three datasets.
MULTI_WEEK_QUERIES = {
    reconcile.pool_trace_history,
    reconcile.reconcile_with_cutoffs,
    reconcile.roll_back_runs,
    plans.configured_job_carry_over,
}


@pytest.fixture(scope="module")
def folders(small_dir, tangled_dir, empty_dir) -> dict[str, str]:
    return {"sample": small_dir, "tangled": tangled_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[str, Future]]:
    """Yield a (columns, row counts) future per selected test, each run in its own SparkSession."""

    def run_query(query, tables: str) -> tuple[list[str], Counter]:
        session = spark.newSession()
        with settings(
            session, LOW_HOT_KEY_THRESHOLD_CONF if tables == "tangled" else {}
        ):
            result_df = query(session, folders[tables])
            return result_df.columns, collect_row_counts(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    executor = ThreadPoolExecutor(max_workers=6)
    yield {
        item.name: executor.submit(run_query, **item.callspec.params)
        for item in selected_tests
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (query, dataset)
        for query in REFERENCE_SQL
        for dataset in (
            ["sample"]
            if query in MULTI_WEEK_QUERIES
            else ["sample", "tangled", "empty"]
        )
    ],
)
def test_query_matches_reference_sql(query, tables, request, folders, results):
    expected_columns, expected_rows = run_sql(folders[tables], REFERENCE_SQL[query])
    columns, row_counts = results[request.node.name].result()
    assert columns == expected_columns
    assert row_counts == Counter(expected_rows)
    assert row_counts or tables == "empty"

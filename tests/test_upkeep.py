"""Tests for the output tables and idempotency of the maintenance jobs."""

from datetime import timedelta

import pytest

from evenbook.period import FIRST_DATE
from evenbook.reconcile.books import Books
from evenbook.sources.database import Database
from evenbook.sources.feed import FEED_TABLE
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    EXACT_KEY,
    LEFT,
    RIGHT,
    STANDARD_LEDGERS,
    THIRD,
    read_ledgers,
    read_table,
    union_with_label,
)
from evenbook.upkeep import corrections, intake, repair
from tests.support import (
    SimulatedJobFailure,
    collect_row_counts,
    create_df,
    row,
    create_stacked_df,
    stop,
)


def test_each_line_is_loaded_or_quarantined_with_raw_text_exactly_once(
    spark, database, tangled_dir
):
    lines_df = read_table(spark, tangled_dir, FEED_TABLE)
    for _ in range(2):
        intake.load_lines(database, "monday", lines_df)
    assert collect_row_counts(
        intake.loaded_lines(database), "line_id"
    ) == collect_row_counts(lines_df, "line_id")
    quarantined_counts = collect_row_counts(
        database.read(intake.FEED_QUARANTINE), "line_id", "body"
    )
    assert quarantined_counts and quarantined_counts < collect_row_counts(
        lines_df, "line_id", "body"
    )


def test_each_entry_is_clean_or_quarantined_exactly_once(spark, database, tangled_dir):
    violations_df = intake.validate(database.attach(tangled_dir))
    clean_df = union_with_label(
        {ledger: database.read(f"clean_{ledger}") for ledger in ALL_LEDGERS}
    )
    quarantined_counts = collect_row_counts(
        database.read(intake.LEDGER_QUARANTINE), "ledger", "id"
    )
    expected_counts = collect_row_counts(
        read_ledgers(spark, tangled_dir).distinct(), "ledger", "id"
    )
    assert (
        collect_row_counts(clean_df, "ledger", "id") + quarantined_counts
        == expected_counts
    )
    assert set(quarantined_counts) == set(
        collect_row_counts(violations_df.filter("rule <> 'repeated'"), "ledger", "id")
    )


def test_validation_fails_on_column_type_mismatch(spark, database, tangled_dir):
    spec = STANDARD_LEDGERS[THIRD]
    source_df = read_table(spark, tangled_dir, spec.table)
    database.append(
        spec.table,
        source_df.withColumn(spec.amount, source_df[spec.amount].cast("double")),
    )
    with pytest.raises(ValueError, match="is double, not decimal"):
        intake.validate(database, {THIRD: spec})
    assert database.tables() == [spec.table]


def test_change_log_merge_is_idempotent(spark, database, tangled_dir):
    database.append(
        "ledger", read_ledgers(spark, tangled_dir, [RIGHT]).select(*CANONICAL_COLUMNS)
    )
    change_log_df = corrections.read_corrections(spark, tangled_dir)
    corrected_counts = collect_row_counts(
        corrections.merge_change_log(database, "ledger", change_log_df).drop("state")
    )
    corrections.merge_change_log(database, "ledger", change_log_df)
    assert collect_row_counts(database.read("ledger")) == corrected_counts
    invalid_changes_df = change_log_df.filter(
        "change_type IS NULL OR change_type IN ('u', '')"
    ).distinct()
    assert collect_row_counts(
        database.read("ledger_rejected_changes")
    ) == collect_row_counts(invalid_changes_df)


def test_change_log_merge_skips_unaffected_partitions_and_recovers_from_failure(
    spark, database, monkeypatch
):
    def create_entries_df(*rows):
        return create_stacked_df(spark, *rows).select(*CANONICAL_COLUMNS)

    unchanged_rows = [row(RIGHT, 1, "A", 1), row(RIGHT, 4, "D", 4, day=2)]
    ledger_df = create_entries_df(
        *unchanged_rows, row(RIGHT, 2, "B", 2, 1, "R"), row(RIGHT, 3, "C", 3, day=None)
    )
    database.create_table("ledger", CANONICAL_SCHEMA, partitioned_by="business_date")
    database.append("ledger", ledger_df)
    original_files = set(database.read("ledger").inputFiles())
    change_log_df = create_entries_df(
        row(RIGHT, 2, "B", 9, day=2), row(RIGHT, 3, None, None, day=None)
    ).selectExpr(
        "*",
        "id AS correction_id",
        "IF(id = 2, 'U', 'D') AS change_type",
        "0 AS corrected_at",
    )

    def update_pointer_then_fail(*args, original_point=Database._point):
        original_point(*args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Database, "_point", update_pointer_then_fail)
        corrections.merge_change_log(database, "ledger", change_log_df)
    corrections.merge_change_log(database, "ledger", change_log_df)
    stored_df = database.read("ledger")
    assert collect_row_counts(stored_df, *CANONICAL_COLUMNS) == collect_row_counts(
        create_entries_df(*unchanged_rows, row(RIGHT, 2, "B", 9, 2, "R"))
    )
    (retained_file,) = original_files & set(stored_df.inputFiles())
    assert f"business_date={FIRST_DATE}" in retained_file


def test_feed_upsert_is_idempotent(spark, database, tangled_dir):
    database.append(
        "ledger", read_ledgers(spark, tangled_dir, [THIRD]).select("id", *EXACT_KEY)
    )
    lines_df = read_table(spark, tangled_dir, FEED_TABLE)
    merged_counts = collect_row_counts(
        corrections.upsert_lines(database, "ledger", lines_df).drop("state")
    )
    rerun_df = corrections.upsert_lines(database, "ledger", lines_df)
    assert set(collect_row_counts(rerun_df, "state")) == {("unchanged",)}
    assert collect_row_counts(database.read("ledger")) == merged_counts


def test_match_table_is_rebuilt_from_repaired_trace(spark, database, tangled_dir):
    history_df = read_table(spark, tangled_dir, repair.HISTORY_TABLE)
    trace_df = repair.migrate_history(database, "matches", history_df)
    assert collect_row_counts(database.read("matches")) == collect_row_counts(
        trace_df, "business_date", "left_id", "right_id"
    )


def test_clean_pools_removes_matched_ids_only_from_their_own_ledger(spark, database):
    rows = [
        row(ledger, entry_id, "A", 1)
        for ledger in (LEFT, RIGHT)
        for entry_id in (1, 1, 2)
    ]
    books = Books(database, create_stacked_df(spark, *rows))
    repair.clean_pools(
        books, "repair", create_df(spark, "left_id long, right_id long", [(1, 2)])
    )
    assert collect_row_counts(books.pools(), "ledger", "id") == {
        (LEFT, 2): 1,
        (RIGHT, 1): 1,
    }


def test_archive_retry_after_failure_does_not_lose_or_duplicate_rows(
    spark, database, monkeypatch
):
    rows = [row(LEFT, 1, "A", 1, day=-91)] * 2 + [row(LEFT, 2, "A", 1, day=-90)]
    books = Books(database, create_stacked_df(spark, *rows)).adopt_pools()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Database, "stage", stop)
        repair.archive_aged_rows(books, "today", FIRST_DATE)
    assert books.pools().count() == 3
    repair.archive_aged_rows(books, "today", FIRST_DATE)
    assert collect_row_counts(books.pools(), "id") == {(2,): 1}
    repair.archive_aged_rows(books, "tomorrow", FIRST_DATE + timedelta(1))
    assert books.pools().isEmpty()
    assert collect_row_counts(database.read(repair.ARCHIVE_TABLE), "id") == {
        (1,): 2,
        (2,): 1,
    }

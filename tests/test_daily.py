"""Tests for the daily job's output tables, failure recovery and idempotency."""

from dataclasses import replace
from datetime import datetime, time, timedelta

import pytest

from evenbook.period import FIRST_DATE
from evenbook.reconcile.daily import DailyJob
from evenbook.reconcile.layout import Layout, TableSpec
from evenbook.reconcile.passes import get_standard_passes
from evenbook.session.scratch import get_shared_folder
from evenbook.sources.database import Database
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    CANONICAL_COLUMNS,
    LEFT,
    RIGHT,
    THIRD,
    LedgerSpec,
)
from tests.support import (
    SimulatedJobFailure,
    collect_row_counts,
    list_files,
    create_df,
    row,
    create_stacked_df,
    stop,
)

NEXT_DATE = FIRST_DATE + timedelta(1)
TABLES = {
    "shop": [row(LEFT, 1, "A", 1), row(LEFT, 2, "B", 2), row(LEFT, 3, None, 3)],
    "bank": [
        row(RIGHT, 11, "A", 1),
        row(RIGHT, 12, "B", 2, day=1),
        row(RIGHT, 14, "D", 4),
        row(RIGHT, 15, "E", 5),
    ],
    "network": [row(THIRD, 25, "E", 5)],
    "old_shop": [row(LEFT, 4, "D", 4, day=-9)],
    "old_bank": [row(RIGHT, 16, "F", 6, day=-9)],
}
EXPECTED_AFTER_FIRST_DATE = {
    "match_left_right": {(1, 11): 1, (4, 14): 1},
    "match_left_right_trace": {(1, 11, "TFV_INICIAL"): 1, (4, 14, "TV_INICIAL"): 1},
    "match_right_third": {(15, 25): 1},
    "match_right_third_trace": {(15, 25, "TFV_CDAV_MOV"): 1},
    "open_pool_left": {(2,): 1},
    "open_pool_right": {},
    "open_pool_third": {},
    "dropped_rows": {(3, "unkeyed"): 1, (16, "expired"): 1},
}


@pytest.fixture(scope="module")
def specs(spark) -> dict[str, LedgerSpec]:
    """Create the input tables under custom names in a separate database and return their specs."""
    source_db = Database.scratch(spark)
    for table, rows in TABLES.items():
        source_db.append(table, create_stacked_df(spark, *rows))
    return {
        table: LedgerSpec(f"{source_db.name}.{table}", *CANONICAL_COLUMNS)
        for table in TABLES
    }


@pytest.fixture
def new_job(database, specs):
    """Return a factory for jobs that share no state except the persisted tables."""

    def create_job(file_format="parquet", **options) -> DailyJob:
        return DailyJob(
            Database(database.spark, database.name, file_format),
            ledgers={
                LEFT: specs["shop"],
                RIGHT: specs["bank"],
                THIRD: specs["network"],
            },
            opening_pools={LEFT: specs["old_shop"], RIGHT: specs["old_bank"]},
            passes=get_standard_passes(1, 5, 9),
            **options,
        )

    return create_job


def snapshot_tables(database: Database) -> dict:
    snapshot_columns = {"id", "left_id", "right_id", "third_id", "stage", "fate"}
    tables = {table: database.read(table) for table in EXPECTED_AFTER_FIRST_DATE}
    return {
        table: collect_row_counts(
            df, *[name for name in df.columns if name in snapshot_columns]
        )
        for table, df in tables.items()
    }


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_run_creates_tables_and_is_idempotent(new_job, database, file_format):
    assert new_job(file_format).run(FIRST_DATE)
    assert snapshot_tables(database) == EXPECTED_AFTER_FIRST_DATE
    files = list_files(database.location)
    assert {path.suffix for path in files if path.name.startswith("part")} == {
        f".{file_format}"
    }
    assert not new_job(file_format).run(FIRST_DATE)
    assert list_files(database.location) == files


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        pytest.param(Database, "read_staged", id="between the writes"),
        pytest.param(Database, "append", id="before the log entry"),
        pytest.param(Database, "publish", id="after the log entry"),
        pytest.param(Database, "batches", id="between the tables"),
        pytest.param(Database, "set_property", id="after the last table"),
    ],
)
def test_retry_after_failure_produces_same_tables(
    new_job, database, monkeypatch, owner, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(owner, step, stop)
        new_job().run(FIRST_DATE)
    new_job().run(FIRST_DATE)
    assert snapshot_tables(database) == EXPECTED_AFTER_FIRST_DATE


def test_next_run_first_completes_partially_published_run(new_job, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Database, "batches", stop)
        new_job().run(FIRST_DATE)
    job = new_job()
    assert job.run(NEXT_DATE)
    assert collect_row_counts(job.books.pairs(), "right_id") == {
        (11,): 1,
        (12,): 1,
        (14,): 1,
        (15,): 1,
    }


def test_reregisters_tables_missing_from_catalog(new_job, spark, database):
    new_job().run_range(FIRST_DATE, NEXT_DATE)
    reopened_db = Database.create(spark, f"{database.name}_again", database.location)
    assert (
        replace(new_job(), database=reopened_db).run_range(FIRST_DATE, NEXT_DATE) == []
    )
    assert snapshot_tables(reopened_db) == snapshot_tables(database)


def test_run_range_skips_completed_dates_and_carries_pools_forward(new_job):
    new_job(keep_other_dates=True).run(FIRST_DATE)
    job = new_job(keep_other_dates=True)
    assert job.run_range(FIRST_DATE, NEXT_DATE) == [NEXT_DATE]
    next_pairs_df = job.books.pairs().filter(f"run_id = '{NEXT_DATE}'")
    assert collect_row_counts(next_pairs_df, "pass_no", "left_id", "right_id") == {
        (5, 2, 12): 1
    }
    assert collect_row_counts(job.books.pools(ALL_LEDGERS), "ledger", "id") == {
        (RIGHT, 16): 1
    }
    count_columns = ["opening_rows", "loaded_rows", "cleared_rows", "closing_rows"]
    assert collect_row_counts(
        job.roll_forward().filter("ledger = 'right'"), "run_date", *count_columns
    ) == {
        (FIRST_DATE, 1, 3, 3, 1): 1,
        (NEXT_DATE, 1, 1, 1, 1): 1,
    }


def test_run_range_cleans_up_scratch_files_and_old_pool_versions(
    new_job, spark, database
):
    def list_scratch_files() -> set:
        return {
            path
            for path in list_files(get_shared_folder(spark))
            if "-step-" in str(path)
        }

    files_before = list_scratch_files()
    new_job().run_range(FIRST_DATE, NEXT_DATE)
    assert list_scratch_files() == files_before
    left_pool_files = list_files(f"{database.location}/open_pool_left.versions")
    assert len({path.parent for path in left_pool_files}) == 1


def test_run_prunes_ledger_partitions_by_date(new_job, spark, database):
    writer = create_stacked_df(spark, *TABLES["bank"]).write.partitionBy(
        "business_date"
    )
    writer.saveAsTable(database.qualified("bank"))
    for path in list_files(f"{database.folder('bank')}/business_date={NEXT_DATE}"):
        # Corrupt this partition so the run fails if it is read.
        path.write_text("no Parquet file")
    job = new_job()
    replace(
        job, ledgers={**job.ledgers, RIGHT: LedgerSpec("bank", *CANONICAL_COLUMNS)}
    ).run(FIRST_DATE)
    assert snapshot_tables(database) == EXPECTED_AFTER_FIRST_DATE


def test_missing_column_fails_before_any_write(new_job, database):
    job = new_job()
    job = replace(
        job, ledgers={**job.ledgers, THIRD: replace(job.ledgers[THIRD], amount="sum")}
    )
    with pytest.raises(ValueError, match=r"column sum \(amount\) is missing"):
        job.run(FIRST_DATE)
    assert database.tables() == []


def test_run_range_rejects_end_before_start(new_job):
    with pytest.raises(ValueError, match="lies before"):
        new_job().run_range(NEXT_DATE, FIRST_DATE)


def test_rejects_out_of_order_run_unless_expiry_is_disabled(new_job, database):
    new_job().run(NEXT_DATE)
    files = list_files(database.location)
    with pytest.raises(ValueError, match=f"{NEXT_DATE} is finished"):
        new_job().run(FIRST_DATE)
    assert list_files(database.location) == files
    assert new_job(keep_other_dates=True).run(FIRST_DATE)


def test_pool_history_includes_every_row_that_was_open(new_job, database):
    job = new_job()
    job.run_range(FIRST_DATE, NEXT_DATE)
    assert collect_row_counts(database.read("open_pool_left_trace"), "id", "stage") == {
        (2, "TFV_INICIAL"): 1
    }
    assert set(
        collect_row_counts(
            job.pool_history(), "id", "stage", "fate", "closed_on", "pass_no"
        )
    ) == {
        (2, "TFV_INICIAL", "cleared", NEXT_DATE, 5),
        (4, None, "cleared", FIRST_DATE, 5),
        (12, "TFV_INICIAL", "cleared", NEXT_DATE, 5),
        (14, "TFV_INICIAL", "cleared", FIRST_DATE, 5),
        (15, "TFV_INICIAL", "cleared", FIRST_DATE, 9),
        (16, None, "expired", FIRST_DATE, None),
    }


def test_rollback_restores_previous_state_and_allows_rerun(new_job, database):
    new_job(undoable=True).run_range(FIRST_DATE, NEXT_DATE)
    final_snapshot = snapshot_tables(database)
    assert replace(new_job(), ledgers={}).roll_back(NEXT_DATE) == [str(NEXT_DATE)]
    assert snapshot_tables(database) == EXPECTED_AFTER_FIRST_DATE
    files = list_files(database.location)
    assert (
        new_job().roll_back(NEXT_DATE) == [] and list_files(database.location) == files
    )

    assert new_job().roll_back(FIRST_DATE) == [str(FIRST_DATE)]
    assert new_job().books.pairs().isEmpty()
    assert collect_row_counts(new_job().books.pools(ALL_LEDGERS), "id") == {
        (4,): 1,
        (16,): 1,
    }
    assert new_job().run_range(FIRST_DATE, NEXT_DATE) == [FIRST_DATE, NEXT_DATE]
    assert snapshot_tables(database) == final_snapshot
    with pytest.raises(ValueError, match="were not kept"):
        new_job().roll_back(NEXT_DATE)


def test_top_up_processes_rows_at_or_after_cutoff_exactly_once(spark, database):
    cutoff = datetime.combine(NEXT_DATE, time(6))

    def append_rows(recorded_at: datetime, *rows: tuple) -> None:
        rows = create_stacked_df(spark, *rows).selectExpr(
            "*", f"TIMESTAMP_NTZ '{recorded_at}' AS recorded_at"
        )
        for ledger in ALL_LEDGERS:
            database.append(ledger, rows.filter(f"ledger = '{ledger}'"))

    append_rows(
        cutoff - timedelta(microseconds=1), row(LEFT, 1, "A", 1), row(THIRD, 22, "B", 2)
    )
    append_rows(
        cutoff,
        row(RIGHT, 11, "A", 1),
        row(LEFT, 3, "C", 3),
        row(LEFT, 9, "A", 1, day=5),
    )
    ledgers = {ledger: LedgerSpec(ledger, *CANONICAL_COLUMNS) for ledger in ALL_LEDGERS}
    job = DailyJob(
        database, ledgers, passes=get_standard_passes(1, 5, 9), keep_other_dates=True
    )
    job.run_range(FIRST_DATE, NEXT_DATE, cutoff.time())
    assert job.books.pairs().isEmpty() and job.top_up()
    files = list_files(database.location)
    assert not job.top_up() and list_files(database.location) == files

    append_rows(cutoff + timedelta(days=3), row(RIGHT, 12, "B", 2))
    assert job.top_up()
    assert collect_row_counts(job.books.pairs(), "pass_no", "right_id") == {
        (5, 11): 1,
        (9, 12): 1,
    }
    assert collect_row_counts(job.books.pools(ALL_LEDGERS), "id") == {(3,): 1}


def test_existing_tables_keep_schema_format_and_files(
    new_job, spark, database, monkeypatch
):
    column_mapping = {
        "business_date": "day",
        "left_id": "shop_no",
        "right_id": "bank_no",
    }
    existing_df = create_df(
        spark, "bank_no int, shop_no int, day date, stage string", [(8, 7, None, "OLD")]
    )
    json_db = Database(spark, database.name, "json")
    json_db.append("found", existing_df.drop("stage"))
    json_db.append("found_trace", existing_df)
    pool_df = create_stacked_df(spark, *TABLES["old_shop"]).selectExpr(
        "id AS no", *CANONICAL_COLUMNS[1:]
    )
    json_db.append("waiting", pool_df)
    files = list_files(database.folder("found"))

    pool_specs = {LEFT: TableSpec("Waiting", {"id": "no"})}
    layout = Layout({"left_right": TableSpec("FOUND", column_mapping)}, pool_specs)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Database, "set_property", stop)
        new_job(layout=layout).run(FIRST_DATE)
    assert not new_job(layout=layout).run(FIRST_DATE)
    expected_pairs = {(8, 7, None): 1, (11, 1, FIRST_DATE): 1, (14, 4, FIRST_DATE): 1}
    assert (
        collect_row_counts(database.read("found"))
        == collect_row_counts(database.read("found_trace").drop("stage"))
        == expected_pairs
    )
    assert database.read("found_trace").dtypes == existing_df.dtypes
    assert list_files(database.folder("found")) > files
    assert collect_row_counts(database.read("waiting"), "no") == {(2,): 1}
    with pytest.raises(ValueError, match="does not tell which run"):
        new_job(layout=layout).roll_back(FIRST_DATE)


def test_run_range_does_not_rescan_ledgers_per_date(spark, new_job, specs, monkeypatch):
    ledger_files = spark.table(specs["shop"].table).inputFiles()
    reads, original_outcome = [], DailyJob._outcome

    def spy_outcome(job, incoming_df, *args):
        reads.append(
            (set(incoming_df.inputFiles()) & set(ledger_files), incoming_df.count())
        )
        return original_outcome(job, incoming_df, *args)

    monkeypatch.setattr(DailyJob, "_outcome", spy_outcome)
    new_job().run_range(FIRST_DATE, NEXT_DATE + timedelta(1))
    assert reads == [(set(), 7), (set(), 1), (set(), 0)]

"""Test streaming tables across micro-batches with late data, redelivery and mid-batch failures."""

from collections import Counter
from datetime import datetime, time, timedelta
from decimal import Decimal
from functools import partial
from itertools import count, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenbook.operators.hot_keys import find_hot_keys
from evenbook.period import FIRST_DATE
from evenbook.sources.database import Database
from evenbook.sources.feed import FEED_TABLE
from evenbook.sources.ledgers import BOTH_SIDES, ENTRY_KEY, LEFT, RIGHT, read_ledgers
from evenbook.streaming import balances, changes, clearing, overdue
from evenbook.streaming.queries import stream_control_totals
from evenbook.streaming.runtime import read_feed_stream, read_ledger_stream
from evenbook.streaming.sql import HOURLY_TOTALS
from tests.support import (
    AQE_COALESCE_CONF,
    SimulatedJobFailure,
    collect_row_counts,
    list_files,
    create_df,
    row,
    run_sql,
    settings,
    create_stacked_df,
)
from tests.tables import SCHEMAS, tangled, write_folder, write_table


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes a table's rows to a new file in the landing folder."""
    file_counter = count()

    def write(table: str, rows: list[tuple]) -> None:
        (tmp_path / table).mkdir(exist_ok=True)
        padded_rows = [
            values + (None,) * (len(SCHEMAS[table]) - len(values)) for values in rows
        ]
        write_table(
            tmp_path / table / f"{next(file_counter)}.parquet", table, padded_rows
        )

    return write


@pytest.fixture
def work_off(spark, database, monkeypatch):
    """Return a helper that runs a streaming job over all available input.

    If ``stop_after`` names a ``Database`` write method, the job first fails right after that
    write and is then restarted.
    """

    def run(job, stream, stop_after: str | None = None) -> None:
        if stop_after:
            original_write = getattr(Database, stop_after)

            def write_then_fail(*args):
                original_write(*args)
                raise SimulatedJobFailure

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Database, stop_after, write_then_fail)
                run(job, stream)
        job(Database(spark, database.name), stream).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, land, work_off):
    """Return a helper that writes rows to the landing folder and runs a job over them.

    Rows are given as (id, card, recorded hour) and all share the same amount and business date.
    """

    def run(job, ledgers=BOTH_SIDES, stop_after=None, **rows_by_ledger) -> None:
        midnight = datetime.combine(FIRST_DATE, time())
        common_values = FIRST_DATE, Decimal(5), "OLD", None
        for ledger in ledgers:
            rows = [
                (entry_id, card, *common_values, midnight + timedelta(hours=hour))
                for entry_id, card, hour in rows_by_ledger.get(ledger, [])
            ]
            land(f"ledger_{ledger}", rows)
        work_off(job, read_ledger_stream(spark, str(tmp_path), ledgers), stop_after)

    return run


def test_hourly_totals_ignore_redelivered_rows(database, deliver):
    job = balances.start_control_totals
    deliver(job, [LEFT], left=[(1, "A", 9), (2, None, 9)], stop_after="refresh")
    deliver(job, [LEFT], left=[(1, "A", 9), (3, "A", 2)])
    totals_df = database.read(balances.TOTALS_TABLE).drop("ledger", "recorded_date")
    assert collect_row_counts(totals_df) == {(9, 2, 1, 10): 1, (2, 1, 0, 5): 1}


def test_heavily_duplicated_entry_is_counted_once(spark, tmp_path, small_keys_are_hot):
    tables = tangled(seed=2)
    tables["ledger_left"] += tables["ledger_left"][:1] * 500
    skewed_dir = write_folder(tmp_path, tables)
    assert all(find_hot_keys(read_ledgers(spark, skewed_dir), ENTRY_KEY))
    assert collect_row_counts(stream_control_totals(spark, skewed_dir)) == Counter(
        run_sql(skewed_dir, HOURLY_TOTALS)[1]
    )


def test_open_keys_are_inserted_updated_and_deleted(database, deliver):
    def get_surplus_by_card() -> dict:
        return dict(
            database.read(balances.OPEN_KEYS_TABLE).select("card", "surplus").collect()
        )

    job = balances.start_open_keys
    deliver(job, left=[(1, "A", 0), (2, "B", 0)])
    assert get_surplus_by_card() == {"A": 1, "B": 1}
    rows_by_ledger = {
        "left": [(1, "A", 0), (3, "B", 0)],
        "right": [(1, "A", 0), (2, "C", 0)],
    }
    deliver(job, stop_after="append_batch", **rows_by_ledger)
    assert get_surplus_by_card() == {"B": 2, "C": -1}


def test_pairs_are_appended_exactly_once_despite_late_rows(database, deliver):
    job = clearing.start_exact_match
    deliver(
        job, left=[(1, "A", 0), (2, "B", 900)], right=[(11, "A", 48), (12, "A", 49)]
    )
    deliver(job, left=[(1, "A", 0)], right=[(13, "A", -48)], stop_after="append_batch")
    pairs_df = database.read(clearing.PAIRS_TABLE)
    assert collect_row_counts(pairs_df, "left_id", "right_id") == {
        (1, 11): 1,
        (1, 13): 1,
    }


def test_pool_clearing_uses_earliest_entry_even_if_it_arrives_last(
    spark, database, deliver
):
    def get_cleared_pairs() -> set:
        return set(
            collect_row_counts(
                database.read(clearing.CLEARED_TABLE), "left_id", "right_id", "via"
            )
        )

    pool_df = create_stacked_df(
        spark, row(LEFT, 1, "OLD", 5), row(LEFT, 1, "OLD", 5), row(LEFT, 2, "Z", 5)
    )
    job = partial(clearing.start_pool_clearing, pool=pool_df)
    deliver(job, [RIGHT], right=[(11, "OLD", 8)], stop_after="append_batch")
    assert get_cleared_pairs() == {(1, 11, "card")}
    assert collect_row_counts(database.read(clearing.WAITING_TABLE), "id") == {(2,): 1}
    deliver(job, [RIGHT], right=[(12, "NEW", 7), (13, None, 6)])
    assert get_cleared_pairs() == {(1, 12, "reissued")}


def test_alert_is_raised_on_timeout_and_retracted_by_late_row(database, deliver):
    def get_alerted_ids() -> list:
        return sorted(
            alert.left_id for alert in database.read(overdue.ALERTS_TABLE).collect()
        )

    job = overdue.start_overdue_watch
    deliver(job, left=[(1, "A", 0), (2, "B", 20)], right=[(11, "A", 25), (12, "C", 1)])
    assert get_alerted_ids() == [1]
    deliver(job, left=[(3, "C", 25)], right=[(13, "A", 24)], stop_after="set_property")
    assert get_alerted_ids() == []
    overdue.flush_pending_alerts(database)
    assert get_alerted_ids() == [2]


@pytest.mark.parametrize(
    "job", ["open_keys", "exact_match", "pool_clearing", "overdue"]
)
def test_single_row_batch_appends_without_rewriting_existing_files(
    spark, database, deliver, job
):
    pool_df = create_stacked_df(
        spark, *[row(LEFT, n, f"card {n}", 5) for n in range(40)]
    )
    start_job = {
        "open_keys": balances.start_open_keys,
        "exact_match": clearing.start_exact_match,
        "pool_clearing": partial(clearing.start_pool_clearing, pool=pool_df),
        "overdue": overdue.start_overdue_watch,
    }[job]

    def count_rows_by_file() -> dict:
        files = (
            path for path in list_files(database.location) if path.suffix == ".parquet"
        )
        return {path: pq.read_metadata(path).num_rows for path in files}

    initial_rows = [(n, f"card {n}", n) for n in range(30)]
    deliver(start_job, left=initial_rows[:20], right=initial_rows[10:])
    before = count_rows_by_file()
    deliver(start_job, right=[(99, "card 3", 3)])
    after = count_rows_by_file()
    assert (
        after.items() > before.items()
        and 1 <= sum(after.values()) - sum(before.values()) <= 2
    )


def test_tiered_compaction_does_not_restore_deleted_keys(spark, database, monkeypatch):
    monkeypatch.setattr(changes, "_PARTITIONS_PER_TIER", 2)
    aggregations = {"n": "max_by(n, batch_no)", "batch_no": "max(batch_no)"}
    table, expected = (
        changes.ChangeTable("counts", ["key"], aggregations, live="n <> 0"),
        {},
    )
    batches = [{"a": 1, "b": 1}, {"c": 1}, {"a": 0}, {"b": 2}, {"b": 0}, {"a": 3}]
    for batch_no, batch in enumerate(batches):
        rows = [(key, n, batch_no) for key, n in batch.items()]
        for _ in range(2 if batch_no == 3 else 1):
            table.apply(
                database,
                batch_no,
                create_df(spark, "key string, n int, batch_no int", rows),
            )
        expected = {key: n for key, n in (expected | batch).items() if n}
        assert dict(database.read("counts").select("key", "n").collect()) == expected
    folders = {path.parent for path in list_files(database.location)}
    assert len(folders) == len(database.batches(table.stored)) <= 3


def test_key_that_becomes_hot_in_later_batch_is_spread_across_files(
    database, deliver, small_keys_are_hot
):
    job = clearing.start_exact_match
    hot_key_rows = [(entry_id, "A", 0) for entry_id in range(60)]
    deliver(job, left=hot_key_rows[:1])
    with settings(database.spark, AQE_COALESCE_CONF):
        deliver(job, left=hot_key_rows, right=hot_key_rows)
    pairs_df = database.read(clearing.PAIRS_TABLE)
    assert collect_row_counts(pairs_df, "left_id", "right_id") == Counter(
        product(range(60), repeat=2)
    )
    assert (
        max(collect_row_counts(pairs_df, "_metadata.file_path").values()) < 0.4 * 60**2
    )


def test_stream_restart_fails_if_output_table_was_dropped(spark, database, deliver):
    deliver(balances.start_control_totals, [LEFT], left=[(1, "A", 9)])
    spark.sql(f"DROP TABLE {database.qualified(balances.TOTALS_TABLE)}")
    with pytest.raises(ValueError, match="has lost table hourly_totals"):
        deliver(balances.start_control_totals, [LEFT])


def test_feed_ingest_restart_does_not_duplicate_lines(
    spark, database, tmp_path, land, work_off
):
    # Synthetic feed lines.
    bodies = ['{"idconsecutivo": 1, "valorok": 2.5}', "", "{"]
    land(FEED_TABLE, [(line_no, "a", body) for line_no, body in enumerate(bodies)])
    work_off(
        balances.start_feed_ingest,
        read_feed_stream(spark, str(tmp_path)),
        "append_batch",
    )
    assert collect_row_counts(balances.build_load_report(database)) == {
        ("a", 3, 1, 1, 1, Decimal("2.5")): 1
    }

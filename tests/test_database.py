"""Tests for creating, appending to and replacing catalog tables."""

import json
from pathlib import Path

import pytest

from evenbook.sources.database import Database
from tests.support import (
    SimulatedJobFailure,
    collect_row_counts,
    list_files,
    create_df,
    stop,
)
from tests.tables import SCHEMAS, write_folder


@pytest.fixture
def rows(spark):
    return create_df(
        spark, "id long, card string", [(1, "A"), (1, "A"), (2, None), (3, "")]
    )


def test_append_ignores_name_case_and_column_order(database, rows):
    database.append("Payments", rows)
    database.append("PAYMENTS", rows.selectExpr("card AS CARD", "id"))
    assert database.tables() == ["payments"]
    assert collect_row_counts(database.read("payments")) == collect_row_counts(
        rows.union(rows)
    )


def test_rejects_schema_mismatch(database, rows):
    database.append("payments", rows)
    database.append_batch("batched", "first", rows)
    with pytest.raises(ValueError, match="do not fit"):
        database.append("payments", rows.drop("card"))
    with pytest.raises(ValueError, match="do not fit"):
        database.replace("payments", rows.drop("card"))
    with pytest.raises(ValueError, match="does not fit"):
        database.append_batch("batched", "second", rows.selectExpr("int(id)", "card"))
    assert database.tables() == ["batched", "payments"]
    assert collect_row_counts(database.read("payments")) == collect_row_counts(rows)


def test_append_with_trace_keeps_existing_files_and_writes_none_when_empty(
    database, rows
):
    database.append_with_trace("found", rows.limit(0), "nothing")
    assert database.tables() == ["found", "found_trace"]
    assert not list_files(database.location)
    database.append_with_trace("found", rows, "first")
    first_files = list_files(database.location)
    database.append_with_trace("found", rows.filter("id = 2"), "second")
    assert list_files(database.location) > first_files
    assert collect_row_counts(database.read("found_trace"), "stage") == {
        ("first",): 4,
        ("second",): 1,
    }
    assert collect_row_counts(
        database.read("found_trace").drop("stage")
    ) == collect_row_counts(database.read("found"))


@pytest.mark.parametrize("lagging", ["found", "found_trace"])
@pytest.mark.parametrize("is_repeated", [True, False])
def test_append_with_trace_recovers_from_partial_publish(
    spark, database, rows, monkeypatch, lagging, is_repeated
):
    def publish_or_fail(self, staged, original_publish=Database.publish):
        return stop() if staged.table == lagging else original_publish(self, staged)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Database, "publish", publish_or_fail)
        database.append_with_trace("found", rows, "first")
    assert database.read(lagging).isEmpty()
    next_df = rows if is_repeated else rows.filter("id = 2")
    Database(spark, database.name).append_with_trace("found", next_df, "first")
    expected = collect_row_counts(rows if is_repeated else rows.union(next_df))
    assert collect_row_counts(database.read("found")) == expected
    assert collect_row_counts(database.read("found_trace").drop("stage")) == expected


def test_replaces_and_appends_to_individual_partitions(spark, database):
    def create_payments_df(*rows):
        return create_df(spark, "id long, card string", rows)

    special_chars = "it's 50%/a=b"
    for table, extra_columns in (("by_card", ""), ("by_card_trace", ", stage string")):
        database.create_table(
            table, f"id long, card string{extra_columns}", partitioned_by="card"
        )
    database.append(
        "by_card", create_payments_df((1, "A"), (2, special_chars), (3, None), (4, "B"))
    )
    untouched_files = list_files(f"{database.folder('by_card')}/card=A")
    to_delete_df = create_payments_df((2, special_chars), (3, None))
    result_df = database.replace(
        "by_card", create_payments_df((5, "B"), (6, "C")), within=to_delete_df
    )
    assert set(collect_row_counts(result_df)) == {(1, "A"), (5, "B"), (6, "C")}
    assert {
        Path(file.removeprefix("file://")) for file in result_df.inputFiles()
    } & untouched_files

    appended_df = create_payments_df((7, None), (8, special_chars), (9, "D"), (10, "B"))
    database.append_with_trace("by_card", appended_df, "late")
    assert collect_row_counts(
        database.read("by_card_trace"), "id", "card"
    ) == collect_row_counts(appended_df)
    assert collect_row_counts(
        database.replace("by_card", database.read("by_card").filter("id > 6"))
    ) == collect_row_counts(appended_df)


def test_append_batch_overwrites_batch_with_same_run_id(database, rows):
    special_chars = "it's 50%/a=b"
    for run_id, batch_df in [
        ("plain", rows),
        (special_chars, rows),
        (special_chars, rows.filter("id = 2")),
    ]:
        database.append_batch("batched", run_id, batch_df)
    assert database.batches("batched") == {"plain", special_chars}
    assert collect_row_counts(database.read("batched"), "run_id") == {
        ("plain",): 4,
        (special_chars,): 1,
    }


def test_replace_can_read_from_target_table_and_preserves_types(database, rows):
    database.append("pool", rows)
    downcast_df = (
        database.read("pool").filter("id > 1").selectExpr("card", "int(id) AS id")
    )
    assert collect_row_counts(database.replace("pool", downcast_df)) == {
        (2, None): 1,
        (3, ""): 1,
    }
    database.truncate("pool")
    assert database.read("pool").isEmpty()
    assert database.read("pool").dtypes == rows.dtypes


def test_failed_replace_preserves_existing_rows(database, rows, monkeypatch):
    database.replace("pool", rows)
    with pytest.raises(Exception, match="disk full"):
        database.replace(
            "pool", rows.filter("assert_true(id < 3, 'disk full') IS NULL")
        )
    monkeypatch.setattr(Database, "publish", stop)
    with pytest.raises(SimulatedJobFailure):
        database.replace("pool", rows.limit(1))
    database.discard_superseded()
    assert database.tables() == ["pool"]
    assert collect_row_counts(database.read("pool")) == collect_row_counts(rows)


def test_discards_only_versions_written_by_same_instance(spark, database, rows):
    database.replace("pool", rows)
    existing_files = list_files(database.location)
    second_db = Database(spark, database.name)
    for _ in range(3):
        second_db.refresh("pool", rows)
    assert list_files(database.location) == existing_files | list_files(
        second_db.folder("pool")
    )


def test_overwrite_allows_schema_change_and_keeps_old_files(database, rows):
    database.append("work", rows)
    original_df = database.read("work")
    database.overwrite("work", original_df.selectExpr("id * 2 AS twice"))
    assert collect_row_counts(database.read("work"), "twice") == {
        (2,): 2,
        (4,): 1,
        (6,): 1,
    }
    assert collect_row_counts(original_df) == collect_row_counts(rows)


def test_json_table_uses_json_lines_and_keeps_format_on_replace(spark, rows):
    database = Database.scratch(spark, file_format="json")
    database.append("payments", rows)
    Database(spark, database.name, "parquet").replace("payments", rows.filter("id > 1"))
    files = [
        path
        for path in list_files(database.folder("payments"))
        if path.suffix == ".json"
    ]
    records = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert sorted(records, key=len) == [{"id": 2}, {"id": 3, "card": ""}]


def test_attach_registers_tables_without_copying_data(database, empty_dir):
    assert database.attach(empty_dir).tables() == sorted(SCHEMAS)
    assert not list_files(database.location)


def test_attach_is_idempotent_but_rejects_different_location(
    database, empty_dir, tmp_path
):
    (tmp_path / "with space").mkdir()
    data_dir = write_folder(tmp_path / "with space", {})
    database.attach(data_dir, ["pool_left"]).attach(f"{data_dir}/", ["pool_left"])
    with pytest.raises(ValueError, match="pool_left exists already"):
        database.attach(empty_dir, ["pool_left"])


def test_rejects_unknown_format(spark):
    with pytest.raises(ValueError, match="Unknown format"):
        Database(spark, "default", "xml")

"""Test that the run log is read only after another writer has modified it."""

import pytest

from evenbook.reconcile.run_log import RunLog
from evenbook.sources.database import Database


def finish_run(log: RunLog, run_id: str) -> None:
    log.recover()
    log.commit(run_id, [])
    log.publish()


def test_consecutive_runs_trigger_only_write_jobs(spark, database):
    log, sc = RunLog(database), spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", database.name)
    try:
        for run_id in "abc":
            finish_run(log, run_id)
        assert log.recover() == set("abc")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(database.name)) == 3
    assert RunLog(database).recover() == set("abc")


def test_commit_detects_run_logged_by_another_writer(database):
    log = RunLog(database)
    finish_run(log, "own")
    finish_run(RunLog(database), "other")
    for _ in range(2):
        with pytest.raises(ValueError, match="Run other has finished meanwhile"):
            log.commit("overtaken", [])
    finish_run(log, "overtaken")
    assert list(log.finished()) == ["own", "other", "overtaken"]


def test_recover_detects_concurrently_logged_run(spark, database, monkeypatch):
    log = RunLog(database)
    original_append = database.append

    def append_after_concurrent_run(table, entry):
        finish_run(RunLog(Database(spark, database.name)), "other")
        original_append(table, entry)

    monkeypatch.setattr(database, "append", append_after_concurrent_run)
    finish_run(log, "own")
    assert log.recover() == {"own", "other"}

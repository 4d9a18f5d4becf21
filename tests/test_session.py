"""Test scratch storage and concurrent Spark actions."""

import time
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow as pa
import pytest

from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_all,
    get_shared_folder,
    temporary_steps,
)
from tests.support import SimulatedJobFailure, collect_row_counts, list_files, stop


def make_mock_cluster_session(conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_uses_configured_shared_folder():
    session = make_mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_mock_cluster_session({}))


def test_temporary_steps_cleans_up_only_its_own_files(spark):
    def list_step_files(df) -> set:
        return list_files(df.inputFiles()[0].replace("file://", "").rpartition("/")[0])

    outer_df = materialize(spark.range(3))
    with temporary_steps(spark):
        temporary_dfs = materialize_all(spark.range(1), spark.range(2))
        assert all(map(list_step_files, temporary_dfs))
    assert not any(map(list_step_files, temporary_dfs))
    assert outer_df.count() == 3


def test_task_writes_seven_partitions_without_buffering_all_rows(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    conf_before = spark.conf.getAll

    def emit_rows_then_open_partition_count(_):
        for _ in range(20):
            yield pa.record_batch(
                {"begun": [0] * 7_000, "weekday": list(range(7)) * 1_000}
            )
        for _ in range(100):
            if (
                open_partitions := len(list(folder.glob("*/_temporary/**/weekday=*")))
            ) == 7:
                break
            time.sleep(0.1)
        yield pa.record_batch({"begun": [open_partitions], "weekday": [0]})

    single_partition_df = spark.range(1, numPartitions=1)
    df = single_partition_df.mapInArrow(
        emit_rows_then_open_partition_count, "begun long, weekday long"
    )
    materialized_df = materialize(df, by=["weekday"])
    assert collect_row_counts(materialized_df) == {
        (0, weekday): 20_000 for weekday in range(7)
    } | {(7, 0): 1}
    assert spark.conf.getAll == conf_before


def test_failure_is_raised_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, [stop, lambda: counts.append(spark.range(5).count())])
    assert counts == [5]


def test_concurrent_actions_have_isolated_local_properties(spark):
    barrier = Barrier(3)

    def set_and_get_property(value: str) -> str:
        spark.sparkContext.setLocalProperty("evenbook.test", value)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("evenbook.test")

    assert run_concurrently(
        spark, [partial(set_and_get_property, value) for value in "abc"]
    ) == list("abc")

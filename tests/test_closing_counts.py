"""Check that counts over persisted tables scale out with data volume and remain exact."""

from pyspark.sql import functions as F

from evenbook.operators import skew
from evenbook.operators.hot_keys import TASK_ROWS_SETTING
from evenbook.reconcile import queries
from evenbook.reconcile.daily import DailyJob
from tests.support import (
    SMALL_TASKS_CONF,
    collect_row_counts,
    get_executed_plan,
    get_max_partition_share,
    settings,
)

MANY_TASKS_CONF = SMALL_TASKS_CONF | {
    TASK_ROWS_SETTING: "50",
    "spark.sql.shuffle.partitions": "16",
}


def run_with_small_count_tasks(spark, monkeypatch, query, data_dir):
    """Run the query with small tasks for its counts only, so that its daily runs stay fast."""
    original_conf = {key: spark.conf.get(key, None) for key in MANY_TASKS_CONF}
    original_commit = DailyJob.commit

    def commit_with_original_conf(*args):
        with settings(
            spark, {key: value or str(2**30) for key, value in original_conf.items()}
        ):
            return original_commit(*args)

    monkeypatch.setattr(DailyJob, "commit", commit_with_original_conf)
    with settings(spark, MANY_TASKS_CONF):
        return query(spark, data_dir)


def test_aggregate_by_key_is_exact_for_hot_and_null_keys(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 2) AS side",
        "IF(id < 1500, NULL, id % 700) AS number",
    )

    def count_by_key(df):
        return df.groupBy("side", "number").agg(F.count("*"))

    with settings(spark, MANY_TASKS_CONF):
        counts_df = skew.aggregate_by_key(skewed_df, ["side", "number"], count_by_key)
    assert "Union" in get_executed_plan(counts_df)
    assert (
        collect_row_counts(counts_df) == collect_row_counts(count_by_key(skewed_df))
        and get_max_partition_share(counts_df) < 0.15
    )


def test_rollback_id_counts_are_spread_across_partitions(spark, monkeypatch, small_dir):
    rollback_df = run_with_small_count_tasks(
        spark, monkeypatch, queries.roll_back_runs, small_dir
    )
    assert get_max_partition_share(rollback_df) < 0.15


def test_restart_id_counts_are_spread_across_partitions(spark, monkeypatch, small_dir):
    counts_df = run_with_small_count_tasks(
        spark, monkeypatch, queries.reconcile_day_restart, small_dir
    )
    assert get_max_partition_share(counts_df) < 0.15
    assert collect_row_counts(counts_df) == collect_row_counts(
        queries.reconcile_day_restart(spark, small_dir)
    )


def test_existing_table_pair_counts_are_spread_across_partitions(
    spark, monkeypatch, small_dir
):
    query = queries.reconcile_into_existing_tables
    counts_df = run_with_small_count_tasks(spark, monkeypatch, query, small_dir)
    assert get_max_partition_share(
        counts_df
    ) < 0.15 and "Join" not in get_executed_plan(counts_df)
    assert collect_row_counts(counts_df) == collect_row_counts(query(spark, small_dir))

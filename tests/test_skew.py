"""Test that skew-safe operators match native Spark and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenbook.operators.hot_keys import MIN_HOT_ROWS_SETTING, Limits, find_hot_keys
from evenbook.operators.ordered import (
    with_neighbours,
    with_position,
    with_running_total,
    zip_sides,
)
from evenbook.operators.skew import (
    salted_lookup_join,
    add_grid_salt,
    skew_join,
    with_group_totals,
)
from tests.support import (
    AQE_COALESCE_CONF,
    SMALL_TASKS_CONF,
    collect_row_counts,
    get_executed_plan,
    create_df,
    get_max_partition_share,
    settings,
)

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def keyed(spark, id_col, counts):
    """Create ``counts[key]`` rows per key in random order, numbered in column ``id_col``."""
    keys = [key for key, row_count in counts.items() for _ in range(row_count)]
    random.Random(0).shuffle(keys)
    return create_df(
        spark, f"key string, {id_col} int", [(key, n) for n, key in enumerate(keys)]
    )


def test_only_keys_that_fill_half_a_partition_are_hot(spark):
    df = keyed(
        spark, "n", {"hot": 200, "warm": 30, None: 200, **dict.fromkeys("abcdef", 10)}
    )
    (hot_keys,) = find_hot_keys(df, ["key"])
    assert set(collect_row_counts(df.filter(hot_keys.cover(["key"])), "key")) == {
        ("hot",)
    }


def test_hot_key_count_is_bounded_by_partition_count(spark):
    (hot_keys,) = find_hot_keys(spark.range(5000).selectExpr("id % 50 AS key"), ["key"])
    assert len(hot_keys.hashes) <= Limits.of(spark).max_hot_keys


def test_key_exceeding_task_size_is_hot_regardless_of_partition_count(spark):
    df = spark.range(30_000).selectExpr("IF(id < 1500, -1, id) AS key")
    with settings(spark, SMALL_TASKS_CONF):
        (hot_keys,) = find_hot_keys(df, ["key"])
    assert collect_row_counts(df.filter(hot_keys.cover(["key"]))) == {(-1,): 1_500}
    assert hot_keys.other_rows == 28_500


def test_sampling_detects_key_with_one_third_of_rows(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    with settings(spark, {MIN_HOT_ROWS_SETTING: "10000"}):
        (hot_keys,) = find_hot_keys(df, ["key"])
    assert collect_row_counts(df.filter(hot_keys.cover(["key"])).distinct()) == {
        (-1,): 1
    }


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_skew_join_matches_native_join(spark, how):
    left_df = keyed(
        spark, "l", {"both": 30, "left": 60, None: 60, "lopsided": 60, "a": 2, "b": 1}
    )
    right_df = keyed(
        spark, "r", {"both": 25, "right": 60, None: 5, "lopsided": 1, "a": 3, "c": 1}
    )
    left_df = left_df.union(left_df.filter("key = 'both'"))
    assert collect_row_counts(
        skew_join(left_df, right_df, ["key"], how)
    ) == collect_row_counts(left_df.join(right_df, ["key"], how))


def test_skew_join_spreads_hot_key_across_partitions(spark):
    left_df = keyed(spark, "l", {"hot": 60})
    right_df = keyed(spark, "r", {"hot": 60})
    with settings(spark, AQE_COALESCE_CONF):
        assert (
            get_max_partition_share(skew_join(left_df, right_df, ["key"], "full")) < 0.4
        )


def test_few_null_keys_do_not_trigger_grid_salting(spark):
    counts = {None: 15, **dict.fromkeys(map(str, range(400)), 1)}
    left_df = keyed(spark, "l", counts)
    right_df = keyed(spark, "r", counts)
    joined_df = skew_join(left_df, right_df, ["key"], "full")
    assert "Generate" not in get_executed_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        left_df.join(right_df, ["key"], "full")
    )


def test_grid_salt_is_deterministic_across_task_retries(spark):
    df = keyed(spark, "n", {"hot": 40}).selectExpr("*", "40 AS size")
    asc_df, desc_df = (
        df.sortWithinPartitions("n", ascending=ascending) for ascending in (True, False)
    )
    salted_rows = [
        collect_row_counts(add_grid_salt(sorted_df, "left", "size", "size"))
        for sorted_df in (asc_df, desc_df)
    ]
    assert salted_rows[0] == salted_rows[1]


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_skew_join_matches_hot_keys_of_different_types(spark, how):
    left_df = spark.range(90).selectExpr("int(id % 2) AS key")
    right_df = spark.range(1, 4).selectExpr("bigint(id) AS key")
    assert collect_row_counts(skew_join(left_df, right_df, ["key"], how)) == {(1,): 45}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_native_join(spark, how):
    df = keyed(spark, "n", {"known": 60, "unknown": 60, None: 60, "a": 2, "b": 1})
    lookup_df = keyed(spark, "value", {"known": 1, None: 1, "a": 1, "c": 1})
    assert collect_row_counts(
        salted_lookup_join(df, lookup_df, ["key"], how)
    ) == collect_row_counts(df.join(lookup_df, ["key"], how))


@pytest.mark.parametrize("key", ["hot", None])
def test_salted_lookup_join_spreads_hot_or_null_key_across_partitions(spark, key):
    df = keyed(spark, "n", {key: 400})
    lookup_df = keyed(spark, "value", {"hot": 1})
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_max_partition_share(salted_lookup_join(df, lookup_df, ["key"], "left"))
            < 0.6
        )


def test_group_totals_are_added_to_every_row_without_partition_skew(spark):
    df = keyed(spark, "n", {"hot": 300, None: 40, "a": 2})
    totals_df = with_group_totals(df, ["key"], {"size": F.count("*")})
    assert collect_row_counts(totals_df, "key", "size") == {
        ("hot", 300): 300,
        (None, None): 40,
        ("a", 2): 2,
    }
    assert get_max_partition_share(totals_df.filter("size = 300")) < 0.5


def test_running_total_matches_native_window(spark):
    df = keyed(spark, "n", {"hot": 200, "also hot": 90, "a": 3, "b": 1})
    expected_df = df.withColumn(
        "total", F.sum("n").over(Window.partitionBy("key").orderBy("n"))
    )
    actual_df = with_running_total(df, ["key"], ["n"], F.col("n"), "total")
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_with_position_deduplicates_rows(spark):
    df = keyed(spark, "n", {"hot": 100, "a": 3})
    expected_df = df.withColumn(
        "position", F.rank().over(Window.partitionBy("key").orderBy("n"))
    )
    assert collect_row_counts(
        with_position(df.union(df), ["key"], ["n"], distinct=True)
    ) == collect_row_counts(expected_df)


def test_neighbours_are_found_across_all_null_slices(spark):
    non_null_values = [0, 1, 2, 150, 199]
    rows = [("hot", n, n if n in non_null_values else None) for n in range(200)]
    neighbour_options = {
        "before": {"earlier": "value"},
        "after": {"later": "value"},
        "depth": 2,
    }
    rows = create_df(spark, "key string, n int, value int", rows)
    for result in with_neighbours(rows, ["key"], ["n"], **neighbour_options).collect():
        assert (
            result.earlier
            == [value for value in reversed(non_null_values) if value < result.n][:2]
        )
        assert (
            result.later == [value for value in non_null_values if value > result.n][:2]
        )


def test_zip_sides_pairs_by_position_and_keeps_unmatched_rows(spark):
    df = create_df(
        spark, "key string, n int", [("hot", n) for n in range(90)] + [("a", 0)]
    )
    side_columns = {"first": {"one": "n"}, "second": {"other": "n"}}
    zipped_df = zip_sides(df, ["key"], ["n"], F.col("n") < 40, **side_columns)
    expected = {("hot", n if n < 40 else None, 40 + n) for n in range(50)} | {
        ("a", 0, None)
    }
    assert collect_row_counts(zipped_df) == dict.fromkeys(expected, 1)


def test_zip_sides_shuffles_non_skewed_groups_once(spark):
    df = keyed(spark, "n", dict.fromkeys("abcdef", 2))
    side_columns = {"first": {"one": "n"}, "second": {"other": "n"}}
    zipped_df = zip_sides(
        df, ["key"], ["n"], F.col("n") < 6, distinct=True, **side_columns
    )
    assert get_executed_plan(zipped_df).count("- Exchange ") == 1

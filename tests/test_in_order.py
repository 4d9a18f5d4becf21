"""Tests that exact one-to-one matching keeps partitions small as the ledgers grow."""

from pyspark.sql import functions as F

from evenbook.matching.in_order import one_to_one
from evenbook.sources.ledgers import LEFT, RIGHT
from tests.support import (
    SMALL_TASKS_CONF,
    collect_row_counts,
    row,
    settings,
    create_stacked_df,
)


def test_one_to_one_balances_rows_across_partitions(spark):
    template_df = create_stacked_df(
        spark, row(LEFT, 1, "A", 5), row(RIGHT, 1, "A", 5)
    ).drop("id", "card")
    cards_df = spark.range(10_000).selectExpr(
        "id", "string(id) card", "timestamp(id) recorded_at"
    )
    with settings(spark, SMALL_TASKS_CONF):
        pairs_df = one_to_one(cards_df.crossJoin(template_df)).filter(
            "left_id = right_id"
        )
        pairs_per_partition = collect_row_counts(
            pairs_df.select(F.spark_partition_id())
        )
    assert (
        pairs_per_partition.total() == 10_000
        and 2 * max(pairs_per_partition.values()) < 1_250
    )

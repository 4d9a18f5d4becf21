"""Test that pair-building joins are partitioned according to their output row count."""

from pyspark.sql import functions as F

from evenbook.operators.hot_keys import TASK_ROWS_SETTING
from evenbook.reconcile import cascade
from evenbook.reconcile.passes import EXACT_PASS, LEFT_RIGHT
from tests.support import collect_row_counts, row, settings, create_stacked_df


def test_partition_count_scales_with_pairs_per_task(spark):
    rows = [
        row(ledger, n, f"card {n // 2}", 5) for ledger in LEFT_RIGHT for n in range(400)
    ]
    marked_df = cascade.run_cascade(create_stacked_df(spark, *rows), [EXACT_PASS])

    def count_pairs_by_partition(rows_per_task):
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": "50", TASK_ROWS_SETTING: rows_per_task},
        ):
            pairs_df = cascade.build_pairs_by_ledgers(marked_df, [EXACT_PASS])[
                LEFT_RIGHT
            ]
            return collect_row_counts(pairs_df.select(F.spark_partition_id()))

    large_partitions = count_pairs_by_partition("200000")
    small_partitions = count_pairs_by_partition("10")
    assert large_partitions.total() == small_partitions.total() == 800
    assert (
        len(large_partitions) <= spark.sparkContext.defaultParallelism
        and len(small_partitions) > 40
    )

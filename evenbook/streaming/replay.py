"""Backfill by replaying stored tables through a streaming job."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import resolve_hadoop_path, new_scratch_path
from evenbook.sources.ledgers import read_table


def replay(
    spark: SparkSession,
    data_dir: str,
    table_columns: Mapping[str, Sequence[str]],
    start_job: Callable[[str], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay the selected columns of each table in several deliveries, in arbitrary row order.

    ``start_job`` receives the landing directory. The job is started after each delivery and runs to
    completion, so every batch after the first resumes from the job's checkpoint.
    """
    staging_dir = new_scratch_path(spark, "deliveries")
    landing_dir = new_scratch_path(spark, "landing")

    def stage_table(table: str) -> None:
        df = read_table(spark, data_dir, table).select(*table_columns[table])
        with_delivery = df.withColumn(
            "delivery", F.monotonically_increasing_id() % num_deliveries
        )
        # The empty file triggers a first batch, so the job creates its tables even with no input.
        writes = [
            partial(
                with_delivery.write.parquet,
                f"{staging_dir}/{table}",
                partitionBy="delivery",
            ),
            partial(df.limit(0).write.parquet, f"{landing_dir}/{table}"),
        ]
        run_concurrently(spark, writes)

    run_concurrently(spark, [partial(stage_table, table) for table in table_columns])
    for delivery in range(num_deliveries):
        for table in table_columns:
            _move_to_landing(
                spark,
                f"{staging_dir}/{table}/delivery={delivery}",
                f"{landing_dir}/{table}/{delivery}",
            )
        start_job(landing_dir).awaitTermination()


def _move_to_landing(spark: SparkSession, delivery_dir: str, target_dir: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, delivery_dir)
    if file_system.exists(source_path) and not file_system.rename(
        source_path, resolve_hadoop_path(spark, target_dir)[1]
    ):
        raise OSError(f"Cannot move {delivery_dir} to {target_dir}")

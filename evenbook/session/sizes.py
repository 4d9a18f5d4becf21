"""DataFrame size estimates from plan statistics, without running a job."""

from pyspark.sql import DataFrame

from evenbook.session.settings import get_shuffle_partitions

_MIN_PARTITION_BYTES = 2**18
_MAX_PARTITION_BYTES = 2**24


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the file-based size estimate Spark uses to plan broadcasts (very large if unknown)."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count that uses all cores without creating very small tasks."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, size_bytes // _MAX_PARTITION_BYTES
    )
    return max(
        1,
        min(
            target_partitions,
            size_bytes // _MIN_PARTITION_BYTES,
            get_shuffle_partitions(spark),
        ),
    )

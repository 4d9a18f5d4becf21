"""Detect hot keys: keys with too many rows for a single task.

Hot keys are identified from a small sample. The sample only selects the execution strategy for
each key. Every strategy is exact, so results never depend on the sample.

A key is hot if it would fill half a shuffle partition on its own, or exceeds the per-task row
limit. There are therefore at most two hot keys per partition that the data needs. This bounds both
the data collected to the driver here and the per-key summaries that other operators broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.session.settings import get_shuffle_partitions
from evenbook.session.sizes import estimate_size_bytes

# The SQL expressions that make up a key, usually column names.
Key = Sequence[str]

MIN_HOT_ROWS_SETTING = "spark.evenbook.minHotRows"
SMALL_INPUT_SETTING = "spark.evenbook.smallInputBytes"
TASK_ROWS_SETTING = "spark.evenbook.rowsPerTask"
_DEFAULT_SETTINGS = {
    MIN_HOT_ROWS_SETTING: 10_000,
    SMALL_INPUT_SETTING: 16 * 2**20,
    TASK_ROWS_SETTING: 200_000,
}
_MIN_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_BLOCKS_PER_HOT_KEY = 10


@dataclass(frozen=True)
class Limits:
    """Skew thresholds and task size limits derived from the session configuration."""

    min_hot_rows: int
    small_input_bytes: int
    task_rows: int
    partitions: int

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from a session's configuration."""
        settings = [
            int(spark.conf.get(name, str(default)))
            for name, default in _DEFAULT_SETTINGS.items()
        ]
        return cls(*settings, get_shuffle_partitions(spark))

    @property
    def fraction(self) -> float:
        """The fraction of rows to sample."""
        return min(1.0, _MIN_SAMPLED_ROWS_PER_HOT_KEY / self.min_hot_rows)

    @property
    def max_hot_keys(self) -> int:
        """The maximum number of keys that can each fill half a partition."""
        return 2 * self.partitions

    @property
    def block_rows(self) -> int:
        """The target number of rows per side in one grid cell of a many-to-many join."""
        return max(1, self.min_hot_rows // _MIN_BLOCKS_PER_HOT_KEY)

    @property
    def max_blocks(self) -> int:
        """The maximum number of blocks per key, enough to fill all partitions evenly."""
        return 4 * self.partitions


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a key's hot values. Falsy if there are none.

    ``other_rows`` is the estimated row count for all other values, or 0 if it is negligible.
    """

    hashes: tuple[int, ...] = ()
    other_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def cover(self, key: Key) -> Column:
        """Return a predicate that matches rows with a hot key."""
        hashes_sql = ", ".join(map(str, self.hashes))
        return F.expr(f"{_hash(key)} IN ({hashes_sql})" if self else "false")

    def partition_others(
        self, non_hot_df: DataFrame, *columns: str | Column
    ) -> DataFrame:
        """Repartition the non-hot rows, scaling the partition count with their estimated number.

        Spark sizes tasks by compressed input, but each sort and aggregation in a stage holds all
        of the task's rows in memory. An explicit count stops AQE from coalescing the partitions.
        """
        spark = non_hot_df.sparkSession
        num_tasks = math.ceil(self.other_rows / Limits.of(spark).task_rows)
        if num_tasks <= 1:
            return non_hot_df.repartition(*columns)
        num_cores = spark.sparkContext.defaultParallelism
        return non_hot_df.repartition(
            num_cores * math.ceil(num_tasks / num_cores), *columns
        )


def is_complete(key: Key) -> Column:
    """Return a predicate that matches rows whose key columns are all non-null."""
    return F.expr(" AND ".join(f"{expr} IS NOT NULL" for expr in key))


def find_hot_keys(frame: DataFrame, *keys: Key) -> list[HotKeys]:
    """Find the hot values of each key, reporting none if the input fits in a single task.

    The size estimate is based on compressed files. For a materialized DataFrame that may consist
    mostly of duplicates of one row, use :func:`sample_hot_keys`.
    """
    if estimate_size_bytes(frame) < Limits.of(frame.sparkSession).small_input_bytes:
        return [HotKeys() for _ in keys]
    return sample_hot_keys(frame, *keys)


def sample_hot_keys(frame: DataFrame, *keys: Key) -> list[HotKeys]:
    """Find the hot values of each key in one sampling job, ignoring keys that contain a null."""
    limits = Limits.of(frame.sparkSession)
    hashes = [F.when(is_complete(key), F.expr(_hash(key))) for key in keys]
    # An extra constant key counts the whole sample, giving the total to compare other keys with.
    total_key = F.lit(0).cast("long")
    key_counts = (
        frame.sample(limits.fraction, seed=0)
        .select(F.posexplode(F.array(*hashes, total_key)).alias("key_no", "hash"))
        .dropna()
        .groupBy("key_no", "hash")
        .agg((F.count("*") / limits.fraction).alias("rows"))
    )
    hot_counts = key_counts.filter(
        F.col("rows") >= _hot_key_threshold(key_counts, limits)
    ).collect()
    total_rows = max((row.rows for row in hot_counts), default=0)
    counts_by_key = [
        {row.hash: row.rows for row in hot_counts if row.key_no == key_no}
        for key_no in range(len(keys))
    ]
    return [
        HotKeys(tuple(sorted(counts)), round(total_rows - sum(counts.values())))
        for counts in counts_by_key
    ]


def find_hot_join_keys(keys: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find hot join keys by estimated cost: input rows plus output pairs.

    ``keys`` holds the join keys of both sides and ``_is_left``. Small inputs are sampled too,
    because a few rows can produce many pairs. A key that contains a null produces none.
    """
    limits = Limits.of(keys.sparkSession)
    sample = keys.sample(limits.fraction, seed=0)
    left_rows = F.col("_left_rows") / limits.fraction
    right_rows = F.col("_right_rows") / limits.fraction
    # The null hash counts the whole input, giving the total to compare each key with.
    hashed = sample.selectExpr("*", f"explode(array({_hash(on)}, NULL)) AS _hash")
    can_match = F.col("_hash").isNotNull() & is_complete(on)
    hashed = hashed.select(
        "_is_left", F.col("_hash").alias("hash"), can_match.alias("pairable")
    )
    key_counts = count_rows_per_side(hashed, "hash", "pairable").withColumn(
        "rows", left_rows + right_rows
    )
    cost = F.col("rows") + F.when(F.col("pairable"), left_rows * right_rows).otherwise(
        0
    )
    top_keys = (
        key_counts.filter(F.greatest(left_rows, right_rows) > limits.block_rows)
        .filter(cost >= _hot_key_threshold(key_counts, limits))
        .orderBy(cost.desc())
        .take(limits.max_hot_keys + 1)
    )
    return HotKeys(tuple(sorted(row.hash for row in top_keys if row.hash is not None)))


def count_rows_per_side(keys: DataFrame, *group_by: str) -> DataFrame:
    """Count ``_left_rows`` and ``_right_rows`` per group, using the ``_is_left`` flag."""
    return keys.groupBy(*group_by).agg(
        F.expr("count_if(_is_left) AS _left_rows"),
        F.expr("count_if(NOT _is_left) AS _right_rows"),
    )


def _hot_key_threshold(key_counts: DataFrame, limits: Limits) -> Column:
    """Return the minimum row count of a hot key, taking the largest ``rows`` as the input total."""
    total_rows = key_counts.agg(F.max("rows")).scalar()
    threshold = F.least(total_rows / limits.max_hot_keys, F.lit(limits.task_rows))
    return F.greatest(F.lit(limits.min_hot_rows), threshold)


def _hash(key: Key) -> str:
    return f"xxhash64({', '.join(key)})"

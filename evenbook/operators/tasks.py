"""Run Python functions on executors for the few steps that cannot be expressed relationally."""

import math
import sys
from collections.abc import Callable, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.session.sizes import estimate_partition_count

Helper = TypeVar("Helper", bound=Callable)

_ROWS_PER_BATCH = 100_000


def runs_in_tasks(helper: Helper) -> Helper:
    """Register a function's module for pickling by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    return helper


def apply_to_group_batches(
    df: DataFrame,
    group_by: Sequence[str],
    helper: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``helper`` to batches of whole groups to avoid the overhead of a call per small group.

    The caller must bound the group size. ``df`` is counted first, so materialize it beforehand.
    """
    num_partitions = estimate_partition_count(df)
    num_batches = max(4 * num_partitions, math.ceil(df.count() / _ROWS_PER_BATCH))
    return (
        df.withColumn("_bundle", F.pmod(F.xxhash64(*group_by), F.lit(num_batches)))
        .repartition(num_partitions, "_bundle")
        .groupBy("_bundle")
        .applyInArrow(lambda batch: helper(batch), schema)
    )

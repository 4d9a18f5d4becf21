"""Quantile sketches stored as DataFrames of value counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Sketches merge by summing counts, so results are
independent of partitioning and stored sketches can be updated incrementally. Quantile estimates
have at most 1% relative error; values spanning twelve orders of magnitude need 1,400 buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_keys: Sequence[str], value: Column) -> DataFrame:
    """Count non-negative values per group and ``bucket`` as ``n``. Zeros go in the null bucket."""
    bucket = F.when(value > 0, F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value)))
    return df.groupBy(*group_keys, bucket.alias("bucket")).agg(F.count("*").alias("n"))


def merge(sketches: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values for ``group_keys``."""
    return sketches.groupBy(*group_keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and a quantile column per named probability in [0, 1]."""
    group_window = Window.partitionBy(*group_keys)
    bucket_value = F.zeroifnull(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_counts = sketches.withColumns(
        {
            "reached": F.sum("n").over(
                group_window.orderBy(F.asc_nulls_first("bucket"))
            ),
            "total": F.sum("n").over(group_window),
        }
    )
    quantile_columns = [
        F.min(
            F.when(F.col("reached") >= probability * F.col("total"), bucket_value)
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n"), *quantile_columns
    )

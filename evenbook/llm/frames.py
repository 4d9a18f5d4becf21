"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from evenbook.session.scratch import materialize

_SIEVE_WORDS = 2**20


def materialize_with_row_id(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add a unique row id and materialize the result, so ids stay stable after executor loss."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def split_by_candidate_keys(
    df: DataFrame, key: str, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``wanted`` and the rest.

    This prefilters joins that involve only a subset of the texts. Membership is tested with a
    single-hash Bloom filter, capped at 2**20 words regardless of key count so it can be broadcast.
    As the filter fills up, the first DataFrame contains more false positives.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap_df = materialize(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_set).select(*df.columns), joined_df.filter(
        ~is_set
    ).select(*df.columns)


def with_start_offset(
    df: DataFrame, order_by: Sequence[str | Column], size: Column
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` under the total ordering ``order_by``.

    Each range partition is summed in its own task. Only the partition totals, one row per shuffle
    partition, are moved to a single task. ``df`` is read twice, so materialize it first.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.sum(size).alias("_total"))
        .select(
            "_range",
            sum_preceding(F.col("_total"), Window.orderBy("_range")).alias("_offset"),
        )
    )
    local_offset = sum_preceding(size, Window.partitionBy("_range").orderBy(*order_by))
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (F.col("_offset") + local_offset).alias("start")
    )

"""Skew-aware joins and aggregations that spread hot keys over many tasks.

Spark's built-in skew handling does not cover windows, full joins or joins to an aggregate, and it
misses keys with small input but large output. Everything broadcast here has one row per hot key,
and :mod:`evenbook.operators.hot_keys` bounds the number of hot keys.

Sampling requires an extra scan of the input, so materialize expensive inputs first.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from evenbook.functions.names import column, quote
from evenbook.operators.hot_keys import (
    HotKeys,
    Limits,
    count_rows_per_side,
    find_hot_join_keys,
    find_hot_keys,
    is_complete,
)
from evenbook.session.scratch import materialize

GRID_CELL_COLUMNS = ("_left_block", "_right_block")


def with_group_totals(
    df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row, or null where the group key contains a null.

    Non-hot groups use a window. Totals for hot groups are computed with partial aggregation and
    broadcast, so their rows are never shuffled.
    """

    def add_window_totals(rows: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by)
        has_complete_key = is_complete(group_by)
        return rows.withColumns(
            {
                name: F.when(has_complete_key, total.over(window))
                for name, total in totals.items()
            }
        )

    if hot is None:
        (hot,) = find_hot_keys(df, group_by)
    if not hot:
        salted = df.withColumn(
            "_salt", F.when(~is_complete(group_by), F.expr(_row_salt_sql(df)))
        )
        return add_window_totals(salted, *group_by, "_salt").drop("_salt")

    materialized = materialize(df)
    use_window = is_complete(group_by) & ~hot.cover(group_by)
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    hot_totals = (
        materialized.filter(hot.cover(group_by)).groupBy(*group_by).agg(*agg_exprs)
    )
    hot_or_null_df = materialized.filter(~use_window).join(
        F.broadcast(hot_totals), list(group_by), "left"
    )
    return add_window_totals(materialized.filter(use_window), *group_by).unionByName(
        hot_or_null_df
    )


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``key``, for a nearly unique key.

    Spark would partially aggregate each scanned file, holding all its keys in memory for almost
    no reduction. Instead, rows are shuffled first, into partitions sized by row count and capped
    at the session's shuffle partition count. Only hot keys are aggregated map-side. Null is
    treated as a regular key value.
    """
    spark = df.sparkSession
    limits = Limits.of(df.sparkSession)
    (hot,) = find_hot_keys(df, [f"struct({', '.join(key)})"])
    required_tasks = math.ceil(hot.other_rows / limits.task_rows)
    if required_tasks <= 1:
        return aggregate(df)
    num_partitions = min(
        max(required_tasks, spark.sparkContext.defaultParallelism), limits.partitions
    )
    non_hot_result = aggregate(
        df.filter(~hot.cover(key)).repartition(num_partitions, *key)
    )
    return (
        non_hot_result.unionByName(aggregate(df.filter(hot.cover(key))))
        if hot
        else non_hot_result
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is inner, left, semi or anti.

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt value.
    Keys that contain a null never match, but are salted in the same way. For semi and anti joins,
    the lookup table may have duplicate keys. Join key types must be the same on both sides.
    """
    on = list(on)
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*on).distinct()
    if hot is None:
        # A struct is never null, so keys that contain a null are counted too.
        (hot,) = find_hot_keys(df, [f"struct({', '.join(on)})"])
    if not hot:
        return df.join(lookup_df, on, how)
    num_salts = F.when(hot.cover(on), Limits.of(df.sparkSession).max_blocks).otherwise(
        1
    )
    salted = df.withColumn(
        "_lane", F.pmod(F.expr(_row_salt_sql(df)), num_salts).cast("int")
    )
    replicated = lookup_df.dropna(subset=on).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting keys that are hot on either or both sides.

    ``how`` is inner, left, right, full, semi or anti.
    """
    on = list(on)
    keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    if how in ("semi", "anti"):
        key_casts = {name: F.col(name).cast(keys.schema[name].dataType) for name in on}
        return salted_lookup_join(
            left.withColumns(key_casts), right.withColumns(key_casts), on, how
        )
    hot = find_hot_join_keys(keys, on)
    if not hot:
        return left.join(right, on, how)

    key_counts = materialize(count_rows_per_side(keys.filter(hot.cover(on)), *on))
    left_rows = F.col("_left_rows")
    right_rows = F.col("_right_rows")
    can_match = is_complete(on) & (left_rows > 0) & (right_rows > 0)
    key_counts = key_counts.select(
        F.struct(*on).alias("_hot"),
        "_left_rows",
        "_right_rows",
        F.when(can_match, left_rows).alias("_left_partners"),
        F.when(can_match, right_rows).alias("_right_partners"),
    )
    same_key = [F.col(name).eqNullSafe(F.col("_hot")[name]) for name in on]
    salted_key = [*on, *GRID_CELL_COLUMNS]

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = df.join(F.broadcast(key_counts), same_key, "left")
        salted = add_grid_salt(
            with_counts, side, f"_{side}_rows", f"_{other_side}_partners"
        )
        has_match = F.col(f"_{other_side}_partners").isNotNull().alias(f"_{side}_pairs")
        salted = salted.select(*map(column, df.columns), *GRID_CELL_COLUMNS, has_match)
        # An explicit count stops AQE from coalescing partitions that only grow during the join.
        return salted.repartition(Limits.of(df.sparkSession).partitions, *salted_key)

    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_key, how
    )
    if how != "inner":
        # Drop spurious outer rows: a row with matches can land in a cell whose other side is empty.
        unmatched_in_cell = (
            F.col("_left_pairs").isNull() | F.col("_right_pairs").isNull()
        )
        joined = joined.filter(
            ~(unmatched_in_cell & F.coalesce("_left_pairs", "_right_pairs"))
        )
    return joined.drop(*GRID_CELL_COLUMNS, "_left_pairs", "_right_pairs")


def add_grid_salt(
    df: DataFrame, side: str, count_column: str, other_count_column: str
) -> DataFrame:
    """Add the :data:`GRID_CELL_COLUMNS` salts that spread a key's join output over many tasks.

    Each side of a key is split into blocks based on its row count, read from the two count
    columns. A row from ``side`` (left or right) is assigned to one block of that side and
    replicated to every block of the other, so each pair is joined in exactly one grid cell. Small
    keys and null row counts get one cell and no replication. Spark's size estimate ignores the
    replication, so a sort-merge hint keeps the result from being broadcast.
    """
    limits = Limits.of(df.sparkSession)

    def num_blocks_sql(row_count: str) -> str:
        return f"int(least(greatest(ceil({row_count} / {limits.block_rows}), 1), {limits.max_blocks}))"

    own_block, other_block = (
        GRID_CELL_COLUMNS if side == "left" else reversed(GRID_CELL_COLUMNS)
    )
    return (
        df.selectExpr(
            "*",
            f"int(pmod({_row_salt_sql(df)}, {num_blocks_sql(count_column)})) AS {own_block}",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, {num_blocks_sql(other_count_column)} - 1)) AS {other_block}",
        )
        .hint("merge")
    )


def _row_salt_sql(df: DataFrame) -> str:
    """Return SQL for a uniformly distributed per-row salt that is stable across task retries.

    The partition id distinguishes duplicate rows, provided they are in different partitions.
    """
    hashable_columns = [
        quote(field.name) for field in df.schema if _is_hashable(field.dataType)
    ]
    return f"xxhash64(spark_partition_id(), {', '.join(hashable_columns)})"


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)

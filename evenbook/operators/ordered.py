"""Skew-aware ordered window functions that spread hot groups over multiple tasks.

Non-hot groups use a plain window. A hot group is range-partitioned into consecutive slices, the
window runs per slice, and values needed across slices come from a summary with one row per slice.
The summary has at most four rows per shuffle partition plus one per hot group, so it is small
enough to broadcast.

In every function, the ``group_by`` columns must be non-null and ``order_by`` must be unique within
a group. With ``distinct``, duplicate rows are allowed and are removed without an extra shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from evenbook.operators.hot_keys import find_hot_keys
from evenbook.session.scratch import materialize
from evenbook.session.sizes import estimate_partition_count

_SLICE_COLUMN = "_slice"
# Slices are hash-partitioned across tasks, which only balances if each task gets several.
_SLICES_PER_PARTITION = 4


class _SkewSplit(NamedTuple):
    """Non-hot rows partitioned by group, and hot rows (if any) tagged with a slice id."""

    ordinary: DataFrame
    sliced: DataFrame | None


class _NeighbourLookup(NamedTuple):
    """An output column, its source column, and the window function (``way``): lag or lead."""

    name: str
    source: str
    way: str


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_total(
        df, group_by, order_by, F.lit(1), "position", distinct=distinct
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add a running total of a non-null ``value`` within each group, including the current row."""
    skew_split = _split_by_group_size(df, group_by, order_by, distinct)
    return reduce(
        DataFrame.unionByName,
        _compute_running_totals(skew_split, group_by, order_by, value, name),
    )


def zip_sides(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    is_first: Column,
    *,
    first: Mapping[str, str],
    second: Mapping[str, str],
    distinct: bool = False,
) -> DataFrame:
    """Pair the rows of two sides by row number within each group.

    ``is_first`` is true for rows of the first side. ``first`` and ``second`` map output columns to
    that side's source columns. The outputs are null where a side has no row at that position.
    """
    skew_split = _split_by_group_size(
        df.withColumn("_first", is_first), group_by, ["_first", *order_by], distinct
    )
    numbered = _compute_running_totals(
        skew_split, [*group_by, "_first"], order_by, F.lit(1), "_position"
    )
    agg_exprs = [
        F.max(F.when(F.col("_first") == side_flag, F.col(source))).alias(name)
        for side_flag, columns in ((True, first), (False, second))
        for name, source in columns.items()
    ]
    zipped = [rows.groupBy(*group_by, "_position").agg(*agg_exprs) for rows in numbered]
    return reduce(DataFrame.unionByName, zipped).drop("_position")


def with_neighbours(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    depth: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Add a column's nearest non-null values from the preceding or following rows of each group.

    ``before`` and ``after`` map output columns to source columns. Each output is an array of up
    to ``depth`` values, nearest first, excluding the current row.
    """
    lookups = [
        _NeighbourLookup(name, source, "lag") for name, source in (before or {}).items()
    ]
    lookups += [
        _NeighbourLookup(name, source, "lead") for name, source in (after or {}).items()
    ]

    def apply_lookups(rows: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return rows.withColumns(
            {
                lookup.name: _nearest_values(lookup.source, lookup.way, depth, window)
                for lookup in lookups
            }
        )

    non_hot_df, sliced_df = _split_by_group_size(df, group_by, order_by, distinct)
    result = apply_lookups(non_hot_df, *group_by)
    if sliced_df is None:
        return result
    hot_df = apply_lookups(sliced_df, *group_by, _SLICE_COLUMN)
    return result.unionByName(
        _fill_cross_slice_neighbours(hot_df, group_by, order_by, lookups, depth)
    )


def _fill_cross_slice_neighbours(
    hot_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    lookups: list[_NeighbourLookup],
    depth: int,
) -> DataFrame:
    """Extend the neighbours found within each slice with boundary values from the other slices."""

    def get_boundary_values(lookup: _NeighbourLookup) -> Column:
        including_current = F.slice(
            F.array_compact(F.concat(F.array(lookup.source), lookup.name)), 1, depth
        )
        values = (F.max_by if lookup.way == "lag" else F.min_by)(
            including_current, F.struct(*order_by)
        )
        return F.when(F.size(values) > 0, values).alias(lookup.name)

    slice_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    adjacent_values = [
        F.flatten(_nearest_values(name, func_name, depth, slice_window)).alias(name)
        for name, _, func_name in lookups
    ]
    slice_summary = (
        hot_df.groupBy(*group_by, _SLICE_COLUMN)
        .agg(*map(get_boundary_values, lookups))
        .select(*group_by, _SLICE_COLUMN, F.struct(*adjacent_values).alias("_outside"))
    )
    filled = {
        name: F.slice(F.concat(name, f"_outside.{name}"), 1, depth)
        for name, _, _ in lookups
    }
    joined = hot_df.join(F.broadcast(slice_summary), [*group_by, _SLICE_COLUMN])
    return joined.withColumns(filled).drop(_SLICE_COLUMN, "_outside")


def _nearest_values(
    source: str, func_name: str, depth: int, window: WindowSpec
) -> Column:
    offset_exprs = [
        F.expr(f"{func_name}({source}, {offset}) IGNORE NULLS")
        for offset in range(1, depth + 1)
    ]
    return F.array_compact(F.array(*[expr.over(window) for expr in offset_exprs]))


def _compute_running_totals(
    skew_split: _SkewSplit,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> list[DataFrame]:
    """Add running totals to the non-hot and hot rows separately, preserving their partitioning."""

    def add_running_total(rows: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumn(name, F.sum(value).over(cumulative_window))

    non_hot_df = add_running_total(skew_split.ordinary, *group_by)
    if skew_split.sliced is None:
        return [non_hot_df]

    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        skew_split.sliced.groupBy(*group_by, _SLICE_COLUMN)
        .agg(F.sum(value).alias("_total"))
        .select(
            *group_by,
            _SLICE_COLUMN,
            F.zeroifnull(F.sum("_total").over(preceding_slices)).alias("_offset"),
        )
    )
    adjusted_total = (F.col(name) + F.col("_offset")).cast(
        non_hot_df.schema[name].dataType
    )
    hot_df = add_running_total(skew_split.sliced, *group_by, _SLICE_COLUMN).join(
        F.broadcast(offsets), [*group_by, _SLICE_COLUMN]
    )
    return [
        non_hot_df,
        hot_df.withColumn(name, adjusted_total).drop(_SLICE_COLUMN, "_offset"),
    ]


def _split_by_group_size(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], distinct: bool
) -> _SkewSplit:
    (hot,) = find_hot_keys(df, group_by)
    non_hot_df = hot.partition_others(df.filter(~hot.cover(group_by)), *group_by)
    hot_df = df.filter(hot.cover(group_by))
    if distinct:
        non_hot_df = non_hot_df.distinct()
        hot_df = hot_df.distinct()
    if not hot:
        return _SkewSplit(non_hot_df, None)
    # Every query resamples the range boundaries, so materialize the slices to keep them stable.
    num_slices = _SLICES_PER_PARTITION * estimate_partition_count(df)
    range_partitioned = hot_df.repartitionByRange(num_slices, *group_by, *order_by)
    return _SkewSplit(
        non_hot_df,
        materialize(
            range_partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        ),
    )

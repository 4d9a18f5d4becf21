"""Relational operators used to build jobs: filter, merge (union) and join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.functions.names import column
from evenbook.operators.skew import skew_join

Condition = str | Column
JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti")


def apply_filters(df: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    """Return the rows that satisfy every condition, each given as a SQL string or Column."""
    for condition in conditions:
        df = df.filter(condition)
    return df


def build_filter_condition(conditions: Sequence[Condition]) -> Column:
    """Build a predicate that is true for rows :func:`apply_filters` keeps and false otherwise."""
    all_passed = F.lit(True)
    for condition in reversed(conditions):
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        all_passed = F.when(predicate, all_passed).otherwise(False)
    return all_passed


def audit_filters(df: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    """Return ``filter_no``, ``rows_before`` and ``rows_after`` per chained filter, in one scan."""
    if not conditions:
        raise ValueError("There is no filter to audit")
    num_passed = F.lit(len(conditions))
    for index, condition in reversed(list(enumerate(conditions))):
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        num_passed = F.when(predicate, num_passed).otherwise(index)
    filter_stats = [
        F.struct(
            F.lit(filter_no).alias("filter_no"),
            F.count_if(F.col("passed") >= filter_no - 1).alias("rows_before"),
            F.count_if(F.col("passed") >= filter_no).alias("rows_after"),
        )
        for filter_no in range(1, len(conditions) + 1)
    ]
    counts = df.select(num_passed.alias("passed")).agg(
        F.array(*filter_stats).alias("steps")
    )
    return counts.select(F.inline("steps"))


def project(
    df: DataFrame,
    target_columns: Sequence[str],
    mapping: Mapping[str, str | Column | None],
) -> DataFrame:
    """Select each target column from its mapped column or expression; ``None`` maps to null."""
    unmapped = [name for name in target_columns if name not in mapping]
    if unmapped:
        raise ValueError(f"No source is given for the columns {unmapped}")
    sources = {
        name: F.lit(None) if mapping[name] is None else mapping[name]
        for name in target_columns
    }
    return df.select(*[column(source).alias(name) for name, source in sources.items()])


def merge(
    target_columns: Sequence[str],
    sources: Sequence[tuple[DataFrame, Mapping[str, str | Column | None]]],
) -> DataFrame:
    """Project each source onto ``target_columns`` with its own mapping and union all the rows."""
    if not sources:
        raise ValueError("A merge needs at least one source")
    projected = [project(df, target_columns, mapping) for df, mapping in sources]
    return reduce(DataFrame.union, projected)


def join_prefixed(
    left: DataFrame,
    right: DataFrame,
    prefixes: tuple[str, str],
    on: Sequence[tuple[str, str]],
    how: str = "full",
) -> DataFrame:
    """Join on column pairs and rename every column ``<prefix>_<name>``. Null keys never match."""
    if how not in JOIN_TYPES:
        raise ValueError(f"Unknown join type {how!r}; use one of {JOIN_TYPES}")
    if not on:
        raise ValueError("A join needs at least one pair of columns")
    if prefixes[0].lower() == prefixes[1].lower():
        raise ValueError(f"Both sides of the join are called {prefixes[0]}")
    join_keys = [f"_key_{index}" for index in range(len(on))]
    sides = [
        df.select(
            *[column(name).alias(f"{prefix}_{name}") for name in df.columns],
            *[
                column(name).alias(key)
                for name, key in zip(key_columns, join_keys, strict=True)
            ],
        )
        for df, prefix, key_columns in zip(
            (left, right), prefixes, zip(*on), strict=True
        )
    ]
    return skew_join(*sides, join_keys, how).drop(*join_keys)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each named DataFrame, in one job."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)

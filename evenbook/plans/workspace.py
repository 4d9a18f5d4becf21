"""Manage the temporary views and persistent tables available to the steps of a stage."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evenbook.functions.names import quote
from evenbook.operators.relational import (
    Condition,
    apply_filters,
    audit_filters,
    count_rows,
    build_filter_condition,
)
from evenbook.plans.job import Input, OutputMethod, Output
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import materialize
from evenbook.sources.database import Database, trace_table_name

# Outputs can overlap, so each flag used as a partition column doubles the files a task may have open.
_MAX_SEPARATE_OUTPUTS = 3

logger = logging.getLogger(__name__)


class _RoutedOutput(NamedTuple):
    """An output with its filtered DataFrame and, if known, its row count."""

    output: Output
    rows: DataFrame
    row_count: int | None = None


class Workspace:
    """A database's persistent tables, plus temporary views scoped to the ``with`` block.

    Views are not materialized by default, so predicate pushdown and column pruning still work in
    later steps. Each view nevertheless behaves as a snapshot: overwriting a table leaves the old
    files in place, and a view is materialized before any append that could affect it.

    Table writes are deferred until a persistent table is read or the block exits, and then run
    concurrently.
    """

    def __init__(self, database: Database, stage: str):
        self.database = database
        self.stage = stage
        self._in_memory: dict[str, DataFrame] = {}
        self._row_counts: dict[str, int | None] = {}
        self._waiting: dict[tuple[str, ...], Callable[[], None]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        try:
            if exc_type is None:
                self._flush()
        finally:
            for name in self._in_memory:
                self.database.spark.catalog.dropTempView(name)

    def read(self, name: str) -> DataFrame:
        """Read a temporary view or persistent table by name (case-insensitive)."""
        if name.lower() in self._in_memory:
            return self._in_memory[name.lower()]
        self._flush()
        return self.database.read(name)

    def sql(self, text: str) -> DataFrame:
        """Run a SQL query against the temporary views and the database's tables."""
        self._flush()
        spark = self.database.spark
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(quote(self.database.name))
        try:
            return spark.sql(text)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)

    def keep(self, name: str, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Register a DataFrame as a temporary view. Raises ``ValueError`` if it would shadow a table.

        Pass ``row_count`` to avoid an extra scan to count the rows.
        """
        if self._is_waiting(name) or self.database.exists(name):
            raise ValueError(
                f"In-memory table {name} would hide the stored table of that name"
            )
        df.createOrReplaceTempView(quote(name))
        self._in_memory[name.lower()] = df
        self._row_counts[name.lower()] = row_count
        return df

    def load(self, source: Input) -> DataFrame:
        """Read an input, apply its filters and register the result as a temporary view."""
        df = self.read(source.table) if source.sql is None else self.sql(source.sql)
        return self.keep(source.name, self._filtered(source.name, df, source.filters))

    def route(
        self, df: DataFrame, outputs: Sequence[Output], *, costly: bool = False
    ) -> None:
        """Route each row to every output whose filters it matches.

        With multiple outputs, the DataFrame is materialized to avoid recomputation. A ``costly``
        one, such as a join, is also materialized when it backs a single temporary view. With
        multiple outputs, it is partitioned by output as it is materialized.
        """
        if costly and len(outputs) > 1:
            routed_outputs = self._split(df, outputs)
        else:
            if len(outputs) > 1 or (
                costly and any(out.method is OutputMethod.MEMORY for out in outputs)
            ):
                df = materialize(df)
            routed_outputs = [
                _RoutedOutput(out, self._filtered(out.table, df, out.filters))
                for out in outputs
            ]
        routed_outputs.sort(
            key=lambda routed: routed.output.method is not OutputMethod.MEMORY
        )
        for output, output_df, row_count in routed_outputs:
            if output.method is OutputMethod.MEMORY:
                self.keep(output.table, output_df, row_count)
            else:
                self._store(output, output_df)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each temporary view, flushing pending writes concurrently."""
        cached_counts = self._row_counts
        uncounted_views = {
            name: df
            for name, df in self._in_memory.items()
            if cached_counts[name] is None
        }

        def count_view_rows() -> dict[str, int]:
            return (
                dict(count_rows(uncounted_views).collect()) if uncounted_views else {}
            )

        return (
            cached_counts
            | run_concurrently(self.database.spark, [count_view_rows, self._flush])[0]
        )

    def _split(self, df: DataFrame, outputs: Sequence[Output]) -> list[_RoutedOutput]:
        """Materialize ``df`` partitioned by output flags, counting each output's rows in that write."""
        flags = {f"_to_output_{index}": output for index, output in enumerate(outputs)}
        conditions = {
            flag: build_filter_condition(output.filters)
            for flag, output in flags.items()
        }
        observation = Observation()
        count_exprs = [F.count_if(flag).alias(flag) for flag in flags]
        flagged_df = df.withColumns(conditions).observe(observation, *count_exprs)
        materialized_df = materialize(
            flagged_df, by=list(flags)[:_MAX_SEPARATE_OUTPUTS]
        )
        for output in outputs:
            self._audit(output.table, materialized_df.drop(*flags), output.filters)
        return [
            _RoutedOutput(
                output, materialized_df.filter(flag).drop(*flags), observation.get[flag]
            )
            for flag, output in flags.items()
        ]

    def _filtered(
        self, name: str, df: DataFrame, filters: Sequence[Condition]
    ) -> DataFrame:
        self._audit(name, df, filters)
        return apply_filters(df, filters)

    def _audit(self, name: str, df: DataFrame, filters: Sequence[Condition]) -> None:
        """Log row counts for each filter. Runs only at DEBUG level because it needs an extra scan."""
        if filters and logger.isEnabledFor(logging.DEBUG):
            for filter_no, rows_before, rows_after in audit_filters(
                df, filters
            ).collect():
                logger.debug(
                    "%s: %s keeps %d of %d rows",
                    name,
                    filters[filter_no - 1],
                    rows_after,
                    rows_before,
                )

    def _store(self, output: Output, df: DataFrame) -> None:
        tables = [output.table]
        if output.table.lower() in self._in_memory:
            raise ValueError(
                f"Stored table {output.table} would be hidden by one in memory"
            )
        if output.method is OutputMethod.REPLACE:
            write = partial(self.database.overwrite, output.table, df)
        else:
            self._shield_views_from(output.table)
            tables.append(trace_table_name(output.table))
            write = partial(
                self.database.append_with_trace, output.table, df, self.stage
            )
        if any(map(self._is_waiting, tables)):
            self._flush()
        self._waiting[tuple(map(self._full_name, tables))] = write

    def _flush(self) -> None:
        pending_writes, self._waiting = self._waiting, {}
        run_concurrently(self.database.spark, pending_writes.values())

    def _is_waiting(self, table: str) -> bool:
        return any(self._full_name(table) in tables for tables in self._waiting)

    def _full_name(self, table: str) -> str:
        return self.database.qualified(table).lower()

    def _shield_views_from(self, table: str) -> None:
        """Materialize views whose plans read a table or its trace, so an append cannot change them."""
        for name, df in self._in_memory.items():
            analyzed_plan = df._jdf.queryExecution().analyzed().toString().lower()
            if f".{table.rpartition('.')[2].lower()}" in analyzed_plan.replace("`", ""):
                self._flush()
                self.keep(name, materialize(df))

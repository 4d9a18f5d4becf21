"""Tables shared by reconciliation runs, and the commit protocol that makes runs restartable."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.reconcile.layout import Layout, TableSpec
from evenbook.reconcile.passes import LEDGER_PAIRS
from evenbook.reconcile.run_log import RunLog, get_latest_outputs
from evenbook.session.concurrent import run_concurrently
from evenbook.sources import folders
from evenbook.sources.database import Database, StagedWrite
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    CANONICAL_TYPES,
    in_ledger,
    union_with_label,
)

PairsByLedgers = Mapping[tuple[str, ...], DataFrame]

# Columns that an existing table may omit: the pass number that accompanies the stage name, and the
# alternative card columns, which the third ledger does not have.
_OPTIONAL_COLUMNS = ("pass_no", "reissued", "guarantor")


class Books:
    """The match, trace and pool tables of one database. Supports a single writer at a time.

    A run calls :meth:`begin` and then :meth:`close`, which stages all outputs, records the run in
    the log, and only then publishes the outputs. The log entry is the commit point: a run that
    fails before it leaves all tables unchanged and restarts from scratch, while a run that fails
    after it is rolled forward by the next :meth:`begin`.

    ``initial_pools_df`` is the union of open (unmatched) rows from a legacy system. It serves as
    a ledger's pool until the first run writes a pool table.
    """

    def __init__(
        self,
        database: Database,
        initial_pools_df: DataFrame | None = None,
        layout: Layout = Layout(),
    ):
        self.database = database
        self.layout = layout
        self.log = RunLog(database)
        self._inherited = initial_pools_df

    def pools(self, ledgers: Sequence[str] = BOTH_SIDES) -> DataFrame:
        """Return the union of the given ledgers' open rows, labeled by ledger."""
        return union_with_label({ledger: self._pool(ledger) for ledger in ledgers})

    def opening_pool(self, ledger: str) -> DataFrame:
        """Return a ledger's initial pool, used until its pool table exists."""
        if self._inherited is not None:
            return self._inherited.filter(in_ledger(ledger)).select(*CANONICAL_COLUMNS)
        return _to_canonical_schema(self.database.spark.range(1).select().limit(0))

    def adopt_pools(self, ledgers: Sequence[str] = BOTH_SIDES) -> "Books":
        """Write the initial pools to the pool tables. Subsequent calls are no-ops."""
        if self.begin("adoption"):
            self.close("adoption", self.pools(ledgers), ledgers)
        return self

    def pairs(self, traced: bool = True) -> DataFrame:
        """Return all committed pairs, with a null ID for any ledger not involved.

        Reads the trace tables, which include the pass, if ``traced``; otherwise the match tables.
        """
        specs = [self.layout.match(ledgers) for ledgers in LEDGER_PAIRS]
        pair_dfs = [
            spec.to_canonical(self.database.read(spec.table))
            for spec in ([spec.trace for spec in specs] if traced else specs)
            if self.database.exists(spec.table)
        ]
        if not pair_dfs:
            raise ValueError(
                f"No run has booked pairs in database {self.database.name}"
            )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), pair_dfs
        )

    def pool_traces(self, added_df: DataFrame, stage: str) -> dict[str, DataFrame]:
        """Build trace records for the rows a stage adds to the left and right pools, keyed by table."""
        traces = {}
        for ledger in BOTH_SIDES:
            trace_df = added_df.filter(in_ledger(ledger)).select(
                *CANONICAL_COLUMNS, F.lit(stage).alias("stage")
            )
            trace_spec = self.layout.pool(ledger).trace
            traces[trace_spec.table] = trace_spec.to_stored(trace_df)
        return traces

    def begin(self, run_id: str) -> bool:
        """Recover the tables from the run log and return whether the run still needs to execute."""
        return run_id not in self.log.recover()

    def close(
        self,
        run_id: str,
        open_df: DataFrame,
        ledgers: Sequence[str],
        pairs: PairsByLedgers | None = None,
        others: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Stage a run's outputs, commit them atomically and publish them. See :meth:`stage`."""
        self.log.commit(run_id, self.stage(run_id, open_df, ledgers, pairs, others))
        self.log.publish()

    def stage(
        self,
        run_id: str,
        open_df: DataFrame,
        ledgers: Sequence[str],
        pairs: PairsByLedgers | None = None,
        others: Mapping[str, DataFrame] | None = None,
    ) -> list[StagedWrite]:
        """Write a run's outputs to staging folders concurrently.

        On publish, each listed ledger's pool is replaced by its rows in ``open_df``. ``pairs``
        become the run's batch in the match and trace tables, and ``others`` in their own tables.
        """
        stage = self.database.stage

        def stage_batch(table: str, df: DataFrame) -> list[StagedWrite]:
            return [stage(table, df, run_id)]

        def stage_pool(ledger: str) -> list[StagedWrite]:
            spec = self.layout.pool(ledger)
            pool_df = open_df.filter(in_ledger(ledger))
            return [
                stage(
                    spec.table,
                    self._as_stored(spec, pool_df.select(*CANONICAL_COLUMNS)),
                )
            ]

        def stage_pairs(
            ledger_pair: Sequence[str], pairs_df: DataFrame
        ) -> list[StagedWrite]:
            spec = self.layout.match(ledger_pair)
            id_columns = [f"{ledger}_id" for ledger in ledger_pair]
            trace_df = pairs_df.select("business_date", *id_columns, "pass_no", "stage")
            staged_trace = stage(
                spec.trace.table, self._as_stored(spec.trace, trace_df), run_id
            )
            matches_df = spec.to_canonical(
                self.database.read_staged(staged_trace)
            ).drop("pass_no", "stage")
            return [staged_trace, stage(spec.table, spec.to_stored(matches_df), run_id)]

        writes = [partial(stage_pairs, *item) for item in (pairs or {}).items()]
        writes += [partial(stage_batch, *item) for item in (others or {}).items()]
        writes += [partial(stage_pool, ledger) for ledger in ledgers]
        return sum(run_concurrently(self.database.spark, writes), [])

    def undo_from(self, run_id: str) -> list[str]:
        """Roll back all tables to just before a completed run and return the reverted run IDs.

        Tables are repointed to their previous folders without reading or rewriting their rows.
        The rollback is logged like a run, so it is also atomic. Raises ``ValueError`` if a
        previous folder no longer exists, or if a table does not store each run as its own batch.
        """
        completed_runs = self.log.finished()
        start_index = completed_runs[run_id]
        previous_outputs = get_latest_outputs(self.log.entries[:start_index])
        changed_outputs = get_latest_outputs(reversed(self.log.entries[start_index:]))
        outputs = [
            previous_outputs.get(target) or self._before(out)
            for target, out in changed_outputs.items()
        ]
        for table, batch, _, folder, _ in outputs:
            if batch is not None and not self.database.has_batches(table):
                raise ValueError(f"Table {table} does not tell which run wrote a row")
            if not folders.exists(self.database.spark, folder):
                raise ValueError(
                    f"The rows that {table} had before run {run_id} were not kept"
                )
        reverted_runs = [
            name for name, index in completed_runs.items() if index >= start_index
        ]
        self.log.commit(f"undo {run_id}", outputs, reverted_runs)
        self.log.publish()
        return reverted_runs

    def _before(self, first_write: StagedWrite) -> StagedWrite:
        """Return a staged write restoring a table or batch to its state before its first logged write."""
        if first_write.previous:
            return first_write._replace(folder=first_write.previous)
        if first_write.batch is None and self.database.partition_columns(
            first_write.table
        ):
            raise ValueError(
                f"The first partitions of {first_write.table} are not on record"
            )
        for ledger in ALL_LEDGERS:
            if (
                spec := self.layout.pool(ledger)
            ).table.lower() == first_write.table.lower():
                pool_df = self._as_stored(spec, self.opening_pool(ledger))
                return self.database.stage(first_write.table, pool_df)
        return self.database.stage_nothing(first_write)

    def _pool(self, ledger: str) -> DataFrame:
        spec = self.layout.pool(ledger)
        if not self.database.exists(spec.table):
            return self.opening_pool(ledger)
        pool_df = spec.to_canonical(self.database.read(spec.table))
        if (
            missing_columns := set(CANONICAL_COLUMNS)
            - set(_OPTIONAL_COLUMNS)
            - set(map(str.lower, pool_df.columns))
        ):
            raise ValueError(
                f"Table {spec.table} has no column for {sorted(missing_columns)}"
            )
        return _to_canonical_schema(pool_df)

    def _as_stored(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if self.database.exists(spec.table):
            existing_columns = spec.to_canonical(self.database.read(spec.table)).columns
            df = df.drop(
                *set(_OPTIONAL_COLUMNS) - set(map(str.lower, existing_columns))
            )
        return spec.to_stored(df)


def _to_canonical_schema(df: DataFrame) -> DataFrame:
    """Select and cast the canonical columns, filling missing columns with nulls."""
    existing_columns = set(map(str.lower, df.columns))
    source_exprs = {
        name: name if name in existing_columns else "NULL" for name in CANONICAL_COLUMNS
    }
    return df.selectExpr(
        *[
            f"CAST({source_exprs[name]} AS {CANONICAL_TYPES[name]}) AS {name}"
            for name in CANONICAL_COLUMNS
        ]
    )

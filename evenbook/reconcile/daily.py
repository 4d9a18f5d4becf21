"""The daily job, which runs all passes over one process date and the open pools."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.reconcile import cascade, outcomes
from evenbook.reconcile.books import Books
from evenbook.reconcile.layout import Layout
from evenbook.reconcile.passes import STANDARD_PASSES, Pass, get_active_ledgers
from evenbook.session.scratch import materialize, temporary_steps
from evenbook.sources.database import Database, StagedWrite
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    RIGHT,
    STANDARD_LEDGERS,
    THIRD,
    LedgerSpec,
    in_ledger,
    union_with_label,
)

CUTOFFS_TABLE = "run_cutoffs"
DROPPED_TABLE = "dropped_rows"
EXITS_TABLE = "pool_exits"
RUN_SUMMARY_TABLE = "run_tally"

_DATES_PER_SCAN = 7
_TO_JOIN = "to_join"
_PAIRED_AT_ONCE = "paired_at_once"
_CLOSED = "closed"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyJob:
    """Reconciles a database's ledgers one process date at a time.

    A run appends its pairs to the match and trace tables and overwrites the pools. It also appends
    the rows that entered and left the pools, the rows dropped without a match, and summary counts,
    so that every row can be accounted for. An interrupted run can safely be restarted.

    Attributes:
        database: holds the ledgers and receives all outputs.
        ledgers: each ledger's table and column names.
        opening_pools: the tables of open rows from a legacy system. The first run reads them in
            place of its own pools, and they are never modified.
        passes: the matching rules in order. The open pools are included after the first pass.
        keep_other_dates: a pass against the third ledger normally leaves only the process date in
            the right and third pool, and the other rows expire. Set this to keep them open.
        layout: the names of the match and pool tables, which may already contain rows.
        undoable: running a date range normally deletes superseded pool versions. Set this to keep
            them for :meth:`roll_back`.
    """

    database: Database
    ledgers: Mapping[str, LedgerSpec] = field(default_factory=STANDARD_LEDGERS.copy)
    opening_pools: Mapping[str, LedgerSpec] = field(default_factory=dict)
    passes: Sequence[Pass] = STANDARD_PASSES
    keep_other_dates: bool = False
    layout: Layout = field(default_factory=Layout)
    undoable: bool = False

    @cached_property
    def books(self) -> Books:
        """The job's match, trace and pool tables."""
        opening_df = self._read(self.opening_pools) if self.opening_pools else None
        return Books(self.database, opening_df, self.layout)

    def run(
        self,
        process_date: date,
        cutoff: datetime | None = None,
        source_df: DataFrame | None = None,
    ) -> bool:
        """Reconcile one date. Returns False, and writes nothing new, if it is already finished.

        With a ``cutoff``, rows recorded at or after it are left to :meth:`top_up`. Raises
        ``ValueError`` if a later date is finished and this run would expire its open rows.
        ``source_df`` is the union of the ledgers, if already read, and must cover this date.
        """
        if not self.commit(process_date, cutoff, source_df):
            logger.info("%s is finished already", process_date)
            return False
        self.books.log.publish()
        logger.info("%s is finished", process_date)
        return True

    def run_range(
        self, start_date: date, end_date: date, cutoff: time | None = None
    ) -> list[date]:
        """Reconcile the unfinished dates in the inclusive range in order, and return them.

        ``cutoff`` is each date's cut-off time on the following day. The ledgers are scanned once
        per week of dates, and each run then reads only its own rows.
        """
        if end_date < start_date:
            raise ValueError(
                f"The last date {end_date} lies before the first, {start_date}"
            )
        pool_tables = [
            self.layout.pool(ledger).table for ledger in get_active_ledgers(self.passes)
        ]
        processed_dates = []
        dates = (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
        for date_batch in batched(dates, _DATES_PER_SCAN):
            with temporary_steps(self.database.spark):
                source_df = self._arrivals_by_date(
                    date_batch, ["recorded_at"] if cutoff else []
                )
                for day in date_batch:
                    if self.run(
                        day,
                        cutoff and datetime.combine(day + timedelta(1), cutoff),
                        source_df,
                    ):
                        processed_dates.append(day)
                        if not self.undoable:
                            self.database.discard_superseded(*pool_tables)
        return processed_dates

    def commit(
        self,
        process_date: date,
        cutoff: datetime | None = None,
        source_df: DataFrame | None = None,
    ) -> list[StagedWrite]:
        """Stage and commit the outputs of :meth:`run` without publishing them to their tables."""
        run_id = process_date.isoformat()
        is_due = F.col("business_date") == process_date
        audit_tables = {}
        # A missing column fails here, before any write.
        source_df = (
            self._arrivals(["recorded_at"] if cutoff else [])
            if source_df is None
            else source_df
        )
        incoming_df = source_df.filter(is_due)
        if cutoff:
            cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
            incoming_df = incoming_df.filter(F.col("recorded_at") < cutoff_ts).drop(
                "recorded_at"
            )
            audit_tables[CUTOFFS_TABLE] = self.database.spark.range(
                1, numPartitions=1
            ).select(
                F.lit(process_date).alias("business_date"), cutoff_ts.alias("cutoff")
            )
        if not self.books.begin(run_id):
            return []
        expiry_enabled = (
            THIRD in get_active_ledgers(self.passes) and not self.keep_other_dates
        )
        if expiry_enabled and (later_runs := self._finished_from(process_date)):
            raise ValueError(
                f"{max(later_runs)} is finished; roll back to {run_id} before running it"
            )
        with temporary_steps(self.database.spark):
            expiry_condition = (
                in_ledger(RIGHT) & ~is_due.eqNullSafe(True) if expiry_enabled else None
            )
            carried_ledgers = ALL_LEDGERS if self.keep_other_dates else BOTH_SIDES
            outcome_df = self._outcome(
                incoming_df, carried_ledgers, expiry_condition
            ).withColumn("due", is_due)
            return self._commit(
                run_id,
                outcome_df,
                audit_tables
                | {RUN_SUMMARY_TABLE: outcomes.summarize_outcomes(outcome_df)},
            )

    def top_up(self) -> bool:
        """Reconcile late-arriving rows against each other and all pools.

        A row is late if it was recorded at or after its date's cut-off. Each cut-off then advances
        past the last row processed, so no row is processed twice. Returns False, and changes
        nothing, if there are no late rows.
        """
        self.books.log.recover()
        if not self.database.exists(CUTOFFS_TABLE):
            return False
        with temporary_steps(self.database.spark):
            # There is one cut-off per calendar day. A literal date filter lets the scan skip other dates.
            by_date = self.database.read(CUTOFFS_TABLE).groupBy("business_date")
            cutoffs_df = materialize(by_date.agg(F.max("cutoff").alias("cutoff")))
            has_cutoff = F.col("business_date").isin(
                [day for day, _ in cutoffs_df.collect()]
            )
            source_df = self._arrivals(["recorded_at"]).filter(has_cutoff)
            source_df = source_df.join(F.broadcast(cutoffs_df), "business_date").filter(
                "recorded_at >= cutoff"
            )
            late_df = materialize(source_df.drop("cutoff"))
            if late_df.isEmpty():
                return False
            next_cutoff = F.expr("max(recorded_at) + INTERVAL 1 MICROSECOND AS cutoff")
            cutoff_updates = {
                CUTOFFS_TABLE: late_df.groupBy("business_date").agg(next_cutoff)
            }
            outcome_df = self._outcome(late_df.drop("recorded_at"), ALL_LEDGERS)
            self._commit(
                f"top-up {len(self.books.log.entries) + 1}", outcome_df, cutoff_updates
            )
        self.books.log.publish()
        return True

    def roll_back(self, start_date: date) -> list[str]:
        """Undo the dates from ``start_date`` on, and all subsequent runs, so they can be rerun.

        Returns the runs undone, empty if no such date is finished. See :meth:`Books.undo_from`.
        """
        self.books.log.recover()
        run_ids = self._finished_from(start_date)
        return self.books.undo_from(run_ids[0]) if run_ids else []

    def audit(self, process_date: date) -> DataFrame:
        """Return the input and output row counts of each pass in a finished run."""
        summary_df = self.database.read_batch(
            RUN_SUMMARY_TABLE, process_date.isoformat()
        )
        return outcomes.audit_passes(summary_df, self.passes)

    def dropped(self, process_date: date) -> DataFrame:
        """Return the rows that a finished run neither matched nor kept open, with their ``fate``."""
        return self.database.read_batch(DROPPED_TABLE, process_date.isoformat())

    def roll_forward(self) -> DataFrame:
        """Return both pools' movements from opening to closing balance, for every run so far."""
        return outcomes.compute_pool_balances(self.database.read(RUN_SUMMARY_TABLE))

    def pool_history(self) -> DataFrame:
        """Return every row that was ever in the left or right pool, with when and how it exited."""
        traces_by_ledger = {}
        for ledger in BOTH_SIDES:
            trace_spec = self.layout.pool(ledger).trace
            traces_by_ledger[ledger] = trace_spec.to_canonical(
                self.database.read(trace_spec.table)
            )
        opening_df = union_with_label(
            {ledger: self.books.opening_pool(ledger) for ledger in BOTH_SIDES}
        )
        entries_df = union_with_label(traces_by_ledger).unionByName(
            opening_df, allowMissingColumns=True
        )
        self.books.log.recover()
        run_ids = list(self.books.log.finished())
        return outcomes.pool_history(
            entries_df, self.database.read(EXITS_TABLE), run_ids
        )

    def _finished_from(self, start_date: date) -> list[str]:
        """Return the ids of finished runs dated on or after ``start_date``, in execution order."""
        daily_runs = (
            run
            for run in self.books.log.finished()
            if re.fullmatch(r"\d{4}-\d\d-\d\d", run)
        )
        return [run_id for run_id in daily_runs if run_id >= start_date.isoformat()]

    def _outcome(
        self,
        incoming_df: DataFrame,
        carried_ledgers: Sequence[str],
        expiry_condition: Column | None = None,
    ) -> DataFrame:
        """Return all incoming and pooled rows with their match columns, ``fate`` and ``part``.

        The result is partitioned by ``part``, so each output table scans only what it needs. An
        open row's partition is its ledger. The other partitions hold the rows whose key has
        several destinations, the remaining rows matched by the first pass, and everything else.
        """
        status = outcomes.fate(expiry_condition)
        partition_col = (
            F.when(status == outcomes.OPEN, F.col("ledger"))
            .when(
                (status == outcomes.MATCHED) & F.col("destination").isNull(), _TO_JOIN
            )
            .when(F.col("pass_no") == self.passes[0].number, _PAIRED_AT_ONCE)
            .otherwise(_CLOSED)
        )
        marked_df = cascade.run_cascade(
            incoming_df.withColumn("carried", F.lit(False)),
            self.passes,
            self.books.pools(carried_ledgers).withColumn("carried", F.lit(True)),
            part=partition_col,
        )
        return marked_df.withColumn("fate", status)

    def _commit(
        self, run_id: str, outcome_df: DataFrame, audit_tables: Mapping[str, DataFrame]
    ) -> list[StagedWrite]:
        first_pass = self.passes[0]
        partition_col = F.col("part")
        is_open = partition_col == F.col("ledger")
        exits_pool = partition_col.isin(_TO_JOIN, _CLOSED)
        unmatched_df = cascade.get_unmatched_rows(outcome_df)
        pooled_df = outcome_df.filter(
            f"carried OR card IS NOT NULL AND NOT pass_no <=> {first_pass.number}"
        )
        added_df = pooled_df.filter(is_open | exits_pool).filter("NOT carried")
        exits_df = pooled_df.filter(exits_pool & ~in_ledger(THIRD))
        audit_tables = {
            **audit_tables,
            **self.books.pool_traces(added_df, first_pass.stage),
            EXITS_TABLE: exits_df.select(
                "ledger", *CANONICAL_COLUMNS, "fate", "pass_no"
            ),
            DROPPED_TABLE: unmatched_df.filter(partition_col == _CLOSED).select(
                "ledger", *CANONICAL_COLUMNS, "fate"
            ),
        }
        no_join_df = outcome_df.filter(partition_col.isin(_PAIRED_AT_ONCE, _CLOSED))
        pairs = cascade.build_pairs_by_ledgers(
            no_join_df, self.passes, outcome_df.filter(partition_col == _TO_JOIN)
        )
        ledgers = get_active_ledgers(self.passes)
        staged_writes = self.books.stage(
            run_id, unmatched_df.filter(is_open), ledgers, pairs, audit_tables
        )
        self.books.log.commit(run_id, staged_writes)
        return staged_writes

    def _arrivals(self, extra_columns: Sequence[str]) -> DataFrame:
        return self._read(
            {name: self.ledgers[name] for name in get_active_ledgers(self.passes)},
            extra_columns,
        )

    def _arrivals_by_date(
        self, dates: Sequence[date], extra_columns: Sequence[str]
    ) -> DataFrame:
        """Read the ledgers, materializing them partitioned by date if several dates are pending."""
        source_df = self._arrivals(extra_columns)
        finished_runs = self.books.log.recover()
        pending_dates = [day for day in dates if day.isoformat() not in finished_runs]
        if len(pending_dates) < 2:
            return source_df
        materialized_df = materialize(
            source_df.filter(F.col("business_date").isin(pending_dates)),
            by=["business_date"],
        )
        return materialized_df.select(*source_df.columns)

    def _read(
        self, specs: Mapping[str, LedgerSpec], extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        read = self.database.read
        return union_with_label(
            {
                ledger: spec.load(read(spec.table), extra_columns)
                for ledger, spec in specs.items()
            }
        )

"""Commit log of finished runs and the output directories each one wrote."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from evenbook.session.concurrent import run_concurrently
from evenbook.sources.database import Database, StagedWrite

RUN_LOG = "finished_runs"

_LOG_SCHEMA = (
    "run_no int, run_id string, finished_at timestamp, outputs array<array<string>>, "
    "undone array<string>"
)
_PUBLISHED_RUNS_PROPERTY = "evenbook.publishedRuns"

logger = logging.getLogger(__name__)


class RunLogEntry(NamedTuple):
    """A finished run and its outputs. For a rollback, ``undone`` lists the reverted runs."""

    run_id: str
    outputs: Sequence[StagedWrite]
    undone: Sequence[str] = ()


def get_latest_outputs(
    entries: Iterable[RunLogEntry],
) -> dict[tuple[str, str | None], StagedWrite]:
    """Return the latest output of the given runs for each table and batch."""
    return {
        (output.table.lower(), output.batch): output
        for entry in entries
        for output in entry.outputs
    }


class RunLog:
    """A log table with one row per finished run and a property counting the published runs.

    Runs beyond that count were interrupted while publishing and are published on recovery. The
    same mechanism restores all tables if the catalog loses the count, which happens in every new
    session when there is no metastore.

    Log files are immutable, so the table is only reread when a file listing shows external writes.
    """

    def __init__(self, database: Database):
        self.database = database
        self.entries: list[RunLogEntry] = []
        self._files_of_entries: set[str] = set()

    def finished(self) -> dict[str, int]:
        """Map each finished run that has not been rolled back to its index in :attr:`entries`."""
        index_by_run_id = {}
        for index, entry in enumerate(self.entries):
            if not entry.undone:
                index_by_run_id[entry.run_id] = index
            for run_id in entry.undone:
                del index_by_run_id[run_id]
        return index_by_run_id

    def recover(self) -> set[str]:
        """Read the log, publish any pending outputs, and return the finished run ids."""
        files = self._files()
        self.entries, self._files_of_entries = self._read(files), files
        if self.entries:
            for run_id in self.publish():
                logger.info("Published the stored outputs of run %s", run_id)
        return set(self.finished())

    def commit(
        self, run_id: str, outputs: Sequence[StagedWrite], undone: Sequence[str] = ()
    ) -> None:
        """Record a run as finished by appending a single file to the log.

        Raises ``ValueError`` if another run has committed since :meth:`recover`, because this
        run's results are then based on stale pools.
        """
        if concurrent_entries := self._read(self._files())[len(self.entries) :]:
            conflicting_run_id = concurrent_entries[0].run_id
            raise ValueError(
                f"Run {conflicting_run_id} has finished meanwhile; start {run_id} again"
            )
        entry_df = self.database.spark.range(1, numPartitions=1).select(
            F.lit(len(self.entries) + 1).alias("run_no"),
            F.lit(run_id).alias("run_id"),
            F.current_timestamp().alias("finished_at"),
            F.from_json(F.lit(json.dumps(outputs)), "array<array<string>>").alias(
                "outputs"
            ),
            F.lit(list(undone)).cast("array<string>").alias("undone"),
        )
        self.database.create_table(RUN_LOG, _LOG_SCHEMA)
        self.database.append(RUN_LOG, entry_df)
        self.entries.append(RunLogEntry(run_id, tuple(outputs), tuple(undone)))
        # A second new file comes from a concurrent run and still needs to be read.
        if len(new_files := self._files() - self._files_of_entries) == 1:
            self._files_of_entries |= new_files

    def publish(self) -> list[str]:
        """Point the tables at the outputs of unpublished runs and return those run ids."""
        database = self.database
        pending_entries = self.entries[
            int(database.properties(RUN_LOG).get(_PUBLISHED_RUNS_PROPERTY, 0)) :
        ]
        outputs_by_table = defaultdict(list)
        for (table, _), output in get_latest_outputs(pending_entries).items():
            outputs_by_table[table].append(output)

        def publish_all(outputs: Sequence[StagedWrite]) -> None:
            for output in outputs:
                database.publish(output)

        run_concurrently(
            database.spark,
            [partial(publish_all, outputs) for outputs in outputs_by_table.values()],
        )
        if pending_entries:
            database.set_property(
                RUN_LOG, _PUBLISHED_RUNS_PROPERTY, str(len(self.entries))
            )
        return [entry.run_id for entry in pending_entries]

    def _files(self) -> set[str]:
        """List the log table's current data files."""
        database = self.database
        if not database.reopen(RUN_LOG, _LOG_SCHEMA):
            return set()
        database.spark.catalog.refreshTable(database.qualified(RUN_LOG))
        return set(database.read(RUN_LOG).inputFiles())

    def _read(self, files: set[str]) -> list[RunLogEntry]:
        """Return the log entries, reusing the cached ones if the file listing is unchanged."""
        if not files:
            return []
        if files == self._files_of_entries:
            return self.entries
        return [
            RunLogEntry(
                row.run_id,
                [StagedWrite(*output) for output in row.outputs],
                row.undone or (),
            )
            for row in sorted(
                self.database.read(RUN_LOG).collect(), key=lambda row: row.run_no
            )
        ]

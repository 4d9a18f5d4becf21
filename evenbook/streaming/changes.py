"""Tables that a stream keeps current by appending only what each batch changes.

Plain files cannot be updated, and rewriting a table for every batch costs more the longer a stream
runs. Here each batch adds one partition, and a view folds each key's rows into its current one.
Whenever eight partitions of one tier have gathered, they are folded into one of the next. So a row
is rewritten, and a table has partitions, only in proportion to the logarithm of the batches so far.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.sources.database import BATCH_COLUMN, Database

_PARTITIONS_PER_TIER = 8
_NUM_BUCKETS = 1_024


def bucket() -> Column:
    """One of a fixed number of classes of card and amount, by which stored rows are found."""
    return F.pmod(F.hash("card", "amount"), F.lit(_NUM_BUCKETS)).alias("bucket")


def build_pruning_filter(batch: DataFrame, *columns: str) -> Column:
    """A filter for the rows that, in each of these integer columns, have one of the batch's values.

    Use it for buckets and calendar days, whose number is bounded. With it, a small batch skips
    most of a table that is sorted by those columns.
    """
    lists = [f"array_join(collect_set({name}), ', ') AS {name}" for name in columns]
    found = batch.selectExpr(*lists).first().asDict()
    return reduce(
        and_, [F.expr(f"{name} IN ({some or 'NULL'})") for name, some in found.items()]
    )


@dataclass(frozen=True)
class ChangeTable:
    """The view ``name`` over the stored ``<name>_changes``.

    Attributes:
        key: the columns that identify a row.
        folds: for each other column, the SQL aggregate that gives its current value. It must not
            mind in which order, in how many steps or how often it sees a row.
        live: SQL that is false for a folded row that counts as deleted.
        sorted_by: the columns by which :func:`within_reach` is to find stored rows.
    """

    name: str
    key: Sequence[str]
    folds: Mapping[str, str]
    live: str = "true"
    sorted_by: Sequence[str] = ()

    @property
    def stored(self) -> str:
        return f"{self.name}_changes"

    def changes(self, database: Database) -> DataFrame:
        """The stored rows, unfolded: a key has at most one for each partition."""
        return database.read(self.stored).drop(BATCH_COLUMN)

    def apply(self, database: Database, batch_no: int, changes: DataFrame) -> None:
        """Add a batch's changes, unless an attempt that then stopped has stored them already."""
        stored = database.batches(self.stored) if database.exists(self.stored) else ()
        if not any(name.endswith(f"-{batch_no}") for name in stored):
            self._append(database, 0, batch_no, changes)
        else:
            # A stream commits its state only for a batch that has been computed in full.
            changes.write.format("noop").mode("append").save()
        if not database.exists(self.name):
            folded = f"""SELECT {", ".join([*self.key, *self._aggregates()])}
                FROM {database.qualified(self.stored)} GROUP BY {", ".join(self.key)}"""
            database.define_view(
                self.name, f"SELECT * FROM ({folded}) WHERE {self.live}"
            )
        while self._compact(database, batch_no):
            pass

    def _compact(self, database: Database, batch_no: int) -> bool:
        by_tier = defaultdict(list)
        for name in database.batches(self.stored):
            by_tier[int(name.partition("-")[0])].append(name)
        for tier, names in sorted(by_tier.items()):
            if len(names) >= _PARTITIONS_PER_TIER:
                rows = database.read(self.stored).filter(
                    F.col(BATCH_COLUMN).isin(names)
                )
                # A deletion is needed for as long as an older partition may have its key.
                needed = self.live if len(by_tier) == 1 else "true"
                self._append(database, tier + 1, batch_no, rows, needed)
                database.drop_batches(self.stored, names)
                return True
        return False

    def _append(
        self,
        database: Database,
        tier: int,
        batch_no: int,
        rows: DataFrame,
        needed: str = "true",
    ) -> None:
        folded = (
            rows.groupBy(*self.key).agg(*map(F.expr, self._aggregates())).filter(needed)
        )
        ordered = (
            folded.sortWithinPartitions(*self.sorted_by) if self.sorted_by else folded
        )
        database.append_batch(self.stored, f"{tier}-{batch_no}", ordered)

    def _aggregates(self) -> list[str]:
        return [f"{sql} AS {name}" for name, sql in self.folds.items()]

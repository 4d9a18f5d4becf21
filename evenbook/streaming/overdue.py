"""Alerts for left entries that the right system has not confirmed in time.

A right row confirms every left entry with the same card and amount recorded within the wait window,
before or after. An alert is raised once event time passes an entry's deadline, and retracted
if a confirming row arrives late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbook.functions import cards
from evenbook.functions.times import MICROS_PER_HOUR, epoch_micros
from evenbook.operators.skew import salted_lookup_join
from evenbook.session.scratch import materialize
from evenbook.sources.database import Database
from evenbook.sources.ledgers import EXACT_KEY, LEFT, RIGHT, in_ledger, side
from evenbook.streaming.changes import ChangeTable, bucket, build_pruning_filter
from evenbook.streaming.runtime import start

ALERTS_TABLE = "overdue_entries"

_SLOT_KEY = ["card", "amount", "bucket", "slot"]
_RIGHT_ARRIVALS = ChangeTable(
    "right_sightings",
    key=_SLOT_KEY,
    folds={"first": "min(first)", "last": "max(last)"},
    sorted_by=["slot", "bucket"],
)
_PENDING_ENTRIES = ChangeTable(
    "unconfirmed_entries",
    key=["left_id", *EXACT_KEY, "moment", "bucket", "slot"],
    folds={"confirmed": "max(confirmed)"},
    live="NOT confirmed",
    sorted_by=["slot", "bucket"],
)
# Event-time cutoff in epoch microseconds. Pending entries recorded before it are overdue.
_DUE_BEFORE_PROPERTY = "evenbook.dueBefore"
_NEVER, _ALWAYS = -(2**63) + 1, 2**63 - 1


def start_overdue_watch(
    database: Database,
    ledgers: DataFrame,
    wait_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that maintains the overdue alerts.

    Event time is divided into slots of ``wait_hours``. Only the earliest and latest right row per
    key and slot can affect a left entry, so no others are stored and no pairs are built. A batch
    reads only its own and adjacent slots, and writes only the pending entries it adds or confirms.
    """
    wait_micros = wait_hours * MICROS_PER_HOUR
    entries = (
        ledgers.filter(cards.is_present("card") & F.col("amount").isNotNull())
        .select(
            "ledger",
            "id",
            *EXACT_KEY,
            epoch_micros("recorded_at").alias("moment"),
            bucket(),
        )
        .withColumn(
            "slot", F.expr(f"(moment - pmod(moment, {wait_micros})) DIV {wait_micros}")
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct(), database.spark)
        arrivals = batch.filter(in_ledger(RIGHT)).selectExpr(
            *_SLOT_KEY, "moment first", "moment last"
        )
        _RIGHT_ARRIVALS.apply(database, batch_id, arrivals)

        pruning_filter = build_pruning_filter(
            _explode_adjacent_slots(batch), "slot", "bucket"
        )
        pending = side(
            batch, LEFT, *_PENDING_ENTRIES.key[1:], F.lit(False).alias("is_stored")
        )
        if database.exists(_PENDING_ENTRIES.stored):
            stored = (
                _PENDING_ENTRIES.changes(database)
                .filter(pruning_filter)
                .groupBy(*_PENDING_ENTRIES.key)
            )
            stored = stored.agg(F.expr("NOT max(confirmed) AS is_stored")).filter(
                "is_stored"
            )
            pending = pending.unionByName(stored)
        checked = _check_confirmations(
            pending,
            _RIGHT_ARRIVALS.changes(database).filter(pruning_filter),
            wait_micros,
        )
        _PENDING_ENTRIES.apply(
            database, batch_id, checked.filter("confirmed = is_stored")
        )
        (max_event_time,) = batch.agg(F.max("moment")).first()
        _raise_alerts(
            database, _NEVER if max_event_time is None else max_event_time - wait_micros
        )

    return start(database, ALERTS_TABLE, entries, process_batch, every=every)


def flush_pending_alerts(database: Database) -> None:
    """Alert on all pending entries. Call once the input has ended and the query has stopped."""
    _raise_alerts(database, _ALWAYS)


def _explode_adjacent_slots(df: DataFrame) -> DataFrame:
    """Explode each row into its original slot (``own_slot``) and the previous and next slots."""
    adjacent_slots = F.expr("explode(sequence(own_slot - 1, own_slot + 1))")
    return df.withColumnRenamed("slot", "own_slot").withColumn("slot", adjacent_slots)


def _check_confirmations(
    pending: DataFrame, arrivals: DataFrame, wait_micros: int
) -> DataFrame:
    """Return one row per pending entry, ``confirmed`` if a right row is within its wait window."""
    within_window = f"least(abs(first - moment), abs(last - moment)) <= {wait_micros}"
    return (
        salted_lookup_join(
            _explode_adjacent_slots(pending), arrivals, _SLOT_KEY, "left"
        )
        .withColumn("slot", F.col("own_slot"))
        .groupBy(*_PENDING_ENTRIES.key)
        .agg(
            F.max("is_stored").alias("is_stored"),
            F.expr(f"count_if({within_window}) > 0 AS confirmed"),
        )
    )


def _raise_alerts(database: Database, due_before: int) -> None:
    """Advance the overdue cutoff. Alerts are a view over pending entries, so no rows are written."""
    due_before = max(
        due_before,
        int(
            database.properties(_PENDING_ENTRIES.stored).get(
                _DUE_BEFORE_PROPERTY, _NEVER
            )
        ),
    )
    database.set_property(
        _PENDING_ENTRIES.stored, _DUE_BEFORE_PROPERTY, str(due_before)
    )
    alerts_sql = f"""SELECT left_id, {", ".join(EXACT_KEY)}
        FROM {database.qualified(_PENDING_ENTRIES.name)} WHERE moment < {due_before}"""
    database.define_view(ALERTS_TABLE, alerts_sql)

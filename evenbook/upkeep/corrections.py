"""Merge change logs and late extracts into stored ledgers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.session.scratch import materialize
from evenbook.sources import feed
from evenbook.sources.database import Database
from evenbook.sources.ledgers import EXACT_KEY, RIGHT, STANDARD_LEDGERS, read_table

UPSERT, DELETE = "U", "D"
RIGHT_CORRECTIONS = replace(
    STANDARD_LEDGERS[RIGHT], table="right_corrections", reissued=None, guarantor=None
)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the right ledger's change log from a data directory, using canonical column names."""
    raw_log = read_table(spark, data_dir, RIGHT_CORRECTIONS.table)
    log = RIGHT_CORRECTIONS.load(
        raw_log, ["correction_id", "change_type", "corrected_at"]
    )
    return log.drop("reissued", "guarantor")


def changes_from_log(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``id``, ``old`` row and ``new`` row for each entry's latest change in the log.

    ``old`` is null for an insert and ``new`` for a delete. An upsert sets card, date and amount,
    including nulls, and leaves the ledger's other columns unchanged.
    """
    values = F.when(F.col("change_type") == UPSERT, F.struct(*EXACT_KEY))
    latest_values = F.max_by(values, F.struct("corrected_at", "correction_id")).alias(
        "values"
    )
    valid_changes = log.filter(F.col("change_type").isin(UPSERT, DELETE))
    return _changes(ledger, valid_changes.groupBy("id").agg(latest_values))


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed entry with its new row, or drop them for a delete."""
    unchanged = df.join(changes.select("id"), "id", "anti")
    return unchanged.unionByName(changes.filter("new IS NOT NULL").select("new.*"))


def get_before_and_after_rows(changes: DataFrame) -> DataFrame:
    """Return the before and after images of the changed entries as separate rows."""
    return changes.selectExpr("inline(array_compact(array(old, new)))")


def merge_change_log(database: Database, table: str, log: DataFrame) -> DataFrame:
    """Merge a change log into a stored ledger, and return its entries with their ``state``.

    The state is inserted, updated or kept. Changes of an unknown type are quarantined in
    ``<table>_rejected_changes``. The merge is idempotent.
    """
    rejected = log.filter(~F.col("change_type").isin(UPSERT, DELETE).eqNullSafe(True))
    quarantine_table = f"{table}_rejected_changes"
    if database.exists(quarantine_table):
        rejected = database.read(quarantine_table).unionByName(rejected)
    database.replace(quarantine_table, rejected.distinct())
    database.resume(table)
    return _store(database, table, changes_from_log(database.read(table), log), "kept")


def upsert_lines(database: Database, table: str, lines: DataFrame) -> DataFrame:
    """Upsert each id's latest valid extract line into a stored ledger of id, card, date and amount.

    Returns its entries with ``state`` inserted, updated or unchanged. The upsert is idempotent.
    """
    database.resume(table)
    updates = feed.latest_lines(feed.parse_lines(lines))
    updates = updates.select("id", F.struct(*EXACT_KEY).alias("values"))
    changes = _changes(database.read(table), updates).filter("NOT old <=> new")
    return _store(database, table, changes, "unchanged")


def _changes(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the ``old`` and ``new`` row for each updated id.

    Materializing gives Spark size statistics, so a small change set does not shuffle the ledger.
    """
    updates = materialize(updates)
    existing = ledger.join(updates.select("id"), "id", "semi").distinct()
    overrides = {"id": F.col("id")} | {
        name: F.col("values")[name] for name in EXACT_KEY
    }
    new_row = F.struct(
        *[
            overrides.get(name, F.col("old")[name]).alias(name)
            for name in ledger.columns
        ]
    )
    joined = updates.join(
        existing.select("id", F.struct(*ledger.columns).alias("old")), "id", "left"
    )
    return materialize(
        joined.select("id", "old", F.when(F.isnotnull("values"), new_row).alias("new"))
    )


def _store(
    database: Database, table: str, changes: DataFrame, unchanged_state: str
) -> DataFrame:
    """Apply the changes, rewriting and deduplicating only partitions with an old or new row."""
    df = database.read(table)
    partition_columns = database.partition_columns(table)
    row_images = get_before_and_after_rows(changes)
    if partition_columns:
        # A literal list enables partition pruning; its size is bounded by the catalog's partitions.
        partition_hash = F.xxhash64(*partition_columns)
        affected_hashes = [
            value for (value,) in row_images.select(partition_hash).distinct().collect()
        ]
        df = df.filter(partition_hash.isin(affected_hashes))
    stored = database.replace(
        table, apply_changes(df, changes).distinct(), within=row_images
    )
    states = changes.selectExpr("id", "IF(old IS NULL, 'inserted', 'updated') AS state")
    return (
        stored.distinct().join(states, "id", "left").fillna({"state": unchanged_state})
    )

"""Repair the match history and pools after legacy, interrupted or repeated runs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.reconcile.books import Books
from evenbook.reconcile.passes import LEFT_RIGHT_PASSES
from evenbook.session.scratch import materialize
from evenbook.sources.database import Database, trace_table_name
from evenbook.sources.ledgers import BOTH_SIDES, RIGHT, explode_pair_members

HISTORY_TABLE = "match_history"
ARCHIVE_TABLE = "pool_archive"

# Legacy runs wrote the origin's id first, regardless of which ledger was the origin.
SWAPPED_STAGES = [rule.stage for rule in LEFT_RIGHT_PASSES if rule.origin == RIGHT]


def fix_swapped_ids(history: DataFrame) -> DataFrame:
    """Return a legacy trace table with the left and right ids in the correct columns."""
    is_swapped = F.col("stage").isin(SWAPPED_STAGES)
    first_id = F.col("id_left")
    second_id = F.col("id_right")
    return history.select(
        F.col("fecha").alias("business_date"),
        F.when(is_swapped, second_id).otherwise(first_id).alias("left_id"),
        F.when(is_swapped, first_id).otherwise(second_id).alias("right_id"),
        "stage",
    )


def migrate_history(database: Database, table: str, history: DataFrame) -> DataFrame:
    """Rebuild a match table and its trace from a legacy trace, deduplicated by pair and stage.

    Returns the new trace, where ``copies`` is the number of legacy rows merged into each row.
    """
    pairs = fix_swapped_ids(history)
    deduplicated = pairs.groupBy(*pairs.columns).agg(F.count("*").alias("copies"))
    trace = database.replace(trace_table_name(table), deduplicated)
    database.replace(table, trace.drop("stage", "copies"))
    return trace


def clean_pools(
    books: Books, run_id: str, matched_pairs: DataFrame
) -> DataFrame | None:
    """Remove the entries in ``matched_pairs`` from the pools and deduplicate the remaining rows.

    Returns each entry's row count before and after, or None if the run has already completed.
    """
    if not books.begin(run_id):
        return None
    paired_ids = (
        explode_pair_members(matched_pairs)
        .distinct()
        .withColumn("already_paired", F.lit(True))
    )
    pools = books.pools(BOTH_SIDES)
    flagged = materialize(
        pools.groupBy(*pools.columns)
        .agg(F.count("*").alias("rows_before"))
        .join(paired_ids, ["ledger", "id"], "left")
        .fillna(False, "already_paired")
    )
    is_unmatched = ~F.col("already_paired")
    books.close(run_id, flagged.filter(is_unmatched), BOTH_SIDES)
    rows_after = is_unmatched.cast("long").alias("rows_after")
    return flagged.select("ledger", "id", "rows_before", "already_paired", rows_after)


def archive_aged_rows(
    books: Books,
    run_id: str,
    as_of: date,
    max_age_days: int = 90,
    ledgers: Sequence[str] = BOTH_SIDES,
) -> None:
    """Move pool rows older than ``max_age_days`` to the archive.

    An interrupted run neither loses nor duplicates rows.
    """
    if not books.begin(run_id):
        return
    pools = books.pools(ledgers)
    is_aged = F.col("business_date") < as_of - timedelta(max_age_days)
    retained = pools.filter(~is_aged | F.col("business_date").isNull())
    books.close(
        run_id, retained, ledgers, others={ARCHIVE_TABLE: pools.filter(is_aged)}
    )

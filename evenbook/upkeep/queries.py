"""Entry points that run each maintenance job on copies of the input in a new scratch database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from evenbook.period import FIRST_DATE
from evenbook.reconcile.books import Books
from evenbook.sources.catalog import to_schema_ddl
from evenbook.sources.database import Database
from evenbook.sources.feed import FEED_TABLE
from evenbook.sources.ledgers import (
    CANONICAL_COLUMNS,
    EXACT_KEY,
    LEFT,
    RIGHT,
    STANDARD_LEDGERS,
    THIRD,
    read_ledgers,
    read_pools,
    read_table,
    union_with_label,
)
from evenbook.upkeep import corrections, intake, repair


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every extract line with its status and, if valid, its parsed values."""
    database = Database.scratch(spark)
    intake.load_lines(database, "feed", read_table(spark, data_dir, FEED_TABLE))
    return intake.loaded_lines(database)


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late extract lines into the third ledger and return it with each id's merge state."""
    ledger = read_ledgers(spark, data_dir, [THIRD]).select("id", *EXACT_KEY)
    lines = read_table(spark, data_dir, FEED_TABLE)
    merged = corrections.upsert_lines(
        _store_partitioned_by_date(THIRD, ledger), THIRD, lines
    )
    return merged.select(*ledger.columns, "state")


def validate_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations in the three ledgers."""
    tables = [spec.table for spec in STANDARD_LEDGERS.values()]
    return intake.validate(Database.scratch(spark).attach(data_dir, tables))


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the right ledger and return it with each id's merge state."""
    database = _store_partitioned_by_date(
        RIGHT, read_ledgers(spark, data_dir, [RIGHT]).select(*CANONICAL_COLUMNS)
    )
    log = corrections.read_corrections(spark, data_dir)
    return corrections.merge_change_log(database, RIGHT, log).select(
        *CANONICAL_COLUMNS, "state"
    )


def repair_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy trace table with swapped ids corrected and duplicates removed."""
    history = read_table(spark, data_dir, repair.HISTORY_TABLE)
    return repair.migrate_history(Database.scratch(spark), "earlier_matches", history)


def repair_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool entry's cleanup result: removed if already matched, else deduplicated."""
    books = Books(Database.scratch(spark), read_pools(spark, data_dir)).adopt_pools()
    matched_pairs = repair.fix_swapped_ids(
        read_table(spark, data_dir, repair.HISTORY_TABLE)
    )
    return repair.clean_pools(books, "repair", matched_pairs)


def replace_pool_in_place(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Return the left pool and its archive after two archiving runs; the second moves no rows."""
    books = Books(
        Database.scratch(spark), read_pools(spark, data_dir, [LEFT])
    ).adopt_pools([LEFT])
    for run_id in ("archive", "archive_again"):
        repair.archive_aged_rows(books, run_id, day, ledgers=[LEFT])
    tables = {
        "pool": books.pools([LEFT]),
        "archive": books.database.read(repair.ARCHIVE_TABLE),
    }
    return union_with_label(
        {name: df.select(*CANONICAL_COLUMNS) for name, df in tables.items()}, "location"
    )


def _store_partitioned_by_date(table: str, ledger: DataFrame) -> Database:
    database = Database.scratch(ledger.sparkSession)
    database.create_table(table, to_schema_ddl(ledger), partitioned_by="business_date")
    database.append(table, ledger)
    return database

"""Streaming aggregates: hourly control totals, unbalanced keys and the extract load report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbook.functions import cards
from evenbook.functions.money import TOTAL_TYPE, total
from evenbook.sources import feed
from evenbook.sources.database import Database
from evenbook.sources.ledgers import ENTRY_KEY, signed_by_ledger
from evenbook.streaming.changes import ChangeTable
from evenbook.streaming.runtime import start
from evenbook.upkeep import intake

TOTALS_TABLE = "hourly_totals"
OPEN_KEYS_TABLE = "open_keys"

_OPEN_KEYS = ChangeTable(
    OPEN_KEYS_TABLE,
    key=["card", "amount"],
    folds={
        name: f"max_by({name}, batch_no)"
        for name in ("surplus", "open_amount", "batch_no")
    },
    live="surplus <> 0",
)


def start_control_totals(
    database: Database, ledgers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain entry counts and amounts per ledger and recorded hour, deduplicating redeliveries.

    The table has only one row per ledger and hour, so each micro-batch rewrites it in full.
    """
    recorded_date = F.to_date("recorded_at").alias("recorded_date")
    totals_df = (
        ledgers.dropDuplicates(ENTRY_KEY)
        .groupBy("ledger", recorded_date, F.hour("recorded_at").alias("recorded_hour"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(~cards.is_present("card")).alias("unkeyed_entries"),
            total("amount").alias("amount"),
        )
    )

    def write_totals(batch_df: DataFrame, _: int) -> None:
        database.refresh(TOTALS_TABLE, batch_df)

    return start(
        database, TOTALS_TABLE, totals_df, write_totals, mode="complete", every=every
    )


def start_open_keys(
    database: Database, ledgers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the (card, amount) keys with a nonzero ``surplus`` (left minus right entries)."""
    balances_df = (
        ledgers.filter(cards.is_present("card") & F.col("amount").isNotNull())
        .dropDuplicates(ENTRY_KEY)
        .groupBy(*_OPEN_KEYS.key)
        .agg(F.sum(signed_by_ledger(F.lit(1))).alias("surplus"))
        .withColumn(
            "open_amount", (F.col("surplus") * F.col("amount")).cast(TOTAL_TYPE)
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        _OPEN_KEYS.apply(
            database, batch_no, batch_df.withColumn("batch_no", F.lit(batch_no))
        )

    return start(
        database, OPEN_KEYS_TABLE, balances_df, upsert_batch, mode="update", every=every
    )


def start_feed_ingest(
    database: Database, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid extract lines to the typed table and quarantine the rest."""

    def load_batch(batch_df: DataFrame, batch_no: int) -> None:
        intake.load_lines(database, f"{intake.FEED_LOADED}_{batch_no}", batch_df)

    return start(database, intake.FEED_LOADED, lines, load_batch, every=every)


def build_load_report(database: Database) -> DataFrame:
    """Return loaded, blank and rejected line counts and the loaded amount per extract file."""
    is_blank = F.col("status") == feed.BLANK
    return (
        intake.loaded_lines(database)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(feed.is_valid_line()).alias("loaded_lines"),
            F.count_if(is_blank).alias("blank_lines"),
            F.count_if(~feed.is_valid_line() & ~is_blank).alias("rejected_lines"),
            total("amount").alias("loaded_amount"),
        )
    )

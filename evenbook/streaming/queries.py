"""Entry points that replay a data directory through a streaming job and return its final table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from evenbook.operators.hot_keys import HotKeys, find_hot_keys
from evenbook.sources.database import BATCH_COLUMN, Database
from evenbook.sources.feed import FEED_TABLE
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    ENTRY_KEY,
    LEFT,
    RIGHT,
    STANDARD_LEDGERS,
    read_ledgers,
    read_pools,
)
from evenbook.streaming import balances, clearing, overdue
from evenbook.streaming.replay import replay
from evenbook.streaming.runtime import (
    read_feed_stream,
    read_ledger_stream,
    pre_deduplicate_hot_entries,
)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and return the load report for each extract file."""
    database = Database.scratch(spark)

    def start_job(landing_dir: str) -> StreamingQuery:
        return balances.start_feed_ingest(
            database, read_feed_stream(spark, landing_dir)
        )

    replay(spark, data_dir, {FEED_TABLE: ["*"]}, start_job)
    return balances.build_load_report(database)


def stream_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly control totals for the three ledgers, ignoring redelivered rows."""
    database = _replay_ledgers(
        spark, data_dir, ALL_LEDGERS, balances.start_control_totals, thinned=True
    )
    return database.read(balances.TOTALS_TABLE)


def stream_open_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (card, amount) keys that are out of balance after streaming both ledgers."""
    database = _replay_ledgers(
        spark, data_dir, BOTH_SIDES, balances.start_open_keys, thinned=True
    )
    return database.read(balances.OPEN_KEYS_TABLE).drop("batch_no")


def stream_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both ledgers and return the exact matches recorded within 48 hours of each other."""
    database = _replay_ledgers(spark, data_dir, BOTH_SIDES, clearing.start_exact_match)
    return database.read(clearing.PAIRS_TABLE).drop(BATCH_COLUMN)


def stream_pool_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return left pool entries cleared by incoming right rows, and which card column matched."""
    pool = read_pools(spark, data_dir, [LEFT]).select(*CANONICAL_COLUMNS)
    database = _replay_ledgers(
        spark, data_dir, [RIGHT], partial(clearing.start_pool_clearing, pool=pool)
    )
    return database.read(clearing.CLEARED_TABLE).select("left_id", "right_id", "via")


def stream_overdue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left entries that the right system has not confirmed within a day."""
    database = _replay_ledgers(spark, data_dir, BOTH_SIDES, overdue.start_overdue_watch)
    overdue.flush_pending_alerts(database)
    return database.read(overdue.ALERTS_TABLE)


def _replay_ledgers(
    spark: SparkSession,
    data_dir: str,
    ledgers: Sequence[str],
    job: Callable[[Database, DataFrame], StreamingQuery],
    thinned: bool = False,
) -> Database:
    """Replay the ledgers through a streaming job and return its scratch database.

    Set ``thinned`` to pre-deduplicate hot entries for jobs that keep entries in the state store.
    """
    database, hot_entries = Database.scratch(spark), HotKeys()
    if thinned:
        (hot_entries,) = find_hot_keys(
            read_ledgers(spark, data_dir, ledgers), ENTRY_KEY
        )

    def start_job(landing_dir: str) -> StreamingQuery:
        return job(
            database,
            pre_deduplicate_hot_entries(
                read_ledger_stream(spark, landing_dir, ledgers), hot_entries
            ),
        )

    specs = [STANDARD_LEDGERS[ledger] for ledger in ledgers]
    table_columns = {
        spec.table: [*filter(None, spec.columns.values()), "recorded_at"]
        for spec in specs
    }
    replay(spark, data_dir, table_columns, start_job)
    return database

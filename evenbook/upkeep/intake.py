"""Ingestion checks that quarantine invalid lines and entries instead of failing the run."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.times import recording_delay_days
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import materialize
from evenbook.sources import feed
from evenbook.sources.database import Database
from evenbook.sources.ledgers import (
    EXACT_KEY,
    STANDARD_LEDGERS,
    LedgerSpec,
    in_ledger,
    union_with_label,
)

FEED_LOADED = "feed_loaded"
FEED_QUARANTINE = "feed_quarantine"
LEDGER_QUARANTINE = "ledger_quarantine"
MAX_RECORDING_DELAY_DAYS = 30
_DUPLICATE_RULE = "repeated"


def load_lines(database: Database, run_id: str, lines: DataFrame) -> None:
    """Append valid extract lines to the typed table and quarantine the rest with their raw text.

    The load is idempotent for a given ``run_id``.
    """
    parsed = feed.parse_lines(lines)
    parsed = materialize(
        parsed.withColumn("body", F.when(~feed.is_valid_line(), F.col("body")))
    )
    outputs = {
        FEED_LOADED: parsed.filter(feed.is_valid_line()).drop("body", "status"),
        FEED_QUARANTINE: parsed.filter(~feed.is_valid_line()).drop("id", *EXACT_KEY),
    }
    writes = [
        partial(database.append_batch, table, run_id, df)
        for table, df in outputs.items()
    ]
    run_concurrently(database.spark, writes)


def loaded_lines(database: Database) -> DataFrame:
    """Return every loaded or quarantined line with its status and, if valid, its parsed values."""
    valid_lines = database.read(FEED_LOADED).withColumn("status", F.lit(feed.OK))
    lines = valid_lines.unionByName(
        database.read(FEED_QUARANTINE), allowMissingColumns=True
    )
    return lines.select("line_id", "file_name", "status", "id", *EXACT_KEY)


def validate(
    database: Database, specs: Mapping[str, LedgerSpec] = STANDARD_LEDGERS
) -> DataFrame:
    """Validate ledger entries and split them into ``clean_<ledger>`` tables and a quarantine table.

    Returns one row per entry and violated rule. Duplicates are reported and one copy is kept. A
    missing column or type mismatch raises ``ValueError`` before anything is written.
    """
    ledger_dfs = {}
    for ledger, spec in specs.items():
        stored = database.read(spec.table)
        spec.check(stored, types=True)
        ledger_dfs[ledger] = spec.load(stored, ["recorded_at"])
    entries = union_with_label(ledger_dfs)
    entry_counts = entries.groupBy(*entries.columns).agg(
        F.count("*").alias("row_count")
    )
    checked = materialize(entry_counts.withColumn("rules", _rule_violations()))

    is_invalid = F.size(F.array_remove("rules", _DUPLICATE_RULE)) > 0
    outputs = {LEDGER_QUARANTINE: checked.filter(is_invalid)}
    for ledger, df in ledger_dfs.items():
        outputs[f"clean_{ledger}"] = checked.filter(in_ledger(ledger) & ~is_invalid)[
            df.columns
        ]
    run_concurrently(
        database.spark, [partial(database.replace, *item) for item in outputs.items()]
    )
    return checked.select("ledger", "id", F.explode("rules").alias("rule"), "row_count")


def _rule_violations() -> Column:
    rules = {
        "card_missing": ~cards.is_present("card"),
        "card_format": cards.is_present("card") & ~cards.is_full("card"),
        "date_missing": F.col("business_date").isNull(),
        "date_implausible": ~recording_delay_days().between(
            0, MAX_RECORDING_DELAY_DAYS
        ),
        "amount_missing": F.col("amount").isNull(),
        _DUPLICATE_RULE: F.col("row_count") > 1,
    }
    return F.array_compact(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )

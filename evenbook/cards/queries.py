"""Card relationship queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from evenbook.cards import relations
from evenbook.sources.database import Database
from evenbook.sources.ledgers import BOTH_SIDES, read_ledgers, read_pools


def card_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table mapping each card number in the ledgers and pools to its family."""
    df = read_ledgers(spark, data_dir, BOTH_SIDES).unionByName(
        read_pools(spark, data_dir)
    )
    return Database.scratch(spark).replace(
        "card_families", relations.build_card_families(df)
    )


def latest_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reissued card to its current number across any number of reissues."""
    return relations.resolve_current_cards(
        read_ledgers(spark, data_dir, BOTH_SIDES, ["recorded_at"])
    )


def guarantor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the open pool amounts to each card's ultimate guarantor."""
    ledgers = read_ledgers(spark, data_dir, BOTH_SIDES, ["recorded_at"])
    return relations.compute_guarantor_exposure(ledgers, read_pools(spark, data_dir))

"""Entry points that run each matching rule on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.cards.relations import build_card_families
from evenbook.matching import assignment, card_text, in_order, tolerant
from evenbook.matching.closest_first import closest_first
from evenbook.matching.groups import find_connected_groups
from evenbook.reconcile import cascade
from evenbook.reconcile.books import Books
from evenbook.session.scratch import materialize_all
from evenbook.sources.database import Database
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    THIRD,
    in_ledger,
    read_ledgers,
    read_pools,
)


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on the exact key, using each entry once so that double postings stay visible."""
    return in_order.one_to_one(
        read_ledgers(spark, data_dir, BOTH_SIDES, ["recorded_at"])
    )


def match_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by card family the entries that remain unmatched after all passes."""
    ledgers = read_ledgers(spark, data_dir)
    families = build_card_families(
        ledgers.filter(~in_ledger(THIRD)).unionByName(read_pools(spark, data_dir))
    )
    unmatched = cascade.get_unmatched_rows(
        cascade.mark_matches(ledgers, distinct=True)
    ).filter(~in_ledger(THIRD))
    return in_order.by_family(*materialize_all(unmatched, families))


def net_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove offsetting charges and reversals from a copy of each pool and return them."""
    books = Books(Database.scratch(spark), read_pools(spark, data_dir))
    return in_order.net_pools(books, "netting")


def allocate_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each card's open left amounts against its open right amounts and report remainders."""
    return in_order.settle_fifo(read_pools(spark, data_dir))


def match_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on card and amount where the dates differ by at most the normal settlement delay."""
    return tolerant.match_within_days(read_ledgers(spark, data_dir, BOTH_SIDES))


def match_nearest_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each open left entry to the open right entry that differs only by rounding or a fee."""
    return tolerant.nearest_amount(read_pools(spark, data_dir))


def match_split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open left entries that the right system split into two to four consecutive entries."""
    return tolerant.split_payments(read_pools(spark, data_dir)).select(
        "left_id",
        F.array_min("right_ids").alias("first_right_id"),
        F.array_max("right_ids").alias("last_right_id"),
        F.size("right_ids").alias("pieces"),
        "amount",
    )


def match_normalized_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match open entries whose cards differ only by spaces, dashes, prefixes or leading zeros."""
    return card_text.match_reformatted_cards(read_pools(spark, data_dir))


def match_masked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match open right entries with a masked card to the full left card numbers that fit the mask."""
    return card_text.unmasked(read_pools(spark, data_dir))


def match_card_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match open entries whose cards differ by a single typo."""
    return card_text.match_mistyped_cards(read_pools(spark, data_dir))


def match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entries connected by candidate matches, to be cleared together."""
    return find_connected_groups(read_ledgers(spark, data_dir, BOTH_SIDES))


def match_closest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match entries one-to-one across dates and reissued cards, closest candidates first."""
    return closest_first(read_ledgers(spark, data_dir, BOTH_SIDES))


def match_optimal_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the optimal pairs of recurring equal charges and return pair counts and total lag."""
    pools = read_pools(spark, data_dir)
    plan = assignment.plan_flows(pools)
    Database.scratch(spark).append(
        "assigned_matches", assignment.build_assigned_pairs(pools, plan)
    )
    return plan.drop("flows")

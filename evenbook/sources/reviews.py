"""Analyst review verdicts for uncertain matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.operators.hot_keys import find_hot_keys
from evenbook.operators.skew import salted_lookup_join
from evenbook.sources.ledgers import BOTH_SIDES, explode_pair_members, side

REVIEWS_TABLE = "pair_reviews"


def get_latest_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` for each (``left_id``, ``right_id``) pair."""
    latest_verdict = F.max_by("is_match", F.struct("reviewed_at", "review_id")).alias(
        "is_match"
    )
    return (
        reviews_df.dropna(subset="is_match")
        .groupBy("left_id", "right_id")
        .agg(latest_verdict)
    )


def join_pair_entries(pairs_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join each pair's entries as ``left`` and ``right`` structs; drop pairs with unknown ids."""
    hot_keys_by_side = find_hot_keys(
        pairs_df, *[[f"{ledger}_id"] for ledger in BOTH_SIDES]
    )
    for ledger, hot_keys in zip(BOTH_SIDES, hot_keys_by_side, strict=True):
        lookup_df = side(
            entries_df, ledger, F.struct(*entries_df.columns).alias(ledger)
        )
        pairs_df = salted_lookup_join(
            pairs_df, lookup_df, [f"{ledger}_id"], hot=hot_keys
        )
    return pairs_df


def filter_reviewed_rows(ledgers_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Filter a stacked DataFrame to the rows referenced by at least one review."""
    return salted_lookup_join(
        ledgers_df, explode_pair_members(reviews_df), ["ledger", "id"], "semi"
    )

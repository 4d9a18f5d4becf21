"""Entry points that run each report against a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from evenbook.period import FIRST_DATE
from evenbook.reports import controls, match_quality, open_items, sketches
from evenbook.sources.database import Database
from evenbook.sources.ledgers import BOTH_SIDES, LEFT, RIGHT, read_ledgers, read_pools


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts and totals for the three ledgers."""
    return controls.compute_daily_totals(read_ledgers(spark, data_dir))


def match_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entry counts across the three ledgers for each card, date and amount."""
    return controls.compare_three_way(read_ledgers(spark, data_dir))


def card_running_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's daily running difference, to separate timing from persistent breaks."""
    return controls.compute_running_differences(
        read_ledgers(spark, data_dir, BOTH_SIDES)
    )


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each ledger's id sequence."""
    return controls.missing_ids(read_ledgers(spark, data_dir))


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments reposted to the same ledger under a new id within five minutes."""
    return controls.find_duplicate_postings(
        read_ledgers(spark, data_dir, extra=["recorded_at"])
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries that missed each date's run and therefore require a rerun."""
    return controls.late_entries(read_ledgers(spark, data_dir, extra=["recorded_at"]))


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left ledger's match rate by date and channel, with subtotals."""
    left = read_ledgers(spark, data_dir, [LEFT], ["channel"])
    right = read_ledgers(spark, data_dir, [RIGHT])
    return match_quality.compute_match_rates(
        left.unionByName(right, allowMissingColumns=True)
    )


def pass_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group left entries by the set of passes that could match them if each ran independently."""
    return match_quality.compute_rule_patterns(
        read_ledgers(spark, data_dir, BOTH_SIDES)
    )


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (card, amount) keys that produce more than one matched pair."""
    return match_quality.find_ambiguous_keys(read_ledgers(spark, data_dir, BOTH_SIDES))


def break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each open left entry by its most likely cause, for routing to a work queue."""
    return open_items.classify_break_causes(read_pools(spark, data_dir))


def pool_aging(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_DATE
) -> DataFrame:
    """Both pools by age band."""
    return open_items.build_aging_report(read_pools(spark, data_dir), as_of)


def top_open_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 cards with the largest unreconciled difference between the pools."""
    return open_items.find_largest_differences(read_pools(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit sample from each pool for auditing."""
    return open_items.monetary_unit_sample(read_pools(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ledger's distinct cards per day and overall from stored daily sketches."""
    summaries = sketches.card_summaries(read_ledgers(spark, data_dir))
    return sketches.estimate_distinct_cards(
        Database.scratch(spark).replace("card_summaries", summaries)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily amount quantiles per ledger, to detect feeds with wrong units or signs."""
    return sketches.estimate_amount_quantiles(read_ledgers(spark, data_dir))


def approx_hot_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ledger's most frequent card values, such as settlement cards and blanks."""
    return sketches.estimate_frequent_cards(read_ledgers(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily overlap of exact-match keys, to catch a missing extract before the run."""
    return sketches.estimate_key_overlap(read_ledgers(spark, data_dir, BOTH_SIDES))

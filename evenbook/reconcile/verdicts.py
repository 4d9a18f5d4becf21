"""Reconciliation that applies analysts' review verdicts as manual overrides."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.operators.skew import salted_lookup_join
from evenbook.reconcile import cascade
from evenbook.reconcile.books import Books
from evenbook.reconcile.passes import LEFT_RIGHT, LEFT_RIGHT_PASSES, Pass, enabled
from evenbook.session.scratch import materialize, materialize_all
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    ENTRY_KEY,
    explode_pair_members,
)
from evenbook.sources.reviews import get_latest_verdicts, join_pair_entries

CONFIRMED_PASS, CONFIRMED_STAGE = 0, "CONFIRMED"
_PAIR_KEY = ["left_id", "right_id"]


def reconcile_with_verdicts(
    books: Books,
    run_id: str,
    ledgers: DataFrame,
    reviews: DataFrame,
    passes: Sequence[Pass] = LEFT_RIGHT_PASSES,
) -> None:
    """Book the confirmed pairs first, then run the passes with rejected pairs excluded.

    Entries in a rejected pair can still match other entries. Input rows are deduplicated.
    """
    if not books.begin(run_id):
        return
    latest_verdicts = materialize(get_latest_verdicts(reviews))
    flagged_df = materialize(_flag_reviewed_entries(ledgers, latest_verdicts))
    verdicts = materialize(
        join_pair_entries(latest_verdicts, flagged_df.filter("reviewed"))
    )
    confirmed_df = verdicts.filter("is_match")
    rejected_df = verdicts.filter("NOT is_match")
    confirmed_keys = (
        confirmed_df.selectExpr("inline(array(left, right))")
        .select(*ENTRY_KEY)
        .distinct()
    )
    valid_df = flagged_df.dropna(subset="card")
    unconfirmed_df = valid_df.filter("reviewed").join(
        confirmed_keys, list(ENTRY_KEY), "anti"
    )
    unconfirmed_df, exclusions = materialize_all(
        unconfirmed_df, _build_exclusions(rejected_df, passes)
    )
    candidates = valid_df.filter("NOT reviewed").unionByName(unconfirmed_df)

    matched_df, open_df = _run_passes_with_exclusions(
        candidates, exclusions, enabled(passes)
    )
    auto_pairs = cascade.pairs(matched_df, passes).join(exclusions, _PAIR_KEY, "anti")
    confirmed_pairs = confirmed_df.select(
        *_PAIR_KEY,
        "right.business_date",
        F.lit(CONFIRMED_PASS).alias("pass_no"),
        F.lit(CONFIRMED_STAGE).alias("stage"),
    )
    updated_pools = books.pools(BOTH_SIDES).unionByName(open_df.drop("reviewed"))
    books.close(
        run_id,
        updated_pools,
        BOTH_SIDES,
        {LEFT_RIGHT: confirmed_pairs.union(auto_pairs[confirmed_pairs.columns])},
    )


def _flag_reviewed_entries(ledgers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Deduplicate entries and flag those referenced by a verdict as ``reviewed``.

    Only the flagged entries need to be joined again.
    """
    reviewed_keys = (
        explode_pair_members(verdicts).distinct().withColumn("reviewed", F.lit(True))
    )
    flagged_df = salted_lookup_join(
        ledgers.select("ledger", *CANONICAL_COLUMNS), reviewed_keys, ENTRY_KEY, "left"
    )
    return flagged_df.fillna(False, "reviewed").distinct()


def _build_exclusions(rejected_df: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Return both entries of each rejected pair, once per ``pass_no`` that could match them."""
    join_keys_sql = ", ".join(
        f"struct({rule.number} AS pass_no, {rule.link_sql} link)" for rule in passes
    )
    keyed_df = (
        rejected_df.filter("left.amount = right.amount")
        .selectExpr(*_PAIR_KEY, "inline(array(left, right))")
        .selectExpr(*_PAIR_KEY, *ENTRY_KEY, f"inline(array({join_keys_sql}))")
        .filter("link.card IS NOT NULL")
    )
    return _filter_complete_pairs(keyed_df, "pass_no", "link").drop("link")


def _run_passes_with_exclusions(
    unmatched_df: DataFrame, exclusions: DataFrame, passes: Sequence[Pass]
) -> tuple[DataFrame, DataFrame]:
    """Run the passes and return the matched entries and the open entries.

    The cascade is split after each pass that could produce a rejected pair, so that entries whose
    matches were all rejected continue to the next pass. They can also stay marked as matched,
    because the resulting pairs are all filtered out at the end.
    """
    passes_with_exclusions = {
        row.pass_no for row in exclusions.select("pass_no").distinct().collect()
    }
    matched_dfs, pending_passes = [], []
    for rule in passes:
        pending_passes.append(rule)
        if rule.number in passes_with_exclusions or rule is passes[-1]:
            marked_df = cascade.run_cascade(unmatched_df, pending_passes)
            matched_dfs.append(cascade.paired(marked_df))
            unmatched_df = cascade.get_unmatched_rows(marked_df)
            pending_passes = []
            if rule.number in passes_with_exclusions:
                unmatched_df = unmatched_df.unionByName(
                    materialize(_get_fully_rejected_entries(marked_df, exclusions))
                )
    return reduce(DataFrame.unionByName, matched_dfs), unmatched_df


def _get_fully_rejected_entries(
    marked_df: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return the matched entries for which every match in their pass is a rejected pair."""
    reviewed_matches = cascade.paired(marked_df).filter("reviewed")
    rejected_matches = _filter_complete_pairs(
        salted_lookup_join(exclusions, reviewed_matches, [*ENTRY_KEY, "pass_no"])
    )
    rejection_counts = rejected_matches.groupBy(*marked_df.columns).count()
    return rejection_counts.filter("count = partners").drop(
        "count", *cascade.MATCH_COLUMNS
    )


def _filter_complete_pairs(pair_members: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the members of pairs where both entries are present and agree on ``key_columns``."""
    member_count = F.count("*").over(Window.partitionBy(*_PAIR_KEY, *key_columns))
    return (
        pair_members.withColumn("present", member_count)
        .filter("present = 2")
        .drop("present")
    )

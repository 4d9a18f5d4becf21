"""Matching rules for entries with equal dates and amounts but different card strings.

Each rule first filters to the few entries that have a candidate with a different card string. It
then joins their *distinct* card strings, and only then expands each link to its entries. This
avoids comparing the many entries of one card with each other or generating pairs only to discard
them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.operators.skew import skew_join, with_group_totals
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    LEFT,
    RIGHT,
    filter_complete_rows,
    in_ledger,
    side,
)

_DATE_AMOUNT_KEY = ["business_date", "amount"]
_KEYING_ERRORS = [
    *[("digit", position) for position in range(1, 17)],
    *[("swap", position) for position in range(1, 16)],
]


def match_reformatted_cards(pools: DataFrame) -> DataFrame:
    """Match entries whose card strings differ but are equal after normalization."""
    normalized_card = cards.normalize_card("card")
    candidates = _find_candidate_entries(pools, F.nullif(normalized_card, F.lit("")))
    links = _join_card_variants(
        _get_distinct_cards(candidates).withColumn("normal_card", normalized_card),
        ["normal_card"],
    )
    pairs = _expand_to_entry_pairs(candidates, links)
    return pairs.select("left_id", "right_id", "normal_card", *_DATE_AMOUNT_KEY)


def unmasked(pools: DataFrame) -> DataFrame:
    """Match masked right cards to full left cards and count the candidate cards for each."""
    is_eligible = F.when(in_ledger(LEFT), cards.is_full("card")).otherwise(
        cards.is_masked("card")
    )
    candidates = _find_candidate_entries(
        pools.filter(is_eligible), cards.mask_card("card")
    )
    links = _join_card_variants(
        _get_distinct_cards(candidates).withColumn("mask", cards.mask_card("card")),
        ["mask"],
    )
    # Six masked digits limit each window partition to a million cards.
    candidate_count = F.count("*").over(Window.partitionBy("mask", *_DATE_AMOUNT_KEY))
    return _expand_to_entry_pairs(
        candidates, links.withColumn("candidate_cards", candidate_count)
    ).select(
        "right_id", "left_id", F.col("left_card").alias("full_card"), "candidate_cards"
    )


def match_mistyped_cards(pools: DataFrame) -> DataFrame:
    """Match full cards that differ in one ``digit`` or by a ``swap`` of two adjacent digits.

    For each of the 31 possible typos, a card is mapped to a join key that the typo leaves
    unchanged. Two different cards with the same key differ by exactly that typo.
    """
    # Any such typo falls within one of three overlapping six-digit ranges.
    masked_variants = F.array(
        *[F.overlay("card", F.lit("******"), start) for start in (1, 6, 11)]
    )
    candidates = _find_candidate_entries(
        pools.filter(cards.is_full("card")), F.explode(masked_variants)
    )
    stack_args = ", ".join(f"'{kind}', {position}" for kind, position in _KEYING_ERRORS)
    errors_sql = (
        f"stack({len(_KEYING_ERRORS)}, {stack_args}) AS (error_kind, error_position)"
    )
    variants = (
        _get_distinct_cards(candidates)
        .selectExpr("*", errors_sql)
        .withColumn("remainder", _typo_invariant_key())
    )
    # Force a sort-merge join: Spark does not estimate the 31x fan-out and would broadcast it all.
    links = _join_card_variants(
        variants.hint("merge"), ["error_kind", "error_position", "remainder"]
    )
    return _expand_to_entry_pairs(candidates, links).select(
        "left_id", "right_id", "error_kind", "error_position"
    )


def _typo_invariant_key() -> Column:
    """Return the card with the mistyped digit zeroed, or the two swapped digits sorted ascending."""
    card = F.col("card")
    position = F.col("error_position")
    digit = F.substring(card, position, 1)
    next_digit = F.substring(card, position + 1, 1)
    sorted_digits = F.concat(F.least(digit, next_digit), F.greatest(digit, next_digit))
    replacement = F.when(F.col("error_kind") == "swap", sorted_digits).otherwise("0")
    return F.overlay(card, replacement, position).try_cast("long")


def _find_candidate_entries(entries: DataFrame, blocking_key: Column) -> DataFrame:
    """Keep entries whose date, amount and ``blocking_key`` span both ledgers and multiple cards."""
    aggregations = {
        "lowest": F.min("card"),
        "highest": F.max("card"),
        "has_left": F.bool_or(in_ledger(LEFT)),
        "has_right": F.bool_or(in_ledger(RIGHT)),
    }
    keyed = filter_complete_rows(entries).withColumn("likeness", blocking_key)
    with_stats = with_group_totals(
        keyed, ["amount", "business_date", "likeness"], aggregations
    )
    candidates = with_stats.filter("has_left AND has_right AND lowest < highest")
    return materialize(candidates.drop("likeness", *aggregations).distinct())


def _get_distinct_cards(rivals: DataFrame) -> DataFrame:
    return rivals.drop("id").distinct()


def _join_card_variants(variants: DataFrame, on: list[str]) -> DataFrame:
    """Join both sides on date, amount and ``on`` where ``left_card`` and ``right_card`` differ."""
    join_key = [*_DATE_AMOUNT_KEY, *on]
    left, right = (
        variants.filter(in_ledger(ledger)).select(
            *join_key, F.col("card").alias(f"{ledger}_card")
        )
        for ledger in BOTH_SIDES
    )
    return skew_join(left, right, join_key).filter("left_card <> right_card")


def _expand_to_entry_pairs(rivals: DataFrame, links: DataFrame) -> DataFrame:
    """Expand each card link to one row per pair of entries with those cards."""
    for ledger in BOTH_SIDES:
        card_column = f"{ledger}_card"
        entries = side(
            rivals, ledger, F.col("card").alias(card_column), *_DATE_AMOUNT_KEY
        )
        links = skew_join(materialize(links), entries, [card_column, *_DATE_AMOUNT_KEY])
    return links

"""Approximate aggregations that scan the data once and shuffle only mergeable sketches."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import from_cents, to_cents
from evenbook.sources.ledgers import BOTH_SIDES, EXACT_KEY, LEFT, RIGHT

# Standard error 0.4%.
_HLL_LOG2_BUCKETS = 16
# Standard error 0.6%; exact up to 32,768 keys.
_THETA_LOG2_ENTRIES = 15
# Rank error below 0.1% with 99% confidence.
_KLL_SIZE = 4096
# Count error is at most 0.02% of the row count.
_TRACKED_CARDS = 20_000
_MERGE_SALT_BUCKETS = 1000


def card_summaries(ledgers: DataFrame) -> DataFrame:
    """Build a row count and an HLL sketch of cards per ledger and date, small enough to persist."""
    valid_rows = ledgers.filter(cards.is_present("card")).dropna(subset="business_date")
    sketch_exprs = (
        f"hll_sketch_agg(card, {_HLL_LOG2_BUCKETS})",
        "hll_union_agg(card_sketch)",
    )
    return _aggregate_sketches(
        valid_rows, ["ledger", "business_date"], {"card_sketch": sketch_exprs}
    )


def estimate_distinct_cards(
    summaries: DataFrame, period: tuple[date, date] | None = None
) -> DataFrame:
    """Return row counts and estimated distinct cards per ledger and date.

    Rows with a null date hold each ledger's figures for the whole period.
    """
    if period:
        summaries = summaries.filter(F.col("business_date").between(*period))
    grouping_sets = [["ledger", "business_date"], ["ledger"]]
    return summaries.groupingSets(grouping_sets, "ledger", "business_date").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("card_sketch")).alias("cards"),
    )


def estimate_amount_quantiles(
    ledgers: DataFrame, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per ledger and date. Each result is an observed amount."""
    valid_rows = ledgers.select(
        "ledger", "business_date", to_cents("amount").alias("cents")
    ).dropna()
    sketch_exprs = (
        f"kll_sketch_agg_bigint(cents, {_KLL_SIZE})",
        f"kll_merge_agg_bigint(kll, {_KLL_SIZE})",
    )
    quantiles = []
    for percentile in percentiles:
        cents = F.kll_sketch_get_quantile_bigint("kll", F.lit(percentile / 100))
        amount = from_cents(cents).alias("amount")
        quantiles.append(
            F.struct(F.lit(percentile).alias("percentile"), "row_count", amount)
        )
    daily_sketches = _aggregate_sketches(
        valid_rows, ["ledger", "business_date"], {"kll": sketch_exprs}
    )
    return daily_sketches.select(
        "ledger", "business_date", F.inline(F.array(*quantiles))
    )


def estimate_frequent_cards(ledgers: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find cards, including blanks, with an estimated ledger share of at least ``min_share``."""
    sketch_exprs = (
        f"approx_top_k_accumulate(card, {_TRACKED_CARDS})",
        f"approx_top_k_combine(counts, {_TRACKED_CARDS})",
    )
    top_k_sql = f"approx_top_k_estimate(counts, {int(1.5 / min_share)})"
    return (
        _aggregate_sketches(
            ledgers.dropna(subset="card"), ["ledger"], {"counts": sketch_exprs}
        )
        .selectExpr("*", f"inline({top_k_sql}) AS (card, estimated_rows)")
        .filter(F.col("estimated_rows") >= F.col("row_count") * min_share)
        .selectExpr("ledger", "card", "estimated_rows", "row_count AS ledger_rows")
    )


def estimate_key_overlap(ledgers: DataFrame) -> DataFrame:
    """Estimate, per date, the distinct (card, amount) keys on each side and their intersection."""
    sketch_specs = {}
    for name in BOTH_SIDES:
        key_hash_sql = f"IF(ledger = '{name}', xxhash64(card, amount), NULL)"
        sketch_specs[name] = (
            f"theta_sketch_agg({key_hash_sql}, {_THETA_LOG2_ENTRIES})",
            f"theta_union_agg({name}, {_THETA_LOG2_ENTRIES})",
        )
    left_count, right_count = (F.theta_sketch_estimate(name) for name in BOTH_SIDES)
    shared_count = F.theta_sketch_estimate(F.theta_intersection(LEFT, RIGHT))
    return _aggregate_sketches(
        ledgers.dropna(subset=list(EXACT_KEY)), ["business_date"], sketch_specs
    ).select(
        "business_date",
        left_count.alias("left_keys"),
        right_count.alias("right_keys"),
        F.least(shared_count, left_count, right_count).alias("shared_keys"),
    )


def _aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compute ``row_count`` and sketches per group from (build SQL, merge SQL) specs.

    Every input partition yields one sketch per group, which on a large table is too many for one
    task to merge. The aggregation therefore has two stages, with the first salted by partition id.
    """
    build_aggs = [
        F.expr(f"{build_sql} AS {name}")
        for name, (build_sql, _) in sketch_specs.items()
    ]
    merge_aggs = [
        F.expr(f"{merge_sql} AS {name}")
        for name, (_, merge_sql) in sketch_specs.items()
    ]
    return (
        df.withColumn("lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS)
        .groupBy(*group_cols, "lane")
        .agg(F.count("*").alias("row_count"), *build_aggs)
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("row_count"), *merge_aggs)
    )

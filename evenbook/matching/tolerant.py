"""Matching rules that require the same card but apply a date or amount tolerance."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.functions.money import AMOUNT_TYPE
from evenbook.operators.ordered import with_neighbours
from evenbook.operators.skew import skew_join
from evenbook.reconcile import cascade
from evenbook.reconcile.passes import EXACT_PASS
from evenbook.session.scratch import materialize, materialize_all
from evenbook.sources.ledgers import (
    EXACT_KEY,
    LEFT,
    RIGHT,
    complete_entries,
    filter_complete_rows,
    in_ledger,
    side,
)

MAX_ROUNDING = Decimal("1.00")
MAX_FEE_RATE = Decimal("0.03")


def match_within_days(
    ledgers: DataFrame, days_before: int = 1, days_after: int = 3
) -> DataFrame:
    """Join entries that have no exact match on card and amount, and report their ``lag_days``.

    The right entry's date must fall within the window around the left entry's date. Exploding the
    allowed lags makes this an equi-join, so entries outside the window are never compared.
    """
    marked = cascade.mark_matches(
        filter_complete_rows(ledgers), [EXACT_PASS], distinct=True
    )
    unmatched = materialize(cascade.get_unmatched_rows(marked))
    lags = [lag for lag in range(-days_before, days_after + 1) if lag]
    # Force a sort-merge join: Spark underestimates the exploded size and would broadcast it.
    shifted_left = _explode_date_lags(side(unmatched, LEFT, *EXACT_KEY), lags).hint(
        "merge"
    )
    matches = skew_join(shifted_left, side(unmatched, RIGHT, *EXACT_KEY), EXACT_KEY)
    return matches.select("left_id", "right_id", "card", "amount", "lag_days")


def nearest_amount(
    pools: DataFrame,
    max_days: int = 3,
    max_rounding: Decimal = MAX_ROUNDING,
    max_fee_rate: Decimal = MAX_FEE_RATE,
) -> DataFrame:
    """Match each left entry to the closest right entry within the rounding or fee tolerance.

    Candidates are ranked by absolute amount difference, then days apart, then id, all ascending.
    """
    tolerance = F.greatest(F.lit(max_rounding), F.abs("amount") * max_fee_rate)
    sort_key = F.struct(F.abs("difference"), F.abs("lag_days"), "right_id")
    candidate = F.struct(
        "right_id",
        F.col("difference").cast(AMOUNT_TYPE).alias("difference"),
        "lag_days",
    )
    return (
        find_amount_neighbours(pools, range(-max_days, max_days + 1))
        .filter(F.abs("difference") <= tolerance)
        .groupBy("left_id")
        .agg(F.min_by(candidate, sort_key).alias("best"))
        .select("left_id", "best.*")
    )


def find_amount_neighbours(df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Find the nearest right amounts on the same card for each left entry and lag.

    Returns ``left_id``, ``amount``, ``lag_days``, ``right_id`` and ``difference``. Both sides are
    sorted together, so a left entry has at most two candidates per lag: the nearest amount at or
    below its own and the nearest above.
    """
    complete_rows = filter_complete_rows(df)
    probes = _explode_date_lags(side(complete_rows, LEFT, *EXACT_KEY), lags)
    candidates = materialize(
        complete_rows.filter(in_ledger(RIGHT))
        .groupBy(*EXACT_KEY)
        .agg(F.min("id").alias("id"))
    )
    candidates = candidates.select(*EXACT_KEY, F.struct("id", "amount").alias("offer"))
    # Candidates have a null left_id and nulls sort first, so they precede probes of equal amount.
    neighbours = with_neighbours(
        probes.unionByName(candidates, allowMissingColumns=True),
        ["card", "business_date"],
        ["amount", "left_id"],
        before={"below": "offer"},
        after={"above": "offer"},
        distinct=True,
    )
    return (
        neighbours.dropna(subset="left_id")
        .withColumn("offer", F.explode(F.concat("below", "above")))
        .selectExpr(
            "left_id",
            "amount",
            "lag_days",
            "offer.id right_id",
            "offer.amount - amount difference",
        )
    )


def split_payments(pools: DataFrame, max_parts: int = 4) -> DataFrame:
    """Match left entries to the sum of consecutive right entries with the same card and date.

    Returns ``left_id``, ``right_ids`` (in order) and ``amount``. Only positive amounts are matched.
    """
    left, runs = materialize_all(
        side(complete_entries(pools), LEFT, *EXACT_KEY),
        find_consecutive_runs(pools, max_parts),
    )
    return skew_join(left, runs, EXACT_KEY).select("left_id", "right_ids", "amount")


def find_consecutive_runs(df: DataFrame, max_parts: int = 4) -> DataFrame:
    """Find all runs of 2 to ``max_parts`` positive right entries per card and date, in id order.

    Returns ``card``, ``business_date``, ``right_ids`` and their total ``amount``.
    """
    payments = filter_complete_rows(df).filter(in_ledger(RIGHT) & (F.col("amount") > 0))
    neighbours = with_neighbours(
        payments.withColumn("piece", F.struct("id", "amount")),
        ["card", "business_date"],
        ["id"],
        after={"next": "piece"},
        depth=max_parts - 1,
        distinct=True,
    )
    runs_sql = (
        "transform(next, (last, i) -> array_prepend(slice(next, 1, i + 1), piece))"
    )
    return neighbours.withColumn("run", F.explode(F.expr(runs_sql))).selectExpr(
        "card",
        "business_date",
        "run.id AS right_ids",
        f"reduce(run.amount, 0::{AMOUNT_TYPE}, (sum, part) -> try_cast(sum + part AS {AMOUNT_TYPE})) amount",
    )


def _explode_date_lags(df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Replicate each row once per lag, shifting ``business_date`` by that many days."""
    exploded = df.withColumn("lag_days", F.explode(F.lit(list(lags))))
    return exploded.withColumn("business_date", F.date_add("business_date", "lag_days"))

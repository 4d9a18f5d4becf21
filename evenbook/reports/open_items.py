"""Reports on the open pools: break causes, aging, largest differences and audit sampling."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import TOTAL_TYPE, total
from evenbook.matching.tolerant import (
    MAX_FEE_RATE,
    MAX_ROUNDING,
    find_amount_neighbours,
)
from evenbook.operators.ordered import with_running_total
from evenbook.operators.skew import salted_lookup_join
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    EXACT_KEY,
    LEFT,
    RIGHT,
    filter_complete_rows,
    entries,
    in_ledger,
    signed_by_ledger,
)

# In order of precedence.
CAUSES = (
    "incomplete",
    "pairable",
    "sign",
    "decimal_shift",
    "rounding",
    "fee",
    "other_card",
    "missing",
)
AGE_LIMITS = (7, 30, 90, 180)

# Causes detected by an equi-join: (cause, join key, right amount as a multiple of the left).
_EQUALITY_RULES = (
    ("pairable", "card", "1"),
    ("sign", "card_and_date", "-1"),
    ("decimal_shift", "card_and_date", "100"),
    ("decimal_shift", "card_and_date", "0.01"),
    ("other_card", "date", "1"),
)
_JOIN_KEYS = {
    "card": "struct(card, NULL::date AS business_date)",
    "card_and_date": "struct(card, business_date)",
    "date": "struct(NULL::string AS card, business_date)",
}


def classify_break_causes(pools: DataFrame) -> DataFrame:
    """Label each open left entry with the first of :data:`CAUSES` that the right pool supports."""
    probes_sql = ", ".join(
        f"{CAUSES.index(cause)}, {_JOIN_KEYS[join_key]}, (amount * {factor})::decimal(24,4)"
        for cause, join_key, factor in _EQUALITY_RULES
    )
    left_probes = filter_complete_rows(pools.filter(in_ledger(LEFT))).selectExpr(
        "id", f"stack({len(_EQUALITY_RULES)}, {probes_sql}) AS (rank, shared, amount)"
    )
    right_lookup = pools.filter(in_ledger(RIGHT)).selectExpr(
        f"explode(array({', '.join(_JOIN_KEYS.values())})) AS shared",
        "amount::decimal(24,4)",
    )
    equality_causes = salted_lookup_join(
        left_probes, right_lookup, ["shared", "amount"], "semi"
    ).select("id", "rank")

    abs_diff = F.abs("difference")
    tolerance_rank = F.when(abs_diff <= MAX_ROUNDING, _rank("rounding"))
    tolerance_rank = tolerance_rank.when(
        abs_diff <= F.abs("amount") * MAX_FEE_RATE, _rank("fee")
    )
    tolerance_causes = (
        find_amount_neighbours(pools, [0])
        .select("left_id", tolerance_rank.alias("rank"))
        .dropna()
    )

    is_complete = cards.is_present("card") & F.col("amount").isNotNull()
    fallback_rank = F.when(is_complete, _rank("missing")).otherwise(_rank("incomplete"))
    return (
        equality_causes.union(tolerance_causes)
        .union(pools.filter(in_ledger(LEFT)).select("id", fallback_rank))
        .groupBy("id")
        .agg(F.get(F.lit(list(CAUSES)), F.min("rank")).alias("cause"))
    )


def _rank(cause: str) -> Column:
    return F.lit(CAUSES.index(cause))


def build_aging_report(
    pools: DataFrame, as_of: date, age_limits: Sequence[int] = AGE_LIMITS
) -> DataFrame:
    """Summarize open entries by ledger and age band, using ``age_limits`` as inclusive max days."""
    age_days = F.datediff(F.lit(as_of), "business_date")
    band_starts = [0, *[limit + 1 for limit in age_limits]]
    bands = [
        F.when(age_days <= limit, f"{start}-{limit}")
        for start, limit in zip(band_starts, age_limits)
    ]
    return (
        entries(pools, *EXACT_KEY)
        .groupBy(
            "ledger", F.coalesce(*bands, F.lit(f"{band_starts[-1]}+")).alias("age_band")
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.nullif("card", F.lit(""))).alias("cards"),
            total("amount").alias("net_amount"),
            total(F.abs("amount")).alias("gross_amount"),
            F.min("business_date").alias("oldest_date"),
        )
    )


def find_largest_differences(pools: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` cards by absolute difference between the pools, ranked in ``place``.

    The limit is applied before ranking, so the unpartitioned window has at most ``top_n`` rows.
    """
    sort_order = [F.abs("difference").desc(), F.col("card")]
    return (
        entries(pools.filter(cards.is_present("card")), *EXACT_KEY)
        .groupBy("card")
        .agg(
            *[
                F.count_if(in_ledger(name)).alias(f"{name}_entries")
                for name in BOTH_SIDES
            ],
            total(signed_by_ledger("amount")).alias("difference"),
            F.min("business_date").alias("oldest_date"),
        )
        .filter("difference <> 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
        .selectExpr("card", "place", "* EXCEPT (card, place)")
    )


def monetary_unit_sample(
    pools: DataFrame,
    first_point: Decimal = Decimal("5000000.00"),
    interval: Decimal = Decimal("10000000.00"),
) -> DataFrame:
    """Sample entries at fixed intervals of each pool's cumulative absolute amount.

    Entries are selected in proportion to their absolute amount. ``hits`` is the number of
    sampling points that fall within an entry.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first point must lie within the first interval")

    def count_points_up_to(position: Column) -> Column:
        return F.call_function(
            "div", position + (interval - first_point), F.lit(interval)
        )

    valid_rows = pools.select("ledger", "id", "amount").dropna(subset="amount")
    running_amount = F.col("running_amount").cast(TOTAL_TYPE)
    hits = count_points_up_to(running_amount) - count_points_up_to(
        running_amount - F.abs("amount")
    )
    running_totals = with_running_total(
        valid_rows, ["ledger"], ["id"], F.abs("amount"), "running_amount", distinct=True
    )
    return running_totals.select(
        "ledger", "id", "amount", running_amount, hits.alias("hits")
    ).filter("hits > 0")

"""Matching rules that use each entry once by sorting both sides and pairing them in order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.functions.money import AMOUNT_TYPE
from evenbook.operators.ordered import with_neighbours, with_running_total, zip_sides
from evenbook.operators.skew import salted_lookup_join
from evenbook.reconcile.books import Books
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    EXACT_KEY,
    LEFT,
    filter_complete_rows,
    in_ledger,
)

NETTED_TABLE = "netted_reversals"


def one_to_one(ledgers: DataFrame) -> DataFrame:
    """Pair exact matches in recording order and report unmatched entries such as double postings."""
    zipped = zip_sides(
        filter_complete_rows(ledgers, "recorded_at"),
        EXACT_KEY,
        ["recorded_at", "id"],
        in_ledger(LEFT),
        first={"left_id": "id"},
        second={"right_id": "id"},
        distinct=True,
    )
    outcome = (
        F.when(F.col("right_id").isNull(), "left_only")
        .when(F.col("left_id").isNull(), "right_only")
        .otherwise("matched")
    )
    return zipped.select(outcome.alias("outcome"), "left_id", "right_id", *EXACT_KEY)


def by_family(open_rows: DataFrame, families: DataFrame) -> DataFrame:
    """Match entries on card family and amount, oldest first."""
    with_family = salted_lookup_join(
        filter_complete_rows(open_rows), families.select("card", "family"), ["card"]
    )
    zipped = zip_sides(
        materialize(with_family.drop("card").distinct()),
        ["family", "amount"],
        ["business_date", "id"],
        in_ledger(LEFT),
        first={"left_id": "id", "left_date": "business_date"},
        second={"right_id": "id", "right_date": "business_date"},
    )
    lag_days = F.datediff("right_date", "left_date").alias("lag_days")
    return zipped.dropna().select("left_id", "right_id", "family", "amount", lag_days)


def match_reversals(pools: DataFrame) -> DataFrame:
    """Match charges to reversals on card and absolute amount within each pool, oldest first."""
    nonzero_entries = filter_complete_rows(pools.filter("amount <> 0")).withColumn(
        "size", F.abs("amount")
    )
    zipped = zip_sides(
        nonzero_entries,
        ["ledger", "card", "size"],
        ["business_date", "id"],
        F.col("amount") > 0,
        first={"charge_id": "id"},
        second={"reversal_id": "id"},
        distinct=True,
    )
    return zipped.dropna().select(
        "ledger", "charge_id", "reversal_id", "card", F.col("size").alias("amount")
    )


def net_pools(books: Books, run_id: str) -> DataFrame:
    """Record and return :func:`match_reversals` pairs, removing their rows from the stored pools."""
    if books.begin(run_id):
        pools = books.pools(BOTH_SIDES)
        netted = materialize(match_reversals(pools))
        netted_ids = netted.select(
            "ledger", F.explode(F.array("charge_id", "reversal_id")).alias("id")
        )
        remaining = salted_lookup_join(pools, netted_ids, ["ledger", "id"], "anti")
        books.close(run_id, remaining, BOTH_SIDES, others={NETTED_TABLE: netted})
    return books.database.read_batch(NETTED_TABLE, run_id)


def settle_fifo(pools: DataFrame) -> DataFrame:
    """Settle each card's positive left and right amounts FIFO, allowing partial settlement.

    Each entry covers an interval of its side's running total. Every segment between consecutive
    interval ends, across both sides, is one settlement between the entries that cover it. Beyond
    the smaller side's total, that side's id is null.
    """
    running_totals = with_running_total(
        filter_complete_rows(pools.filter("amount > 0")),
        ["card", "ledger"],
        ["business_date", "id"],
        F.col("amount"),
        "end",
        distinct=True,
    )
    side_ids = [
        F.when(in_ledger(ledger), F.col("id")).alias(ledger) for ledger in BOTH_SIDES
    ]
    segments = with_neighbours(
        materialize(running_totals.select("card", "ledger", "end", *side_ids)),
        ["card"],
        ["end", "ledger"],
        before={"start": "end"},
        after={f"next_{ledger}": ledger for ledger in BOTH_SIDES},
    )
    ids = [
        F.coalesce(name, F.get(f"next_{name}", 0)).alias(f"{name}_id")
        for name in BOTH_SIDES
    ]
    amount = F.col("end") - F.coalesce(F.get("start", 0), F.lit(0))
    return segments.select(
        "card", *ids, amount.cast(AMOUNT_TYPE).alias("amount")
    ).filter("amount > 0")

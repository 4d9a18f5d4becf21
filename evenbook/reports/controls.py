"""Control totals and data quality checks that run on the ledgers before matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import TOTAL_TYPE, total
from evenbook.functions.times import RUN_HOUR, is_late_arrival, recording_delay_days
from evenbook.operators.ordered import with_neighbours
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    EXACT_KEY,
    complete_entries,
    filter_complete_rows,
    entries,
    in_ledger,
    signed_by_ledger,
)


def compute_daily_totals(ledgers: DataFrame) -> DataFrame:
    """Return each ledger's row count and total per date, with the left-minus-right difference."""
    counts = [F.count_if(in_ledger(name)).alias(f"{name}_rows") for name in ALL_LEDGERS]
    amounts = [
        total("amount", in_ledger(name)).alias(f"{name}_amount") for name in ALL_LEDGERS
    ]
    difference = total(signed_by_ledger("amount")).alias("difference")
    return ledgers.groupBy("business_date").agg(*counts, *amounts, difference)


def compare_three_way(ledgers: DataFrame) -> DataFrame:
    """Report which ledgers contain each (card, date, amount) key and whether their counts agree."""
    counts = {name: F.count_if(in_ledger(name)) for name in ALL_LEDGERS}
    nonzero_counts = F.array_remove(F.array(*counts.values()), 0)
    return (
        complete_entries(ledgers)
        .groupBy(*EXACT_KEY)
        .agg(
            *[count.alias(f"{name}_entries") for name, count in counts.items()],
            F.concat_ws(
                "+", *[F.when(counts[name] > 0, name) for name in counts]
            ).alias("seen_in"),
            (
                (F.size(nonzero_counts) > 1)
                & (F.array_min(nonzero_counts) == F.array_max(nonzero_counts))
            ).alias("balanced"),
        )
    )


def compute_running_differences(ledgers: DataFrame) -> DataFrame:
    """Compute the daily and cumulative left-minus-right difference for each card.

    ``open_since`` is the date from which the cumulative difference has been nonzero. The windows
    run over daily aggregates, so even a hot card has at most one row per calendar day.
    """
    valid_rows = ledgers.filter(cards.is_present("card")).dropna(subset="business_date")
    card_window = Window.partitionBy("card").orderBy("business_date")
    running_diff = F.col("running_difference")
    daily_diff = F.col("day_difference")
    # A break opens when the running and daily differences are equal: the prior balance was 0.
    last_opened_date = F.max(
        F.when(running_diff == daily_diff, F.col("business_date"))
    ).over(card_window)
    return (
        entries(valid_rows, *EXACT_KEY)
        .groupBy("card", "business_date")
        .agg(total(signed_by_ledger("amount")).alias("day_difference"))
        .withColumn(
            "running_difference", F.sum(daily_diff).over(card_window).cast(TOTAL_TYPE)
        )
        .withColumn("open_since", F.when(running_diff != 0, last_opened_date))
    )


def missing_ids(ledgers: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between each ledger's minimum and maximum id.

    Ids are packed into 64-bit bitmaps before the shuffle, and only the boundaries of consecutive
    runs within each bitmap are sorted.
    """
    bitmap_agg = F.expr("bit_or(shiftleft(1L, int(id & 63))) AS present")
    bitmaps = materialize(
        ledgers.groupBy("ledger", F.expr("id & ~63 AS base")).agg(bitmap_agg)
    )

    def decode_ids_sql(bitmap_sql: str) -> str:
        return f"transform(filter(sequence(0, 63), i -> getbit({bitmap_sql}, i) = 1), i -> base + i)"

    # A run starts where the next lower bit is unset and ends where the next higher bit is unset.
    run_starts = decode_ids_sql("present & ~(present << 1)")
    run_ends = decode_ids_sql("present & ~(present >>> 1)")
    runs = bitmaps.selectExpr(
        "ledger", f"inline(arrays_zip({run_starts}, {run_ends})) AS (low, high)"
    )
    return (
        with_neighbours(runs, ["ledger"], ["low"], before={"previous": "high"})
        .selectExpr(
            "ledger",
            "get(previous, 0) + 1 AS first_missing",
            "low - 1 AS last_missing",
            "low - get(previous, 0) - 1 AS missing_ids",
        )
        .filter("missing_ids > 0")
    )


def find_duplicate_postings(ledgers: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Find entries that repeat a ledger's card, date and amount within ``max_seconds``."""
    postings = filter_complete_rows(ledgers, "recorded_at")
    with_previous = with_neighbours(
        postings.withColumn("posting", F.struct("id", "recorded_at")),
        ["ledger", *EXACT_KEY],
        ["recorded_at", "id"],
        before={"previous": "posting"},
        distinct=True,
    )
    previous = F.get("previous", 0)
    cutoff = previous["recorded_at"] + F.make_dt_interval(secs=F.lit(max_seconds))
    return with_previous.filter(F.col("recorded_at") <= cutoff).select(
        "ledger", "id", previous["id"].alias("previous_id"), *EXACT_KEY
    )


def late_entries(ledgers: DataFrame, run_hour: int = RUN_HOUR) -> DataFrame:
    """Summarize, per ledger and date, entries that missed the next day's run at ``run_hour``."""
    is_late = is_late_arrival(run_hour)
    return (
        entries(
            ledgers.dropna(subset="business_date"),
            "business_date",
            "amount",
            "recorded_at",
        )
        .groupBy("ledger", "business_date")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_late).alias("late_entries"),
            total("amount", is_late).alias("late_amount"),
            F.max(F.when(is_late, recording_delay_days())).alias("max_days_late"),
        )
    )

"""Match quality reports: match rates, overlap between passes and ambiguous join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.functions.money import TOTAL_TYPE, total
from evenbook.operators.skew import salted_lookup_join
from evenbook.reconcile import cascade
from evenbook.reconcile.passes import LEFT_RIGHT_PASSES, Pass
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    LEFT,
    RIGHT,
    in_ledger,
)


def compute_match_rates(
    ledgers: DataFrame, passes: Sequence[Pass] = LEFT_RIGHT_PASSES
) -> DataFrame:
    """Compute the left ledger's match rate by date and ``channel``, by date and overall."""
    marked = cascade.mark_matches(
        ledgers.select("ledger", *CANONICAL_COLUMNS, "channel"), passes, distinct=True
    )
    # A placeholder forces a total row even for an empty ledger. Its null id is never counted.
    placeholder = ledgers.sparkSession.range(1, numPartitions=1).select()
    left_rows = marked.filter(in_ledger(LEFT)).unionByName(
        placeholder, allowMissingColumns=True
    )
    is_exact = F.col("pass_no") == passes[0].number
    is_open = F.col("pass_no").isNull()
    level = F.when(F.grouping("business_date") == 1, "total")
    level = level.when(F.grouping("channel") == 1, "date").otherwise("channel")
    report = left_rows.rollup("business_date", "channel").agg(
        level.alias("level"),
        F.count("id").alias("entries"),
        F.count_if(is_exact).alias("exact_entries"),
        F.count_if(~is_exact).alias("later_entries"),
        (F.count("id") - F.count("pass_no")).alias("open_entries"),
        total(F.abs("amount"), is_open).alias("open_amount"),
        F.try_divide(F.count("pass_no"), F.count("id")).alias("match_rate"),
    )
    return report.filter("entries > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def compute_rule_patterns(
    ledgers: DataFrame, passes: Sequence[Pass] = LEFT_RIGHT_PASSES
) -> DataFrame:
    """Group left entries by ``pattern``, which has a 1 for each pass that could match them alone.

    Passes that compare the same two columns share one lookup, which returns the business dates
    on which the key appears in the right ledger.
    """
    comparisons = list(dict.fromkeys(rule.without_date() for rule in passes))
    keys_sql = ", ".join(rule.card_sql for rule in comparisons)

    def explode_keys(df: DataFrame) -> DataFrame:
        explode_sql = f"posexplode(array({keys_sql})) AS (comparison, key)"
        return df.selectExpr("id", "business_date", "amount", explode_sql).dropna(
            subset="key"
        )

    left = ledgers.filter(in_ledger(LEFT))
    join_keys = ["comparison", "key", "amount"]
    distinct_dates = F.collect_set("business_date").alias("days")
    right_lookup = (
        explode_keys(ledgers.filter(in_ledger(RIGHT)))
        .groupBy(*join_keys)
        .agg(distinct_dates)
    )
    same_day = F.array_contains("days", F.col("business_date")).alias("same_day")
    matches = salted_lookup_join(explode_keys(left), right_lookup, join_keys).select(
        "id", "amount", "comparison", same_day
    )

    pass_flags = []
    for rule in passes:
        is_match = F.col("comparison") == comparisons.index(rule.without_date())
        is_match = is_match & F.col("same_day") if rule.same_date else is_match
        pass_flags.append(F.when(F.bool_or(is_match), "1").otherwise("0"))
    return (
        matches.unionByName(left.select("id", "amount"), allowMissingColumns=True)
        .groupBy("id", "amount")
        .agg(F.concat(*pass_flags).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("entries"), total("amount").alias("amount"))
    )


def find_ambiguous_keys(ledgers: DataFrame) -> DataFrame:
    """Find (card, amount) keys that yield multiple pairs, with pair count and hidden imbalance."""
    left_count = F.col("left_rows")
    right_count = F.col("right_rows")
    return (
        ledgers.dropna(subset=["card", "amount"])
        .groupBy("card", "amount")
        .agg(
            *[F.count_if(in_ledger(name)).alias(f"{name}_rows") for name in BOTH_SIDES]
        )
        .withColumn("pairs", left_count * right_count)
        .withColumn(
            "hidden_amount",
            (F.col("amount") * (left_count - right_count)).cast(TOTAL_TYPE),
        )
        .filter("pairs > 1")
    )

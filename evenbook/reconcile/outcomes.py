"""Derives row statuses, audit counts and pool balances from a run's match results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import TOTAL_TYPE
from evenbook.operators.skew import salted_lookup_join
from evenbook.reconcile import cascade
from evenbook.reconcile.passes import RIGHT_THIRD, Pass
from evenbook.sources.database import BATCH_COLUMN
from evenbook.sources.ledgers import BOTH_SIDES, CANONICAL_COLUMNS, THIRD, in_ledger

MATCHED = "matched"
OPEN = "open"
UNKEYED = "unkeyed"
EXPIRED = "expired"


def fate(expiry_condition: Column | None = None) -> Column:
    """Return an expression for a marked row's status. Only ``open`` rows enter the closing pools.

    A row is ``unkeyed`` if its card is null, or empty in the third ledger, since no pass can ever
    match it. It is ``expired`` if it remains unmatched and satisfies ``expiry_condition``.
    """
    lacks_card = F.col("card").isNull() | (in_ledger(THIRD) & (F.col("card") == ""))
    status = F.when(F.col("pass_no").isNotNull(), MATCHED).when(lacks_card, UNKEYED)
    return (
        status if expiry_condition is None else status.when(expiry_condition, EXPIRED)
    ).otherwise(OPEN)


def get_open_rows(marked_df: DataFrame) -> DataFrame:
    """Return the unmatched rows that a later run could match, without the match columns."""
    return cascade.get_unmatched_rows(marked_df.filter(fate() == OPEN))


def get_entry_status(marked_entries_df: DataFrame) -> DataFrame:
    """Return each entry's status, the pass that matched it and its number of partners."""
    return marked_entries_df.select(
        "ledger",
        "id",
        "business_date",
        "amount",
        fate().alias("status"),
        "pass_no",
        F.coalesce("partners", F.lit(0)).alias("partners"),
    )


def split(marked_df: DataFrame, rule: Pass) -> DataFrame:
    """Return one pass's matched pairs and unmatched rows, labeled by an ``outcome`` column.

    The outcome is ``matched``, ``<ledger>_only``, or ``bypassed`` for an origin row without the
    alternative card that the pass compares.
    """
    value_columns = ("card", "business_date", "amount")
    id_columns = [f"{ledger}_id" for ledger in rule.ledgers]
    outcome = F.concat("ledger", F.lit("_only"))
    if rule.key != "card":
        is_bypassed = in_ledger(rule.origin) & ~cards.is_present(rule.key)
        outcome = F.when(is_bypassed, "bypassed").otherwise(outcome)
    unmatched_ids = [F.when(in_ledger(ledger), F.col("id")) for ledger in rule.ledgers]
    return (
        cascade.pairs(marked_df, [rule])
        .select(F.lit(MATCHED).alias("outcome"), *id_columns, *value_columns)
        .union(
            cascade.get_unmatched_rows(marked_df).select(
                outcome, *unmatched_ids, *value_columns
            )
        )
    )


def summarize_outcomes(outcome_df: DataFrame) -> DataFrame:
    """Aggregate a day's rows for :func:`audit_passes` and :func:`compute_pool_balances`.

    ``outcome_df`` has the match columns plus ``fate``, ``carried`` (came from a pool) and ``due``
    (dated on the process date). The summary has at most a few hundred rows, and at least one per
    side.
    """
    classified_df = outcome_df.selectExpr(
        "ledger",
        "fate",
        "carried",
        "due",
        "pass_no",
        "coalesce(reissued, '') = '' AS lacks_reissued",
        "coalesce(guarantor, '') = '' AS lacks_guarantor",
        "amount",
        "partners",
    )
    summary_df = classified_df.groupBy(
        *classified_df.drop("amount", "partners").columns
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount"),
        F.sum("partners").alias("pairs"),
    )
    # Placeholder rows keep both pools and all passes in the reports for a day with no data.
    placeholder_df = outcome_df.sparkSession.range(1, numPartitions=1)
    placeholder_df = placeholder_df.select(
        F.explode(F.lit(list(BOTH_SIDES))).alias("ledger")
    )
    return summary_df.filter(F.col("fate") != UNKEYED).unionByName(
        placeholder_df, allowMissingColumns=True
    )


def audit_passes(summary_df: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Count the rows into and out of each enabled pass: rows in = rows paired + rows out."""
    status_structs = ", ".join(
        _pass_status_sql(rule, passes[:index])
        for index, rule in enumerate(passes)
        if rule.enabled
    )
    metrics = {
        "origin_in": ("row_count", "origin"),
        "destination_in": ("row_count", "destination"),
        "bypassed": ("row_count", "origin AND lacks_key"),
        "pairs": ("pairs", "origin AND paired"),
        "origin_paired": ("row_count", "origin AND paired"),
        "destination_paired": ("row_count", "destination AND paired"),
        "origin_out": ("row_count", "origin AND NOT paired"),
        "destination_out": ("row_count", "destination AND NOT paired"),
    }
    aggregations = [
        F.expr(
            f"coalesce(sum({measure}) FILTER (WHERE waiting AND {condition}), 0) AS {name}"
        )
        for name, (measure, condition) in metrics.items()
    ]
    pass_status_df = summary_df.selectExpr(
        "row_count", "pairs", f"inline(array({status_structs}))"
    )
    return pass_status_df.groupBy("pass_no").agg(*aggregations)


def _pass_status_sql(rule: Pass, previous_passes: Sequence[Pass]) -> str:
    """Build a SQL struct with a summary row's eligibility, side and match status in a pass."""
    conditions = [
        f"NOT pass_no <=> {previous.number}" for previous in previous_passes
    ] or ["NOT carried"]
    if rule.ledgers == RIGHT_THIRD and rule.same_date:
        conditions.append("due")
    lacks_key = "false" if rule.key == "card" else f"lacks_{rule.key}"
    return f"""struct(
        {rule.number} AS pass_no,
        {" AND ".join(conditions)} AS waiting,
        ledger = '{rule.origin}' AS origin,
        ledger = '{rule.destination}' AS destination,
        {lacks_key} AS lacks_key,
        pass_no <=> {rule.number} AS paired)"""


def compute_pool_balances(summary_df: DataFrame) -> DataFrame:
    """Roll each pool forward run by run: opening + loaded - cleared - expired = closing."""
    movements = {
        "opening": "carried",
        "loaded": "NOT carried",
        "cleared": f"fate = '{MATCHED}'",
        "expired": f"fate = '{EXPIRED}'",
        "closing": f"fate = '{OPEN}'",
    }
    aggregations = [
        F.expr(
            f"CAST(coalesce(sum({measure}) FILTER (WHERE {condition}), 0) AS {data_type}) {name}_{unit}"
        )
        for unit, measure, data_type in (
            ("rows", "row_count", "bigint"),
            ("amount", "amount", TOTAL_TYPE),
        )
        for name, condition in movements.items()
    ]
    run_date = F.to_date(BATCH_COLUMN).alias("run_date")
    return (
        summary_df.filter(F.col("ledger").isin(*BOTH_SIDES))
        .groupBy(run_date, "ledger")
        .agg(*aggregations)
    )


def pool_history(
    entries_df: DataFrame, exits_df: DataFrame, run_ids: Sequence[str]
) -> DataFrame:
    """Add ``fate``, ``closed_on`` and ``pass_no`` to each row that entered a pool.

    ``run_ids`` are in execution order, and a row without one belongs to the opening pool. Duplicate
    rows exit a pool together, so each row gets the earliest exit with its values since it entered.
    """
    row_key = F.struct("ledger", *CANONICAL_COLUMNS).alias("row")
    run_index = F.zeroifnull(
        F.array_position(F.lit(list(run_ids)), F.col(BATCH_COLUMN))
    ).alias("turn")
    exit_event = F.struct(
        run_index, "fate", F.col(BATCH_COLUMN).try_cast("date").alias("day"), "pass_no"
    )
    exits_by_row_df = exits_df.groupBy(row_key).agg(
        F.collect_set(exit_event).alias("exits")
    )
    return (
        salted_lookup_join(
            entries_df.select(row_key, "stage", run_index),
            exits_by_row_df,
            ["row"],
            "left",
        )
        .withColumn(
            "exit", F.expr("array_min(filter(exits, later -> later.turn >= turn))")
        )
        .selectExpr(
            "row.*",
            "stage",
            f"IF(exit.fate = '{MATCHED}', 'cleared', coalesce(exit.fate, '{OPEN}')) AS fate",
            "exit.day AS closed_on",
            "exit.pass_no",
        )
    )

"""Runs the matching passes over the union of the ledgers.

A pass does not join. It counts each side's unmatched rows per match key and *marks* the rows
whose key occurs on both sides. The row count never grows, and audits and reports can read the
match columns without building any pairs. :func:`pairs` expands them into pairs when needed.

A marked DataFrame adds these match columns to its input, all null if no pass matched the row:

``pass_no``
    the pass that matched the row.
``peers``, ``partners``
    the number of rows matched on the same key in its own ledger and in the other ledger.
``destination``
    the id and date of its key's destination row, if there is only one.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenbook.functions.names import to_sql_literal
from evenbook.operators.hot_keys import HotKeys, Limits, find_hot_keys, sample_hot_keys
from evenbook.operators.skew import (
    GRID_CELL_COLUMNS,
    salted_lookup_join,
    add_grid_salt,
    with_group_totals,
)
from evenbook.reconcile.counting import mark_partition
from evenbook.reconcile.passes import STANDARD_PASSES, Pass, case_by_pass_sql, enabled
from evenbook.reconcile.prospects import with_links
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import materialize
from evenbook.session.settings import get_shuffle_partitions

MATCH_COLUMNS = ("pass_no", "peers", "partners", "destination")
_MATCH_STRUCT_TYPE = (
    "struct<pass_no: int, peers: bigint, partners: bigint, "
    "destination: struct<id: bigint, business_date: date>>"
)
# The per-key aggregates that a pass needs. Rows with a null card are excluded here because a
# filter would be pushed down to the scan and prevent Spark from reusing the shuffle.
_KEY_TOTALS = {
    "_origins": "sum(IF(_is_origin AND _card IS NOT NULL, _weight, 0))",
    "_destinations": "sum(IF(_is_origin, 0, _weight))",
    "_destination_id": "max(IF(_is_origin, NULL, id))",
    "_destination_date": "max(IF(_is_origin, NULL, business_date))",
}

_WithKeyTotals = Callable[[DataFrame, Pass], DataFrame]


def run_cascade(
    rows: DataFrame,
    passes: Sequence[Pass] = STANDARD_PASSES,
    carried_df: DataFrame | None = None,
    *,
    part: Column | None = None,
) -> DataFrame:
    """Run :func:`mark_matches` and materialize the result so that it is cheap to read repeatedly.

    ``part`` adds a column of that name, which may depend on the match columns. The output is
    partitioned by it, so filters on it benefit from partition pruning.
    """
    marked_df = mark_matches(rows, passes, carried_df)
    if part is None:
        return materialize(marked_df)
    return materialize(marked_df.withColumn("part", part), by=["part"])


def mark_matches(
    rows: DataFrame,
    passes: Sequence[Pass] = STANDARD_PASSES,
    carried_df: DataFrame | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Mark every row with the first pass that matches it.

    Rows in ``carried_df`` skip the first pass. With ``distinct``, rows are deduplicated first.

    Every pass requires equal amounts, so they all share a single shuffle by amount. For a large
    input, sampling bounds the partition size, so keys can be counted in memory; without that bound
    each pass is a window aggregation. Only rows with a hot amount need separate skew handling.
    """
    rows = rows.withColumn("_sits_out", F.lit(False))
    if carried_df is not None:
        rows = rows.unionByName(carried_df.withColumn("_sits_out", F.lit(True)))
    # Rows with a null amount never match; partition them by id instead to avoid skew.
    rows = rows.selectExpr(
        "*",
        "coalesce(CAST(amount * 100 AS bigint), id) AS _cents",
        "1L AS _weight",
        f"CAST(NULL AS {_MATCH_STRUCT_TYPE}) AS _mark",
    )
    (hot_amounts,) = find_hot_keys(rows, ["_cents"])
    regular_df = hot_amounts.partition_others(
        rows.filter(~hot_amounts.cover(["_cents"])), "_cents"
    )
    skewed_df = rows.filter(hot_amounts.cover(["_cents"]))
    if distinct:
        regular_df = regular_df.distinct()
        skewed_df = skewed_df.distinct()
    if hot_amounts.other_rows:
        marked_df = _mark_in_memory(regular_df, passes)
    else:
        marked_df = _unpack_match_columns(
            _run_passes(regular_df, passes, _add_totals_within_partitions)
        )
    if hot_amounts:
        marked_df = marked_df.unionByName(_mark_by_card(materialize(skewed_df), passes))
    return marked_df


def _unpack_match_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("* EXCEPT (_sits_out, _cents, _weight, _mark)", "_mark.*")


def _mark_in_memory(rows: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Mark rows in memory. Partitions must be bounded in size and co-locate all match candidates."""
    rows = rows.drop("_weight", "_mark")
    rules = [asdict(rule) | {"opens": rule == passes[0]} for rule in enabled(passes)]
    base_schema = rows.drop("_sits_out", "_cents").schema
    schema = StructType([*base_schema, *StructType.fromDDL(_MATCH_STRUCT_TYPE)])
    return rows.mapInArrow(partial(mark_partition, rules), schema)


def _mark_by_card(materialized_df: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Mark rows with hot amounts. Cards that are neither linked nor hot share one shuffle by card."""
    key = ["_cents", "coalesce(card, string(id))"]
    steps = [
        partial(with_links, materialized_df, passes),
        partial(sample_hot_keys, materialized_df, key),
    ]
    rows, (hot_cards,) = run_concurrently(materialized_df.sparkSession, steps)
    is_linked_or_hot = F.col("_linked") | hot_cards.cover(key)
    isolated_df = hot_cards.partition_others(
        rows.filter(~is_linked_or_hot).drop("_linked"), *map(F.expr, key)
    )
    linked_or_hot_df = _mark_crowded(
        materialize(rows.filter(is_linked_or_hot).drop("_linked")), passes
    )
    return _mark_in_memory(isolated_df, passes).unionByName(
        _unpack_match_columns(linked_or_hot_df)
    )


def _mark_crowded(rows: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Mark rows with hot amounts, shuffling by the full match key in each pass.

    If a full key is also hot, rows that agree on all compared columns are pre-aggregated into one
    weighted row. Its match result is joined back to the original rows after the passes.
    """
    hot_keys_by_pass = _sample_hot_keys_by_pass(rows, passes)
    if not any(hot_keys_by_pass.values()):
        return _run_passes(
            rows, passes, partial(_add_totals_across_partitions, hot_keys_by_pass)
        )
    card_columns = sorted({"card", *[rule.key for rule in enabled(passes)]})
    group_columns = ["ledger", "business_date", "amount", "_sits_out", *card_columns]
    aggregations = [F.max("id").alias("id"), F.count("*").alias("_weight")]
    weighted_df = materialize(
        rows.groupBy(*group_columns, "_cents", "_mark").agg(*aggregations)
    )
    add_totals = partial(
        _add_totals_across_partitions, _sample_hot_keys_by_pass(weighted_df, passes)
    )
    join_key = F.struct(*group_columns).alias("_alike")
    matches_df = (
        _run_passes(weighted_df, passes, add_totals).select(join_key, "_mark").dropna()
    )
    joined_df = salted_lookup_join(
        rows.drop("_mark").select("*", join_key),
        materialize(matches_df),
        ["_alike"],
        "left",
    )
    return joined_df.drop("_alike")


def _sample_hot_keys_by_pass(
    rows: DataFrame, passes: Sequence[Pass]
) -> dict[Pass, HotKeys]:
    keys_by_pass = {
        rule: ["_cents", rule.card_sql, *rule.dated] for rule in enabled(passes)
    }
    return dict(
        zip(keys_by_pass, sample_hot_keys(rows, *keys_by_pass.values()), strict=True)
    )


def _run_passes(
    rows: DataFrame, passes: Sequence[Pass], add_totals: _WithKeyTotals
) -> DataFrame:
    """Run the enabled passes. The first matches most rows, so later passes process only the rest.

    As long as no columns are pruned, both branches reuse the same shuffle output.
    """
    for rule in enabled(passes[:1]):
        rows = _run_pass(rows, rule, "NOT _sits_out", add_totals)
    if not enabled(passes[1:]):
        return rows
    remaining_df = rows.filter("_mark IS NULL")
    for rule in enabled(passes[1:]):
        remaining_df = _run_pass(remaining_df, rule, "_mark IS NULL", add_totals)
    return remaining_df.unionByName(rows.filter("_mark IS NOT NULL"))


def _run_pass(
    rows: DataFrame, rule: Pass, takes: str, add_totals: _WithKeyTotals
) -> DataFrame:
    """Mark the rows that one pass matches among those satisfying the SQL predicate ``takes``."""
    keyed_df = rows.selectExpr(
        "*",
        f"IF({takes}, {rule.card_sql}, NULL) AS _card",
        f"ledger = '{rule.origin}' AS _is_origin",
    )
    return add_totals(keyed_df, rule).selectExpr(
        f"* EXCEPT (_mark, _card, _is_origin, {', '.join(_KEY_TOTALS)})",
        f"""IF(_origins > 0 AND _destinations > 0,
               struct({rule.number} AS pass_no,
                      IF(_is_origin, _origins, _destinations) AS peers,
                      IF(_is_origin, _destinations, _origins) AS partners,
                      IF(_destinations = 1,
                         struct(_destination_id AS id, _destination_date AS business_date),
                         NULL) AS destination),
               _mark) AS _mark""",
    )


def _match_key_columns(rule: Pass) -> list[str]:
    return ["_cents", "_card", *rule.dated]


def _add_totals_within_partitions(keyed: DataFrame, rule: Pass) -> DataFrame:
    """Add per-key totals to rows already partitioned by amount, which requires no shuffle."""
    window = f"OVER (PARTITION BY {', '.join(_match_key_columns(rule))})"
    return keyed.selectExpr(
        "*", *[f"{sql} {window} {name}" for name, sql in _KEY_TOTALS.items()]
    )


def _add_totals_across_partitions(
    hot: Mapping[Pass, HotKeys], keyed: DataFrame, rule: Pass
) -> DataFrame:
    totals = {name: F.expr(sql) for name, sql in _KEY_TOTALS.items()}
    return with_group_totals(keyed, _match_key_columns(rule), totals, hot[rule])


def paired(marked_df: DataFrame) -> DataFrame:
    """Return the matched rows, with their match columns."""
    return marked_df.filter("pass_no IS NOT NULL")


def get_unmatched_rows(marked_df: DataFrame) -> DataFrame:
    """Return the rows that no pass matched, without the match columns."""
    return marked_df.filter("pass_no IS NULL").drop(*MATCH_COLUMNS)


def pairs(
    marked_df: DataFrame,
    passes: Sequence[Pass],
    num_partitions: int | None = None,
    to_join_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pair matched by these passes, which must compare the same two ledgers.

    The columns are ``pass_no``, ``stage``, ``business_date`` (the destination's), the matching
    ``card``, ``amount``, and ``<ledger>_id`` and ``<ledger>_date`` for both ledgers.

    Nearly all origin rows already hold their single destination and need no join. Keys with
    several destinations need a many-to-many join; the match columns hold their sizes, so large keys
    are salted across ``num_partitions``, by default the number of shuffle partitions. If these
    keys' rows are stored separately, pass them as ``to_join_df`` so that the join scans only them.
    """
    (ledgers,) = {rule.ledgers for rule in passes}
    matched_df = _get_matched_rows(marked_df, passes)
    join_input_df = (
        matched_df if to_join_df is None else _get_matched_rows(to_join_df, passes)
    )
    join_keys = ["amount", "pass_no", "link", *GRID_CELL_COLUMNS]

    def salt_and_repartition(rows: DataFrame, grid_side: str) -> DataFrame:
        salted_df = add_grid_salt(
            rows.drop("destination"), grid_side, "peers", "partners"
        )
        # An explicit count stops Spark from coalescing partitions that are small until the join.
        return salted_df.repartition(
            num_partitions or get_shuffle_partitions(rows.sparkSession), *join_keys
        )

    origins_df = salt_and_repartition(
        join_input_df.filter("is_origin AND partners > 1"), "left"
    )
    destinations_df = salt_and_repartition(
        join_input_df.filter("NOT is_origin AND peers > 1"), "right"
    )
    destinations_df = destinations_df.selectExpr(
        *join_keys, "struct(id, business_date) AS destination"
    )
    ledger_columns = [
        f"IF(ledger = '{ledger}', {column}, destination.{column}) AS {ledger}_{suffix}"
        for suffix, column in (("id", "id"), ("date", "business_date"))
        for ledger in ledgers
    ]
    return (
        matched_df.filter("is_origin AND partners = 1")
        .unionByName(
            origins_df.join(destinations_df, join_keys).drop(*GRID_CELL_COLUMNS)
        )
        .selectExpr(
            "pass_no",
            f"{case_by_pass_sql(passes, lambda rule: to_sql_literal(rule.stage))} AS stage",
            "destination.business_date",
            "link.card",
            "amount",
            *ledger_columns,
        )
    )


def _get_matched_rows(marked_df: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Return the rows matched by these passes, with ``link`` and ``is_origin`` columns."""
    return marked_df.filter(
        F.col("pass_no").isin([rule.number for rule in passes])
    ).selectExpr(
        "ledger",
        "id",
        "business_date",
        "amount",
        *MATCH_COLUMNS,
        f"{case_by_pass_sql(passes, lambda rule: rule.link_sql)} AS link",
        f"ledger = {case_by_pass_sql(passes, lambda rule: to_sql_literal(rule.origin))} AS is_origin",
    )


def build_pairs_by_ledgers(
    marked_df: DataFrame, passes: Sequence[Pass], to_join_df: DataFrame | None = None
) -> dict[tuple[str, ...], DataFrame]:
    """Build the :func:`pairs` for each combination of ledgers that the passes compare.

    The input is aggregated first to size the joins by pair count, so it should be materialized.
    """
    spark = marked_df.sparkSession
    limits = Limits.of(marked_df.sparkSession)
    join_input_df = marked_df if to_join_df is None else to_join_df
    (estimated_pairs,) = (
        join_input_df.filter("partners > 1")
        .selectExpr("coalesce(sum(partners), 0)")
        .first()
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_pairs / limits.task_rows),
    )
    num_partitions = min(target_partitions, limits.partitions)
    return {
        ledgers: pairs(
            marked_df,
            [rule for rule in passes if rule.ledgers == ledgers],
            num_partitions,
            to_join_df,
        )
        for ledgers in dict.fromkeys(rule.ledgers for rule in passes)
    }

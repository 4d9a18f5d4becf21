"""Find groups of entries connected by overlapping candidate matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.operators.graph import connected_components
from evenbook.operators.skew import salted_lookup_join
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    LEFT,
    RIGHT,
    filter_complete_rows,
    in_ledger,
)

# Entries link on a left entry's own card or on its guarantor; the two key types never match.
_EXPLODE_LINK_KEYS = f"""inline(array_distinct(IF(ledger = '{LEFT}',
    array(struct(false AS as_guarantor, card), struct(true AS as_guarantor, guarantor AS card)),
    array(struct(false AS as_guarantor, card),
          struct(false AS as_guarantor, reissued AS card),
          struct(false AS as_guarantor, guarantor AS card),
          struct(true AS as_guarantor, card)))))"""
_LINK_KEY = ["amount", "card", "as_guarantor"]


def find_connected_groups(ledgers: DataFrame, max_days: int = 2) -> DataFrame:
    """Return one row per connected group of entries, with each side's smallest id and count.

    A left and a right entry are linked if their amounts are equal, their dates are at most
    ``max_days`` apart, and any matching pass would accept their cards. Links are never
    enumerated: entries that share a link key are clustered by date, and only the few entries
    in multiple clusters need a connected components search.
    """
    valid_entries = filter_complete_rows(ledgers, "reissued", "guarantor")
    keyed_entries = valid_entries.selectExpr(
        "ledger", "id", "amount", "unix_date(business_date) AS day", _EXPLODE_LINK_KEYS
    ).filter(cards.is_present("card"))
    members = materialize(
        salted_lookup_join(
            keyed_entries,
            _cluster_linked_days(keyed_entries, max_days),
            [*_LINK_KEY, "day"],
        )
        .groupBy("ledger", "id", "amount")
        .agg(
            F.min("cluster").alias("node"),
            F.collect_set("cluster").alias("up_to_four_clusters"),
        )
    )
    edges = members.select("node", F.explode("up_to_four_clusters").alias("other"))
    components = connected_components(edges.filter("node <> other").distinct())

    node_stats = members.groupBy("node", "amount", "ledger").agg(
        F.min("id").alias("id"), F.count("*").alias("entries")
    )
    side_filters = {ledger: in_ledger(ledger) for ledger in BOTH_SIDES}
    return (
        node_stats.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(
            *[
                F.min(F.when(side_filters[name], F.col("id"))).alias(f"first_{name}_id")
                for name in side_filters
            ],
            *[
                F.sum(F.when(side_filters[name], F.col("entries"))).alias(
                    f"{name}_entries"
                )
                for name in side_filters
            ],
            F.min("amount").alias("amount"),
        )
        .withColumn("balanced", F.col("left_entries") == F.col("right_entries"))
        .drop("component")
    )


def _cluster_linked_days(keyed_entries: DataFrame, max_days: int) -> DataFrame:
    """Cluster the linked days of each link key, using the smallest left id as the cluster id.

    A link also connects every entry dated between its endpoints, so a new cluster starts at the
    first day that no link from an earlier day reaches. Each window partition has at most one row
    per calendar day.
    """
    days = keyed_entries.groupBy(*_LINK_KEY, "day").agg(
        F.min(F.when(in_ledger(LEFT), F.col("id"))).alias("left_id"),
        F.bool_or(in_ledger(RIGHT)).alias("has_right"),
    )
    day = F.col("day")
    has_left = F.col("left_id").isNotNull()
    has_right = F.col("has_right")
    key_window = Window.partitionBy(*_LINK_KEY)
    day_window = key_window.orderBy("day")
    lookahead_window = day_window.rangeBetween(0, max_days)
    # The last day that an entry of this day is linked to.
    last_linked_day = F.greatest(
        F.when(has_left, F.max(F.when(has_right, day)).over(lookahead_window)),
        F.when(has_right, F.max(F.when(has_left, day)).over(lookahead_window)),
    )
    continues_cluster = (
        F.max("reach").over(day_window.rowsBetween(Window.unboundedPreceding, -1))
        >= day
    )
    cluster_window = Window.partitionBy(*_LINK_KEY, "start")
    return (
        days.withColumn(
            "met",
            F.bool_or(has_left).over(key_window)
            & F.bool_or(has_right).over(key_window),
        )
        .filter("met")
        .withColumn("reach", last_linked_day)
        .withColumn("start", F.when(continues_cluster, None).otherwise(day))
        .withColumn("start", F.max("start").over(day_window))
        .withColumn(
            "cluster",
            F.when(
                F.bool_or(has_right).over(cluster_window),
                F.min("left_id").over(cluster_window),
            ),
        )
        .select(*_LINK_KEY, "day", "cluster")
        .dropna(subset="cluster")
    )

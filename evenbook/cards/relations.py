"""Card families, reissue chains and the guarantor hierarchy. Only full card numbers are used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import total
from evenbook.operators.graph import connected_components, follow_chains
from evenbook.operators.skew import with_group_totals
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import BOTH_SIDES, entries, in_ledger


def build_card_families(df: DataFrame) -> DataFrame:
    """Return each card with its ``family`` (the family's smallest number) and ``family_size``.

    A family is a connected component of the undirected graph of reissue and guarantor links.
    """
    related_card = F.explode(F.array("reissued", "guarantor")).alias("other")
    card_pairs = df.select("card", related_card).distinct()
    numeric_columns = {name: cards.to_number(name) for name in card_pairs.columns}
    edges = materialize(card_pairs.withColumns(numeric_columns))
    nodes = (
        edges.select(F.explode(F.array("card", "other")).alias("node"))
        .dropna()
        .distinct()
    )

    family_aggs = {"family": F.min("node"), "family_size": F.count("*")}
    families = with_group_totals(
        connected_components(edges.dropna()), ["component"], family_aggs
    )
    return nodes.join(families, "node", "left").select(
        cards.from_number("node").alias("card"),
        cards.from_number(F.coalesce("family", "node")).alias("family"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def resolve_current_cards(ledgers: DataFrame) -> DataFrame:
    """Return the last number in each reissued card's chain and the number of ``hops`` to it.

    Both are null if the chain reaches a cycle, which is flagged by ``in_cycle``.
    """
    return follow_chains(_get_latest_links(ledgers, "reissued")).select(
        cards.from_number("node").alias("card"),
        F.when(~F.col("in_cycle"), cards.from_number("end")).alias("current_card"),
        F.col("hops").cast("int"),
        "in_cycle",
    )


def compute_guarantor_exposure(ledgers: DataFrame, pools: DataFrame) -> DataFrame:
    """Aggregate open entries by their card's ultimate guarantor, ``top_card``.

    A card with no guarantor is its own ``top_card``. A cycle resolves to its smallest card number.
    """
    open_entries = entries(pools, cards.to_number("card").alias("node"), "amount")
    amount_aggs = {
        f"{ledger}_amount": total("amount", in_ledger(ledger)) for ledger in BOTH_SIDES
    }
    card_totals = (
        open_entries.dropna(subset="node")
        .groupBy("node")
        .agg(
            F.count("*").alias("entries"),
            *[agg.alias(name) for name, agg in amount_aggs.items()],
        )
    )
    return (
        card_totals.join(
            follow_chains(_get_latest_links(ledgers, "guarantor")), "node", "left"
        )
        .groupBy(cards.from_number(F.coalesce("end", "node")).alias("top_card"))
        .agg(
            F.count("*").alias("cards"),
            F.sum("entries").alias("entries"),
            *[total(name).alias(name) for name in amount_aggs],
        )
    )


def _get_latest_links(ledgers: DataFrame, link_column: str) -> DataFrame:
    """Return each card's latest linked card, ignoring self-links. Ties go to the largest number."""
    edges = ledgers.select(
        cards.to_number("card").alias("node"),
        cards.to_number(link_column).alias("other"),
        "recorded_at",
    )
    latest_link = F.max_by("other", F.struct("recorded_at", "other"))
    return edges.filter("node <> other").groupBy("node").agg(latest_link)

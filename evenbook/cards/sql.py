"""DuckDB SQL equivalents of the card queries."""

from evenbook.sources.sql import FULL_CARD_PREDICATE, build_query, total

FAMILY_MEMBERS = f"""
mentions AS (
    SELECT DISTINCT card, unnest([card, reissued, guarantor]) AS other
    FROM (FROM ledger_rows WHERE ledger <> 'third' UNION ALL BY NAME FROM pool_rows)),
card_links AS (
    SELECT unnest([card, other]) AS card, unnest([other, card]) AS other
    FROM mentions WHERE mentions.card {FULL_CARD_PREDICATE} AND mentions.other {FULL_CARD_PREDICATE}),
relatives(card, smaller) AS (
    SELECT other, other FROM mentions WHERE other {FULL_CARD_PREDICATE}
    UNION SELECT other, smaller FROM relatives JOIN card_links USING (card) WHERE smaller < other),
families AS (SELECT card, min(smaller) AS family FROM relatives GROUP BY card)"""


def _build_traversal_sql(link_column: str) -> str:
    """Build CTEs that recursively follow each card's latest link to every reachable card."""
    return f"""
        successors AS MATERIALIZED (
            SELECT card, {link_column} AS successor FROM ledger_rows
            WHERE card {FULL_CARD_PREDICATE} AND {link_column} {FULL_CARD_PREDICATE} AND card <> {link_column}
            QUALIFY row_number() OVER (
                PARTITION BY card ORDER BY recorded_at DESC, {link_column} DESC) = 1),
        walks(card, reached) AS (
            FROM successors
            UNION SELECT w.card, s.successor FROM walks w JOIN successors s ON s.card = w.reached),
        ends AS (
            SELECT card, count(*) AS steps,
                   min(reached) FILTER (reached NOT IN (SELECT card FROM successors)) AS last_card,
                   min(reached) FILTER (reached IN (SELECT card FROM walks WHERE card = reached))
                       AS cycle_card
            FROM walks GROUP BY card)"""


CARD_FAMILIES = build_query(
    FAMILY_MEMBERS,
    "SELECT *, count(*) OVER (PARTITION BY family) AS family_size FROM families",
)

CURRENT_CARDS = build_query(
    _build_traversal_sql("reissued"),
    """SELECT card, last_card AS current_card, if(last_card IS NULL, NULL, steps)::INT AS hops,
              last_card IS NULL AS in_cycle
       FROM ends""",
)

GUARANTOR_EXPOSURE = build_query(
    _build_traversal_sql("guarantor"),
    f"""SELECT coalesce(last_card, cycle_card, card) AS top_card, count(DISTINCT card) AS cards,
               count(*) AS entries, {total("amount", "ledger = 'left'")} AS left_amount,
               {total("amount", "ledger = 'right'")} AS right_amount
        FROM pool_entries LEFT JOIN ends USING (card) WHERE card {FULL_CARD_PREDICATE} GROUP BY ALL""",
)

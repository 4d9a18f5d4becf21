"""DuckDB SQL reference implementations of the matching queries."""

from evenbook.cards.sql import FAMILY_MEMBERS
from evenbook.reconcile.sql import ALL_DATES_CTES
from evenbook.sources.sql import FULL_CARD_PREDICATE, build_query

_ID_COLUMNS = "l.id AS left_id, r.id AS right_id"
_LAG_DAYS_COLUMN = "(r.business_date - l.business_date)::INT AS lag_days"
_DATE_AMOUNT_JOIN = "open_left l JOIN open_right r USING (business_date, amount)"


def _join_sides_sql(table: str, how: str = "") -> str:
    left, right = (
        f"(FROM {table} WHERE ledger = '{ledger}')" for ledger in ("left", "right")
    )
    return f"{left} l {how} JOIN {right} r"


def _normalize_card_sql(card: str) -> str:
    return f"ltrim(regexp_replace({card}, '[^0-9]', '', 'g'), '0')"


ONE_TO_ONE = build_query(
    """placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY ledger, card, business_date, amount ORDER BY recorded_at, id) AS place
        FROM complete_entries)""",
    f"""SELECT CASE WHEN r.id IS NULL THEN 'left_only' WHEN l.id IS NULL THEN 'right_only'
                    ELSE 'matched' END AS outcome, {_ID_COLUMNS}, card, business_date, amount
        FROM {_join_sides_sql("placed", "FULL")} USING (card, business_date, amount, place)""",
)

FAMILY_PAIRS = build_query(
    ALL_DATES_CTES,
    FAMILY_MEMBERS,
    """placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY ledger, family, amount ORDER BY business_date, id) AS place
        FROM (SELECT DISTINCT * FROM whole_rest) JOIN families USING (card)
        WHERE business_date IS NOT NULL)""",
    f"SELECT {_ID_COLUMNS}, family, amount, {_LAG_DAYS_COLUMN} FROM {_join_sides_sql('placed')} USING (family, amount, place)",
)

NETTED_REVERSALS = build_query(
    """placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY ledger, card, amount ORDER BY business_date, id) AS place
        FROM pool_entries WHERE card <> '')""",
    """SELECT ledger, c.id AS charge_id, r.id AS reversal_id, card, c.amount
       FROM placed c JOIN placed r USING (ledger, card, place)
       WHERE c.amount > 0 AND r.amount = -c.amount""",
)

SETTLEMENTS = build_query(
    """spans AS (
        SELECT *, sum(amount) OVER (PARTITION BY ledger, card ORDER BY business_date, id) AS high,
               high - amount AS low
        FROM pool_entries WHERE card <> '' AND amount > 0)""",
    f"""settled AS (
        SELECT card, {_ID_COLUMNS}, least(l.high, r.high) - greatest(l.low, r.low) AS amount
        FROM {_join_sides_sql("spans")} USING (card) WHERE l.low < r.high AND r.low < l.high)""",
    """movements AS (
        SELECT card, if(ledger = 'left', id, NULL) AS left_id,
               if(ledger = 'right', id, NULL) AS right_id, amount
        FROM spans
        UNION ALL SELECT card, left_id, NULL, -amount FROM settled
        UNION ALL SELECT card, NULL, right_id, -amount FROM settled)""",
    """SELECT card, left_id, right_id, sum(amount)::DECIMAL(18,2) AS amount
       FROM (FROM settled UNION ALL FROM movements) GROUP BY ALL HAVING sum(amount) > 0""",
)

PAIRS_WITHIN_DAYS = build_query(
    """inexact AS (
        FROM complete_entries WHERE ledger <> 'third'
        QUALIFY count(DISTINCT ledger) OVER (PARTITION BY card, business_date, amount) = 1)""",
    f"""SELECT {_ID_COLUMNS}, card, amount, {_LAG_DAYS_COLUMN} FROM {_join_sides_sql("inexact")} USING (card, amount)
        WHERE lag_days BETWEEN -1 AND 3""",
)

NEAREST_AMOUNTS = build_query(
    f"""SELECT {_ID_COLUMNS}, (r.amount - l.amount)::DECIMAL(18,2) AS difference, {_LAG_DAYS_COLUMN}
        FROM open_left l JOIN open_right r USING (card)
        WHERE card <> '' AND abs(lag_days) <= 3
          AND abs(r.amount::DECIMAL(28,2) - l.amount)
              <= greatest(1, 0.03 * abs(l.amount)::DECIMAL(28,2))
        QUALIFY row_number() OVER (
            PARTITION BY l.id ORDER BY abs(difference), abs(lag_days), r.id) = 1"""
)

SPLIT_PAYMENTS = build_query(
    "runs AS ("
    + " UNION ALL ".join(
        f"""SELECT card, business_date, id AS first_right_id, max(id) OVER run AS last_right_id,
                   {run_length} AS pieces, sum(amount) OVER run AS amount
            FROM open_right r WHERE card <> '' AND r.amount > 0
            WINDOW run AS (PARTITION BY card, business_date ORDER BY id
                           ROWS BETWEEN CURRENT ROW AND {run_length - 1} FOLLOWING)
            QUALIFY count(*) OVER run = {run_length}"""
        for run_length in (2, 3, 4)
    )
    + ")",
    """SELECT id AS left_id, first_right_id, last_right_id, pieces, l.amount
       FROM open_left l JOIN runs USING (card, business_date, amount)""",
)

REFORMATTED_CARDS = build_query(
    f"""SELECT {_ID_COLUMNS}, {_normalize_card_sql("l.card")} AS normal_card, business_date, amount
        FROM {_DATE_AMOUNT_JOIN}
        WHERE l.card <> r.card AND normal_card <> '' AND normal_card = {_normalize_card_sql("r.card")}"""
)

MASKED_CARDS = build_query(
    f"""SELECT r.id AS right_id, l.id AS left_id, l.card AS full_card,
               count(DISTINCT l.card) OVER (PARTITION BY r.id) AS candidate_cards
        FROM {_DATE_AMOUNT_JOIN}
        WHERE l.card {FULL_CARD_PREDICATE} AND r.card = l.card[:6] || '******' || l.card[13:]"""
)

MISTYPED_CARDS = build_query(
    f"""compared AS (
        SELECT {_ID_COLUMNS}, l.card AS a, r.card AS b,
               [i FOR i IN range(1, 17) IF l.card[i] <> r.card[i]] AS places
        FROM {_DATE_AMOUNT_JOIN} WHERE l.card {FULL_CARD_PREDICATE} AND r.card {FULL_CARD_PREDICATE})""",
    """SELECT left_id, right_id, if(len(places) = 1, 'digit', 'swap') AS error_kind,
              places[1]::INT AS error_position
       FROM compared
       WHERE len(places) = 1 OR len(places) = 2 AND places[2] = places[1] + 1
         AND a[places[1]] = b[places[2]] AND a[places[2]] = b[places[1]]""",
)

TANGLED_GROUPS = build_query(
    f"""links AS MATERIALIZED (
        SELECT {_ID_COLUMNS}, amount FROM {_join_sides_sql("complete_entries")} USING (amount)
        WHERE abs(l.business_date - r.business_date) <= 2
          AND (l.card IN (r.card, r.reissued, r.guarantor) OR l.guarantor = r.card))""",
    """rivals AS MATERIALIZED (
        SELECT DISTINCT a.left_id, b.left_id AS rival
        FROM links a JOIN links b USING (right_id))""",
    """reached(left_id, smaller) AS (
        SELECT left_id, left_id FROM links
        UNION SELECT rival, smaller FROM reached JOIN rivals USING (left_id)
              WHERE smaller < rival)""",
    "firsts AS (SELECT left_id, min(smaller) AS first_left_id FROM reached GROUP BY ALL)",
    """SELECT first_left_id, min(right_id) AS first_right_id,
              count(DISTINCT left_id) AS left_entries, count(DISTINCT right_id) AS right_entries,
              amount, left_entries = right_entries AS balanced
       FROM links JOIN firsts USING (left_id) GROUP BY first_left_id, amount""",
)

"""DuckDB reference queries for the results of config-driven jobs and individual steps."""

from evenbook.period import FIRST_DATE, LAST_DATE
from evenbook.sources.sql import build_query, total

_VALUES = "id, card, business_date, amount"

LOOKUP_TRACE = build_query(
    f"""waiting AS (
        FROM pool_rows WHERE ledger = 'right'
        UNION ALL BY NAME FROM right_rows WHERE business_date = DATE '{FIRST_DATE}' + 1)""",
    """keyed AS (
        SELECT 'own' AS stage, id, card, amount FROM waiting
        UNION ALL SELECT 'reissued', id, reissued, amount FROM waiting)""",
    """SELECT stage, r.id AS right_id, l.id AS left_id, l.business_date
       FROM keyed r JOIN left_rows l USING (card, amount) WHERE card <> ''""",
)

MERGED_TABLES = build_query(
    f"""SELECT 'ledger_' || ledger AS source, {_VALUES}, reissued, guarantor FROM ledger_rows
        UNION ALL SELECT 'pool_' || ledger, {_VALUES}, reissued, guarantor FROM pool_rows"""
)

POOLS_FULL_JOIN = r"""
    FROM (SELECT COLUMNS('.*') AS 'pool_left_\0' FROM pool_left)
    FULL JOIN (SELECT COLUMNS('.*') AS 'pool_right_\0' FROM pool_right)
      ON pool_left_tarjeta = pool_right_tarjeta AND pool_left_valor = pool_right_valor"""

JOINS_BY_TYPE = build_query(
    " UNION ALL ".join(
        f"""SELECT '{how}' AS join_type, r.id AS right_id, t.id AS third_id,
                   card, business_date, amount
            FROM right_rows r {how} JOIN third_rows t USING (card, business_date, amount)"""
        for how in ("inner", "left", "right")
    )
)

FILTER_COUNTS = build_query(
    "after_0 AS (FROM right_rows)",
    f"after_1 AS (FROM after_0 WHERE business_date BETWEEN '{FIRST_DATE}' AND '{LAST_DATE}')",
    "after_2 AS (FROM after_1 WHERE card <> '')",
    "after_3 AS (FROM after_2 WHERE amount <> 0)",
    "after_4 AS (FROM after_3 WHERE coalesce(guarantor, '') = '')",
    " UNION ALL ".join(
        f"""SELECT {filter_no} AS filter_no, (SELECT count(*) FROM after_{filter_no - 1}) AS rows_before,
                   (SELECT count(*) FROM after_{filter_no}) AS rows_after"""
        for filter_no in range(1, 5)
    ),
)

ROUTED_ROWS = build_query(
    f"""SELECT 'reissued' AS output_name, {_VALUES} FROM left_rows WHERE reissued <> ''
        UNION ALL SELECT 'guaranteed', {_VALUES} FROM left_rows WHERE guarantor <> ''
        UNION ALL SELECT 'refunds', {_VALUES} FROM left_rows WHERE amount < 0
        UNION ALL SELECT 'no_card', {_VALUES} FROM left_rows WHERE coalesce(card, '') = ''"""
)

UNKNOWN_CARDS = build_query(
    "known AS (SELECT unnest([card, reissued, guarantor]) AS card FROM right_rows)",
    f"""SELECT card, count(*) AS row_count, {total("amount")} AS total_amount,
               min(business_date) AS first_date, max(business_date) AS last_date
        FROM left_rows ANTI JOIN known USING (card) WHERE card <> '' GROUP BY card""",
)

EXTENDED_TRACE = build_query("""FROM match_history
       UNION ALL SELECT business_date, l.id, r.id, 'TFV_INICIAL'
       FROM left_rows l JOIN right_rows r USING (card, business_date, amount)""")

LEFT_LEDGER_VALUES = build_query(
    f"""SELECT {_VALUES}, reissued, guarantor, description, channel,
               epoch_us(recorded_at) AS recorded_micros
        FROM left_rows"""
)

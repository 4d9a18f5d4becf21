"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from evenbook.sources.sql import PARSED_FEED_CTES, build_query, total

_HOURS_APART = "abs(epoch_us(l.recorded_at) - epoch_us(r.recorded_at)) / 3.6e9"

LOAD_REPORT = build_query(
    PARSED_FEED_CTES,
    f"""SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'ok') AS loaded_lines,
               count(*) FILTER (status = 'blank') AS blank_lines,
               count(*) FILTER (status NOT IN ('ok', 'blank')) AS rejected_lines,
               {total("amount", "status = 'ok'")} AS loaded_amount
        FROM feed_lines GROUP BY file_name""",
)

HOURLY_TOTALS = build_query(
    f"""SELECT ledger, recorded_at::DATE AS recorded_date, hour(recorded_at)::INT AS recorded_hour,
               count(*) AS entries, count(*) FILTER (coalesce(card, '') = '') AS unkeyed_entries,
               {total("amount")} AS amount
        FROM ledger_entries GROUP BY ALL"""
)

OPEN_KEYS = build_query(
    f"""SELECT card, amount, sum(if(ledger = 'left', 1, -1))::BIGINT AS surplus,
               {total("if(ledger = 'left', amount, -amount)")} AS open_amount
        FROM ledger_entries WHERE ledger <> 'third' AND card <> '' AND amount IS NOT NULL
        GROUP BY ALL HAVING surplus <> 0"""
)

INTRADAY_PAIRS = build_query(
    f"""SELECT DISTINCT l.id AS left_id, r.id AS right_id, business_date, amount
        FROM left_rows l JOIN right_rows r USING (card, business_date, amount)
        WHERE {_HOURS_APART} <= 48"""
)

CLEARED_ENTRIES = build_query(
    """offers AS (
        SELECT id, amount, recorded_at, unnest([card, reissued, guarantor]) AS offered,
               unnest(['card', 'reissued', 'guarantor']) AS via, unnest([1, 2, 3]) AS choice
        FROM right_rows WHERE card IS NOT NULL)""",
    """SELECT l.id AS left_id, r.id AS right_id, via
       FROM open_left l JOIN offers r ON l.card = r.offered AND l.amount = r.amount
       WHERE l.card <> ''
       QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY recorded_at, r.id, choice) = 1""",
)

OVERDUE_ENTRIES = build_query(
    f"""SELECT DISTINCT id AS left_id, card, business_date, amount
        FROM left_rows l ANTI JOIN right_rows r
          ON l.card = r.card AND l.amount = r.amount AND {_HOURS_APART} <= 24
        WHERE card <> '' AND amount IS NOT NULL"""
)

"""DuckDB reference queries that define the expected output of the reports."""

from evenbook.period import FIRST_DATE
from evenbook.reconcile.sql import PASS_CONDITIONS, build_cascade_ctes
from evenbook.sources.sql import build_query, total

_LEDGERS = ("left", "right", "third")
_SIGNED_AMOUNT = "if(ledger = 'left', amount, -amount)"


def _ledger_counts_sql(suffix: str, ledgers: tuple[str, ...] = _LEDGERS) -> str:
    return ", ".join(
        f"count(*) FILTER (ledger = '{name}') AS {name}_{suffix}" for name in ledgers
    )


def _rule_flag_sql(origin: str, destination: str, condition: str) -> str:
    left_alias = "o" if origin == "left" else "d"
    return f"""(id IN (SELECT {left_alias}.id FROM {origin}_rows o JOIN {destination}_rows d
                       ON o.amount = d.amount AND {condition} WHERE o.card IS NOT NULL))::INT"""


DAILY_TOTALS = build_query(f"""SELECT business_date, {_ledger_counts_sql("rows")},
               {total("amount", "ledger = 'left'")} AS left_amount,
               {total("amount", "ledger = 'right'")} AS right_amount,
               {total("amount", "ledger = 'third'")} AS third_amount,
               (left_amount - right_amount)::DECIMAL(28,2) AS difference
        FROM ledger_rows GROUP BY business_date""")

THREE_WAY_COUNTS = build_query(
    """booked AS (
        SELECT card, business_date, amount, ledger, count(*) AS n
        FROM complete_entries GROUP BY ALL)""",
    """SELECT card, business_date, amount,
              max(if(ledger = 'left', n, 0)) AS left_entries,
              max(if(ledger = 'right', n, 0)) AS right_entries,
              max(if(ledger = 'third', n, 0)) AS third_entries,
              string_agg(ledger, '+' ORDER BY ledger) AS seen_in,
              count(*) > 1 AND min(n) = max(n) AS balanced
       FROM booked GROUP BY ALL""",
)

RUNNING_DIFFERENCES = build_query(
    f"""days AS (
        SELECT card, business_date, {total(_SIGNED_AMOUNT)} AS day_difference FROM ledger_entries
        WHERE ledger <> 'third' AND card <> '' AND business_date IS NOT NULL GROUP BY ALL)""",
    """running AS (
        SELECT *, (sum(day_difference) OVER (PARTITION BY card ORDER BY business_date))
                  ::DECIMAL(28,2) AS running_difference
        FROM days)""",
    """series AS (
        SELECT *, count(*) FILTER (running_difference = 0)
                  OVER (PARTITION BY card ORDER BY business_date) AS zeros
        FROM running)""",
    """SELECT * EXCLUDE (zeros),
              if(running_difference = 0, NULL, min(business_date) OVER (
                  PARTITION BY card, zeros, running_difference = 0)) AS open_since
       FROM series""",
)

ID_GAPS = build_query(
    """steps AS (
        SELECT ledger, id, lag(id) OVER (PARTITION BY ledger ORDER BY id) AS lower
        FROM ledger_rows)""",
    """SELECT ledger, lower + 1 AS first_missing, id - 1 AS last_missing,
              id - lower - 1 AS missing_ids
       FROM steps WHERE id - lower > 1""",
)

DUPLICATE_POSTINGS = build_query(
    """SELECT ledger, id, lag(id) OVER earlier AS previous_id, card, business_date, amount
       FROM complete_entries
       WINDOW earlier AS (PARTITION BY ledger, card, business_date, amount ORDER BY recorded_at, id)
       QUALIFY recorded_at <= lag(recorded_at) OVER earlier + INTERVAL 300 SECONDS"""
)

LATE_ARRIVALS = build_query(
    """timed AS (
        SELECT *, recorded_at >= business_date + INTERVAL 30 HOURS AS late
        FROM ledger_entries WHERE business_date IS NOT NULL)""",
    f"""SELECT ledger, business_date, count(*) AS entries, count(*) FILTER (late) AS late_entries,
               {total("amount", "late")} AS late_amount,
               (max(recorded_at::DATE - business_date) FILTER (late))::INT AS max_days_late
        FROM timed GROUP BY ALL""",
)

MATCH_RATES = build_query(
    build_cascade_ctes("whole", "FROM ledger_rows", range(1, 9)),
    """judged AS (
        FROM ledger_entries
        LEFT JOIN (SELECT DISTINCT left_id AS id, pass_no FROM whole_pairs) USING (id)
        WHERE ledger = 'left')""",
    f"""SELECT CASE grouping(business_date, channel)
                    WHEN 0 THEN 'channel' WHEN 1 THEN 'date' ELSE 'total' END AS level,
               business_date, channel, count(*) AS entries,
               count(*) FILTER (pass_no = 1) AS exact_entries,
               count(*) FILTER (pass_no > 1) AS later_entries,
               count(*) FILTER (pass_no IS NULL) AS open_entries,
               {total("abs(amount)", "pass_no IS NULL")} AS open_amount,
               count(pass_no) / nullif(count(*), 0) AS match_rate
        FROM judged GROUP BY ROLLUP (business_date, channel)""",
)

RULE_PATTERNS = build_query(
    f"""tried AS (
        SELECT concat({", ".join(_rule_flag_sql(*PASS_CONDITIONS[n]) for n in range(1, 9))})
                   AS pattern,
               amount
        FROM ledger_entries WHERE ledger = 'left')""",
    f"SELECT pattern, count(*) AS entries, {total('amount')} AS amount FROM tried GROUP BY pattern",
)

AMBIGUOUS_KEYS = build_query(
    f"""SELECT card, amount, {_ledger_counts_sql("rows", _LEDGERS[:2])}, left_rows * right_rows AS pairs,
               (amount::DECIMAL(28,2) * (left_rows - right_rows))::DECIMAL(28,2) AS hidden_amount
        FROM ledger_rows WHERE card IS NOT NULL AND amount IS NOT NULL GROUP BY card, amount
        HAVING least(left_rows, right_rows) > 0 AND greatest(left_rows, right_rows) > 1"""
)

BREAK_CAUSES = build_query(
    """same_day AS (
        SELECT l.id, l.amount::DECIMAL(28,2) AS own, r.amount::DECIMAL(28,2) AS other
        FROM open_left l JOIN open_right r USING (card, business_date))""",
    """SELECT id, CASE
           WHEN card = '' OR amount IS NULL THEN 'incomplete'
           WHEN EXISTS (FROM open_right r WHERE r.card = l.card AND r.amount = l.amount)
               THEN 'pairable'
           WHEN id IN (SELECT id FROM same_day WHERE other = -own) THEN 'sign'
           WHEN id IN (SELECT id FROM same_day WHERE other = 100 * own OR own = 100 * other)
               THEN 'decimal_shift'
           WHEN id IN (SELECT id FROM same_day WHERE abs(other - own) <= 1) THEN 'rounding'
           WHEN id IN (SELECT id FROM same_day WHERE abs(other - own) <= 0.03 * abs(own)) THEN 'fee'
           WHEN EXISTS (FROM open_right r
                        WHERE r.business_date = l.business_date AND r.amount = l.amount)
               THEN 'other_card'
           ELSE 'missing' END AS cause
       FROM open_left l""",
)

POOL_AGES = build_query(
    f"aged AS (SELECT *, DATE '{FIRST_DATE}' - business_date AS age FROM pool_entries)",
    f"""SELECT ledger,
               CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
                    WHEN age <= 180 THEN '91-180' ELSE '181+' END AS age_band,
               count(*) AS entries, count(DISTINCT card) FILTER (card <> '') AS cards,
               {total("amount")} AS net_amount, {total("abs(amount)")} AS gross_amount,
               min(business_date) AS oldest_date
        FROM aged GROUP BY ALL""",
)

LARGEST_DIFFERENCES = build_query(
    f"""SELECT card, (row_number() OVER (ORDER BY abs(sum({_SIGNED_AMOUNT})) DESC, card))::INT AS place,
               {_ledger_counts_sql("entries", _LEDGERS[:2])}, {total(_SIGNED_AMOUNT)} AS difference,
               min(business_date) AS oldest_date
        FROM pool_entries WHERE card <> '' GROUP BY card HAVING difference <> 0
        QUALIFY place <= 100"""
)

MONETARY_UNIT_SAMPLE = build_query(
    """laid_out AS (
        SELECT ledger, id, amount,
               (sum(abs(amount)) OVER (PARTITION BY ledger ORDER BY id))::DECIMAL(28,2)
                   AS running_amount,
               ((running_amount * 100)::HUGEINT + 500000000) // 1000000000 AS points
        FROM pool_entries WHERE amount IS NOT NULL)""",
    """SELECT * EXCLUDE (points),
              (points - lag(points, 1, 0) OVER (PARTITION BY ledger ORDER BY id))::BIGINT AS hits
       FROM laid_out QUALIFY hits > 0""",
)

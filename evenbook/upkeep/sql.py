"""DuckDB reference queries for the maintenance jobs."""

from evenbook.period import FIRST_DATE
from evenbook.sources.sql import FULL_CARD_PREDICATE, PARSED_FEED_CTES, build_query

CORRECTED_ENTRIES_CTES = """
winners AS (
    FROM right_corrections WHERE change_type IN ('U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY idconsecutivo ORDER BY corrected_at DESC, correction_id DESC) = 1),
corrected AS (
    SELECT DISTINCT id, card, business_date, amount, reissued, guarantor, 'kept' AS state
    FROM right_rows WHERE id NOT IN (SELECT idconsecutivo FROM winners)
    UNION
    SELECT idconsecutivo, tnum_tarje, fec_proc_ok, valor, reissued, guarantor,
           if(id IS NULL, 'inserted', 'updated')
    FROM winners LEFT JOIN right_rows ON id = idconsecutivo WHERE change_type = 'U')"""

_NORMALIZED_HISTORY_CTE = """
history AS (
    SELECT fecha AS business_date, if(swapped, id_right, id_left) AS left_id,
           if(swapped, id_left, id_right) AS right_id, stage
    FROM (SELECT *, stage IN ('TFV_TARJETA_REEXPEDIDA_CE', 'TFV_TARJETA_AMPARADA',
                              'TV_TARJETA_REEXPEDIDA', 'TV_TARJETA_AMPARADA') AS swapped
          FROM match_history))"""

FEED_LINE_STATUS = build_query(
    PARSED_FEED_CTES,
    """SELECT line_id, file_name, status, g.id, g.card, g.business_date, g.amount
       FROM feed_lines LEFT JOIN good_lines g USING (line_id)""",
)

MERGED_THIRD_LEDGER = build_query(
    PARSED_FEED_CTES,
    """SELECT id, card, business_date, amount, 'unchanged' AS state
       FROM third_rows WHERE id NOT IN (SELECT id FROM latest_lines)
       UNION
       SELECT n.id, n.card, n.business_date, n.amount,
              CASE WHEN o.id IS NULL THEN 'inserted'
                   WHEN n.card IS DISTINCT FROM o.card OR n.amount IS DISTINCT FROM o.amount
                        OR n.business_date IS DISTINCT FROM o.business_date THEN 'updated'
                   ELSE 'unchanged' END
       FROM latest_lines n LEFT JOIN third_rows o ON n.id = o.id""",
)

RULE_VIOLATIONS = build_query(
    "counted AS (SELECT *, count(*) AS row_count FROM ledger_rows GROUP BY ALL)",
    f"""judged AS (
        SELECT ledger, id, unnest([
            if(coalesce(card, '') = '', 'card_missing', NULL),
            if(card <> '' AND card NOT {FULL_CARD_PREDICATE}, 'card_format', NULL),
            if(business_date IS NULL, 'date_missing', NULL),
            if(recorded_at::DATE - business_date NOT BETWEEN 0 AND 30, 'date_implausible', NULL),
            if(amount IS NULL, 'amount_missing', NULL),
            if(row_count > 1, 'repeated', NULL)]) AS rule, row_count
        FROM counted)""",
    "FROM judged WHERE rule IS NOT NULL",
)

CORRECTED_RIGHT_LEDGER = build_query(CORRECTED_ENTRIES_CTES, "FROM corrected")

REPAIRED_HISTORY = build_query(
    _NORMALIZED_HISTORY_CTE, "SELECT *, count(*) AS copies FROM history GROUP BY ALL"
)

REPAIRED_POOLS = build_query(
    _NORMALIZED_HISTORY_CTE,
    "counted AS (SELECT ledger, id, count(*) AS rows_before FROM pool_rows GROUP BY ALL)",
    """judged AS (
        SELECT *, if(ledger = 'left', id IN (SELECT left_id FROM history),
                     id IN (SELECT right_id FROM history)) AS already_paired
        FROM counted)""",
    "SELECT *, if(already_paired, 0, 1)::BIGINT AS rows_after FROM judged",
)

POOL_AND_ARCHIVE = build_query(
    f"""SELECT if(DATE '{FIRST_DATE}' - business_date > 90, 'archive', 'pool') AS location,
               * EXCLUDE (ledger)
        FROM pool_rows WHERE ledger = 'left'"""
)

"""DuckDB SQL that maps the source tables to the canonical schema.

Each package has a ``sql`` module with reference implementations of its queries, written for
clarity rather than scale. The tests compare the Spark jobs' output against these queries.
"""

_CANONICAL_CTES = r"""
left_rows AS (
    SELECT 'left' AS ledger, idconsecutivo AS id, nrocuenta AS card,
           fechacomprobanteok AS business_date, valorok AS amount, tarjeta_2 AS reissued,
           tarjamparadora AS guarantor, recorded_at, description, channel
    FROM ledger_left),
right_rows AS (
    SELECT 'right' AS ledger, idconsecutivo AS id, tnum_tarje AS card,
           fec_proc_ok AS business_date, valor AS amount, tarjeta_2 AS reissued,
           tarjamparadora AS guarantor, recorded_at
    FROM ledger_right),
third_rows AS (
    SELECT 'third' AS ledger, idconsecutivo AS id, numtarjeta_mov AS card,
           fechacomprobanteok AS business_date, valorok AS amount, NULL::VARCHAR AS reissued,
           NULL::VARCHAR AS guarantor, recorded_at
    FROM ledger_third),
ledger_rows AS (
    FROM left_rows UNION ALL BY NAME FROM right_rows UNION ALL BY NAME FROM third_rows),
pool_rows AS (
    SELECT ledger, idconsecutivo AS id, tarjeta AS card, fecha AS business_date, valor AS amount,
           treexpedida AS reissued, tamparadora AS guarantor
    FROM (SELECT 'left' AS ledger, * FROM pool_left UNION ALL SELECT 'right', * FROM pool_right)),
ledger_entries AS (SELECT DISTINCT * FROM ledger_rows),
pool_entries AS (SELECT DISTINCT * FROM pool_rows),
complete_entries AS (
    FROM ledger_entries WHERE card <> '' AND business_date IS NOT NULL AND amount IS NOT NULL),
open_left AS (FROM pool_entries WHERE ledger = 'left'),
open_right AS (FROM pool_entries WHERE ledger = 'right')"""

FULL_CARD_PREDICATE = "SIMILAR TO '[0-9]{16}'"

# DuckDB's JSON parser is more lenient than the standard, so edge cases are tested separately.
PARSED_FEED_CTES = r"""
feed_fields AS (
    SELECT line_id, file_name, body,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           document -> 'idconsecutivo' AS raw_id,
           document -> 'fechacomprobanteok' AS raw_date,
           document -> 'valorok' AS raw_amount
    FROM third_feed),
feed_values AS (
    SELECT *,
           CASE WHEN json_type(raw_id) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(raw_id::VARCHAR AS BIGINT) END AS id,
           document ->> 'numtarjeta_mov' AS card,
           CASE WHEN raw_date::VARCHAR SIMILAR TO '"\d{4}-\d\d-\d\d"'
                THEN TRY_CAST(raw_date ->> '$' AS DATE) END AS business_date,
           CASE WHEN json_type(raw_amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(raw_amount ->> '$' AS DECIMAL(18,2)) END AS amount
    FROM feed_fields),
feed_lines AS (
    SELECT *,
           CASE WHEN body SIMILAR TO ' *' THEN 'blank'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN id IS NULL THEN 'bad_id'
                WHEN json_type(raw_date) <> 'NULL' AND business_date IS NULL THEN 'bad_date'
                WHEN json_type(raw_amount) <> 'NULL' AND amount IS NULL THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM feed_values),
good_lines AS (SELECT line_id, id, card, business_date, amount FROM feed_lines WHERE status = 'ok'),
latest_lines AS (FROM good_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY id))"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs and a final ``SELECT``, prepending the canonical table CTEs."""
    return (
        "WITH RECURSIVE "
        + ",\n".join([_CANONICAL_CTES, *parts[:-1]])
        + "\n"
        + parts[-1]
    )


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over the rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"

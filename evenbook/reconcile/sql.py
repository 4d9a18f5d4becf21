"""What the reconciliation queries return, as DuckDB SQL: one join and one anti join per pass."""

from collections.abc import Iterable
from datetime import date, timedelta

from evenbook.period import FIRST_DATE, LAST_DATE
from evenbook.sources.sql import PARSED_FEED_CTES, build_query, total
from evenbook.upkeep.sql import CORRECTED_ENTRIES_CTES

_ROW_COLUMNS = "ledger, id, card, business_date, amount, reissued, guarantor"
_PAIR_COLUMNS = "pass_no, business_date, left_id, right_id, third_id"
_SAME_DATE = "AND o.business_date = d.business_date"

# Origin, destination and condition of each pass, written out apart from the jobs' own definition.
PASS_CONDITIONS = {
    1: ("left", "right", f"o.card = d.card {_SAME_DATE}"),
    2: ("right", "left", f"o.reissued = d.card AND d.card <> '' {_SAME_DATE}"),
    3: ("right", "left", f"o.guarantor = d.card AND d.card <> '' {_SAME_DATE}"),
    4: ("left", "right", f"o.guarantor = d.card AND d.card <> '' {_SAME_DATE}"),
    5: ("left", "right", "o.card = d.card"),
    6: ("right", "left", "o.reissued = d.card AND d.card <> ''"),
    7: ("right", "left", "o.guarantor = d.card AND d.card <> ''"),
    8: ("left", "right", "o.guarantor = d.card AND d.card <> ''"),
    9: ("right", "third", f"o.card = d.card AND d.card <> '' {_SAME_DATE}"),
}
# The names of the passes in trace tables, in order.
_STAGE_EXPR = """['TFV_INICIAL', 'TFV_TARJETA_REEXPEDIDA_CE', 'TFV_TARJETA_AMPARADA',
    'TFV_TARJETA_AMPARADA_EC', 'TV_INICIAL', 'TV_TARJETA_REEXPEDIDA', 'TV_TARJETA_AMPARADA',
    'TV_TARJETA_AMPARADA_EC', 'TFV_CDAV_MOV'][pass_no]"""
_CARRY_FORWARD_CONDITION = "ledger = 'left' OR business_date = DATE '{day}'"


def build_cascade_ctes(
    run: str, rows: str, numbers: Iterable[int] = PASS_CONDITIONS, pools: str = ""
) -> str:
    """Table expressions for passes over ``rows``, which ``pools`` join after pass 1.

    They end in ``<run>_pairs`` and ``<run>_rest``; ``<run>_in_<n>`` and ``<run>_out_<n>`` hold the
    rows around pass n. A pool row may share its id with a ledger row, hence the ``carried`` flag.
    """
    steps = []
    current = (
        f"SELECT {_ROW_COLUMNS}, false AS carried FROM ({rows}) WHERE card IS NOT NULL"
    )
    for number in numbers:
        origin, destination, condition = PASS_CONDITIONS[number]
        alias = {origin: "o", destination: "d"}
        ids = ", ".join(
            f"{alias[ledger] + '.id' if ledger in alias else 'NULL::BIGINT'} AS {ledger}_id"
            for ledger in ("left", "right", "third")
        )
        steps.append(f"""
            {run}_in_{number} AS MATERIALIZED ({current}),
            {run}_pairs_{number} AS MATERIALIZED (
                SELECT {number} AS pass_no, d.business_date, {ids}, d.card, d.amount,
                       o.business_date AS origin_date,
                       [{{ledger: o.ledger, id: o.id, carried: o.carried}},
                        {{ledger: d.ledger, id: d.id, carried: d.carried}}] AS members
                FROM {run}_in_{number} o JOIN {run}_in_{number} d
                  ON o.amount = d.amount AND {condition}
                WHERE o.ledger = '{origin}' AND d.ledger = '{destination}'),
            {run}_out_{number} AS MATERIALIZED (
                FROM {run}_in_{number}
                ANTI JOIN (SELECT unnest(members, recursive := true) FROM {run}_pairs_{number})
                USING (ledger, id, carried))""")
        current = f"FROM {run}_out_{number}"
        if number == 1 and pools:
            current += f" UNION ALL {pools}"
    pairs = " UNION ALL ".join(f"FROM {run}_pairs_{number}" for number in numbers)
    return ",".join([*steps, f"{run}_pairs AS ({pairs})", f"{run}_rest AS ({current})"])


_OPENING_POOLS = f"SELECT {_ROW_COLUMNS}, true AS carried FROM pool_rows"
_WEEK_DATES = [
    FIRST_DATE + timedelta(offset)
    for offset in range((LAST_DATE - FIRST_DATE).days + 1)
]


def _rows_for_date_sql(day: date) -> str:
    return f"FROM ledger_rows WHERE business_date = DATE '{day}'"


def _union_days_sql(select: str, days: Iterable[date] = _WEEK_DATES) -> str:
    """The rows of a query, in which ``{run}`` names the run of a ``{day}``, for all those days."""
    return " UNION ALL ".join(
        select.format(day=day, run=f"d{day:%m%d}") for day in days
    )


def _closing_pools_sql(day: date) -> str:
    keyed = "(ledger <> 'third' OR card <> '')"
    return f"FROM d{day:%m%d}_rest WHERE ({_CARRY_FORWARD_CONDITION.format(day=day)}) AND {keyed}"


def _build_daily_run_ctes(keeps: str, takes: str = "true") -> list[str]:
    """The week's runs. ``keeps`` says which unpaired rows of a ``{day}`` open the next one."""
    steps, pools = [], _OPENING_POOLS
    for day in _WEEK_DATES:
        steps.append(f"d{day:%m%d}_opening AS ({pools})")
        arrivals = f"{_rows_for_date_sql(day)} AND {takes}"
        steps.append(
            build_cascade_ctes(
                f"d{day:%m%d}", arrivals, pools=f"FROM d{day:%m%d}_opening"
            )
        )
        pools = f"FROM d{day:%m%d}_rest WHERE ledger <> 'third' AND ({keeps.format(day=day)})"
    return steps


def _pass_counts_sql(number: int) -> str:
    origin, destination, condition = PASS_CONDITIONS[number]
    key = condition.split()[0].removeprefix("o.")
    counted = "true"
    if number == 9:
        counted = (
            f"business_date = DATE '{FIRST_DATE}' AND (ledger = 'right' OR card <> '')"
        )

    def rows(stage: str, ledger: str, where: str = "true") -> str:
        return f"""(SELECT count(*) FROM day_{stage}_{number}
                    WHERE ledger = '{ledger}' AND {counted} AND {where})"""

    bypassed = "false" if key == "card" else f"coalesce({key}, '') = ''"
    return f"""
        SELECT {number} AS pass_no, origin_in, destination_in, bypassed, pairs,
               origin_in - origin_out AS origin_paired,
               destination_in - destination_out AS destination_paired, origin_out, destination_out
        FROM (SELECT {rows("in", origin)} AS origin_in,
                     {rows("in", destination)} AS destination_in,
                     {rows("in", origin, bypassed)} AS bypassed,
                     (SELECT count(*) FROM day_pairs_{number}) AS pairs,
                     {rows("out", origin)} AS origin_out,
                     {rows("out", destination)} AS destination_out)"""


def _pool_movements_sql(day: date) -> str:
    return f"""
        SELECT DATE '{day}' AS run_date, * FROM (
            SELECT 'opening' AS kind, ledger, amount FROM d{day:%m%d}_opening
            UNION ALL SELECT 'loaded', ledger, amount FROM d{day:%m%d}_in_1
            UNION ALL SELECT 'closing', ledger, amount FROM d{day:%m%d}_rest
            UNION ALL SELECT NULL, unnest(['left', 'right']), NULL)"""


def _split(run: str, card: str, outcome: str) -> str:
    return f"""
        SELECT 'matched' AS outcome, left_id, right_id, {card} business_date, amount
        FROM {run}_pairs
        UNION ALL
        SELECT {outcome}, if(ledger = 'left', id, NULL), if(ledger = 'right', id, NULL),
               {card} business_date, amount
        FROM {run}_rest"""


FIRST_DAY_CTES = build_cascade_ctes(
    "day", _rows_for_date_sql(FIRST_DATE), pools=_OPENING_POOLS
)
ALL_DATES_CTES = build_cascade_ctes("whole", "FROM ledger_rows")
_OUTCOMES_CTE = f"""
fates AS (
    SELECT *, CASE WHEN card IS NULL OR ledger = 'third' AND card = '' THEN 'unkeyed'
                   WHEN ledger = 'right' AND business_date <> DATE '{FIRST_DATE}' THEN 'expired'
                   ELSE 'open' END AS fate
    FROM (SELECT {_ROW_COLUMNS} FROM day_rest
          UNION ALL SELECT {_ROW_COLUMNS} {_rows_for_date_sql(FIRST_DATE)} AND card IS NULL))"""

DAY_PAIRS = build_query(FIRST_DAY_CTES, f"SELECT {_PAIR_COLUMNS} FROM day_pairs")

DAY_UNMATCHED_ROWS = build_query(FIRST_DAY_CTES, _OUTCOMES_CTE, "FROM fates")

DAY_PASS_COUNTS = build_query(
    FIRST_DAY_CTES, " UNION ALL ".join(map(_pass_counts_sql, PASS_CONDITIONS))
)

DAY_ROWS_PER_ID = build_query(
    FIRST_DAY_CTES,
    _OUTCOMES_CTE,
    """places AS (
        SELECT unnest(members, recursive := true), true AS paired FROM day_pairs
        UNION ALL BY NAME SELECT ledger, id, false AS paired FROM fates WHERE fate = 'open')""",
    """SELECT ledger, id, count(*) FILTER (paired) AS pair_rows,
              count(*) FILTER (paired) AS trace_rows, count(*) FILTER (NOT paired) AS pool_rows
       FROM places GROUP BY ALL""",
)

_WEEK_RUN_CTES = _build_daily_run_ctes(_CARRY_FORWARD_CONDITION)
_DATED_PAIRS = _union_days_sql(
    f"SELECT DATE '{{day}}' AS run_date, {_PAIR_COLUMNS} FROM {{run}}_pairs"
)

WEEK_PAIRS = build_query(*_WEEK_RUN_CTES, _DATED_PAIRS)

WEEK_TRACES_AND_POOLS = build_query(
    *_WEEK_RUN_CTES,
    f"""SELECT 'matched' AS outcome, {_STAGE_EXPR} AS stage, business_date, left_id, right_id, third_id
        FROM ({_DATED_PAIRS})
        UNION ALL
        SELECT 'open', NULL, business_date, if(ledger = 'left', id, NULL),
               if(ledger = 'right', id, NULL), if(ledger = 'third', id, NULL)
        {_closing_pools_sql(LAST_DATE)}""",
)

POOL_ROW_OUTCOMES = build_query(
    *_WEEK_RUN_CTES,
    f"""entered AS ({_OPENING_POOLS}
        UNION ALL {_union_days_sql("FROM {run}_out_1 WHERE ledger <> 'third'")})""",
    f"""exits AS ({_union_days_sql(f"""
        SELECT DISTINCT unnest(members, recursive := true), 'cleared' AS fate,
               DATE '{{day}}' AS closed_on, pass_no FROM {{run}}_pairs
        UNION ALL SELECT DISTINCT ledger, id, carried, 'expired', DATE '{{day}}', NULL
        FROM {{run}}_rest WHERE NOT ({_CARRY_FORWARD_CONDITION})""")})""",
    f"""SELECT {_ROW_COLUMNS}, if(carried, NULL, 'TFV_INICIAL') AS stage, coalesce(fate, 'open') AS fate,
               closed_on, pass_no
        FROM entered LEFT JOIN exits USING (ledger, id, carried)""",
)

ROLLBACK_EFFECTS = build_query(
    *_WEEK_RUN_CTES,
    f"""places AS (
        SELECT unnest(members, recursive := true), 'pair' AS place
        FROM ({_union_days_sql("FROM {run}_pairs", _WEEK_DATES[2:])})
        UNION ALL BY NAME SELECT ledger, id, 'before' AS place {_closing_pools_sql(LAST_DATE)}
        UNION ALL BY NAME SELECT ledger, id, 'after' AS place {_closing_pools_sql(_WEEK_DATES[1])})""",
    """SELECT ledger, id, count(*) FILTER (place = 'pair') AS withdrawn_pairs,
              count(*) FILTER (place = 'before') AS pool_rows_before,
              count(*) FILTER (place = 'after') AS pool_rows_after
       FROM places GROUP BY ALL
       HAVING withdrawn_pairs > 0 OR pool_rows_before <> pool_rows_after""",
)

EXTENDED_HISTORY_COUNTS = build_query(
    FIRST_DAY_CTES,
    f"""traced AS (
        SELECT {_STAGE_EXPR} AS stage, business_date, left_id, right_id, third_id FROM day_pairs
        UNION ALL SELECT stage, fecha, id_left, id_right, NULL FROM match_history)""",
    """SELECT *, count(*) AS trace_rows,
              sum(count(*)) OVER (PARTITION BY business_date, left_id, right_id, third_id)::BIGINT
                  AS match_rows
       FROM traced GROUP BY stage, business_date, left_id, right_id, third_id""",
)

WEEK_ROLL_FORWARD = build_query(
    *_build_daily_run_ctes("true"),
    f"movements AS ({' UNION ALL '.join(map(_pool_movements_sql, _WEEK_DATES))})",
    f"""sums AS (
        SELECT run_date, ledger,
               count(*) FILTER (kind = 'opening') AS opening_rows,
               count(*) FILTER (kind = 'loaded') AS loaded_rows,
               count(*) FILTER (kind = 'closing') AS closing_rows,
               {total("amount", "kind = 'opening'")} AS opening_amount,
               {total("amount", "kind = 'loaded'")} AS loaded_amount,
               {total("amount", "kind = 'closing'")} AS closing_amount
        FROM movements WHERE ledger <> 'third' GROUP BY ALL)""",
    """SELECT run_date, ledger, opening_rows, loaded_rows,
              opening_rows + loaded_rows - closing_rows AS cleared_rows, closing_rows,
              opening_amount, loaded_amount,
              (opening_amount + loaded_amount - closing_amount)::DECIMAL(28,2) AS cleared_amount,
              closing_amount
       FROM sums""",
)

ALL_PAIRS = build_query(ALL_DATES_CTES, f"SELECT {_PAIR_COLUMNS} FROM whole_pairs")

PAIRS_WITHOUT_GUARANTORS = build_query(
    build_cascade_ctes("some", "FROM ledger_rows", [1, 2, 5, 6, 9]),
    f"SELECT {_PAIR_COLUMNS} FROM some_pairs",
)

_LATE_CONDITION = "recorded_at >= business_date + INTERVAL 30 HOUR"
_WEEK_CONDITION = f"business_date BETWEEN DATE '{FIRST_DATE}' AND DATE '{LAST_DATE}'"
_WEEK_WITH_LATE_RUN_CTES = [
    *_build_daily_run_ctes("true", takes=f"NOT {_LATE_CONDITION}"),
    build_cascade_ctes(
        "late",
        f"FROM ledger_rows WHERE {_WEEK_CONDITION} AND {_LATE_CONDITION}",
        pools=f"""FROM d{LAST_DATE:%m%d}_rest WHERE ledger <> 'third'
                  UNION ALL {_union_days_sql("FROM {run}_rest WHERE ledger = 'third'")}""",
    ),
]

LATE_ARRIVAL_PAIRS = build_query(
    *_WEEK_WITH_LATE_RUN_CTES, f"SELECT {_PAIR_COLUMNS} FROM late_pairs"
)

ON_TIME_AND_LATE_PAIRS = build_query(
    *_WEEK_WITH_LATE_RUN_CTES,
    f"{_DATED_PAIRS} UNION ALL SELECT NULL, {_PAIR_COLUMNS} FROM late_pairs",
)

ENTRY_STATUS = build_query(
    ALL_DATES_CTES,
    """paired AS (
        SELECT ledger, id, pass_no, count(DISTINCT members) AS partners
        FROM (SELECT unnest(members, recursive := true), pass_no, members FROM whole_pairs)
        GROUP BY ALL)""",
    """SELECT ledger, id, business_date, amount,
              CASE WHEN card IS NULL OR ledger = 'third' AND card = '' THEN 'unkeyed'
                   WHEN pass_no IS NULL THEN 'open' ELSE 'matched' END AS status,
              pass_no, coalesce(partners, 0) AS partners
       FROM ledger_entries LEFT JOIN paired USING (ledger, id)""",
)

PAIR_CHANGES = build_query(
    ALL_DATES_CTES,
    CORRECTED_ENTRIES_CTES,
    build_cascade_ctes(
        "redone",
        """FROM ledger_rows WHERE ledger <> 'right'
           UNION ALL BY NAME SELECT 'right' AS ledger, * FROM corrected""",
    ),
    "earlier AS (SELECT pass_no, left_id, right_id, third_id FROM whole_pairs)",
    "later AS (SELECT pass_no, left_id, right_id, third_id FROM redone_pairs)",
    """SELECT 'added' AS change, * FROM (FROM later EXCEPT FROM earlier)
       UNION ALL SELECT 'withdrawn', * FROM (FROM earlier EXCEPT FROM later)""",
)


def _build_verdict_pass_ctes(number: int) -> str:
    origin, destination, condition = PASS_CONDITIONS[number]
    return f"""
        made_{number} AS MATERIALIZED (
            FROM (SELECT o.id AS {origin}_id, d.id AS {destination}_id, {number} AS pass_no
                  FROM waiting_{number - 1} o JOIN waiting_{number - 1} d
                    ON o.amount = d.amount AND {condition}
                  WHERE o.ledger = '{origin}' AND d.ledger = '{destination}')
            ANTI JOIN verdicts USING (left_id, right_id)),
        waiting_{number} AS MATERIALIZED ({_exclude_matched_sql(f"waiting_{number - 1}", f"made_{number}")})"""


def _exclude_matched_sql(rows: str, pairs: str) -> str:
    return f"""FROM {rows} WHERE card IS NOT NULL AND NOT if(ledger = 'left',
                   id IN (SELECT left_id FROM {pairs}), id IN (SELECT right_id FROM {pairs}))"""


PAIRS_WITH_VERDICTS = build_query(
    """verdicts AS (
        FROM pair_reviews
        WHERE is_match IS NOT NULL AND left_id IN (SELECT id FROM left_rows)
          AND right_id IN (SELECT id FROM right_rows)
        QUALIFY row_number() OVER (
            PARTITION BY left_id, right_id ORDER BY reviewed_at DESC, review_id DESC) = 1)""",
    "made_0 AS (SELECT left_id, right_id, 0 AS pass_no FROM verdicts WHERE is_match)",
    f"waiting_0 AS MATERIALIZED ({_exclude_matched_sql('ledger_entries', 'made_0')})",
    *map(_build_verdict_pass_ctes, range(1, 9)),
    " UNION ALL BY NAME ".join(f"FROM made_{number}" for number in range(9)),
)

LATE_FEED_PAIRS = build_query(
    PARSED_FEED_CTES,
    """SELECT business_date, r.id AS right_id, t.id AS third_id
       FROM pool_rows r JOIN latest_lines t USING (card, business_date, amount)
       WHERE ledger = 'right' AND card <> ''""",
)

EXACT_SPLIT = build_query(
    build_cascade_ctes(
        "exact",
        "FROM ledger_rows WHERE ledger <> 'third' AND business_date IS NOT NULL",
        [1],
    ),
    _split("exact", "card,", "ledger || '_only'"),
)

REISSUED_SPLIT = build_query(
    build_cascade_ctes("swept", "FROM pool_rows", [2]),
    _split(
        "swept",
        "",
        "if(ledger = 'right' AND coalesce(reissued, '') = '', 'bypassed', ledger || '_only')",
    ),
)

GUARANTOR_PAIRS = build_query(
    build_cascade_ctes("swept", "FROM pool_rows", [3, 4]),
    "SELECT pass_no, business_date, left_id, right_id, card AS guarantor FROM swept_pairs",
)

DATE_FREE_PAIRS = build_query(
    build_cascade_ctes("swept", "FROM pool_rows", [5, 6, 7, 8]),
    """SELECT pass_no, business_date, left_id, right_id,
              (if(pass_no IN (6, 7), -1, 1) * (business_date - origin_date))::INT AS lag_days
       FROM swept_pairs""",
)

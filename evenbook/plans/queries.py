"""Entry points that run config-driven jobs and individual steps against a data directory."""

from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.functions.times import epoch_micros
from evenbook.operators import relational
from evenbook.operators.skew import skew_join
from evenbook.period import FIRST_DATE, LAST_DATE
from evenbook.plans.job import Input, Join, OutputMethod, Output
from evenbook.plans.runner import run_job_from_folder
from evenbook.plans.workspace import Workspace
from evenbook.reconcile.books import Books
from evenbook.reconcile.passes import STANDARD_PASSES, get_standard_passes
from evenbook.sources.database import Database, trace_table_name
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    CANONICAL_COLUMNS,
    EXACT_KEY,
    LEFT,
    RIGHT,
    STANDARD_LEDGERS,
    STANDARD_POOLS,
    THIRD,
    LedgerSpec,
    in_ledger,
    read_ledgers,
    read_pools,
    read_table,
    side,
    union_with_label,
)
from evenbook.upkeep.repair import HISTORY_TABLE

BUNDLED_JOBS = Path(__file__).parent / "jobs"
_ALL_TABLES = (*STANDARD_LEDGERS.values(), *STANDARD_POOLS.values())

WEEKLY_PAYMENT_FILTERS = (
    f"business_date BETWEEN DATE '{FIRST_DATE}' AND DATE '{LAST_DATE}'",
    "card IS NOT NULL AND card <> ''",
    "amount <> 0",
    "guarantor IS NULL OR guarantor = ''",
)
SPECIAL_CASE_OUTPUTS = (
    Output("reissued", OutputMethod.REPLACE, ["reissued <> ''"]),
    Output("guaranteed", OutputMethod.REPLACE, ["guarantor <> ''"]),
    Output("refunds", OutputMethod.APPEND, ["amount < 0"]),
    Output("no_card", OutputMethod.MEMORY, ["card IS NULL OR card = ''"]),
)
CARDS_MISSING_FROM_RIGHT_SQL = """
    WITH used AS (
        SELECT nrocuenta AS card,
               count(*) AS row_count,
               CAST(coalesce(sum(valorok), 0) AS decimal(28,2)) AS total_amount,
               min(fechacomprobanteok) AS first_date,
               max(fechacomprobanteok) AS last_date
        FROM ledger_left
        WHERE nrocuenta <> ''
        GROUP BY nrocuenta),
    known AS (
        SELECT DISTINCT explode(array(tnum_tarje, tarjeta_2, tarjamparadora)) AS card
        FROM ledger_right)
    SELECT * FROM used LEFT ANTI JOIN known USING (card)
"""


def run_configured_job(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE + timedelta(1)
) -> DataFrame:
    """Run the bundled job that looks up open right rows by each of their cards; return its trace."""
    database = Database.scratch(spark)
    database.attach(data_dir, ["ledger_left", "ledger_right", "pool_right"])
    run_job_from_folder(
        spark, BUNDLED_JOBS / "alternative_cards", str(day), {"database": database.name}
    )
    return database.read(trace_table_name("found")).select(
        "stage", "right_id", "left_id", "business_date"
    )


def reconcile_day_configured(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Run the bundled config-driven version of the daily job and return its matched pairs."""
    stages = F.lit([rule.stage for rule in STANDARD_PASSES])
    pass_no = F.array_position(stages, F.col("stage")).cast("int").alias("pass_no")
    pairs_df = _run_daily_passes(spark, data_dir, [day]).pairs()
    return pairs_df.select(pass_no, "business_date", "left_id", "right_id", "third_id")


def configured_job_carry_over(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Run the bundled daily job over a date range and return the traced pairs and open rows."""
    days = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    books = _run_daily_passes(spark, data_dir, days)
    id_columns = {
        f"{ledger}_id": F.when(in_ledger(ledger), F.col("id")) for ledger in ALL_LEDGERS
    }
    open_df = books.pools(ALL_LEDGERS).withColumns(
        {"stage": F.lit(None).cast("string"), **id_columns}
    )
    columns = ["stage", "business_date", *id_columns]
    return union_with_label(
        {"matched": books.pairs()[columns], "open": open_df[columns]}, "outcome"
    )


def merge_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all ledgers and pools into one table with the canonical columns and a ``source`` label."""
    database = Database.scratch(spark).attach(
        data_dir, [spec.table for spec in _ALL_TABLES]
    )
    sources = [
        (database.read(spec.table), {"source": F.lit(spec.table), **spec.columns})
        for spec in _ALL_TABLES
    ]
    return database.replace(
        "merged", relational.merge(["source", *CANONICAL_COLUMNS], sources)
    )


def join_full_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the two pools on card and amount, prefixing all columns by table name."""
    left_spec = STANDARD_POOLS[LEFT]
    right_spec = STANDARD_POOLS[RIGHT]
    join = Join(
        left_spec.table,
        right_spec.table,
        _column_pairs(left_spec, right_spec, ["card", "amount"]),
        "full",
    )
    return join.apply(lambda table: read_table(spark, data_dir, table))


def join_by_type(
    spark: SparkSession,
    data_dir: str,
    join_types: Sequence[str] = ("inner", "left", "right"),
) -> DataFrame:
    """Join the right and third ledgers on card, date and amount, once per join type."""
    right_df, third_df = (
        read_ledgers(spark, data_dir, [ledger]) for ledger in (RIGHT, THIRD)
    )
    join_keys = [(name, name) for name in EXACT_KEY]
    key_columns = [
        F.coalesce(f"right_{name}", f"third_{name}").alias(name) for name in EXACT_KEY
    ]
    joined_dfs = {
        how: relational.join_prefixed(
            right_df, third_df, (RIGHT, THIRD), join_keys, how
        )
        for how in join_types
    }
    return union_with_label(joined_dfs, "join_type").select(
        "join_type", "right_id", "third_id", *key_columns
    )


def filter_chain_audit(
    spark: SparkSession, data_dir: str, filters: Sequence[str] = WEEKLY_PAYMENT_FILTERS
) -> DataFrame:
    """Return the right ledger's row counts before and after each filter.

    The filtered rows remain available in the session as the temporary view ``filtered_right``.
    """
    right_df = read_ledgers(spark, data_dir, [RIGHT])
    workspace = Workspace(Database.scratch(spark), "filter")
    workspace.keep("filtered_right", relational.apply_filters(right_df, filters))
    return relational.audit_filters(right_df, filters)


def route_outputs(
    spark: SparkSession, data_dir: str, outputs: Sequence[Output] = SPECIAL_CASE_OUTPUTS
) -> DataFrame:
    """Route the left ledger to the outputs and return their rows, labeled by output name."""
    with Workspace(Database.scratch(spark), "route") as workspace:
        workspace.route(
            read_ledgers(spark, data_dir, [LEFT]).select(*CANONICAL_COLUMNS), outputs
        )
        output_dfs = {output.table: workspace.read(output.table) for output in outputs}
    return union_with_label(output_dfs, "output_name").select(
        "output_name", "id", *EXACT_KEY
    )


def sql_source(
    spark: SparkSession, data_dir: str, text: str = CARDS_MISSING_FROM_RIGHT_SQL
) -> DataFrame:
    """Run a SQL query on the ledgers. The default finds left cards missing from the right ledger.

    The result remains available in the session as the temporary view ``sql_result``.
    """
    tables = [STANDARD_LEDGERS[ledger].table for ledger in BOTH_SIDES]
    database = Database.scratch(spark).attach(data_dir, tables)
    return Workspace(database, "query").load(Input("sql_result", sql=text))


def append_with_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exact matches, then an empty batch, to the match history and return its trace table."""
    database = Database.scratch(spark)
    history_df = read_table(spark, data_dir, HISTORY_TABLE)
    database.append("matches", history_df.drop("stage"))
    database.append(trace_table_name("matches"), history_df)

    ledgers_df = read_ledgers(spark, data_dir, BOTH_SIDES)
    pairs_df = skew_join(
        side(ledgers_df, LEFT, *EXACT_KEY),
        side(ledgers_df, RIGHT, *EXACT_KEY),
        EXACT_KEY,
    )
    pairs_df = pairs_df.selectExpr(
        "business_date fecha", "left_id id_left", "right_id id_right"
    )
    exact_pass, any_date_pass = get_standard_passes(1, 5)
    database.append_with_trace("MATCHES", pairs_df, exact_pass.stage)
    database.append_with_trace("MATCHES", pairs_df.limit(0), any_date_pass.stage)
    return database.read(trace_table_name("matches"))


def json_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the left ledger to a JSON table and read it back."""
    database = Database.scratch(spark, file_format="json")
    text_columns = ["description", "channel"]
    database.append(
        "ledger", read_ledgers(spark, data_dir, [LEFT], [*text_columns, "recorded_at"])
    )
    recorded_micros = epoch_micros("recorded_at").alias("recorded_micros")
    return database.read("ledger").select(
        *CANONICAL_COLUMNS, *text_columns, recorded_micros
    )


def _run_daily_passes(
    spark: SparkSession, data_dir: str, days: Sequence[date]
) -> Books:
    """Initialize the pool tables from ``data_dir``, then run the bundled job for each date in order."""
    tables = [spec.table for spec in STANDARD_LEDGERS.values()]
    database = Database.scratch(spark).attach(data_dir, tables)
    books = Books(database, read_pools(spark, data_dir)).adopt_pools()
    for day in days:
        run_job_from_folder(
            spark, BUNDLED_JOBS / "daily_passes", str(day), {"database": database.name}
        )
    return books


def _column_pairs(
    first: LedgerSpec, second: LedgerSpec, canonical_names: Sequence[str]
) -> list[tuple]:
    return [(first.columns[name], second.columns[name]) for name in canonical_names]

"""Read ledgers and pools into the canonical schema.

The library works on *stacked* DataFrames: unions of several ledgers with a ``ledger`` column
identifying the source. *Rows* are stored rows, including duplicates. An *entry* is a distinct row.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.money import AMOUNT_TYPE
from evenbook.functions.names import column, to_sql_literal, quote
from evenbook.session.concurrent import run_concurrently

LEFT, RIGHT, THIRD = "left", "right", "third"
BOTH_SIDES = (LEFT, RIGHT)
ALL_LEDGERS = (LEFT, RIGHT, THIRD)

CANONICAL_TYPES = {
    "id": "bigint",
    "card": "string",
    "business_date": "date",
    "amount": AMOUNT_TYPE,
    "reissued": "string",
    "guarantor": "string",
}
CANONICAL_COLUMNS = tuple(CANONICAL_TYPES)
CANONICAL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CANONICAL_TYPES.items()
)
EXACT_KEY = ("card", "business_date", "amount")
ENTRY_KEY = ("ledger", "id")


@dataclass(frozen=True)
class LedgerSpec:
    """A ledger's source table and its mapping to the canonical columns.

    Omit ``reissued`` and ``guarantor`` for ledgers without alternative cards.
    """

    table: str
    id: str
    card: str
    business_date: str
    amount: str
    reissued: str | None = None
    guarantor: str | None = None

    @property
    def columns(self) -> dict[str, str | None]:
        """Mapping from canonical column names to source column names."""
        return {name: getattr(self, name) for name in CANONICAL_COLUMNS}

    @property
    def stored_schema(self) -> str:
        """DDL with source names and canonical types, for readers that need an explicit schema."""
        mapped_cols = {name: source for name, source in self.columns.items() if source}
        return ", ".join(
            f"{quote(mapped_cols[name])} {CANONICAL_TYPES[name]}"
            for name in mapped_cols
        )

    def check(self, source_df: DataFrame, *, types: bool = False) -> None:
        """Raise ``ValueError`` on missing columns or, if ``types`` is set, mismatched types."""
        actual_types = {name.lower(): data_type for name, data_type in source_df.dtypes}
        errors = []
        for name, source in self.columns.items():
            if source is None:
                continue
            data_type = actual_types.get(source.lower())
            if data_type is None:
                errors.append(f"column {source} ({name}) is missing")
            elif types and data_type != CANONICAL_TYPES[name]:
                errors.append(
                    f"column {source} is {data_type}, not {CANONICAL_TYPES[name]}"
                )
        if errors:
            raise ValueError(f"Table {self.table}: " + "; ".join(errors))

    def load(self, source_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        """Rename and cast source columns to the canonical schema, keeping the ``extra`` columns."""
        self.check(source_df)
        canonical_exprs = [
            f"CAST({quote(source) if source else 'NULL'} AS {CANONICAL_TYPES[name]}) AS {name}"
            for name, source in self.columns.items()
        ]
        return source_df.selectExpr(*canonical_exprs, *map(quote, extra))


# Source table and column names for the ledgers and pools of the three booking systems.
STANDARD_LEDGERS = {
    LEFT: LedgerSpec(
        table="ledger_left",
        id="idconsecutivo",
        card="nrocuenta",
        business_date="fechacomprobanteok",
        amount="valorok",
        reissued="tarjeta_2",
        guarantor="tarjamparadora",
    ),
    RIGHT: LedgerSpec(
        table="ledger_right",
        id="idconsecutivo",
        card="tnum_tarje",
        business_date="fec_proc_ok",
        amount="valor",
        reissued="tarjeta_2",
        guarantor="tarjamparadora",
    ),
    THIRD: LedgerSpec(
        table="ledger_third",
        id="idconsecutivo",
        card="numtarjeta_mov",
        business_date="fechacomprobanteok",
        amount="valorok",
    ),
}
STANDARD_POOLS = {
    ledger: LedgerSpec(
        table=f"pool_{ledger}",
        id="idconsecutivo",
        card="tarjeta",
        business_date="fecha",
        amount="valor",
        reissued="treexpedida",
        guarantor="tamparadora",
    )
    for ledger in BOTH_SIDES
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its source schema."""
    return spark.read.parquet(table_path(data_dir, table))


def read_ledgers(
    spark: SparkSession,
    data_dir: str,
    ledgers: Iterable[str] = ALL_LEDGERS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read the given ledgers from ``data_dir`` into a stacked DataFrame."""
    return _read_and_union(
        spark, data_dir, {name: STANDARD_LEDGERS[name] for name in ledgers}, extra
    )


def read_pools(
    spark: SparkSession, data_dir: str, ledgers: Iterable[str] = BOTH_SIDES
) -> DataFrame:
    """Read the given ledgers' open pools from ``data_dir`` into a stacked DataFrame."""
    return _read_and_union(
        spark, data_dir, {name: STANDARD_POOLS[name] for name in ledgers}, ()
    )


def _read_and_union(
    spark: SparkSession,
    data_dir: str,
    specs: Mapping[str, LedgerSpec],
    extra: Sequence[str],
) -> DataFrame:
    def load_ledger(spec: LedgerSpec) -> DataFrame:
        return spec.load(read_table(spark, data_dir, spec.table), extra)

    # Open tables concurrently, since each one needs a file listing and a schema inference job.
    dfs = run_concurrently(
        spark, [partial(load_ledger, spec) for spec in specs.values()]
    )
    return union_with_label(dict(zip(specs, dfs, strict=True)))


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str = "ledger"
) -> DataFrame:
    """Union the DataFrames, adding each one's name as a leading ``label_col`` column."""
    labelled_dfs = [
        df.selectExpr(f"{to_sql_literal(name)} {label_col}", "*")
        for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def in_ledger(ledger: str) -> Column:
    """Return a predicate for one ledger's rows in a stacked DataFrame."""
    return F.col("ledger") == ledger


def signed_by_ledger(value: str | Column) -> Column:
    """Return the value for left rows and its negation for right rows, for computing net totals."""
    return F.when(in_ledger(LEFT), column(value)).when(in_ledger(RIGHT), -column(value))


def side(df: DataFrame, ledger: str, *columns: str | Column) -> DataFrame:
    """Select ``<ledger>_id`` and ``columns`` from one ledger's rows, as one side of a join."""
    return df.filter(in_ledger(ledger)).select(
        F.col("id").alias(f"{ledger}_id"), *columns
    )


def explode_pair_members(
    pairs_df: DataFrame, ledgers: Sequence[str] = BOTH_SIDES
) -> DataFrame:
    """Unpivot each pair's ``<ledger>_id`` columns into one (``ledger``, ``id``) row per member."""
    ids_df = pairs_df.selectExpr(*[f"{ledger}_id AS {ledger}" for ledger in ledgers])
    return ids_df.unpivot([], list(ledgers), "ledger", "id")


def entries(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return deduplicated entries with ``ledger``, ``id`` and the given ``columns``.

    Selecting before deduplicating prunes the other columns from the scan and the shuffle.
    """
    return df.select("ledger", "id", *columns).distinct()


def filter_complete_rows(df: DataFrame, *extra: str) -> DataFrame:
    """Keep rows with a card, date and amount, selecting those plus ledger, id and ``extra``."""
    complete_df = df.filter(cards.is_present("card")).dropna(
        subset=["business_date", "amount"]
    )
    return complete_df.select("ledger", "id", *EXACT_KEY, *extra)


def complete_entries(df: DataFrame, *extra: str) -> DataFrame:
    """Return the deduplicated result of :func:`filter_complete_rows`."""
    return filter_complete_rows(df, *extra).distinct()

"""Helpers for building DataFrames and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenbook.operators.hot_keys import (
    MIN_HOT_ROWS_SETTING,
    SMALL_INPUT_SETTING,
    TASK_ROWS_SETTING,
)
from evenbook.period import FIRST_DATE
from evenbook.sources.ledgers import CANONICAL_SCHEMA, table_path
from tests.tables import SCHEMAS

STACKED_SCHEMA = f"ledger string, {CANONICAL_SCHEMA}"
# Force keys with only a few rows through the hot-key code paths, across multiple partitions.
LOW_HOT_KEY_THRESHOLD_CONF = {
    MIN_HOT_ROWS_SETTING: "20",
    SMALL_INPUT_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_TASKS_CONF = {
    MIN_HOT_ROWS_SETTING: "100",
    SMALL_INPUT_SETTING: "0",
    TASK_ROWS_SETTING: "1000",
}
AQE_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_, **__):
    raise SimulatedJobFailure


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def row(ledger, number, card, amount, day=0, reissued=None, guarantor=None) -> tuple:
    """Build a ``STACKED_SCHEMA`` row dated ``day`` days after ``FIRST_DATE``."""
    date = None if day is None else FIRST_DATE + timedelta(day)
    decimal_amount = None if amount is None else Decimal(str(amount))
    return ledger, number, card, date, decimal_amount, reissued, guarantor


def create_stacked_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, STACKED_SCHEMA, rows)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the total number of rows output by its file scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    scans = [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = collect_row_counts(df.selectExpr("spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def list_files(directory: str) -> set[Path]:
    return {
        path
        for path in Path(directory.removeprefix("file:")).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

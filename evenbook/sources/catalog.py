"""Catalog operations for listing, reading and creating the tables of a database."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from evenbook.functions.names import to_sql_literal, quote
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import resolve_hadoop_path, new_scratch_path
from evenbook.sources.ledgers import table_path

# Options per file format. Spark's JSON defaults would truncate timestamps to milliseconds and
# read a malformed record as a row of nulls.
FILE_FORMATS = {
    "parquet": {},
    "json": {
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    },
}


def to_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL column list, with all fields nullable."""
    return df.schema.toNullable().toDDL()


class Catalog:
    """Case-insensitive access to a database's tables. New tables use ``file_format``."""

    def __init__(self, spark: SparkSession, name: str, file_format: str = "parquet"):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown format {file_format!r}; use one of {list(FILE_FORMATS)}"
            )
        self.spark = spark
        self.name = name
        self.file_format = file_format
        self.location = spark.catalog.getDatabase(quote(name)).locationUri

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        file_format: str = "parquet",
    ) -> Self:
        """Open a database, creating it if it does not exist."""
        location_clause = f"LOCATION {to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} {location_clause}")
        return cls(spark, name, file_format)

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> Self:
        """Create an empty scratch database in the cluster's shared folder."""
        name = f"evenbook_{uuid.uuid4().hex}"
        return cls.create(spark, name, new_scratch_path(spark, "tables"), file_format)

    def attach(self, data_dir: str, tables: Iterable[str] | None = None) -> Self:
        """Register some or all tables in a data folder as external tables, without copying data."""
        if tables is None:
            file_system, pattern = resolve_hadoop_path(
                self.spark, table_path(data_dir, "*")
            )
            file_names = [
                status.getPath().getName() for status in file_system.globStatus(pattern)
            ]
            tables = [name.rpartition(".")[0] for name in file_names]

        def register_table(table: str) -> None:
            file_system, path = resolve_hadoop_path(
                self.spark, table_path(data_dir, table)
            )
            path = file_system.makeQualified(path)
            if not self.exists(table):
                storage_clause = (
                    f"USING parquet LOCATION {to_sql_literal(path.toString())}"
                )
                self.spark.sql(f"CREATE TABLE {self.qualified(table)} {storage_clause}")
            elif not path.equals(
                resolve_hadoop_path(self.spark, self.folder(table))[1]
            ):
                raise ValueError(
                    f"Table {table} exists already, in {self.folder(table)}"
                )

        run_concurrently(
            self.spark, [partial(register_table, table) for table in tables]
        )
        return self

    def qualified(self, table: str) -> str:
        """Return the quoted, fully qualified table name. Use ``db.table`` for another database."""
        parts = table.split(".") if "." in table else [self.name, table]
        return ".".join(map(quote, parts))

    def exists(self, table: str) -> bool:
        """Return whether the table exists, ignoring temporary views."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def tables(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quote(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def describe(self, table: str) -> dict:
        """Return the table's extended catalog metadata."""
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON")
        return json.loads(metadata.collect()[0][0])

    def folder(self, table: str, partition_spec: str = "") -> str:
        """Return the storage location of the table or one of its partitions."""
        if not partition_spec:
            return self.describe(table)["location"]
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} {partition_spec}"
        )
        return next(
            value for name, value, _ in metadata.collect() if name == "Location"
        )

    def partition_columns(self, table: str) -> list[str]:
        return self.describe(table).get("partition_columns", [])

    @contextmanager
    def twin(self, table: str, folder: str) -> Iterator[str]:
        """Yield the name of an external staging table with the same definition as ``table``.

        The staging table is dropped on exit, but its files in ``folder`` are kept.
        """
        staging_table = f"staging_{uuid.uuid4().hex}"
        like_clause = f"LIKE {self.qualified(table)} LOCATION {to_sql_literal(folder)}"
        self.spark.sql(f"CREATE TABLE {self.qualified(staging_table)} {like_clause}")
        try:
            yield staging_table
        finally:
            self.spark.sql(f"DROP TABLE {self.qualified(staging_table)}")

    def default_folder(self, table: str) -> str:
        """Return Spark's default location for a new table with this name."""
        return f"{self.location}/{table.lower()}"

    def create_table(
        self,
        table: str,
        schema_ddl: str,
        folder: str | None = None,
        partitioned_by: str | None = None,
    ) -> None:
        """Create a table from a DDL column list if it does not exist."""
        if self.exists(table):
            return
        clauses = [f"USING {self.file_format}"]
        if options := FILE_FORMATS[self.file_format]:
            options_sql = ", ".join(
                f"{name} {to_sql_literal(value)}" for name, value in options.items()
            )
            clauses.append(f"OPTIONS ({options_sql})")
        if partitioned_by:
            clauses.append(f"PARTITIONED BY ({partitioned_by})")
        if folder:
            clauses.append(f"LOCATION {to_sql_literal(folder)}")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({schema_ddl}) {' '.join(clauses)}"
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view for the query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def reopen(self, table: str, schema_ddl: str) -> bool:
        """Re-register the table if only its default folder remains; return whether it exists."""
        file_system, path = resolve_hadoop_path(self.spark, self.default_folder(table))
        if file_system.exists(path):
            self.create_table(table, schema_ddl, self.default_folder(table))
        return self.exists(table)

    def alter(self, table: str, clause: str) -> None:
        """Run ``ALTER TABLE`` with the given clause."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} {clause}")

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties."""
        return self.describe(table).get("table_properties", {})

    def set_property(self, table: str, name: str, value: str) -> None:
        """Set a table property."""
        self.alter(
            table,
            f"SET TBLPROPERTIES ({to_sql_literal(name)} = {to_sql_literal(value)})",
        )

"""Database table writes: append, append with trace, and replace."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evenbook.functions.names import to_sql_literal, quote
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import resolve_hadoop_path
from evenbook.sources import folders
from evenbook.sources.catalog import FILE_FORMATS, Catalog, to_schema_ddl

BATCH_COLUMN = "run_id"

_PENDING_WRITE_PROPERTY = "evenbook.pendingWrite"


def trace_table_name(table: str) -> str:
    """Return the name of the trace table, which records each row with the stage that wrote it."""
    return f"{table}_trace"


class StagedWrite(NamedTuple):
    """A staged directory that will replace a table's rows or be appended as a run's ``batch``.

    ``previous`` is the location being replaced, if there is exactly one.
    """

    table: str
    batch: str | None
    columns: str
    folder: str
    previous: str | None = None


class Database(Catalog):
    """A writable database. Missing tables are created on write.

    Files are never overwritten. A replacement is written to a new directory, then a single catalog
    update switches the table location. A table can therefore be replaced with rows read from
    itself, and an interruption leaves either all the old rows or all the new ones. Writes that need
    multiple updates (trace tables or partitions) are first recorded in a table property so that
    :meth:`resume` can complete them.
    """

    def __init__(self, spark: SparkSession, name: str, file_format: str = "parquet"):
        super().__init__(spark, name, file_format)
        self._own_versions: dict[str, list[str]] = defaultdict(list)
        self._own_batches: dict[tuple[str, str], str] = {}

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self.create_table(table, to_schema_ddl(df))
        self._conform(table, df).write.insertInto(self.qualified(table))

    def append_with_trace(self, table: str, df: DataFrame, stage: str) -> None:
        """Append rows to a table and, tagged with ``stage``, to its trace table.

        Empty input leaves no files. A call that was interrupted between the two tables is completed
        first. If it had the same stage and rows as this call, they are not appended again.
        """
        trace_df = df.withColumn("stage", F.lit(stage))
        observation = Observation()
        self.create_table(table, to_schema_ddl(df))
        self.create_table(trace_table_name(table), to_schema_ddl(trace_df))
        checksum = F.sum(F.xxhash64(F.struct("*").cast("string")).cast("decimal(20,0)"))
        staged_trace = self.stage(
            trace_table_name(table),
            trace_df.observe(observation, checksum.alias("sum")),
            stage,
        )
        fingerprint = observation.get["sum"]
        if self.resume(table) != str(fingerprint) and fingerprint is not None:
            staged_rows = self.stage(
                table, self.read_staged(staged_trace).drop("stage"), stage
            )
            self._publish_together(table, [staged_trace, staged_rows], str(fingerprint))
            self._discard_batch(table, stage)
        self._discard_batch(trace_table_name(table), stage)

    def append_batch(self, table: str, run_id: str, df: DataFrame) -> None:
        """Append a run's rows to a table as a single partition.

        Retrying a run replaces its previous attempt, so no duplicates are created.
        """
        self.publish(self.stage(table, df, run_id))

    def read_batch(self, table: str, run_id: str) -> DataFrame:
        """Read the rows that a run appended to a table."""
        return self.read(table).filter(F.col(BATCH_COLUMN) == run_id).drop(BATCH_COLUMN)

    def batches(self, table: str) -> set[str]:
        """Return the ids of the runs that appended to a table, using only catalog metadata."""
        return {run_id for (run_id,) in self._partitions(table)}

    def has_batches(self, table: str) -> bool:
        """Return whether a table is partitioned by run, or is missing and would be created so."""
        return not self.exists(table) or self.partition_columns(table) == [BATCH_COLUMN]

    def drop_batches(self, table: str, run_ids: Sequence[str]) -> None:
        """Drop the runs' partitions, and delete their files if this instance wrote them."""
        partition_specs = ", ".join(
            _partition_clause([BATCH_COLUMN], [run_id]) for run_id in run_ids
        )
        self.alter(table, f"DROP IF EXISTS {partition_specs}")
        for run_id in run_ids:
            self._discard_batch(table, run_id)

    def replace(
        self, table: str, df: DataFrame, within: DataFrame | None = None
    ) -> DataFrame:
        """Replace a table's rows, preserving its name and schema, and return the updated table.

        For a partitioned table, passing ``within`` replaces only the partitions that appear in
        ``within`` or ``df``. All other partitions are left untouched.
        """
        partition_cols = self.partition_columns(table) if self.exists(table) else []
        if not partition_cols:
            self.publish(self.stage(table, df))
            return self.read(table)
        self.resume(table)
        if within is None:
            partitions_to_replace = self._partitions(table)
        else:
            partition_values_df = within.select(
                *[F.col(quote(name)).cast("string") for name in partition_cols]
            )
            partitions_to_replace = set(
                map(tuple, partition_values_df.distinct().collect())
            )
        self._publish_together(
            table,
            [self._stage_partitions(table, df, partition_cols, partitions_to_replace)],
        )
        return self.read(table)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a work table like :meth:`replace`, but allow its columns to change.

        If the columns differ, the table is recreated. Its old files are kept, so DataFrames read
        earlier remain valid.
        """
        if not self.exists(table) or _have_same_columns(
            self.read(table).columns, df.columns
        ):
            self.replace(table, df)
            return
        location = self._new_version(table)
        self._write(location, df)
        # Dropping a managed table deletes its directory, so point it at an unused location first.
        self.alter(table, f"SET LOCATION {to_sql_literal(self._new_version(table))}")
        self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self.create_table(table, to_schema_ddl(df), location)

    def refresh(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a frequently rewritten table and delete old versions, invalidating prior reads."""
        updated_df = self.replace(table, df)
        self.discard_superseded(table)
        return updated_df

    def truncate(self, table: str) -> None:
        """Remove all rows from a table."""
        self.replace(table, self.read(table).limit(0))

    def stage(self, table: str, df: DataFrame, batch: str | None = None) -> StagedWrite:
        """Write a table's rows, or one run's ``batch``, to a new staging directory."""
        metadata = self.describe(table) if self.exists(table) else {}
        partition_cols = metadata.get("partition_columns", [])
        if partition_cols and batch is None:
            return self._stage_partitions(
                table, df, partition_cols, self._partitions(table)
            )
        location = self._new_version(table)
        if partition_cols == [BATCH_COLUMN]:
            self._check_batch(table, metadata["provider"], df)
        if (
            not metadata
            or partition_cols == [BATCH_COLUMN]
            or self._fits_as_it_is(table, metadata, df)
        ):
            self._write(location, df)
        else:
            self._write_like(table, location, df)
        if batch is not None:
            self._own_batches[table.lower(), batch] = location
            return StagedWrite(table, batch, to_schema_ddl(df), location)
        self._own_versions[table.lower()].append(location)
        return StagedWrite(
            table, None, to_schema_ddl(df), location, metadata.get("location")
        )

    def stage_nothing(self, published: StagedWrite) -> StagedWrite:
        """Stage an empty directory to remove a published write's rows from its table."""
        folders.create(self.spark, location := self._new_version(published.table))
        return StagedWrite(
            published.table, published.batch, published.columns, location
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read a staged batch as it will appear in the target table."""
        if self.has_batches(staged.table):
            reader = self.spark.read.schema(staged.columns).options(
                **FILE_FORMATS[self.file_format]
            )
            return reader.load(staged.folder, self.file_format)
        with self.twin(staged.table, staged.folder) as staging_table:
            if not self.partition_columns(staging_table):
                return self.read(staging_table)
            metadata = self.describe(staging_table)
            reader = self.spark.read.options(**metadata.get("storage_properties", {}))
            return reader.load(
                staged.folder, metadata["provider"], self.read(staging_table).schema
            )

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write to its table. This operation is idempotent."""
        table, batch, schema_ddl, location, _ = staged
        if not self.exists(table):
            if batch is None:
                self.create_table(table, schema_ddl, location)
                return
            schema_ddl = f"{schema_ddl}, {BATCH_COLUMN} string"
            self.create_table(
                table, schema_ddl, self.default_folder(table), BATCH_COLUMN
            )
            partition_cols = [BATCH_COLUMN]
        else:
            partition_cols = self.partition_columns(table)

        if batch is None and not partition_cols:
            self.alter(table, f"SET LOCATION {to_sql_literal(location)}")
        elif batch is None:
            existing = self._partitions(table)
            for values, partition_dir in folders.partitions(
                self.spark, location, partition_cols
            ).items():
                self._point(
                    table,
                    _partition_clause(partition_cols, values),
                    partition_dir,
                    values in existing,
                )
        elif partition_cols == [BATCH_COLUMN]:
            self._point(
                table,
                _partition_clause(partition_cols, [batch]),
                location,
                batch in self.batches(table),
            )
        else:
            self._move_in(table, location, partition_cols)

    def resume(self, table: str) -> str | None:
        """Complete the table's pending write, if any, and return its recorded fingerprint."""
        pending = self.properties(table).get(_PENDING_WRITE_PROPERTY)
        if not pending:
            return None
        fingerprint, *writes = json.loads(pending)
        run_concurrently(
            self.spark, [partial(self.publish, StagedWrite(*write)) for write in writes]
        )
        self.alter(
            table, f"UNSET TBLPROPERTIES ({to_sql_literal(_PENDING_WRITE_PROPERTY)})"
        )
        return fingerprint

    def discard_superseded(self, *tables: str) -> None:
        """Delete the versions this instance wrote before the currently published ones.

        Long-running jobs call this to bound storage use. It applies to the given tables, or to all
        tables by default. Versions written by other runs are kept.
        """
        for table in tables or list(self._own_versions):
            versions = self._own_versions[table.lower()]
            if len(versions) > 1 and self.folder(table).endswith(
                versions[-1].rpartition("/")[2]
            ):
                while len(versions) > 1:
                    self._remove(versions.pop(0))

    def _publish_together(
        self, table: str, writes: Sequence[StagedWrite], fingerprint: str = ""
    ) -> None:
        self.set_property(
            table, _PENDING_WRITE_PROPERTY, json.dumps([fingerprint, *writes])
        )
        self.resume(table)

    def _point(
        self, table: str, partition_spec: str, location: str, partition_exists: bool
    ) -> None:
        action = (
            f"{partition_spec} SET" if partition_exists else f"ADD {partition_spec}"
        )
        self.alter(table, f"{action} LOCATION {to_sql_literal(location)}")

    def _move_in(
        self, table: str, location: str, partition_cols: Sequence[str]
    ) -> None:
        """Append by moving staged files into the table, as Spark's commit protocol does."""
        for values, partition_dir in folders.partitions(
            self.spark, location, partition_cols
        ).items():
            partition_spec = (
                _partition_clause(partition_cols, values) if partition_cols else ""
            )
            if partition_cols:
                self.alter(table, f"ADD IF NOT EXISTS {partition_spec}")
            folders.move_files(
                self.spark, partition_dir, self.folder(table, partition_spec)
            )
        self.spark.catalog.refreshTable(self.qualified(table))

    def _partitions(self, table: str) -> set[folders.PartitionValues]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return {
            folders.parse_partition_values(row.partition.split("/")) for row in rows
        }

    def _stage_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        partitions_to_replace: set[folders.PartitionValues],
    ) -> StagedWrite:
        """Stage the partitions in ``df``, plus empty ones for other ``partitions_to_replace``."""
        self._write_like(table, location := self._new_version(table), df)
        for values in (
            partitions_to_replace
            - folders.partitions(self.spark, location, partition_cols).keys()
        ):
            folders.create(
                self.spark,
                f"{location}/{folders.build_partition_path(partition_cols, values)}",
            )
        return StagedWrite(table, None, to_schema_ddl(df), location)

    def _new_version(self, table: str) -> str:
        return f"{self.default_folder(table)}.versions/{uuid.uuid4().hex}"

    def _discard_batch(self, table: str, run_id: str) -> None:
        if owned_dir := self._own_batches.pop((table.lower(), run_id), None):
            self._remove(owned_dir)

    def _remove(self, owned_dir: str) -> None:
        file_system, path = resolve_hadoop_path(self.spark, owned_dir)
        file_system.delete(path, True)

    def _write(self, location: str, df: DataFrame) -> None:
        df.write.options(**FILE_FORMATS[self.file_format]).save(
            location, self.file_format
        )

    def _write_like(self, table: str, location: str, df: DataFrame) -> None:
        """Write through a staging table with the target's format, types and partitioning."""
        with self.twin(table, location) as staging_table:
            self._conform(table, df).write.insertInto(self.qualified(staging_table))

    def _fits_as_it_is(self, table: str, metadata: dict, df: DataFrame) -> bool:
        """Return whether the format and schema allow a direct write without a staging table."""
        layout_keys = ("partition_columns", "bucket_columns", "storage_properties")
        has_default_layout = metadata["provider"] == self.file_format and not any(
            map(metadata.get, layout_keys)
        )
        return has_default_layout and sorted(self.read(table).dtypes) == sorted(
            df.dtypes
        )

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        table_cols = self.read(table).columns
        if not _have_same_columns(table_cols, df.columns):
            raise ValueError(
                f"Columns {df.columns} do not fit those of {table}: {table_cols}"
            )
        return df.selectExpr(*map(quote, table_cols))

    def _check_batch(self, table: str, provider: str, df: DataFrame) -> None:
        """Require the table's exact format and schema, as partitions are registered unconverted."""
        expected = provider, self.read(table).dtypes
        actual = self.file_format, [*df.dtypes, (BATCH_COLUMN, "string")]
        if actual != expected:
            raise ValueError(
                f"A batch of {actual} does not fit table {table}: {expected}"
            )


def _partition_clause(
    partition_cols: Sequence[str], values: Sequence[str | None]
) -> str:
    literals = ["null" if value is None else to_sql_literal(value) for value in values]
    return f"PARTITION ({', '.join(map('{} = {}'.format, map(quote, partition_cols), literals))})"


def _have_same_columns(columns: Iterable[str], other_columns: Iterable[str]) -> bool:
    return sorted(map(str.lower, columns)) == sorted(map(str.lower, other_columns))

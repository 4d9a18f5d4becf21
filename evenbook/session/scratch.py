"""Scratch space on shared storage, and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from evenbook.session.concurrent import run_concurrently
from evenbook.session.settings import defaults, is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without concurrent writers, a task must sort its rows by the partition columns before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_scoped_folders: ContextVar[list[str]] = ContextVar("steps_of_block")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured unless Spark runs in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/evenbook-{purpose}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, folder: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder on any storage backend."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    *,
    by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write a DataFrame to scratch files and read it back. The files are deleted when Spark exits.

    Parquet is used instead of ``checkpoint()`` so downstream reads keep column pruning, filter
    pushdown and accurate size estimates. The result is bound to ``spark``, if provided.
    The output is partitioned by the ``by`` columns, which move to the end of the schema; a task
    sorts its rows only if it writes many partitions. ``options`` are passed to the Parquet
    writer.
    """
    spark = spark or frame.sparkSession
    folder = new_scratch_path(spark, "step")
    with defaults(frame.sparkSession, _CONCURRENT_WRITER_SETTINGS if by else {}):
        frame.write.options(**options).parquet(folder, partitionBy=list(by) or None)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    materialized = spark.read.schema(frame.schema).parquet(folder)
    _materialized_folders[materialized] = folder
    return materialized


def delete_materialized(*frames: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, e.g. between loop iterations."""
    for frame in frames:
        _remove(frame.sparkSession, _materialized_folders.pop(frame))


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    actions = [partial(materialize, frame) for frame in frames]
    return run_concurrently(frames[0].sparkSession, actions) if frames else []


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that :func:`materialize` wrote inside this context.

    This bounds scratch usage for a stream or a long date range. DataFrames materialized in the
    context must not be used afterwards, unless they were materialized with the yielded function.
    """
    outer_context = copy_context()
    written_folders: list[str] = []
    token = _scoped_folders.set(written_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_folders.reset(token)
        for folder in written_folders:
            _remove(spark, folder)


def _remove(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, scratch_folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)

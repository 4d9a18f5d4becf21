"""Helpers for table and partition directories on any Hadoop-compatible file system."""

from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from evenbook.session.scratch import resolve_hadoop_path

# A partition's values as strings, one per partition column.
PartitionValues = tuple[str | None, ...]

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def exists(spark: SparkSession, directory: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, directory)
    return file_system.exists(path)


def create(spark: SparkSession, directory: str) -> None:
    file_system, path = resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)


def parse_partition_values(segments: Iterable[str]) -> PartitionValues:
    """Parse partition values from Hive-style ``name=value`` path segments."""
    decoded_values = (unquote(segment.partition("=")[2]) for segment in segments)
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else value for value in decoded_values
    )


def build_partition_path(partition_cols: Sequence[str], values: PartitionValues) -> str:
    """Build the relative Hive-style path for the given partition values."""
    encoded_values = [
        quote(value or _HIVE_DEFAULT_PARTITION, safe="") for value in values
    ]
    return "/".join(map("{}={}".format, partition_cols, encoded_values))


def partitions(
    spark: SparkSession, base_dir: str, partition_cols: Sequence[str]
) -> dict[PartitionValues, str]:
    """Map partition values to their directories, or ``()`` to ``base_dir`` if unpartitioned."""
    partition_paths: list[tuple[str, ...]] = [()]
    for _ in partition_cols:
        partition_paths = [
            (*segments, name)
            for segments in partition_paths
            for name in _list_children(spark, "/".join([base_dir, *segments]))
            if "=" in name
        ]
    return {
        parse_partition_values(segments): "/".join([base_dir, *segments])
        for segments in partition_paths
    }


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move remaining data files from ``source`` to ``target``. Spark's file names are unique."""
    create(spark, target)
    for name in _list_children(spark, source):
        file_system, source_path = resolve_hadoop_path(spark, f"{source}/{name}")
        _, target_path = resolve_hadoop_path(spark, f"{target}/{name}")
        if not name.startswith((".", "_")) and not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"Cannot move {name} from {source} to {target}")


def _list_children(spark: SparkSession, directory: str) -> list[str]:
    file_system, path = resolve_hadoop_path(spark, directory)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return [status.getPath().getName() for status in statuses]

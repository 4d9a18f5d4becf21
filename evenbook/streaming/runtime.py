"""Stream readers for landing directories, and shared startup logic for streaming jobs."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbook.operators.hot_keys import HotKeys
from evenbook.session.scratch import resolve_hadoop_path, temporary_steps
from evenbook.session.settings import defaults, is_single_machine
from evenbook.sources.database import Database
from evenbook.sources.feed import FEED_SCHEMA, FEED_TABLE
from evenbook.sources.ledgers import (
    ENTRY_KEY,
    STANDARD_LEDGERS,
    LedgerSpec,
    union_with_label,
)

# Without watermarks the state grows with the data, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Per-table batch size limit, so a failure while processing a backlog loses at most one batch of work.
_MAX_BATCH_BYTES = 256 * 2**30


def read_ledger_stream(
    spark: SparkSession,
    landing_dir: str,
    ledgers: Iterable[str],
    specs: Mapping[str, LedgerSpec] = STANDARD_LEDGERS,
) -> DataFrame:
    """Stream ledger rows, with ``recorded_at``, from Parquet files in ``<landing_dir>/<table>``."""
    streams = {}
    for ledger in ledgers:
        spec = specs[ledger]
        schema = f"{spec.stored_schema}, recorded_at timestamp_ntz"
        streams[ledger] = spec.load(
            _read_landing_stream(spark, landing_dir, spec.table, schema),
            ["recorded_at"],
        )
    return union_with_label(streams)


def read_feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream raw extract lines from Parquet files in the feed's landing directory."""
    return _read_landing_stream(spark, landing_dir, FEED_TABLE, FEED_SCHEMA)


def _read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, schema: str
) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _MAX_BATCH_BYTES
    )
    return reader.parquet(f"{landing_dir}/{table}", recursiveFileLookup=True)


def pre_deduplicate_hot_entries(ledgers: DataFrame, hot_entries: HotKeys) -> DataFrame:
    """Deduplicate known hot entries within each input partition.

    Streaming deduplication shuffles all copies of an entry to one task; run this first to limit skew.
    """
    if not hot_entries:
        return ledgers
    is_hot = hot_entries.cover(ENTRY_KEY)
    hot_rows = ledgers.filter(is_hot).withColumn("lane", F.spark_partition_id())
    return ledgers.filter(~is_hot).union(
        hot_rows.dropDuplicates([*ENTRY_KEY, "lane"]).drop("lane")
    )


def start(
    database: Database,
    table: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; by default, process available data and stop.

    ``apply_batch`` receives each micro-batch and its id. A batch may be replayed after a restart,
    so the callback must be idempotent. The checkpoint is tied to the output ``table``; resuming
    without that table would skip all earlier rows, so it raises ``ValueError``.
    """
    spark = database.spark
    checkpoint = f"{database.location}/{table}.checkpoint"
    file_system, commits_glob = resolve_hadoop_path(
        spark, f"{checkpoint}/commits/[0-9]*"
    )
    if not database.exists(table) and file_system.globStatus(commits_glob):
        raise ValueError(
            f"The catalog has lost table {table}, which {checkpoint} belongs to"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(spark):
            apply_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_single_machine(spark):
        # Spark never coalesces state partitions, and each one has its own state store.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with defaults(spark, settings):
        return writer.start(checkpointLocation=checkpoint)

"""Intraday matching: exact matches between two streams, and clearing a pool against a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenbook.functions import cards
from evenbook.operators.skew import salted_lookup_join, skew_join
from evenbook.reconcile.passes import KEY_COLUMNS
from evenbook.session.scratch import materialize
from evenbook.sources.database import Database
from evenbook.sources.ledgers import ENTRY_KEY, EXACT_KEY, LEFT, RIGHT
from evenbook.streaming.changes import ChangeTable, bucket, build_pruning_filter
from evenbook.streaming.runtime import start

PAIRS_TABLE = "intraday_matches"
CLEARED_TABLE = "cleared_entries"
WAITING_TABLE = "uncleared_pool"
POOL_TABLE = "pool_to_clear"

_ARRIVED_ENTRIES = ChangeTable(
    "intraday_entries",
    key=[*ENTRY_KEY, *EXACT_KEY, "recorded_at", "day", "bucket"],
    folds={"batch_no": "min(batch_no)"},
    sorted_by=["day", "bucket"],
)
_EARLIEST_MATCH_ORDER = (
    f"struct(recorded_at, right_id, array_position(array{KEY_COLUMNS}, via))"
)
_CLEARED_ENTRIES = ChangeTable(
    CLEARED_TABLE,
    key=["left_id"],
    folds={
        name: f"min_by({name}, {_EARLIEST_MATCH_ORDER})"
        for name in ("right_id", "via", "recorded_at")
    },
)


def start_exact_match(
    database: Database,
    ledgers: DataFrame,
    max_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Match entries with the same card, date and amount, recorded at most ``max_hours`` apart.

    Each pair is appended exactly once. A micro-batch's new entries are joined with the stored
    entries for the same days and buckets. Hot keys are detected per batch from the number of pairs
    they produce, which a stream-stream join cannot do.
    """
    eligible_df = ledgers.dropna(subset=list(EXACT_KEY)).select(
        *ENTRY_KEY,
        *EXACT_KEY,
        "recorded_at",
        F.unix_date("business_date").alias("day"),
        bucket(),
    )

    def match_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_df = materialize(batch_df.distinct(), database.spark)
        existing_df = new_df.limit(0)
        if database.exists(_ARRIVED_ENTRIES.stored):
            pruned_df = _ARRIVED_ENTRIES.changes(database).filter(
                build_pruning_filter(new_df, "day", "bucket")
            )
            existing_df = pruned_df.filter(F.col("batch_no") < batch_no).drop(
                "batch_no"
            )
            new_df = materialize(new_df.join(existing_df, list(ENTRY_KEY), "anti"))
        # When both entries are new, only the left one produces the pair, to avoid duplicates.
        opposite_ledger = f"IF(ledger = '{LEFT}', '{RIGHT}', '{LEFT}') AS ledger"
        probe_df = new_df.selectExpr(
            *EXACT_KEY, opposite_ledger, "struct(id, recorded_at) AS seeker"
        )
        candidates_df = existing_df.unionByName(new_df.filter(F.col("ledger") == RIGHT))
        pairs_df = (
            skew_join(probe_df, candidates_df, [*EXACT_KEY, "ledger"])
            .filter(
                f"abs(recorded_at - seeker.recorded_at) <= INTERVAL {max_hours} HOURS"
            )
            .selectExpr(
                *[
                    f"IF(ledger = '{ledger}', id, seeker.id) AS {ledger}_id"
                    for ledger in (LEFT, RIGHT)
                ],
                "business_date",
                "amount",
            )
        )
        database.append_batch(PAIRS_TABLE, str(batch_no), pairs_df)
        _ARRIVED_ENTRIES.apply(
            database, batch_no, new_df.withColumn("batch_no", F.lit(batch_no))
        )

    return start(database, PAIRS_TABLE, eligible_df, match_batch, every=every)


def start_pool_clearing(
    database: Database, right: DataFrame, pool: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clear a static left ``pool`` against right rows that match on amount and any card column.

    Each cleared entry references the right entry with the earliest ``recorded_at``, regardless of
    arrival order. The pool is written once. Each micro-batch appends only its own candidate
    matches, and the earliest across all batches is selected on read.
    """
    if not database.exists(POOL_TABLE):
        bucketed_df = (
            pool.select("*", bucket())
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        database.replace(POOL_TABLE, bucketed_df)
    stored_pool_df = database.read(POOL_TABLE).withColumnRenamed("id", "left_id")

    def clear_batch(batch_df: DataFrame, batch_no: int) -> None:
        candidates_df = materialize(
            batch_df.dropna(subset=["card", "amount"])
            .withColumnRenamed("id", "right_id")
            .unpivot(
                ["right_id", "amount", "recorded_at"], list(KEY_COLUMNS), "via", "card"
            )
            .filter(cards.is_present("card"))
            .groupBy("card", "amount")
            .agg(
                *[
                    F.expr(agg_expr).alias(name)
                    for name, agg_expr in _CLEARED_ENTRIES.folds.items()
                ]
            )
            .select("*", bucket()),
            database.spark,
        )
        pruned_df = stored_pool_df.filter(
            build_pruning_filter(candidates_df, "bucket")
        )["left_id", "card", "amount"]
        _CLEARED_ENTRIES.apply(
            database,
            batch_no,
            salted_lookup_join(pruned_df, candidates_df, ["card", "amount"]),
        )
        if not database.exists(WAITING_TABLE):
            uncleared_query = f"""SELECT * EXCEPT (bucket) FROM {database.qualified(POOL_TABLE)}
                LEFT ANTI JOIN {database.qualified(_CLEARED_ENTRIES.stored)} ON id = left_id"""
            database.define_view(WAITING_TABLE, uncleared_query)

    return start(database, CLEARED_TABLE, right, clear_batch, every=every)

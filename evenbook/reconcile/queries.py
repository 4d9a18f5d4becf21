"""Single-call entry points that run the reconciliation jobs on a data directory.

Each function runs its job in a new scratch database and returns the result as a DataFrame.
"""

from collections.abc import Mapping, Sequence
from datetime import date, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenbook.functions.times import RUN_HOUR
from evenbook.operators.skew import aggregate_by_key
from evenbook.period import FIRST_DATE, LAST_DATE
from evenbook.reconcile import cascade, outcomes, runs
from evenbook.reconcile.books import Books
from evenbook.reconcile.daily import DailyJob
from evenbook.reconcile.layout import Layout, TableSpec
from evenbook.reconcile.passes import (
    EXACT_PASS,
    LEFT_RIGHT,
    STANDARD_PASSES,
    Pass,
    get_standard_passes,
    with_enable_flags,
)
from evenbook.reconcile.restate import restate
from evenbook.reconcile.verdicts import reconcile_with_verdicts
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import materialize
from evenbook.sources.database import BATCH_COLUMN, Database
from evenbook.sources.feed import FEED_TABLE
from evenbook.sources.ledgers import (
    ALL_LEDGERS,
    BOTH_SIDES,
    RIGHT,
    STANDARD_LEDGERS,
    STANDARD_POOLS,
    in_ledger,
    explode_pair_members,
    read_ledgers,
    read_pools,
    read_table,
    union_with_label,
)
from evenbook.sources.reviews import REVIEWS_TABLE
from evenbook.upkeep.corrections import (
    get_before_and_after_rows,
    changes_from_log,
    read_corrections,
    apply_changes,
)
from evenbook.upkeep.repair import HISTORY_TABLE

PAIR_COLUMNS = ("pass_no", "business_date", "left_id", "right_id", "third_id")
NO_GUARANTOR_FLAGS = {
    1: "true",
    2: "true",
    3: "false",
    4: "false",
    5: "true",
    6: "true",
    9: "true",
}
# Table layout of a legacy system, using the column names of its match history and pools.
LEGACY_LAYOUT = Layout(
    matches={
        "left_right": TableSpec(
            "Booked",
            {"business_date": "fecha", "left_id": "id_left", "right_id": "id_right"},
        )
    },
    pools={
        ledger: TableSpec(f"Open_{ledger}", spec.columns)
        for ledger, spec in STANDARD_POOLS.items()
    },
)


def reconcile_day(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Run the daily job for one date and return the matched pairs with their pass numbers."""
    job = _create_daily_job(spark, data_dir)
    job.run(day)
    return job.books.pairs().select(*PAIR_COLUMNS)


def reconcile_day_pools(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Return the daily job's unmatched rows: open in a closing pool, expired or unkeyed."""
    job = _create_daily_job(spark, data_dir)
    job.run(day)
    open_df = job.books.pools(ALL_LEDGERS).withColumn("fate", F.lit(outcomes.OPEN))
    return open_df.unionByName(job.dropped(day))


def reconcile_day_audit(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Return the daily job's input and output counts per pass, to verify no rows were lost."""
    job = _create_daily_job(spark, data_dir)
    job.run(day)
    return job.audit(day)


def reconcile_day_restart(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Simulate failure recovery by interrupting, resuming and then resubmitting the daily job.

    The job stops after publishing the left-right pairs, before any other pairs or pools. Each
    attempt is a new job that relies only on persisted state. Returns the final row count per id
    in the match, trace and pool tables.
    """
    interrupted_job = _create_daily_job(spark, data_dir)
    database = interrupted_job.database
    for output in interrupted_job.commit(day):
        if output.table.startswith(interrupted_job.layout.match(LEFT_RIGHT).table):
            database.publish(output)
    for _ in ("resumed", "submitted again"):
        DailyJob(Database(spark, database.name), opening_pools=STANDARD_POOLS).run(day)

    books = Books(database)
    locations = {
        "pair_rows": explode_pair_members(
            books.pairs(traced=False), ALL_LEDGERS
        ).dropna(),
        "trace_rows": explode_pair_members(books.pairs(), ALL_LEDGERS).dropna(),
        "pool_rows": books.pools(ALL_LEDGERS).select("ledger", "id"),
    }
    return _count_rows_by_location(
        union_with_label(locations, "place"), list(locations)
    )


def reconcile_week(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Return the pairs from consecutive daily runs, carrying the pools forward between runs."""
    job = _create_daily_job(spark, data_dir)
    job.run_range(first, last)
    return job.books.pairs().select(
        F.to_date(BATCH_COLUMN).alias("run_date"), *PAIR_COLUMNS
    )


def reconcile_week_roll_forward(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Return each pool's daily roll-forward from opening to closing balance, without expiry."""
    job = _create_daily_job(spark, data_dir, keep_other_dates=True)
    job.run_range(first, last)
    return job.roll_forward().drop("expired_rows", "expired_amount")


def pool_trace_history(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Return every row that was open during the daily runs, with when and how it left its pool."""
    job = _create_daily_job(spark, data_dir)
    job.run_range(first, last)
    return job.pool_history()


def reconcile_with_cutoffs(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Return the pairs from daily runs with an arrival cutoff, plus a top-up run for late rows.

    Pairs from the top-up run have a null ``run_date``.
    """
    job = _create_daily_job(spark, data_dir, keep_other_dates=True)
    job.run_range(first, last, cutoff=time(RUN_HOUR))
    job.top_up()
    run_date = F.col(BATCH_COLUMN).try_cast("date").alias("run_date")
    return job.books.pairs().select(run_date, *PAIR_COLUMNS)


def reconcile_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs from a top-up run over rows that arrived after their daily run.

    Late rows are matched against each other and the open pools, so no date is reprocessed and
    existing pairs are unchanged.
    """
    return (
        reconcile_with_cutoffs(spark, data_dir)
        .filter("run_date IS NULL")
        .drop("run_date")
    )


def roll_back_runs(
    spark: SparkSession, data_dir: str, undo_from: date = FIRST_DATE + timedelta(2)
) -> DataFrame:
    """Roll back the week's later runs and count withdrawn pairs and pool rows per affected id."""
    job = _create_daily_job(spark, data_dir, undoable=True)
    job.run_range(FIRST_DATE, LAST_DATE)

    def get_ids_by_location(suffix: str) -> dict[str, DataFrame]:
        matched_ids = explode_pair_members(
            job.books.pairs(traced=False), ALL_LEDGERS
        ).dropna()
        pool_ids = job.books.pools(ALL_LEDGERS).select("ledger", "id")
        return {f"pairs_{suffix}": matched_ids, f"pool_rows_{suffix}": pool_ids}

    before_df = materialize(union_with_label(get_ids_by_location("before"), "place"))
    job.roll_back(undo_from)
    locations = ["pairs_before", "pairs_after", "pool_rows_before", "pool_rows_after"]
    return (
        _count_rows_by_location(
            before_df.union(union_with_label(get_ids_by_location("after"), "place")),
            locations,
        )
        .selectExpr(
            "ledger",
            "id",
            "pairs_before - pairs_after AS withdrawn_pairs",
            *locations[2:],
        )
        .filter("withdrawn_pairs > 0 OR pool_rows_before <> pool_rows_after")
    )


def reconcile_into_existing_tables(
    spark: SparkSession, data_dir: str, day: date = FIRST_DATE
) -> DataFrame:
    """Run the daily job on a legacy system's tables and count each pair's trace and match rows."""
    history_df = read_table(spark, data_dir, HISTORY_TABLE)
    match_spec = LEGACY_LAYOUT.match(LEFT_RIGHT)
    legacy_tables = {
        match_spec.table: history_df.drop("stage"),
        match_spec.trace.table: history_df,
    }
    for ledger, pool_spec in STANDARD_POOLS.items():
        legacy_tables[LEGACY_LAYOUT.pool(ledger).table] = read_table(
            spark, data_dir, pool_spec.table
        )
    job = _create_daily_job(spark, data_dir, layout=LEGACY_LAYOUT, opening_pools={})
    run_concurrently(
        spark, [partial(job.database.append, *table) for table in legacy_tables.items()]
    )
    job.run(day)

    pair_key = PAIR_COLUMNS[1:]
    locations = {
        "trace_rows": job.books.pairs().select("stage", *pair_key),
        "match_rows": job.books.pairs(traced=False).selectExpr(
            "string(NULL) AS stage", *pair_key
        ),
    }
    counts = [
        F.count_if(F.col("place") == location).alias(location) for location in locations
    ]
    total_match_rows = F.sum("match_rows").over(Window.partitionBy(*pair_key))

    def count_pair_rows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("stage", *pair_key)
            .agg(*counts)
            .withColumn("match_rows", total_match_rows)
        )

    return aggregate_by_key(
        union_with_label(locations, "place"), pair_key, count_pair_rows
    ).filter("trace_rows > 0")


def reconcile_all_dates(
    spark: SparkSession, data_dir: str, passes: Sequence[Pass] = STANDARD_PASSES
) -> DataFrame:
    """Return the pairs from a catch-up run on the three full ledgers, starting with empty pools."""
    books = Books(Database.scratch(spark))
    runs.catch_up(books, "catch_up", read_ledgers(spark, data_dir), passes)
    return books.pairs().select(*PAIR_COLUMNS)


def reconcile_selected_passes(
    spark: SparkSession, data_dir: str, flags: Mapping[int, str] = NO_GUARANTOR_FLAGS
) -> DataFrame:
    """Return the pairs from a catch-up run using only the passes whose flag is ``"true"``."""
    return reconcile_all_dates(
        spark, data_dir, with_enable_flags(STANDARD_PASSES, flags)
    )


def reconcile_entry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's status after a catch-up run: matched (with its pass), open or unkeyed."""
    return outcomes.get_entry_status(
        cascade.mark_matches(read_ledgers(spark, data_dir), distinct=True)
    )


def reconcile_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added or withdrawn by late corrections to the right ledger."""
    books = Books(Database.scratch(spark))
    ledgers = read_ledgers(spark, data_dir)
    right_df = ledgers.filter(in_ledger(RIGHT)).drop("ledger")
    correction_log = read_corrections(spark, data_dir)
    tasks = [
        partial(changes_from_log, right_df, correction_log),
        partial(runs.catch_up, books, "first", ledgers),
    ]
    changes, _ = run_concurrently(spark, tasks)
    corrected_right_df = union_with_label({RIGHT: apply_changes(right_df, changes)})
    changed_df = union_with_label({RIGHT: get_before_and_after_rows(changes)})
    corrected_df = ledgers.filter(~in_ledger(RIGHT)).unionByName(corrected_right_df)
    return restate(books, "corrections", "first", corrected_df, changed_df)


def reconcile_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left-right pairs, booking confirmed pairs first and excluding rejected ones."""
    books = Books(Database.scratch(spark))
    ledgers = read_ledgers(spark, data_dir, BOTH_SIDES)
    reconcile_with_verdicts(
        books, "reviewed", ledgers, read_table(spark, data_dir, REVIEWS_TABLE)
    )
    return books.pairs().select("left_id", "right_id", "pass_no")


def reconcile_late_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches between open right rows and the third ledger's late feed lines."""
    books = Books(Database.scratch(spark), read_pools(spark, data_dir, [RIGHT]))
    runs.clear_late_feed(books, "late_feed", read_table(spark, data_dir, FEED_TABLE))
    return books.pairs().select("business_date", "right_id", "third_id")


def first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the left and right ledgers into exact matches and each side's unmatched rows."""
    ledgers = read_ledgers(spark, data_dir, BOTH_SIDES)
    marked_df = runs.opening_pass(
        Books(Database.scratch(spark)), "opening_pass", ledgers
    )
    return outcomes.split(marked_df, EXACT_PASS)


def reissued_card_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pools into pairs and unmatched rows using the same-date reissued card pass."""
    passes = get_standard_passes(2)
    books = Books(Database.scratch(spark), read_pools(spark, data_dir)).adopt_pools()
    return outcomes.split(runs.sweep(books, "sweep", passes), *passes).drop("card")


def guarantor_card_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match same-date pool rows where one side's card is the other side's guarantor card."""
    passes = get_standard_passes(3, 4)
    return cascade.pairs(_run_sweep(spark, data_dir, passes), passes).select(
        "pass_no",
        "business_date",
        "left_id",
        "right_id",
        F.col("card").alias("guarantor"),
    )


def date_free_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pool rows regardless of date and return the pairs with the right side's lag in days."""
    passes = get_standard_passes(5, 6, 7, 8)
    lag_days = F.datediff("right_date", "left_date").alias("lag_days")
    return cascade.pairs(_run_sweep(spark, data_dir, passes), passes).select(
        "pass_no", "business_date", "left_id", "right_id", lag_days
    )


def _create_daily_job(spark: SparkSession, data_dir: str, **options) -> DailyJob:
    """Create a daily job in a scratch database with the directory's ledgers and pools attached."""
    tables = [
        spec.table for spec in (*STANDARD_LEDGERS.values(), *STANDARD_POOLS.values())
    ]
    database = Database.scratch(spark).attach(data_dir, tables)
    return DailyJob(database, **{"opening_pools": STANDARD_POOLS} | options)


def _count_rows_by_location(df: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Count rows per ledger and id, with one count column for each location in ``place``."""
    key = ["ledger", "id"]
    counts = [
        F.count_if(F.col("place") == location).alias(location) for location in locations
    ]
    return aggregate_by_key(
        df, key, lambda subset_df: subset_df.groupBy(*key).agg(*counts)
    )


def _run_sweep(spark: SparkSession, data_dir: str, passes: Sequence[Pass]) -> DataFrame:
    return runs.sweep(
        Books(Database.scratch(spark), read_pools(spark, data_dir)), "sweep", passes
    )

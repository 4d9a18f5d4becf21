"""Incremental restatement of booked pairs after ledger corrections."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.operators.skew import salted_lookup_join
from evenbook.reconcile import cascade, outcomes
from evenbook.reconcile.books import Books
from evenbook.reconcile.passes import STANDARD_PASSES, Pass
from evenbook.session.scratch import materialize, materialize_all, temporary_steps
from evenbook.sources.database import BATCH_COLUMN
from evenbook.sources.ledgers import ALL_LEDGERS, ENTRY_KEY, RIGHT, side

CHANGES_TABLE = "pair_changes"


def restate(
    books: Books,
    run_id: str,
    original_run_id: str,
    corrected_df: DataFrame,
    changed_df: DataFrame,
    passes: Sequence[Pass] = STANDARD_PASSES,
) -> DataFrame:
    """Update the initial catch-up run's results to reflect the ledgers in ``corrected_df``.

    ``changed_df`` holds the ``ledger``, ``id`` and ``amount`` of each corrected entry, before and
    after the correction. Every pass joins on amount, so only rows with those amounts can gain or
    lose a match, and only they are reprocessed. The added and withdrawn pairs are stored under
    ``run_id`` and returned.
    """
    if not books.begin(run_id):
        return books.database.read_batch(CHANGES_TABLE, run_id)
    with temporary_steps(books.database.spark):
        # Wrap the amount in a struct to make the join key null-safe.
        amount_key = F.struct("amount").alias("boxed")
        changed_amounts = materialize(changed_df.select(amount_key).distinct())
        affected_df = salted_lookup_join(
            corrected_df.select("*", amount_key), changed_amounts, ["boxed"], "semi"
        ).drop("boxed")
        marked_df = cascade.run_cascade(materialize(affected_df), passes)
        new_pairs_by_ledgers = cascade.build_pairs_by_ledgers(marked_df, passes)
        affected_keys = (
            marked_df.select(*ENTRY_KEY).union(changed_df.select(*ENTRY_KEY)).distinct()
        )
        affected_keys, *new_pair_dfs = materialize_all(
            affected_keys, *new_pairs_by_ledgers.values()
        )

        # Every pair includes a right entry, so joining on right_id is sufficient.
        existing_pairs = books.pairs().filter(F.col(BATCH_COLUMN) == original_run_id)
        stale_pairs = salted_lookup_join(
            existing_pairs, side(affected_keys, RIGHT), ["right_id"], "semi"
        )
        valid_pairs = salted_lookup_join(
            existing_pairs, side(affected_keys, RIGHT), ["right_id"], "anti"
        )
        pairs = {
            ledger_pair: new_pairs.unionByName(
                valid_pairs.dropna(subset=[f"{ledger}_id" for ledger in ledger_pair]),
                True,
            )
            for ledger_pair, new_pairs in zip(
                new_pairs_by_ledgers, new_pair_dfs, strict=True
            )
        }
        unaffected_df = salted_lookup_join(
            books.pools(ALL_LEDGERS), affected_keys, ENTRY_KEY, "anti"
        )
        open_df = unaffected_df.unionByName(outcomes.get_open_rows(marked_df))
        outputs = books.stage(original_run_id, open_df, ALL_LEDGERS, pairs)
        outputs.append(
            books.database.stage(
                CHANGES_TABLE, pair_changes(stale_pairs, new_pair_dfs), run_id
            )
        )
        books.log.commit(run_id, outputs)
    books.log.publish()
    return books.database.read_batch(CHANGES_TABLE, run_id)


def pair_changes(before: DataFrame, after: Iterable[DataFrame]) -> DataFrame:
    """Return distinct pairs only in ``after`` (``added``) or only in ``before`` (``withdrawn``)."""
    versions = [before.withColumn("is_new", F.lit(False))]
    versions += [pairs.withColumn("is_new", F.lit(True)) for pairs in after]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), versions
    )
    id_columns = [
        f"{ledger}_id"
        for ledger in ALL_LEDGERS
        if f"{ledger}_id" in combined_df.columns
    ]
    change_type = F.when(F.col("only_new"), "added").otherwise("withdrawn")
    return (
        combined_df.groupBy("pass_no", *id_columns)
        .agg(
            F.every("is_new").alias("only_new"),
            F.every(~F.col("is_new")).alias("only_old"),
        )
        .filter("only_new OR only_old")
        .select(change_type.alias("change"), "pass_no", *id_columns)
    )

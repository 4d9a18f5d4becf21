"""Finds the rows that can match only on their own amount and primary card.

Only hashes are shuffled. The hashes on both sides of a candidate match by alternative card go into
a bitmap of bounded size. A hash collision only sends a card's rows down the slower path, so false
positives do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.operators.skew import salted_lookup_join
from evenbook.reconcile.passes import Pass, enabled
from evenbook.session.scratch import materialize

_BITMAP_WORDS = 2**19
_PRIMARY_CARD_HASH = "xxhash64(amount, card)"


def with_links(stored: DataFrame, passes: Sequence[Pass]) -> DataFrame:
    """Add a ``_linked`` flag, which is the same for all rows with the same amount and card.

    Where it is false, none of these rows can match on an alternative card, as origin or as
    destination. ``stored`` is read several times, so it should be materialized.
    """
    rules = dict.fromkeys(
        rule.without_date() for rule in enabled(passes) if rule.key != "card"
    )
    if not rules:
        return stored.withColumn("_linked", F.lit(False))
    lookup_keys_sql = ", ".join(
        f"""IF(ledger = '{rule.origin}' AND {rule.card_sql} IS NOT NULL,
               struct('{rule.destination}' AS ledger, xxhash64(amount, {rule.key}) AS hash),
               NULL)""" for rule in rules
    )
    origins_df = stored.selectExpr(
        f"{_PRIMARY_CARD_HASH} AS own", f"inline(array({lookup_keys_sql}))"
    ).dropna()
    destinations_df = stored.selectExpr("ledger", f"{_PRIMARY_CARD_HASH} AS hash")
    bitmap_df = materialize(
        salted_lookup_join(
            origins_df.hint("merge"), destinations_df, ["ledger", "hash"], "semi"
        )
        .selectExpr("explode(array(own, hash)) AS hash")
        .groupBy(F.expr(f"{_word('hash')} AS _word"))
        .agg(F.expr(f"bit_or({_bit_mask_sql('hash')}) AS _bits"))
    )
    return (
        stored.join(
            F.broadcast(bitmap_df),
            F.expr(f"_word = {_word(_PRIMARY_CARD_HASH)}"),
            "left",
        )
        .withColumn(
            "_linked",
            F.expr(f"coalesce(_bits & {_bit_mask_sql(_PRIMARY_CARD_HASH)}, 0) <> 0"),
        )
        .drop("_word", "_bits")
    )


def _word(hash_sql: str) -> str:
    return f"pmod(shiftright({hash_sql}, 6), {_BITMAP_WORDS})"


def _bit_mask_sql(hash_sql: str) -> str:
    return f"shiftleft(1L, int({hash_sql} & 63))"

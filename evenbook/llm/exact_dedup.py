"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte.

Only hashes are shuffled for the full corpus; a text is shuffled only if its hash is duplicated.
Partial aggregation emits one row per distinct text per task, so large groups do not cause skew.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm.frames import materialize_with_row_id, split_by_candidate_keys
from evenbook.llm.text import digest, doc_id, text_or_empty, row_as_struct
from evenbook.session.scratch import materialize


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Callable[[Column], Column] = lambda text: text,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = digest,
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``keep_id``, ``group_size`` and ``kept``.

    Documents are duplicates if their normalized texts are byte-identical; ``content_hash``
    collisions do not merge groups. Null text is treated as empty, and texts are never truncated.
    Exactly one row per group is kept: the one with the smallest or largest id, according to
    ``keep``. Null ids rank last and ties are broken arbitrarily. Empty input gives empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = normalize(text_or_empty("row.text"))
    hashed_df = docs.select(row_as_struct(), doc_id()).withColumn(
        "digest", content_hash(content)
    )
    duplicate_hashes_df = hashed_df.groupBy("digest").count().filter("count > 1")
    candidates_df, unique_df = split_by_candidate_keys(
        hashed_df, "digest", duplicate_hashes_df
    )
    candidates_df = materialize_with_row_id(candidates_df).withColumn(
        "content", content
    )

    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    canonical_row = F.min(
        F.struct(F.isnull("doc_id"), rank.alias("rank"), "doc_id", "row_no")
    )
    groups_df = candidates_df.groupBy("digest", "content").agg(
        canonical_row.alias("keeper"), F.count("*").alias("group_size")
    )
    # Materialize the groups so adaptive query execution can split skewed partitions in the join.
    marked_df = candidates_df.join(
        materialize(groups_df), ["digest", "content"]
    ).selectExpr(
        "row",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_no = keeper.row_no AS kept",
    )
    return marked_df.union(unique_df.selectExpr("row", "doc_id", "1L", "true"))


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`mark_exact_duplicates`, unchanged."""
    return mark_exact_duplicates(docs, **options).filter("kept").select("row.*")

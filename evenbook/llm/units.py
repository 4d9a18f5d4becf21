"""Count text units, such as words or byte n-grams, and sum their model values per document.

A count-based model grows with its corpus, so it is kept as a table. Joining every occurrence to it
would shuffle the corpus many times over. Instead, a bounded number of the most frequent units is
sent to each task, and only occurrences of the remaining units are joined. The sums are exact
either way.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import to_list_array, chunk_batches
from evenbook.llm.frames import materialize_with_row_id
from evenbook.llm.text import DOCUMENT_KEY_SCHEMA, document_key, text_or_empty
from evenbook.session.scratch import materialize

MAX_COMMON_UNITS = 2**18

_CHUNK_BYTES = 2**20


class UnitSplitter(NamedTuple):
    """A unit's SQL type and a function that splits each text into a non-empty list of units."""

    sql_type: str
    split: Callable[[pa.Array], pa.ListArray]


def count_units(docs: DataFrame, units: UnitSplitter) -> DataFrame:
    """Return a materialized DataFrame of each distinct ``unit`` and its count ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            chunk_counts = units.split(chunk["text"]).values.value_counts()
            yield pa.record_batch(chunk_counts.flatten(), ["unit", "n"])

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, f"unit {units.sql_type}, n long")
    return materialize(partial_counts.groupBy("unit").agg(F.sum("n").alias("n")))


def sum_over_units(
    docs: DataFrame,
    units: UnitSplitter,
    counts: DataFrame,
    add_values: Callable[[DataFrame], DataFrame],
    max_common_units: int = MAX_COMMON_UNITS,
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_units`` and the sum of each value over its units.

    ``add_values`` adds the value columns, as doubles, to a DataFrame with a ``unit`` column.
    """
    common = (
        add_values(_select_most_frequent(counts, max_common_units))
        .toArrow()
        .combine_chunks()
    )
    value_columns = [name for name in common.column_names if name != "unit"]
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    fields = [DOCUMENT_KEY_SCHEMA, "n_units long", f"rare array<{units.sql_type}>"]
    schema = ", ".join([*fields, *(f"{name} double" for name in value_columns)])
    common_sums = materialize_with_row_id(
        texts.mapInArrow(
            partial(_sum_common_units, units, common, value_columns), schema
        )
    )
    rare_sums = (
        add_values(common_sums.select("row_no", F.explode("rare").alias("unit")))
        .groupBy("row_no")
        .agg(
            F.struct(*[F.sum(name).alias(name) for name in value_columns]).alias("rest")
        )
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"rest.{name}")).alias(name)
        for name in value_columns
    ]
    return common_sums.join(rare_sums, "row_no", "left").select(
        "doc", "n_units", *totals
    )


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` top units, using a histogram (at most 1,024 buckets) to avoid a sort."""
    bucketed = counts.withColumn("grade", F.floor(16 * F.log2("n")))
    cutoff_bucket, running_total = -1, 0
    for bucket, size in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        running_total += size
        if running_total > limit:
            cutoff_bucket = bucket
            break
    return bucketed.filter(F.col("grade") > cutoff_bucket).select("unit")


def _sum_common_units(
    units: UnitSplitter,
    common: pa.Table,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Rare units map to a zero sentinel appended after the common units' values.
    values = {name: np.append(common[name].to_numpy(), 0.0) for name in names}
    for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
        doc_units = units.split(chunk["text"])
        offsets = doc_units.offsets.to_numpy().astype(np.int64)
        indices = (
            pc.index_in(doc_units.values, common["unit"])
            .fill_null(len(common))
            .to_numpy()
        )
        rare_positions = np.flatnonzero(indices == len(common))
        sums = {
            name: np.add.reduceat(values[name].take(indices), offsets[:-1])
            for name in names
        }
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_units": np.diff(offsets),
                "rare": to_list_array(
                    doc_units.values.take(rare_positions),
                    np.searchsorted(rare_positions, offsets),
                ),
                **sums,
            }
        )

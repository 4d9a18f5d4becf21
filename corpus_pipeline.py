"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the shared directory, so losing an executor recomputes at most
part of one stage. All stages except the last preserve the input columns. See each operator's
docstring for how it handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from evenbook.llm.exact_dedup import drop_exact_duplicates
from evenbook.llm.language import filter_by_language, train_language_model
from evenbook.llm.near_dedup import drop_near_duplicates
from evenbook.llm.packing import pack_sequences
from evenbook.llm.queries import documents, build_training_mix
from evenbook.llm.text import ascii_lower
from evenbook.session.scratch import temporary_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts it cannot clearly identify.

    Null texts and texts with no letters are dropped. Rows do not need a label to pass the filter.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the smallest id."""
    return drop_exact_duplicates(docs, normalize=ascii_lower)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight.

    A document appears zero, one or two times. Partially sampled ones keep only the selected blocks.
    """
    return build_training_mix(docs).rows(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps(spark) as persist_result:
            docs = persist_result(stage(spark, docs, sf_dir))
    return docs

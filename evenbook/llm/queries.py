"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.llm.exact_dedup import mark_exact_duplicates
from evenbook.llm.language import predict_languages, train_language_model
from evenbook.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from evenbook.llm.near_dedup import cluster_near_duplicates
from evenbook.llm.packing import pack_sequences
from evenbook.llm.ppm import train_ppm
from evenbook.llm.quality import evaluate_quality
from evenbook.llm.repeats import remove_repeated_substrings
from evenbook.llm.site_templates import extract_main_text
from evenbook.llm.text import ascii_lower, text_or_empty
from evenbook.llm.token_store import write_token_store
from evenbook.llm.unigram import train_unigram_model
from evenbook.session.scratch import new_scratch_path
from evenbook.sources.ledgers import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def build_training_mix(docs: DataFrame) -> Mixture:
    """Build a mix of 1.5x the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), scale=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(documents(spark, data_dir)).usage()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = predict_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(documents(spark, data_dir)).drop("digest")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether they are typical for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(documents(spark, data_dir))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "broken_rules")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write the corpus as token ids, and read back each document's offset and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = documents(spark, data_dir)
    store_dir = new_scratch_path(spark, "tokens")
    stored = write_token_store(
        docs, store_dir, tokenizer_path, EOS_TOKEN_ID, by_word=True
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in packed training sequences of 512 to 8,192 tokens."""
    return pack_sequences(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with PPM and unigram models, holding out a seventh from training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    train_docs = docs.filter(~held_out)
    baseline = train_unigram_model(train_docs)
    unigram_scores = (
        baseline.score(docs)
        .withColumnRenamed("score", "base_score")
        .dropDuplicates(["doc"])
    )
    scores = train_ppm(train_docs).score(docs).join(unigram_scores, "doc")
    return scores.withColumn("doc_id", F.col("doc.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of repeated 200-byte substrings and summarize each document."""
    return remove_repeated_substrings(
        documents(spark, data_dir), 200, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each as kept."""
    marked = mark_exact_duplicates(
        documents(spark, data_dir), normalize=ascii_lower, keep="largest"
    )
    checksum = F.sha2(ascii_lower(text_or_empty("row.text")), 256).alias("text_sha256")
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", checksum)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id's CRC32 assigns a document to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenbook.llm import quantile_sketch, queries, sql
from evenbook.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    doc,
    make_docs_df,
    make_docs_from_texts,
    edge_case_rows,
    preserves_columns,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import collect_row_counts, get_executed_plan, create_df


def test_text_metrics_match_sql(spark, corpus_dir):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    expected = Counter(run_sql(corpus_dir, sql.TEXT_MEASURES))
    assert collect_row_counts(quality_df.drop("kept", "broken_rules")) == expected
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_text_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    texts = [
        f"{eight_words} x {eight_words} y",
        "w " * 9,
        "w " * 8,
        "é#\n \né#\n \né# \né#",
        None,
    ]
    metrics_df = compute_text_metrics(make_docs_from_texts(spark, texts))
    actual_df = metrics_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (18, 18, 0, 0, 16),
        (9, 9, 0, 0, 9),
        (8, 8, 0, 0, 0),
        (4, 8, 4, 2, 0),
        (0, 0, 0, 0, 0),
    ]
    assert "Python" not in get_executed_plan(metrics_df)


def test_quality_thresholds_adapt_to_source(spark):
    rng = random.Random(1)

    def generate_markup() -> str:
        return " ".join(f"<{word}>" for word in generate_text(rng, 50).split())

    rows = [doc(doc_id, generate_text(rng, 50), source="news") for doc_id in range(240)]
    rows += [
        doc(doc_id, generate_markup(), source="forum") for doc_id in range(300, 360)
    ]
    markup_text = generate_markup()
    rows += [
        doc(900, markup_text, source="forum"),
        doc(901, markup_text, source="news"),
    ]
    rows += [doc(902, markup_text, source=None), doc(903, markup_text, None, None)]
    rejected_rows = (
        evaluate_quality(make_docs_df(spark, rows)).filter("NOT kept").collect()
    )
    assert {row.doc_id for row in rejected_rows} == {901, 902, 903}
    assert all("symbols" in row.broken_rules for row in rejected_rows)


def test_quality_results_agree_with_sample_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    quality_df = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    confusion = collect_row_counts(
        quality_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(1).lognormal(0, 4, 2_000)]
    )
    values_df = create_df(
        spark, "part int, x double", [(i % 7, x) for i, x in enumerate(values)]
    )
    sketches_df = quantile_sketch.sketch(values_df, ["part"], F.col("x")).withColumn(
        "all", F.lit(1)
    )
    quantiles = {"a": 0.0, "b": 0.1, "c": 0.5, "d": 0.99, "e": 1.0}
    estimated = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches_df, ["all"]), ["all"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert estimated[1:] == pytest.approx(
        (2_300, *exact), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_quality_filter_preserves_columns(spark):
    docs_df = with_clashing_columns(make_docs_df(spark, edge_case_rows()))
    filtered_df = drop_low_quality(docs_df)
    assert preserves_columns(filtered_df, docs_df) and filtered_df.count() == 7


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_docs_df(spark, [])).count() == 0

"""Quality rules whose thresholds adapt to each language and source.

German words are longer than French ones, and a programming forum has more symbols than a
newspaper, so no fixed threshold suits them all. Each signal is sketched per language and source,
and a document fails if it is an interquartile range (IQR) outlier in that peer group. Unlike a
percentile cutoff, this drops nothing from a clean source. Metrics are computed map-side, so the
text is never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm import quantile_sketch
from evenbook.llm.text import (
    WORD_PATTERN,
    doc_id,
    let,
    text_or_empty,
    row_as_struct,
    words,
)
from evenbook.session.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"


class QualityRule(NamedTuple):
    """A quality signal as a SQL expression over the text metrics, with a floor for its IQR."""

    name: str
    signal: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.08),
)


def evaluate_quality(docs: DataFrame, **options) -> DataFrame:
    """Return each document's :func:`compute_text_metrics` metrics, ``broken_rules`` and ``kept``.

    A document is kept unless it is ``base_failed`` or violates a rule. Null and empty texts have no
    words and fail; long texts are not truncated. A null language or source forms its own group.
    Duplicate rows count separately and get the same result. Values equal to a threshold pass.
    Empty input produces an empty result. ``options`` are forwarded to :func:`fit_thresholds`.
    """
    return _fit_and_apply_thresholds(compute_text_metrics(docs).drop("row"), **options)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows that :func:`evaluate_quality` marks as kept, unchanged."""
    return (
        _fit_and_apply_thresholds(compute_text_metrics(docs), **options)
        .filter("kept")
        .select("row.*")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Count the words, word characters, symbols, lines and repetitions in each text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those equal to an earlier line.
    ``n_repeat_words`` counts words covered by a repeated word 8-gram. ``base_failed`` flags texts
    that are too short or too repetitive to compare against their ``peers``.
    """
    text = text_or_empty()
    tokenized = docs.select(
        row_as_struct(),
        doc_id(),
        F.expr("struct(string(lang) AS lang, string(source) AS source) AS peers"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
    )
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metrics = tokenized.select(
        "row",
        "doc_id",
        "peers",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(failure_condition))


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per language, source and rule, excluding ``base_failed`` texts."""
    signals = [
        F.struct(F.lit(rule.name), F.expr(rule.signal).cast("double")) for rule in rules
    ]
    values = metrics.filter("NOT base_failed").select(
        "peers.*", F.inline(F.array(*signals)).alias("rule", "value")
    )
    return quantile_sketch.sketch(values, ["lang", "source", "rule"], F.col("value"))


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    iqr_multiplier: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Compute ``limits`` per ``peers`` group: a map from rule to ``low`` and ``high`` thresholds.

    The thresholds lie ``iqr_multiplier`` IQRs outside the quartiles. Groups with fewer than
    ``min_peers`` texts fall back to the merged sketch for their language, then for the corpus.
    ``sketches`` may be a union of sketches from several runs.
    """

    def estimate_quartiles(name: str, *group_keys: str) -> DataFrame:
        keys = [*group_keys, "rule"]
        merged = quantile_sketch.merge(sketches, keys)
        quartiles = quantile_sketch.estimate_quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles.select(*keys, F.struct("n", "lower", "upper").alias(name))

    language_key = F.struct("lang", "rule").alias("in_language")
    language_quartiles = estimate_quartiles("language", "lang").select(
        language_key, "language"
    )
    fallback_expr = f"""CASE WHEN own.n >= {min_peers} THEN own
        WHEN language.n >= {min_peers} THEN language ELSE corpus END"""
    baselines = (
        estimate_quartiles("own", "lang", "source")
        .select("*", language_key)
        .join(language_quartiles, "in_language")
        .join(F.broadcast(estimate_quartiles("corpus")), "rule")
        .withColumn("usual", F.expr(fallback_expr))
    )
    min_spreads = F.create_map(
        *[F.lit(part) for rule in rules for part in (rule.name, rule.min_spread)]
    )
    lower = F.col("usual.lower")
    upper = F.col("usual.upper")
    margin = iqr_multiplier * F.greatest(upper - lower, min_spreads[F.col("rule")])
    limits = F.struct((lower - margin).alias("low"), (upper + margin).alias("high"))
    return baselines.groupBy(F.struct("lang", "source").alias("peers")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", limits))).alias("limits")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``broken_rules`` and ``kept``. Peer groups without thresholds pass every rule."""

    def flag_violation(rule: QualityRule) -> Column:
        signal = F.expr(rule.signal)
        limits = F.col("limits")[rule.name]
        too_low = F.lit(rule.two_sided) & (signal < limits["low"])
        return F.when(too_low | (signal > limits["high"]), F.lit(rule.name))

    return (
        metrics.join(thresholds, "peers", "left")
        .withColumn(
            "broken_rules", F.array_compact(F.array(*map(flag_violation, rules)))
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("peers", "limits")
    )


def _fit_and_apply_thresholds(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES, **options
) -> DataFrame:
    metrics = materialize(metrics)
    sketches = materialize(sketch_signals(metrics, rules))
    # Materialize the thresholds so Spark knows their size and can either broadcast them or split
    # skewed peer groups.
    thresholds = materialize(fit_thresholds(sketches, rules, **options))
    return apply_thresholds(metrics, thresholds, rules)


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by a repeated n-gram. Most texts have none and skip the sort."""
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (REPEAT_WINDOW - 1)),
        lambda start: F.concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW)),
    )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed), _find_repeat_starts)
        has_repeat = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(has_repeat, let(starts, _count_covered_words)).otherwise(0)

    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(ngrams, count_from_ngrams)
    ).otherwise(0)


def _find_repeat_starts(ordered: Column) -> Column:
    def equals_neighbour(item: Column, i: Column) -> Column:
        prev_item = F.get(ordered, i - 1)
        next_item = F.get(ordered, i + 1)
        return (item["window"] == prev_item["window"]) | (
            item["window"] == next_item["window"]
        )

    return F.sort_array(F.filter(ordered, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

"""Language identification by sparse multinomial logistic regression on character n-grams.

Weights are trained with FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them
at exactly zero. Shards are trained in parallel and their optimizer states are averaged after each
epoch. Probabilities are then calibrated by temperature scaling on a holdout set. The model has a
fixed number of parameters per language, regardless of corpus size.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import chunk_batches
from evenbook.llm.char_ngrams import (
    NUM_FEATURES,
    CHUNK_BYTES,
    SparseRows,
    compute_idf,
    compute_tf_idf,
)
from evenbook.llm.frames import with_start_offset
from evenbook.llm.text import doc_id, text_or_empty, row_as_struct
from evenbook.session.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_EXAMPLES_PER_SHARD = 2_000
_EXAMPLES_PER_STEP = 8
_CALIBRATION_STRIDE = 5
_MIN_CALIBRATION_EXAMPLES = 20
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic net regularization.

    The per-weight learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` sums squared gradients.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients (``z``) and squared gradients (``n``)."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, state: np.ndarray, vectors: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place from one mini-batch, for only the features present in it."""
        active_features, column = np.unique(vectors.feature, return_inverse=True)
        inputs = np.zeros((len(labels), len(active_features)), np.float32)
        inputs[vectors.row, column] = vectors.value
        z, n = active_state = state[:, active_features]
        weights = self.weights(active_state)
        errors = np.exp(_log_softmax(inputs @ weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = inputs.T @ errors
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, active_features] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per feature and one column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        chunks = chunk_batches([pa.record_batch({"text": texts})], "text", CHUNK_BYTES)
        chunk_logits = [
            compute_tf_idf(chunk["text"], self.idf).times(self.weights)
            for chunk in chunks
        ]
        return np.concatenate(chunk_logits, dtype=np.float64)

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its probability (``score``)."""
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return unknown

        @F.arrow_udf("lang_pred string, score double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
            predictions = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, probs.max(axis=1)], ["lang_pred", "score"]
            )

        return F.when(text.rlike(_LETTER_PATTERN), predict_batch(text)).otherwise(
            unknown
        )


def train_language_model(
    docs: DataFrame,
    *,
    examples_per_language: int = 4_000,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on documents with a ``lang`` label and at least one letter in ``text``.

    IDF is computed over all such documents. Weights and temperature are fitted on at most
    ``examples_per_language`` distinct texts per language, sampled by hash, so duplicates count
    once. With too few calibration examples, the temperature stays at 1. With no examples at all,
    the model has no languages. Every task holds the weights in memory (1 MB per language), so more
    than :data:`MAX_LANGUAGES` labels raise ``ValueError``.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), _valid_text().alias("text"))
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    languages, examples_df = _sample_per_language(labelled_df, examples_per_language)
    idf = compute_idf(labelled_df)
    state = np.zeros((2, NUM_FEATURES, len(languages)), np.float32)
    if not languages:
        return LanguageModel((), idf, ftrl.weights(state))

    is_holdout = F.col("number") % _CALIBRATION_STRIDE == 0
    num_shards = math.ceil(
        examples_df.filter(~is_holdout).count() / _EXAMPLES_PER_SHARD
    )
    for epoch in range(epochs):
        train_df = examples_df.filter(~is_holdout).withColumn(
            "turn", F.xxhash64(F.lit(epoch), "text")
        )
        deltas = (
            train_df.withColumn("shard", F.pmod("turn", F.lit(num_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _train_shard(ftrl, idf, state, shard),
                "cell long, change float",
            )
            .groupBy("cell")
            .agg((F.sum("change") / num_shards).alias("change"))
            .toArrow()
        )
        state.flat[deltas["cell"].to_numpy()] += deltas["change"].to_numpy()
    model = LanguageModel(tuple(languages), idf, ftrl.weights(state))
    return _calibrate_temperature(model, examples_df.filter(is_holdout))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    Text that is null, empty or has no letters gets ``und`` with score 0, as does all text if the
    model has no languages. Ties go to the language that sorts first by code point. Duplicate rows
    get the same prediction, and empty input gives empty output.
    """
    predictions_df = docs.select(doc_id(), model.predict(_valid_text()).alias("guess"))
    return predictions_df.select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``wanted``, if given.

    Rows are returned unchanged. Texts with no letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_valid_text().rlike(_LETTER_PATTERN))
    predictions_df = docs.select(
        row_as_struct(), model.predict(_valid_text()).alias("guess")
    )
    is_wanted = F.col("guess.lang_pred").isin(
        *(model.languages if wanted is None else wanted)
    )
    return predictions_df.filter(
        is_wanted & (F.col("guess.score") >= min_score)
    ).select("row.*")


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _sample_per_language(
    labelled_df: DataFrame, limit: int
) -> tuple[list[str], DataFrame]:
    """Sample up to ``limit`` distinct texts per language, taking those with the smallest hashes.

    Returns the languages and a DataFrame of ``text``, ``label`` and ``number`` (rank within the
    language). Ranking uses only the hashes, and at most ``limit`` per language are broadcast.
    """
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    distinct_hashes_df = materialize(hashed_df.select("lang", "draw").distinct())
    counts = dict(
        sorted(distinct_hashes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"A model has at most {MAX_LANGUAGES} languages, but lang has more values"
        )
    label = (
        F.array_position(F.lit(list(counts)).cast("array<string>"), F.col("lang")) - 1
    )
    language_offsets = F.lit([0, *accumulate(counts.values())])
    rank = F.col("start") + 1 - F.get(language_offsets, label.cast("int"))
    ranked_df = with_start_offset(distinct_hashes_df, ["lang", "draw"], F.lit(1))
    sampled_df = ranked_df.withColumns({"label": label, "number": rank}).filter(
        F.col("number") <= limit
    )
    examples_df = hashed_df.join(F.broadcast(sampled_df), ["lang", "draw"]).select(
        "text", "label", "number"
    )
    return list(counts), materialize(examples_df.distinct())


def _train_shard(
    ftrl: Ftrl, idf: np.ndarray, start: np.ndarray, shard: pa.Table
) -> pa.Table:
    """Train for one pass over a shard and return the sparse optimizer state delta from ``start``."""
    state = start.copy()
    shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
    for batch in shard.to_batches(_EXAMPLES_PER_STEP):
        ftrl.step(state, compute_tf_idf(batch["text"], idf), batch["label"].to_numpy())
    indices = np.flatnonzero(state != start)
    return pa.table(
        {"cell": indices, "change": state.flat[indices] - start.flat[indices]}
    )


def _calibrate_temperature(
    model: LanguageModel, holdout_df: DataFrame
) -> LanguageModel:
    """Return the model with the temperature that minimizes cross-entropy on the holdout set."""
    count = holdout_df.count()
    if count < _MIN_CALIBRATION_EXAMPLES:
        return model
    # Smooth the labels, as in Platt scaling, so perfect accuracy does not drive the temperature to 0.
    losses_df = holdout_df.mapInArrow(
        partial(_compute_calibration_losses, model, 1 / (count + 2)),
        "t double, loss double",
    )
    best = (
        losses_df.groupBy("t")
        .agg(F.sum("loss").alias("loss"))
        .orderBy("loss", "t")
        .first()
    )
    return replace(model, temperature=best.t)


def _compute_calibration_losses(
    model: LanguageModel, doubt: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = model.logits(batch["text"])
        targets = np.full_like(logits, doubt / len(model.languages))
        targets[np.arange(len(batch)), batch["label"].to_numpy()] += 1 - doubt
        losses = [-(targets * _log_softmax(logits / t)).sum() for t in _TEMPERATURES]
        yield pa.record_batch({"t": _TEMPERATURES, "loss": losses})


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))

"""A unigram model with add-one smoothing, used as the baseline for other language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.llm.arrays import to_list_array, split_words
from evenbook.llm.units import (
    MAX_COMMON_UNITS,
    UnitSplitter,
    count_units,
    sum_over_units,
)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty string as the end token."""
    words = split_words(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy()
    end_token_index = len(words.values)
    indices = np.insert(np.arange(end_token_index), offsets[1:], end_token_index)
    tokens = pa.concat_arrays([words.values, pa.array([""])]).take(indices)
    return to_list_array(tokens, offsets + np.arange(len(offsets)))


_TOKEN_SPLITTER = UnitSplitter("string", _tokenize)


@dataclass(frozen=True)
class UnigramModel:
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(
        self, docs: DataFrame, max_common_units: int = MAX_COMMON_UNITS
    ) -> DataFrame:
        """Return each row's ``doc`` key, ``n_tokens``, ``n_known`` and log10 probability ``score``.

        A null or empty text yields only the end token. All out-of-vocabulary words share one
        pseudocount.
        """

        def add_token_scores(tokens: DataFrame) -> DataFrame:
            probability = (F.zeroifnull("n") + 1) / (
                self.n_tokens + self.n_distinct + 1
            )
            values = {
                "score": F.log10(probability),
                "known": F.col("n").isNotNull().cast("double"),
            }
            return (
                tokens.join(self.counts, "unit", "left").withColumns(values).drop("n")
            )

        sums = sum_over_units(
            docs, _TOKEN_SPLITTER, self.counts, add_token_scores, max_common_units
        )
        return sums.selectExpr(
            "doc", "n_units AS n_tokens", "bigint(known) AS n_known", "score"
        )


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Train a unigram model by counting the tokens of all texts."""
    counts = count_units(docs, _TOKEN_SPLITTER)
    return UnigramModel(
        counts, *counts.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
    )

"""Predict whether a left entry will fail the exact-match pass, using only left-side features."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.functions import cards
from evenbook.functions.times import recording_delay_days
from evenbook.learning.models import fit_binary_classifier, with_probability
from evenbook.operators.skew import salted_lookup_join
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import CANONICAL_COLUMNS, EXACT_KEY

DETAIL_COLUMNS = ("recorded_at", "channel")

_NUM_HASHED_FEATURES = 4096
# Pseudo-counts of breaks and matched entries, used to smooth each card's break odds.
_PRIOR_BREAKS, _PRIOR_CLEAN = 2, 4


def with_break_label(left: DataFrame, right: DataFrame) -> DataFrame:
    """Label left entries with ``broke``: true if no right row has their card, date and amount."""
    right_keys = right.select(*EXACT_KEY, F.lit(False).alias("broke")).distinct()
    joined = salted_lookup_join(
        left.select(*CANONICAL_COLUMNS, *DETAIL_COLUMNS), right_keys, EXACT_KEY, "left"
    )
    return materialize(joined.fillna(True, "broke").distinct())


@dataclass(frozen=True)
class BreakRisk:
    """Logistic regression on entry features, including the card's break odds in training data."""

    regression: PipelineModel
    card_records: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "BreakRisk":
        """Fit the model on entries labelled with ``broke``."""
        is_break = F.col("broke")
        card_stats = materialize(
            history.groupBy("card").agg(
                F.count_if(is_break).alias("breaks"),
                F.count_if(~is_break).alias("clean"),
            )
        )
        # Exclude each entry's own label from its card's counts to avoid target leakage.
        leave_one_out = salted_lookup_join(
            history, card_stats, ["card"], "left"
        ).withColumns(
            {
                "breaks": F.expr("breaks - int(broke)"),
                "clean": F.expr("clean - int(NOT broke)"),
            }
        )
        return cls(
            fit_binary_classifier(
                _with_features(leave_one_out).withColumn("label", is_break)
            ),
            card_stats,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``risk`` column with each entry's predicted break probability."""
        features_df = _with_features(
            salted_lookup_join(df, self.card_records, ["card"], "left")
        )
        return with_probability(self.regression, features_df, "risk").select(
            *df.columns, "risk"
        )


def _with_features(df: DataFrame) -> DataFrame:
    odds = (F.zeroifnull("breaks") + _PRIOR_BREAKS) / (
        F.zeroifnull("clean") + _PRIOR_CLEAN
    )
    features = {
        "card_log_odds": F.ln(odds),
        "card_is_full": cards.is_full("card"),
        "card_is_blank": F.col("card") == "",
        "has_reissued": cards.is_present("reissued"),
        "has_guarantor": cards.is_present("guarantor"),
        "amount_sign": F.signum("amount").cast("string"),
        "amount_size": F.log1p(F.abs("amount")),
        "recorded_hour": F.hour("recorded_at").cast("string"),
        "date_is_stray": ~recording_delay_days().between(0, 30),
    }
    hasher = FeatureHasher(
        inputCols=[*features, "channel"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(features))

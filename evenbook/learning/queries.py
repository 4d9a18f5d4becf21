"""Entry points for the machine learning jobs, each run against a data directory."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenbook.learning import break_risk, features, from_verdicts, linkage
from evenbook.learning.models import with_probability
from evenbook.learning.suggestions import MatchRates, unmatched_entries
from evenbook.period import LAST_DATE
from evenbook.session.concurrent import run_concurrently
from evenbook.session.scratch import new_scratch_path
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    LEFT,
    RIGHT,
    read_ledgers,
    read_pools,
    read_table,
)
from evenbook.sources.reviews import REVIEWS_TABLE

DAY_AFTER_LAST_DATE = LAST_DATE + timedelta(1)
WEEKEND_START = LAST_DATE - timedelta(1)

logger = logging.getLogger(__name__)


def learn_pair_score(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DAY_AFTER_LAST_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict the match probability of the remaining pairs.

    The model is saved to ``model_dir``, which must not exist yet, for use by :func:`score_reviews`.
    """
    train_df, test_df = _load_train_test_reviews(spark, data_dir, cutoff)
    model = from_verdicts.fit_pair_model(train_df)
    model_dir = model_dir or new_scratch_path(spark, "pair-model")
    model.save(model_dir)
    logger.info("The model is saved in %s", model_dir)
    return with_probability(model, test_df, "score").select("review_id", "score")


def score_reviews(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    cutoff: date = DAY_AFTER_LAST_DATE,
) -> DataFrame:
    """Score pairs reviewed on or after ``cutoff`` with a model saved by :func:`learn_pair_score`."""
    _, test_df = _load_train_test_reviews(spark, data_dir, cutoff)
    scored_df = with_probability(PipelineModel.load(model_dir), test_df, "score")
    return scored_df.select("review_id", "score")


def learn_break_reason(
    spark: SparkSession, data_dir: str, cutoff: date = DAY_AFTER_LAST_DATE
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict break reasons for matches confirmed since."""
    train_df, test_df = _load_train_test_reviews(spark, data_dir, cutoff)
    model = from_verdicts.fit_reason_model(train_df)
    return model.transform(test_df.filter("is_match")).select(
        "review_id", "predicted_reason"
    )


def suggest_matches(
    spark: SparkSession, data_dir: str, cutoff: date = DAY_AFTER_LAST_DATE
) -> DataFrame:
    """Suggest up to three right entries per unmatched left entry, using reviews before ``cutoff``."""
    ledgers = read_ledgers(spark, data_dir, BOTH_SIDES, features.DETAILS)
    reviews_df = read_table(spark, data_dir, REVIEWS_TABLE).filter(
        _is_reviewed_before(cutoff)
    )
    steps = [
        partial(
            MatchRates.fit, from_verdicts.join_reviews_to_entries(reviews_df, ledgers)
        ),
        partial(unmatched_entries, ledgers),
    ]
    rates, unmatched_df = run_concurrently(spark, steps)
    return rates.suggest(unmatched_df)


def learn_break_risk(
    spark: SparkSession, data_dir: str, cutoff: date = WEEKEND_START
) -> DataFrame:
    """Return the predicted break risk and actual outcome of left entries dated from ``cutoff`` on."""
    left_df = read_ledgers(spark, data_dir, [LEFT], break_risk.DETAIL_COLUMNS)
    labelled_df = break_risk.with_break_label(
        left_df, read_ledgers(spark, data_dir, [RIGHT])
    )
    is_train = F.col("business_date") < cutoff
    model = break_risk.BreakRisk.fit(labelled_df.filter(is_train))
    return model.score(labelled_df.filter(~is_train)).select("id", "broke", "risk")


def link_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised record linkage on the open pools and return links with their probabilities."""
    return linkage.link(read_pools(spark, data_dir))


def _load_train_test_reviews(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    ledgers = read_ledgers(spark, data_dir, BOTH_SIDES, features.DETAILS)
    features_df = from_verdicts.build_review_features(
        read_table(spark, data_dir, REVIEWS_TABLE), ledgers
    )
    return features_df.filter(_is_reviewed_before(cutoff)), features_df.filter(
        ~_is_reviewed_before(cutoff)
    )


def _is_reviewed_before(cutoff: date) -> Column:
    return F.to_date("reviewed_at") < cutoff

"""Classifiers trained on analyst reviews to predict if two entries match and why they differ."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenbook.learning.features import (
    PAIR_FEATURES,
    with_entry_features,
    build_feature_vector,
)
from evenbook.learning.models import fit_multiclass_classifier, fit_binary_classifier
from evenbook.session.scratch import materialize
from evenbook.sources.reviews import filter_reviewed_rows, join_pair_entries


def join_reviews_to_entries(reviews: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Add entry features as ``left`` and ``right`` structs, dropping reviews of unknown entries."""
    return join_pair_entries(
        reviews, with_entry_features(filter_reviewed_rows(ledgers, reviews).distinct())
    )


def build_review_features(reviews: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Add a ``features`` vector to each review, dropping reviews of unknown entries."""
    pairs = join_reviews_to_entries(reviews, ledgers)
    return materialize(
        pairs.select(*reviews.columns, build_feature_vector(PAIR_FEATURES))
    )


def fit_pair_model(features_df: DataFrame) -> PipelineModel:
    """Fit a model on labelled reviews to predict the probability that a pair is one payment."""
    return fit_binary_classifier(
        features_df.select("features", F.col("is_match").alias("label")).dropna()
    )


def fit_reason_model(features_df: DataFrame) -> PipelineModel:
    """Fit a ``predicted_reason`` classifier on confirmed matches that have a reason."""
    examples = features_df.filter("is_match").select(
        "features", F.col("reason").alias("label")
    )
    return fit_multiclass_classifier(examples.dropna(), "predicted_reason")

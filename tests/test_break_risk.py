"""Tests for break risk scoring in a reused SparkSession."""

from evenbook.learning.queries import learn_break_risk


def test_scores_break_risk_in_session_with_prior_observation(
    observing_session, tangled_dir
):
    risk_scores = learn_break_risk(observing_session, tangled_dir).toPandas().risk
    assert risk_scores.between(0, 1).all() and risk_scores.nunique() > 1

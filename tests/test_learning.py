"""Tests for model accuracy on held-out data and robustness to dirty or missing data."""

import math
import random
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from evenbook.learning import features, linkage, queries, suggestions
from evenbook.learning.views import falling_rates
from evenbook.sources.ledgers import (
    BOTH_SIDES,
    LEFT,
    RIGHT,
    read_ledgers,
    read_pools,
    read_table,
)
from evenbook.sources.reviews import REVIEWS_TABLE
from evenbook.sources.sql import build_query
from tests.support import collect_row_counts, row, run_sql, create_stacked_df

BEFORE_ALL_REVIEWS = date(1800, 1, 1)
OPEN_ENTRIES_SQL = """
    inexact AS (
        SELECT ledger, id, business_date FROM ledger_entries own WHERE ledger <> 'third'
        AND NOT EXISTS (
            FROM ledger_rows WHERE ledger NOT IN (own.ledger, 'third') AND card = own.card
            AND business_date = own.business_date AND amount = own.amount))"""


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def join_reviews(spark, data_dir, result_df):
    return result_df.join(
        read_table(spark, data_dir, REVIEWS_TABLE), "review_id"
    ).toPandas()


def sides(entries_df) -> list[list]:
    entries = entries_df.collect()
    return [
        [entry for entry in entries if entry.ledger == ledger] for ledger in BOTH_SIDES
    ]


def fields_match(left, right, *fields) -> bool:
    return all(
        left[field] is not None and left[field] == right[field] for field in fields
    )


def open_entries(data_dir) -> set:
    return set(
        run_sql(
            data_dir, build_query(OPEN_ENTRIES_SQL, "SELECT ledger, id FROM inexact")
        )[1]
    )


def test_pair_scores_meet_holdout_auc_and_saved_model_reproduces_them(
    spark, medium_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scores_df = queries.learn_pair_score(spark, medium_dir, model_dir=model_dir)
    scored_pdf = join_reviews(spark, medium_dir, scores_df)
    labeled_pdf = scored_pdf.dropna(subset="is_match")
    assert scored_pdf.reviewed_at.min().date() >= queries.DAY_AFTER_LAST_DATE
    assert scored_pdf.score.between(0, 1).all() and len(labeled_pdf) >= 300
    assert compute_roc_auc(labeled_pdf.score, labeled_pdf.is_match.astype(bool)) >= 0.92
    assert collect_row_counts(
        queries.score_reviews(spark, medium_dir, model_dir)
    ) == collect_row_counts(scores_df)


def test_pair_scoring_works_in_session_with_observed_query(
    observing_session, tangled_dir
):
    scores = queries.learn_pair_score(observing_session, tangled_dir).toPandas().score
    assert scores.between(0, 1).all() and scores.nunique() > 1


def test_break_reason_meets_holdout_accuracy(spark, medium_dir):
    predictions_pdf = join_reviews(
        spark, medium_dir, queries.learn_break_reason(spark, medium_dir)
    )
    labeled_pdf = predictions_pdf.dropna(subset="reason")
    assert predictions_pdf.predicted_reason.notna().all() and len(labeled_pdf) >= 100
    assert (labeled_pdf.predicted_reason == labeled_pdf.reason).mean() >= 0.85


def test_break_risk_meets_holdout_auc_and_is_calibrated(spark, medium_dir):
    scored_pdf = queries.learn_break_risk(spark, medium_dir).toPandas()
    unmatched_ids = {
        entry_id for ledger, entry_id in open_entries(medium_dir) if ledger == LEFT
    }
    assert scored_pdf.id.is_unique and len(scored_pdf) >= 1000
    assert (scored_pdf.broke == scored_pdf.id.isin(unmatched_ids)).all()
    assert compute_roc_auc(scored_pdf.risk, scored_pdf.broke) >= 0.74
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.broke.mean(), abs=0.05)


def test_suggestions_meet_holdout_recall(spark, medium_dir):
    suggestions_pdf = (
        queries.suggest_matches(spark, medium_dir).orderBy("place").toPandas()
    )
    pairs = set(zip(suggestions_pdf.left_id, suggestions_pdf.right_id))
    open_keys = open_entries(medium_dir)

    def is_open_pair(pair) -> bool:
        return {(LEFT, pair[0]), (RIGHT, pair[1])} <= open_keys

    assert len(pairs) == len(suggestions_pdf) and all(map(is_open_pair, pairs))
    for _, group in suggestions_pdf.groupby("left_id"):
        assert (
            list(group.place) == [1, 2, 3][: len(group)]
            and group.score.is_monotonic_decreasing
        )
    holdout_filter = f"is_match AND reviewed_at >= DATE '{queries.DAY_AFTER_LAST_DATE}'"
    _, confirmed = run_sql(
        medium_dir, f"SELECT left_id, right_id FROM pair_reviews WHERE {holdout_filter}"
    )
    confirmed = set(filter(is_open_pair, confirmed))
    assert len(confirmed) >= 100 and len(confirmed & pairs) >= 0.75 * len(confirmed)


def test_suggestions_match_brute_force_top_scores(spark, tangled_dir, either_route):
    num_buckets = suggestions.NUM_LAG_BUCKETS
    rates = np.sort(
        np.random.default_rng(0).random(
            (len(suggestions.BLOCKING_RULES), 2, num_buckets)
        )
    )[..., ::-1]
    ledgers_df = read_ledgers(spark, tangled_dir, BOTH_SIDES, features.DETAILS)
    unmatched_df = suggestions.unmatched_entries(ledgers_df)

    def score_pair(left, right) -> float:
        lag = right.moment - left.moment
        bucket = min(int(math.log2(1 + abs(lag) / 60e6)), num_buckets - 1)
        rule_ids = [
            rule_id
            for rule_id, fields in suggestions.BLOCKING_RULES.items()
            if fields_match(left, right, *fields)
        ]
        return max(rates[rule_ids, int(lag >= 0), bucket], default=0)

    expected = Counter()
    left_rows, right_rows = sides(unmatched_df)
    for left in left_rows:
        top_scores = sorted(
            filter(None, (score_pair(left, right) for right in right_rows)),
            reverse=True,
        )[:3]
        expected.update(
            (left.id, rank, score) for rank, score in enumerate(top_scores, 1)
        )
    suggestions_df = suggestions.MatchRates(rates.ravel().tolist()).suggest(
        unmatched_df
    )
    assert (
        expected
        and collect_row_counts(suggestions_df, "left_id", "place", "score") == expected
    )


def test_falling_rates_pools_adjacent_violators():
    rates = falling_rates(np.array([9, 1, 9, 2, 0]), np.array([10, 10, 10, 20, 1]))
    assert rates.tolist() == [0.9, 0.5, 0.5, 0.1, 0]


def compute_comparison_patterns(
    pools_df,
) -> dict[tuple[int, int], tuple[int, int, int]]:
    left_rows, right_rows = sides(features.with_fuzzy_keys(pools_df.distinct()))
    key_counts = Counter(
        (field, entry[field])
        for entry in left_rows + right_rows
        for field in ("ends", "magnitude")
    )

    def get_comparison_level(left, right, exact_key, fuzzy_key) -> int:
        if not fields_match(left, right, fuzzy_key):
            return 4
        return (not fields_match(left, right, exact_key)) + 2 * (
            key_counts[fuzzy_key, left[fuzzy_key]] >= 20
        )

    patterns = {}
    for left, right in product(left_rows, right_rows):
        days_apart = abs((left.business_date - right.business_date).days)
        card_level = get_comparison_level(left, right, "digits", "ends")
        amount_level = get_comparison_level(left, right, "amount", "magnitude")
        patterns[left.id, right.id] = (
            card_level,
            amount_level,
            (days_apart > 0) + (days_apart > 3),
        )
    return patterns


def test_pattern_counts_match_brute_force_comparison(spark, tangled_dir):
    pools_df = read_pools(spark, tangled_dir)
    expected = np.zeros((5, 5, 3))
    for pattern in compute_comparison_patterns(pools_df).values():
        expected[pattern] += 1
    assert (
        linkage.count_patterns(linkage.assign_linkage_blocks(pools_df)) == expected
    ).all()


def test_linkage_is_maximal_and_links_all_identical_entries(spark, small_dir):
    # The card number is synthetic.
    identical_rows = [
        row(ledger, -n, "4000123412349876", 77.13)
        for ledger in BOTH_SIDES
        for n in range(1, 6)
    ]
    pools_df = read_pools(spark, small_dir).union(
        create_stacked_df(spark, *identical_rows)
    )
    weights = linkage.estimate_match_weights(
        linkage.count_patterns(linkage.assign_linkage_blocks(pools_df))
    )
    links = {
        (link.left_id, link.right_id): link.probability
        for link in linkage.link(pools_df).collect()
    }
    left_ids, right_ids = map(set, zip(*links))
    assert len(left_ids) == len(right_ids) == len(links) and {
        (-n, -n) for n in range(1, 6)
    } <= set(links)
    for (left_id, right_id), pattern in compute_comparison_patterns(pools_df).items():
        log2_odds = weights.prior + sum(
            field_weights[level]
            for field_weights, level in zip(weights.by_field.values(), pattern)
        )
        assert log2_odds < 0 or left_id in left_ids or right_id in right_ids
        if (left_id, right_id) in links:
            assert links[left_id, right_id] == pytest.approx(1 / (1 + 2**-log2_odds))


def test_linkage_finds_true_matches_among_unrelated_entries(spark):
    # The card numbers are synthetic. The first 300 entries on each side are true matches.
    rng = random.Random(0)

    def generate_payment() -> tuple:
        card = str(rng.randrange(10**15, 10**16))
        return card, rng.randrange(500, 90_000), -rng.randrange(300)

    rows = []
    for entry_id in range(600):
        card, amount, day = generate_payment()
        noisy_variants = [
            (card, amount, day + 1),
            (f"TC{card[:8]}-{card[8:]}", amount, day),
            (f"{card[:6]}******{card[12:]}", amount, day),
            (card[:15] + str(9 - int(card[15])), amount, day),
            (card, amount + 0.5, day),
            (card, -amount, day),
        ]
        rows.append(row(LEFT, entry_id, card, amount, day))
        rows.append(
            row(
                RIGHT,
                entry_id,
                *(rng.choice(noisy_variants) if entry_id < 300 else generate_payment()),
            )
        )
    rows += [rows[0], row(LEFT, 700, "", None), row(RIGHT, 701, "", None)]
    links_pdf = linkage.link(create_stacked_df(spark, *rows)).toPandas()
    true_positives = (
        (links_pdf.left_id == links_pdf.right_id) & (links_pdf.left_id < 300)
    ).sum()
    assert links_pdf.left_id.is_unique and links_pdf.right_id.is_unique
    assert true_positives >= 0.98 * 300 and true_positives >= 0.98 * len(links_pdf)


def test_scores_rows_with_nulls_and_malformed_strings(spark, tangled_dir):
    scores_pdf = queries.learn_pair_score(spark, tangled_dir).toPandas()
    risks_pdf = queries.learn_break_risk(spark, tangled_dir).toPandas()
    assert (
        len(scores_pdf)
        and scores_pdf.review_id.is_unique
        and scores_pdf.score.between(0, 1).all()
    )
    assert (
        len(risks_pdf) and risks_pdf.id.is_unique and risks_pdf.risk.between(0, 1).all()
    )


def test_no_training_data_gives_neutral_scores_and_null_reasons(spark, tangled_dir):
    scores_df = queries.learn_pair_score(spark, tangled_dir, BEFORE_ALL_REVIEWS)
    reasons_df = queries.learn_break_reason(spark, tangled_dir, BEFORE_ALL_REVIEWS)
    assert set(collect_row_counts(scores_df, "score")) == {(0.5,)}
    assert set(collect_row_counts(reasons_df, "predicted_reason")) == {(None,)}


@pytest.mark.parametrize(
    "query",
    [queries.suggest_matches, queries.learn_break_risk, queries.link_without_labels],
)
def test_empty_tables_give_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

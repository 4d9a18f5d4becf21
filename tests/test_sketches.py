"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from evenbook.period import FIRST_DATE
from evenbook.reports import sketches
from evenbook.session.scratch import materialize
from evenbook.sources.ledgers import LEFT, RIGHT, THIRD, read_ledgers


@pytest.fixture(scope="module", params=["tangled", "large"])
def ledgers(request, spark, tangled_dir):
    """Return edge-case data, or synthetic data large enough to make every sketch approximate."""
    if request.param == "tangled":
        return read_ledgers(spark, tangled_dir).select(
            "ledger", "business_date", "card", "amount"
        )
    return spark.range(240_000).selectExpr(
        "IF(id % 2 = 0, 'left', 'right') AS ledger",
        f"DATE '{FIRST_DATE}' + int(id > 200000) AS business_date",
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 301 = 0 THEN -2 ELSE id DIV 2 END) AS card",
        "CAST(hash(id DIV 2) / 100 AS decimal(18,2)) AS amount",
    )


@pytest.fixture(scope="module")
def rows(ledgers) -> list[tuple]:
    return list(zip(*ledgers.toArrow().to_pydict().values()))


def test_distinct_card_estimates_are_within_five_percent(ledgers, rows):
    cards = defaultdict(list)
    for ledger, day, card, _ in rows:
        if card and day:
            cards[ledger, day].append(card)
            cards[ledger, None].append(card)
    summaries_df = materialize(sketches.card_summaries(ledgers))
    results = sketches.estimate_distinct_cards(summaries_df).collect()
    assert Counter(result[:2] for result in results) == Counter(cards.keys())
    for ledger, day, row_count, estimate in results:
        assert row_count == len(cards[ledger, day])
        assert estimate == pytest.approx(len(set(cards[ledger, day])), rel=0.05, abs=2)
    for result in sketches.estimate_distinct_cards(
        summaries_df, (FIRST_DATE, FIRST_DATE)
    ).collect():
        assert result.row_count == len(cards[result.ledger, FIRST_DATE])


def test_quantiles_are_input_amounts_within_half_percent_rank_error(ledgers, rows):
    amounts = defaultdict(list)
    for ledger, day, _, amount in rows:
        if day and amount is not None:
            amounts[ledger, day].append(amount)
    results = sketches.estimate_amount_quantiles(ledgers).collect()
    assert Counter(result[:2] for result in results) == dict.fromkeys(amounts, 4)
    for ledger, day, percentile, row_count, amount in results:
        sorted_amounts = sorted(amounts[ledger, day])
        lower_rank = bisect_left(sorted_amounts, amount)
        upper_rank = bisect_right(sorted_amounts, amount)
        assert row_count == len(sorted_amounts) and lower_rank < upper_rank
        assert (
            100 * lower_rank / row_count - 0.5
            <= percentile
            <= 100 * upper_rank / row_count + 0.5
        )


def test_reports_all_frequent_cards_and_no_rare_cards(ledgers, rows):
    counts = Counter((ledger, card) for ledger, _, card, _ in rows if card is not None)
    ledger_sizes = Counter(ledger for ledger, _ in counts.elements())
    results = sketches.estimate_frequent_cards(ledgers).collect()
    frequent_keys = {
        key for key, count in counts.items() if count >= 0.002 * ledger_sizes[key[0]]
    }
    assert frequent_keys and frequent_keys <= {result[:2] for result in results}
    for ledger, card, estimate, ledger_rows in results:
        assert ledger_rows == ledger_sizes[ledger]
        assert (
            abs(estimate - counts[ledger, card])
            <= 0.001 * ledger_rows
            <= counts[ledger, card]
        )


def test_key_overlap_error_is_within_ten_percent_of_union_size(ledgers, rows):
    keys = defaultdict(lambda: {LEFT: set(), RIGHT: set()})
    for ledger, day, *key in rows:
        if ledger != THIRD and None not in (day, *key):
            keys[day][ledger].add(tuple(key))
    results = sketches.estimate_key_overlap(
        ledgers.filter(f"ledger <> '{THIRD}'")
    ).collect()
    assert sorted(result.business_date for result in results) == sorted(keys)
    for day, left_keys, right_keys, shared_keys in results:
        left, right = keys[day].values()
        assert (left_keys, right_keys) == pytest.approx(
            (len(left), len(right)), rel=0.05, abs=2
        )
        assert abs(shared_keys - len(left & right)) <= max(2, 0.1 * len(left | right))
        assert 0 <= shared_keys <= min(left_keys, right_keys)

"""Small cases whose results were worked out by hand, on both sides of each rule's boundaries.

All card numbers are made up.
"""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest

from evenbook.cards import queries as cards
from evenbook.matching import queries as matching
from evenbook.period import FIRST_DATE
from evenbook.reports import queries as reports
from tests.support import collect_row_counts
from tests.tables import SCHEMAS, write_folder

SECONDS_PER_HOUR = 3_600
P, Q, R, S, T = (str(digit) * 16 for digit in range(1, 6))
CARD = "1234567890123456"


def on(day: int | None) -> date | None:
    return None if day is None else FIRST_DATE + timedelta(day)


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def e(
    number, card, amount, day=0, second=0, reissued=None, guarantor=None, channel=None
) -> tuple:
    """An entry, recorded ``second`` seconds into the week."""
    recorded = datetime.combine(FIRST_DATE, time()) + timedelta(seconds=second)
    return (
        number,
        card,
        on(day),
        to_decimal(amount),
        reissued,
        guarantor,
        recorded,
        None,
        channel,
    )


def ledgers(left=(), right=(), third=()) -> dict:
    third = [(*entry[:4], entry[6]) for entry in third]
    return {"ledger_left": left, "ledger_right": right, "ledger_third": third}


def pools(left=(), right=()) -> dict:
    return {"pool_left": left, "pool_right": right}


CASES = {
    reports.double_postings: (
        ledgers(
            [
                e(1, "A", 5),
                e(1, "A", 5),
                e(2, "A", 5, 0, 300),
                e(3, "A", 5, 0, 600.000001),
            ]
        ),
        [("left", 2, 1, "A", on(0), 5)],
    ),
    reports.late_arrivals: (
        ledgers(
            [
                e(1, "A", 1, 0, 30 * SECONDS_PER_HOUR - 1e-6),
                e(2, "A", 2, 0, 30 * SECONDS_PER_HOUR),
                e(3, "A", 4, None),
            ],
            [e(1, None, None, 0, 72 * SECONDS_PER_HOUR), e(2, "A", 1, 1)],
        ),
        [
            ("left", on(0), 2, 1, 2, 1),
            ("right", on(0), 1, 1, 0, 3),
            ("right", on(1), 1, 0, 0, None),
        ],
    ),
    reports.id_gaps: (
        ledgers([e(n, "A", 1) for n in (3, 4, 4, 6, 10)], [e(5, "A", 1)]),
        [("left", 5, 5, 1), ("left", 7, 9, 3)],
    ),
    reports.daily_control_totals: (
        ledgers(
            [e(1, None, 5)] * 2, [e(1, "A", 3), e(2, "A", None)], [e(1, "A", 2, None)]
        ),
        [(on(0), 2, 2, 0, 10, 3, 0, 7), (None, 0, 0, 1, 0, 0, 2, 0)],
    ),
    reports.match_three_way: (
        ledgers(
            [e(1, "A", 5), e(2, "B", 5), e(3, "B", 5)],
            [e(1, "B", 5)],
            [e(1, "A", 5)] * 2,
        ),
        [
            ("A", on(0), 5, 1, 0, 1, "left+third", True),
            ("B", on(0), 5, 2, 1, 0, "left+right", False),
        ],
    ),
    reports.card_running_difference: (
        ledgers([e(1, "A", 5), e(2, "A", 2, 2), e(3, "A", None, 3)], [e(1, "A", 5, 1)]),
        [
            ("A", on(0), 5, 5, on(0)),
            ("A", on(1), -5, 0, None),
            ("A", on(2), 2, 2, on(2)),
            ("A", on(3), 0, 2, on(2)),
        ],
    ),
    reports.match_rate_report: (
        ledgers(
            [e(1, "A", 1, channel="pos"), e(2, "B", 2), e(3, None, -3), e(4, "D", 4)],
            [e(1, "A", 1), e(2, "B", 2, 1)],
        ),
        [
            ("channel", on(0), "pos", 1, 1, 0, 0, 0, 1.0),
            ("channel", on(0), None, 3, 0, 1, 2, 7, 1 / 3),
            ("date", on(0), None, 4, 1, 1, 2, 7, 0.5),
            ("total", None, None, 4, 1, 1, 2, 7, 0.5),
        ],
    ),
    reports.pass_overlap: (
        ledgers(
            [e(1, "", 1), e(2, "B", 2, guarantor="G"), e(3, None, 2, guarantor="G")],
            [e(1, "", 1, reissued=""), e(2, "G", 2, 1, reissued="B")],
        ),
        [("10001000", 1, 1), ("00000101", 1, 2), ("00000000", 1, 2)],
    ),
    reports.ambiguous_match_keys: (
        ledgers(
            [e(1, "", 5), e(1, "", 5), e(2, "B", 1)],
            [e(1, "", 5), e(2, "", 5, 1), e(3, "", 5, 2), e(4, "B", 1)],
        ),
        [("", 5, 2, 3, 6, -5)],
    ),
    reports.break_causes: (
        pools(
            [e(0, "", 1), *[e(n, str(n), 100, n) for n in range(1, 9)]],
            [
                e(1, "1", 100, -9),
                *[
                    e(n, str(n), x, n)
                    for n, x in enumerate([-100, 1, 101, 101.01, 97, 96.99], 2)
                ],
                e(8, "other", 100, 8),
            ],
        ),
        [
            (0, "incomplete"),
            (1, "pairable"),
            (2, "sign"),
            (3, "decimal_shift"),
            (4, "rounding"),
        ]
        + [(5, "fee"), (6, "fee"), (7, "missing"), (8, "other_card")],
    ),
    reports.pool_aging: (
        pools([e(age, "A", -1, -age) for age in (-1, 7, 8, 30, 31, 90, 91, 180, 181)]),
        [
            ("left", "0-7", 2, 1, -2, 2, on(-7)),
            ("left", "8-30", 2, 1, -2, 2, on(-30)),
            ("left", "31-90", 2, 1, -2, 2, on(-90)),
            ("left", "91-180", 2, 1, -2, 2, on(-180)),
            ("left", "181+", 1, 1, -1, 1, on(-181)),
        ],
    ),
    reports.top_open_cards: (
        pools(
            [e(1, "a", 5), e(2, "C", 7), e(3, "B", None, -3)],
            [e(1, "B", 5), e(2, "C", 7)],
        ),
        [("B", 1, 1, 1, -5, on(-3)), ("a", 2, 1, 0, 5, on(0))],
    ),
    reports.audit_sample: (
        pools(
            [
                e(n, "A", x)
                for n, x in enumerate([4_999_999.99, -0.01, 0, 20_000_000, 1])
            ]
        ),
        [
            ("left", 1, to_decimal(-0.01), 5_000_000, 1),
            ("left", 3, 20_000_000, 25_000_000, 2),
        ],
    ),
    cards.card_families: (
        ledgers([e(1, R, 1, reissued=Q), e(2, S, 1, guarantor=" ")])
        | pools(right=[e(1, P, 1, guarantor=Q), e(2, "x", 1, reissued=T, guarantor=S)]),
        [(P, P, 3), (Q, P, 3), (R, P, 3), (S, S, 1), (T, T, 1)],
    ),
    cards.latest_card: (
        ledgers(
            [
                e(1, P, 1, reissued=T),
                e(2, P, 1, second=1, reissued=Q),
                e(3, Q, 1, reissued=R),
            ],
            [e(1, S, 1, reissued=T), e(2, T, 1, reissued=S), e(3, R, 1, reissued=R)],
        ),
        [
            (P, R, 2, False),
            (Q, R, 1, False),
            (S, None, None, True),
            (T, None, None, True),
        ],
    ),
    cards.guarantor_exposure: (
        ledgers(
            [
                e(n, a, 1, guarantor=b)
                for n, (a, b) in enumerate([(P, T), (T, S), (S, T)])
            ]
        )
        | pools([e(1, P, 1), e(2, T, 2), e(3, Q, None)], [e(1, P, 4), e(2, "x", 8)]),
        [(S, 2, 3, 3, 4), (Q, 1, 1, 0, 0)],
    ),
    matching.match_date_window: (
        ledgers(
            [e(1, "A", 5), e(2, "B", 5)],
            [
                *[e(lag, "A", 5, lag) for lag in (-2, -1, 3, 4)],
                e(8, "B", 5),
                e(9, "B", 5, 1),
            ],
        ),
        [(1, -1, "A", 5, -1), (1, 3, "A", 5, 3)],
    ),
    matching.match_nearest_amount: (
        pools(
            [
                e(1, "A", 10),
                e(2, "B", 10),
                e(3, "C", -200),
                e(4, "D", -200),
                e(5, "E", 10),
            ],
            [e(1, "A", 11, 3), e(2, "B", 8.99), e(3, "C", -206, -3), e(4, "D", -193.99)]
            + [
                e(5, "E", 10, 4),
                e(6, "E", 9.5, 2),
                e(7, "E", 10.5, 1),
                e(8, "E", 9.5, -1),
            ],
        ),
        [(1, 1, 1, 3), (3, 3, -6, -3), (5, 7, 0.5, 1)],
    ),
    matching.match_split_payments: (
        pools(
            [e(n, "A", n) for n in (1, 3, 5, 15, 31)],
            [e(n, "A", x) for n, x in enumerate([1, -7, 2, 4, 8, 16])],
        ),
        [(3, 0, 2, 2, 3), (15, 0, 4, 4, 15)],
    ),
    matching.match_normalized_cards: (
        pools(
            [e(1, "120", 5), e(2, "000", 5)],
            [e(n, card, 5) for n, card in enumerate(["TC 01-20", "120", "1200", "x"])],
        ),
        [(1, 0, "120", on(0), 5)],
    ),
    matching.match_masked_cards: (
        pools(
            [
                e(1, CARD, 5),
                e(2, "1234560000003456", 5),
                e(3, CARD, 6),
                e(4, f"{CARD}\n", 5),
            ],
            [e(1, "123456******3456", 5), e(2, "123456*****3456", 5)],
        ),
        [(1, 1, CARD, 2), (1, 2, "1234560000003456", 2)],
    ),
    matching.match_card_typos: (
        pools(
            [e(1, CARD, 5)],
            [
                e(1, "9" + CARD[1:], 5),
                e(2, CARD[:14] + "65", 5),
                e(3, "321" + CARD[3:], 5),
            ]
            + [e(4, CARD, 5), e(5, "99" + CARD[2:], 5)],
        ),
        [(1, 1, "digit", 1), (1, 2, "swap", 15)],
    ),
    matching.match_groups: (
        ledgers(
            [
                e(1, "A", 5),
                e(2, "B", 5, 4),
                e(3, "A", 5, 5),
                e(4, "C", 5, guarantor="G"),
            ],
            [e(7, "A", 5, 2, reissued="B"), e(1, "G", 5)],
        ),
        [(1, 7, 2, 1, 5, False), (4, 1, 1, 1, 5, True)],
    ),
    matching.match_one_to_one: (
        ledgers(
            [e(1, "A", 5, 0, 9), e(2, "A", 5), e(2, "A", 5)],
            [e(1, "A", 5), e(2, "", 5)],
        ),
        [("matched", 2, 1, "A", on(0), 5), ("left_only", 1, None, "A", on(0), 5)],
    ),
    matching.allocate_oldest_first: (
        pools(
            [e(2, "A", 5, -1), e(1, "A", 4), e(3, "A", -1)],
            [e(1, "A", 3), e(2, "A", 4)],
        ),
        [("A", 2, 1, 3), ("A", 2, 2, 2), ("A", 1, 2, 2), ("A", 1, None, 2)],
    ),
    matching.match_by_family: (
        ledgers(
            [e(1, P, 5, 1, reissued=Q), e(2, P, 5), e(3, Q, 6, reissued=R)],
            [e(1, R, 5, 3)],
        ),
        [(2, 1, P, 5, 3)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """The rows of each selected case. Such small queries mostly wait, so several run at a time."""

    def run(query) -> Counter:
        given = CASES[query][0]
        tables = {
            name: [row[: len(SCHEMAS[name])] for row in given[name]] for name in given
        }
        return collect_row_counts(
            query(spark, write_folder(tmp_path_factory.mktemp(query.__name__), tables))
        )

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=6) as threads:
        yield {
            item.name: threads.submit(run, **item.callspec.params) for item in selected
        }


@pytest.mark.parametrize("query", CASES)
def test_query_returns_what_was_worked_out(query, request, results):
    assert results[request.node.name].result() == Counter(CASES[query][1])

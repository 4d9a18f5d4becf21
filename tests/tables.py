"""Helpers that build small test datasets. All card numbers, text and verdicts are synthetic."""

import json
import random
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from evenbook.period import FIRST_DATE
from evenbook.reconcile.passes import LEFT_RIGHT_PASSES

_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(18, 2)
_DETAIL_FIELDS = {
    "tarjeta_2": _TEXT,
    "tarjamparadora": _TEXT,
    "recorded_at": _TIME,
    "description": _TEXT,
}
_RIGHT_LEDGER_FIELDS = {
    "idconsecutivo": _ID,
    "tnum_tarje": _TEXT,
    "fec_proc_ok": _DATE,
    "valor": _MONEY,
}
_DATE_AMOUNT_FIELDS = {"fechacomprobanteok": _DATE, "valorok": _MONEY}
_POOL_FIELDS = {"idconsecutivo": _ID, "tarjeta": _TEXT, "fecha": _DATE, "valor": _MONEY}
_POOL_FIELDS |= {"treexpedida": _TEXT, "tamparadora": _TEXT}

SCHEMAS = {
    "ledger_left": {
        "idconsecutivo": _ID,
        "nrocuenta": _TEXT,
        **_DATE_AMOUNT_FIELDS,
        **_DETAIL_FIELDS,
        "channel": _TEXT,
    },
    "ledger_right": {**_RIGHT_LEDGER_FIELDS, **_DETAIL_FIELDS},
    "ledger_third": {
        "idconsecutivo": _ID,
        "numtarjeta_mov": _TEXT,
        **_DATE_AMOUNT_FIELDS,
        "recorded_at": _TIME,
    },
    "pool_left": _POOL_FIELDS,
    "pool_right": _POOL_FIELDS,
    "match_history": {"fecha": _DATE, "id_left": _ID, "id_right": _ID, "stage": _TEXT},
    "third_feed": {"line_id": _ID, "file_name": _TEXT, "body": _TEXT},
    "right_corrections": {
        "correction_id": _ID,
        **_RIGHT_LEDGER_FIELDS,
        "change_type": _TEXT,
        "corrected_at": _TIME,
    },
    "pair_reviews": {
        "review_id": _ID,
        "left_id": _ID,
        "right_id": _ID,
        "reviewed_at": _TIME,
        "is_match": pa.bool_(),
        "reason": _TEXT,
    },
}

HOT_CARD = "9910001234562005"
_SIMILAR_CARDS = [
    "9910001234572005",
    "9910001243562005",
    "9910001234562050",
    "0910001234562005",
    "991000******2005",
    "9910-0012-3456-2005",
    "TC0009910001234562005",
    "9910001234562005\n",
    "9910001234562005 ",
]
_OTHER_CARDS = [f"9920{digit * 111111:06}00000{digit}" for digit in range(10)]
_BLANKS = [None, "", " "]
_AMOUNTS = [
    100,
    100,
    100,
    100,
    -100,
    -100,
    10000,
    1,
    101,
    101.01,
    103,
    103.01,
    99.5,
    0,
    None,
]
_AMOUNTS += [200, 300, 400, 5_000_000, -12_345_678.91]
_DELAYS = [
    timedelta(hours=hours, seconds=seconds, microseconds=micros)
    for hours in (6, 30, 54, 314)
    for seconds, micros in ((0, -1), (0, 0), (0, 0), (0, 1), (300, 0), (300, 1))
]
_DESCRIPTIONS = [
    None,
    "",
    "Café Uno, Villa",
    "CAFE UNO*VILL",
    'a "b" \\ \t\r\n  😀',
    "x" * 3000,
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def write_folder(data_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``; tables missing from ``rows_by_table`` are empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def tangled(seed: int, size: int = 240) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with nulls, duplicates and boundary values.

    The low cardinality makes all matching rules overlap. One hot key (card, date, amount)
    accounts for about a third of every ledger and pool.
    """
    rng = random.Random(seed)
    choice = rng.choice
    week_dates = [FIRST_DATE + timedelta(day) for day in (0, 0, 0, 1, 1, 2, 3, 4, 6)]
    ledger_dates = [
        *week_dates,
        *week_dates,
        None,
        date(1900, 1, 1),
        date(2099, 12, 31),
    ]
    ages_in_days = (-1, 0, 0, 0, 1, 1, 3, 4, 7, 8, 90, 91, 181)
    pool_dates = [FIRST_DATE - timedelta(age) for age in ages_in_days]

    def random_card() -> str | None:
        return choice(
            choice([[HOT_CARD], _SIMILAR_CARDS, _OTHER_CARDS, _OTHER_CARDS, _BLANKS])
        )

    def random_payment(dates: list) -> tuple:
        if rng.random() < 0.3:
            return HOT_CARD, FIRST_DATE, Decimal(100)
        amount = choice(_AMOUNTS)
        return (
            random_card(),
            choice(dates),
            None if amount is None else Decimal(str(amount)),
        )

    def random_alternative_cards() -> tuple:
        return tuple(
            random_card() if rng.random() < 0.5 else choice(_BLANKS) for _ in range(2)
        )

    def random_timestamp() -> datetime:
        return datetime.combine(choice(week_dates), time()) + choice(_DELAYS)

    def generate_rows(make_row, num_rows: int = size) -> list[tuple]:
        entries = [
            (row_id, *make_row()) for row_id in rng.sample(range(-70, size), num_rows)
        ]
        return entries + rng.choices(entries, k=num_rows // 10) + entries[:1] * 5

    def make_pool_row() -> tuple:
        card, business_date, amount = random_payment(pool_dates)
        return card or "", business_date, amount, *random_alternative_cards()

    def random_id() -> int:
        return rng.randrange(-70, size + 20)

    def make_feed_line() -> str:
        card, business_date, amount = random_payment([*pool_dates, None])
        record = {
            "idconsecutivo": choice([random_id()] * 15 + [None, "s/n", 1.5]),
            "numtarjeta_mov": card,
            "fechacomprobanteok": choice(
                [business_date and str(business_date)] * 15 + ["", "2024-02-30"]
            ),
            "valorok": choice(
                [None if amount is None else float(amount)] * 15 + ["12.50", True]
            ),
        }
        return choice(
            [json.dumps(record)] * 15 + ["", "  ", "END", json.dumps(record)[:30]]
        )

    def make_ledger_row() -> tuple:
        return (
            *random_payment(ledger_dates),
            *random_alternative_cards(),
            random_timestamp(),
            choice(_DESCRIPTIONS),
        )

    left_rows = generate_rows(
        lambda: (*make_ledger_row(), choice(["pos", "web", None]))
    )
    left_rows += [
        (size + i, "9930000000000003", *entry[2:])
        for i, entry in enumerate(left_rows[:3])
    ]
    right_rows = generate_rows(make_ledger_row)
    candidate_pairs = [
        (left[0], right[0])
        for left in left_rows
        for right in right_rows
        if left[3] == right[3]
        and left[1] != HOT_CARD
        and (left[1] in (right[1], right[4], right[5]) or left[5] == right[1])
    ]
    reviewed_pairs = rng.choices(candidate_pairs, k=size) + [
        (random_id(), random_id()) for _ in range(size // 2)
    ]
    verdicts = [False] * 12 + [True, None]
    reasons = ["fee", "sign", None]
    stages = [rule.stage for rule in LEFT_RIGHT_PASSES]
    history_rows = [
        (choice(week_dates), random_id(), random_id(), choice(stages))
        for _ in range(size // 3)
    ]
    change_types = ["U", "U", "U", "D", "D", "u", "", None]
    return {
        "ledger_left": left_rows,
        "ledger_right": right_rows,
        "ledger_third": generate_rows(
            lambda: (*random_payment(ledger_dates), random_timestamp())
        ),
        "pool_left": [
            *generate_rows(make_pool_row),
            (size, HOT_CARD, FIRST_DATE, Decimal(300), None, None),
        ],
        "pool_right": generate_rows(make_pool_row),
        "match_history": history_rows + history_rows[:10],
        "third_feed": [
            (line_id, choice(["a.json", "A.json"]), make_feed_line())
            for line_id in range(size)
        ],
        "right_corrections": generate_rows(
            lambda: (
                random_id() // 2,
                *random_payment(ledger_dates),
                choice(change_types),
                random_timestamp(),
            ),
            size // 3,
        ),
        "pair_reviews": [
            (review_id, *pair, random_timestamp(), choice(verdicts), choice(reasons))
            for review_id, pair in enumerate(reviewed_pairs)
        ],
    }

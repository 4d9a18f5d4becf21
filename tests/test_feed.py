"""Tests for feed line parsing and validation. All lines are synthetic, many deliberately invalid."""

from datetime import date
from decimal import Decimal

from evenbook.sources import feed
from evenbook.sources.ledgers import read_table
from tests.support import get_executed_plan, create_df


def make_json_line(**fields: str) -> str:
    json_keys = {
        "id": "idconsecutivo",
        "card": "numtarjeta_mov",
        "date": "fechacomprobanteok",
        "amount": "valorok",
    }
    members = [
        f'"{json_keys[name]}": {text}' for name, text in ({"id": "1"} | fields).items()
    ]
    return "{" + ", ".join(members) + "}"


INVALID_LINES = {
    "blank": ["", "   "],
    "malformed": [
        *[
            "\t",
            "END",
            "null",
            "12",
            '"text"',
            "[]",
            f"[{make_json_line()}]",
            "{'idconsecutivo': 1}",
        ],
        *[
            make_json_line()[:-1],
            make_json_line() * 2,
            make_json_line() + " x",
            make_json_line() + "]",
            make_json_line() + ",",
            make_json_line() + "}",
        ],
        *[
            f"{make_json_line()},{make_json_line()}",
            '{"idconsecutivo": 1,}',
            make_json_line(id="01"),
            make_json_line(amount="NaN"),
        ],
        *[
            '{"idconsecutivo": 1, 2: 3}',
            make_json_line(amount="1."),
            make_json_line(amount="-"),
            make_json_line(amount="+1"),
        ],
    ],
    "bad_id": [
        *["{}", '{"IDCONSECUTIVO": 1}', make_json_line(id="null", date='"never"')],
        *[
            make_json_line(id=text)
            for text in ('"1"', "1.5", "true", "[1]", "9223372036854775808")
        ],
    ],
    "bad_date": [
        make_json_line(date=text, amount="true")
        for text in (
            '""',
            '"2023-02-29"',
            '"2024-2-9"',
            '"2024-02-26 "',
            "20240226",
            "{}",
        )
    ],
    "bad_amount": [
        *[
            make_json_line(amount=text)
            for text in ('"12.50"', '""', "true", "[]", '{"a":1,"a":2}')
        ],
        *[
            make_json_line(amount=text)
            for text in ("9999999999999999.995", "1e400", "1e99999999999")
        ],
    ],
}
VALID_LINES = {
    f"  {make_json_line()} ": {},
    make_json_line(card="null", date="null", amount="null"): {},
    make_json_line(id="-9223372036854775808"): {"id": -(2**63)},
    '{"idconsecutivo": "x", "extra": {"idconsecutivo": [5]}, "idconsecutivo": 7}': {
        "id": 7
    },
    '{"idconsecutivo": 1, "valorok": "x", "valorok": null}': {},
    make_json_line(card='" 0012 "'): {"card": " 0012 "},
    make_json_line(card='""'): {"card": ""},
    make_json_line(card=r'"ñ\"]"'): {"card": 'ñ"]'},
    make_json_line(card="9910001234562005"): {"card": "9910001234562005"},
    make_json_line(card='{"a":[1,true]}'): {"card": '{"a":[1,true]}'},
    make_json_line(date='"2024-02-29"'): {"business_date": date(2024, 2, 29)},
    make_json_line(amount="12"): {"amount": Decimal(12)},
    make_json_line(amount="1.005"): {"amount": Decimal("1.01")},
    make_json_line(amount="-1.005"): {"amount": Decimal("-1.01")},
    make_json_line(card="1.50"): {"card": "1.50"},
    make_json_line(card='[1e3,"2"]'): {"card": '[1e3,"2"]'},
    make_json_line(card=f'"{"7\\n" * 50_000}"'): {"card": "7\n" * 50_000},
    make_json_line(amount="1.234567890123456789e15"): {
        "amount": Decimal("1234567890123456.79")
    },
    make_json_line(amount="9.99999999999999999e15"): {
        "amount": Decimal("9999999999999999.99")
    },
    make_json_line(amount=f"0.004{'9' * 60}"): {"amount": Decimal(0)},
    make_json_line(amount="1e-999999999"): {"amount": Decimal(0)},
    make_json_line(amount="1.25e2"): {"amount": Decimal(125)},
    make_json_line(amount="9999999999999999.994"): {
        "amount": Decimal("9999999999999999.99")
    },
}
NULL_FIELDS = dict.fromkeys(["id", "card", "business_date", "amount"])


def parse_lines(spark, bodies) -> dict:
    lines_df = create_df(
        spark, feed.FEED_SCHEMA, [(n, "a.json", body) for n, body in enumerate(bodies)]
    )
    parsed_rows = feed.parse_lines(lines_df).collect()
    return {
        row.body: (row.status, {name: row[name] for name in NULL_FIELDS})
        for row in parsed_rows
    }


def test_invalid_line_gets_first_applicable_status_and_null_fields(spark):
    expected = {
        body: (status, NULL_FIELDS)
        for status in INVALID_LINES
        for body in INVALID_LINES[status]
    }
    assert parse_lines(spark, expected) == expected


def test_valid_line_parses_to_exact_values(spark):
    expected = {
        body: ("ok", NULL_FIELDS | {"id": 1} | overrides)
        for body, overrides in VALID_LINES.items()
    }
    assert parse_lines(spark, expected) == expected


def test_status_filter_does_not_reparse_json(spark, small_dir):
    valid_df = feed.parse_lines(read_table(spark, small_dir, feed.FEED_TABLE)).filter(
        feed.is_valid_line()
    )
    assert get_executed_plan(valid_df).count("from_json") == 1

"""Tests for parsing and normalizing raw text. The malformed values and the addresses are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from martwright.functions import parsing, text, times
from tests.support import frame, to_tuples

BLANKS = dict.fromkeys([None, "", "   "])

CASES = {
    parsing.as_id: {
        "7": 7,
        " 007 ": 7,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "1": 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "7.0",
                "1e3",
                "0x1F",
                "1_000",
                "7\t",
                "7\n",
                "+",
                "٧",
                "4 1",
            ]
        ),
    },
    parsing.as_money: {
        "12": Decimal("12.00"),
        "12.": Decimal("12.00"),
        " .5 ": Decimal("0.50"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 50: Decimal("0.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "1,5",
                "1e2",
                "NaN",
                ".",
                "-",
                "€1",
                "1.2.3",
                "1\n",
            ]
        ),
    },
    parsing.as_quantity: {
        "0.00005": Decimal("0.0001"),
        "0.00003": Decimal("0"),
        "100000000000000": None,
    },
    parsing.as_date: {
        " 2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2025-02-29",
                "0000-01-01",
                "2026",
                "2026-9-1",
                "2026-09-01 junk",
                "2026-09-01T00:00:00",
            ]
        ),
    },
    parsing.as_time: {
        "2026-09-01": datetime(2026, 9, 1, tzinfo=UTC),
        "2026-09-01 10:00:00": datetime(2026, 9, 1, 10, tzinfo=UTC),
        " 2026-09-01T10:00:00Z ": datetime(2026, 9, 1, 10, tzinfo=UTC),
        "2026-09-01 10:00:00+05:30": datetime(2026, 9, 1, 4, 30, tzinfo=UTC),
        "2026-09-01 10:00:00.12345": datetime(2026, 9, 1, 10, 0, 0, 123450, tzinfo=UTC),
        "2026-09-01T00:00:00.5-15:59": datetime(
            2026, 9, 1, 15, 59, 0, 500000, tzinfo=UTC
        ),
        **dict.fromkeys(
            [
                "2026",
                "10:00:00",
                "2026-09-01 24:00:00",
                "2026-09-01 10:00",
                "2026-09-01Z",
                "2026-02-30",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-09-01 10:00:00+16:00",
                "2026-09-01 10:00:00.1234567",
                "2026-09-01 10:00:00\n",
            ]
        ),
    },
    text.cleaned: {" a b ": "a b", "\ta\n": "\ta\n"},
    text.upper_cased: {" geöffnet ": "GEÖFFNET"},
    text.title_cased: {
        "l'ys-on-ulve 2ND": "L'Ys-On-Ulve 2nd",
        " ÉBRUNNE  falls ": "Ébrunne  Falls",
        "north_gate\teast": "North_Gate\tEast",
        "НОВЫЙ город": "Новый Город",
        "...": "...",
    },
    text.email_address: {
        " Ana.B+x@Mail.Example ": "ana.b+x@mail.example",
        **dict.fromkeys(
            [
                "ana@mail",
                "ana@mail.e",
                "ana b@mail.example",
                "ana@mail.example\n",
                "anä@mail.example",
            ]
        ),
    },
}


@pytest.fixture(scope="module")
def elsewhere(spark):
    """Return a session with a large UTC offset, since results must not depend on the session time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def _read(spark, parser, raw_values) -> dict:
    input_df = frame(spark, "value string", [(value,) for value in raw_values])
    return dict(to_tuples(input_df.selectExpr("value", parser("value")).toArrow()))


@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(elsewhere, read):
    expected = CASES[read] | BLANKS
    assert _read(elsewhere, read, expected) == expected


def test_order_codes_preserve_empty_strings(spark):
    expected = {" eur ": "EUR", "  ": "", None: None}
    assert _read(spark, text.upper_cased_or_empty, expected) == expected


def test_unrounded_values_compare_exactly_at_any_precision(spark):
    expected = {
        "1": False,
        "1." + "0" * 60: False,
        "1." + "0" * 60 + "1": True,
        "0." + "9" * 60: False,
    }
    assert (
        _read(
            spark, lambda value: f"{parsing.parse_unrounded(value)} > 1.0000", expected
        )
        == expected
    )


def test_month_truncation_uses_utc(elsewhere):
    expected = {
        "2026-01-31 23:59:59.999999": date(2026, 1, 1),
        "1969-12-31 23:59:59.5": date(1969, 12, 1),
    }
    assert (
        _read(
            elsewhere, lambda value: times.utc_month(parsing.as_time(value)), expected
        )
        == expected
    )


def test_string_literal_escapes_quotes_and_backslashes(spark):
    value = "it's a \\' \\n test"
    assert spark.sql(f"SELECT {text.string_literal(value)}").first()[0] == value

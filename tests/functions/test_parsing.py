"""Tests for date, month and money parsing. The malformed inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadyield.functions.parsing import (
    parse_currency,
    parse_date,
    parse_money,
    parse_month,
)
from tests.support.tables import evaluate_column_function


@pytest.mark.parametrize(
    ("text", "day"),
    [
        ("2024-01-22", date(2024, 1, 22)),
        ("0024-01-22", date(2024, 1, 22)),
        ("0024-02-29", date(2024, 2, 29)),
        ("0124-01-22", date(124, 1, 22)),
    ],
)
def test_parse_date_restores_missing_century(spark, text, day):
    assert evaluate_column_function(spark, parse_date, [text]) == [day]


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "2024",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T10:00",
    ]
    assert set(
        evaluate_column_function(
            spark, parse_date, [*texts, "2023-02-29", "2024-13-01"]
        )
    ) == {None}


def test_parse_month_ignores_case_and_assumes_21st_century(spark):
    months = evaluate_column_function(
        spark, parse_month, ["Jan-24", "DEC-00", "mAr-95"]
    )
    assert months == [date(2024, 1, 1), date(2000, 12, 1), date(2095, 3, 1)]


def test_parse_month_returns_null_for_invalid_input(spark):
    texts = [None, "", "Foo-24", "March-24", "Mar-2024", "Mar-2x", " Mar-24", "ſep-24"]
    assert set(evaluate_column_function(spark, parse_month, texts)) == {None}


@pytest.mark.parametrize(
    ("text", "amount"),
    [
        ("US$ 12 480,75", "12480.75"),
        ("US$ 1.234,50", "1234.50"),
        ("-5,00", "5.00"),
        ("1234.56", "123456.00"),
        ("1,234.56", "1.23"),
        ("1,005", "1.01"),
        ("9999999999999999,994", "9999999999999999.99"),
        ("0" * 50 + "7," + "4" * 50, "7.44"),
    ],
)
def test_parse_money_uses_only_digits_and_decimal_comma(spark, text, amount):
    assert evaluate_column_function(spark, parse_money, [text]) == [Decimal(amount)]


def test_parse_money_returns_null_for_invalid_input(spark):
    texts = [None, "", "n/a", ",", "1,234,567", "9999999999999999,995", "9" * 60]
    assert set(evaluate_column_function(spark, parse_money, texts)) == {None}


@given(st.lists(st.text("0159,.- e$\u00a0٣", max_size=22), min_size=60))
def test_parse_money_matches_python_reference(spark, texts):
    def reference_parse_money(text):
        number = "".join(character for character in text if character in "0123456789,")
        if number.count(",") > 1 or not number.strip(","):
            return None
        amount = Decimal(number.replace(",", ".")).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        return amount if amount < 10**16 else None

    assert evaluate_column_function(spark, parse_money, texts) == list(
        map(reference_parse_money, texts)
    )


def test_parse_currency_strips_digits_and_commas(spark):
    texts = ["US$ 12 480,75", "US$ 1.234,50", "4\u00a0500,40", "12,00", None]
    assert evaluate_column_function(spark, parse_currency, texts) == [
        "US$",
        "US$ .",
        "\u00a0",
        "",
        None,
    ]

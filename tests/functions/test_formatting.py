import pytest

from leadyield.functions.formatting import (
    COUNT_MASK,
    MONEY_MASK,
    RATE_MASK,
    WIDE_RATE_MASK,
    exact_percent_sql,
    format_number_sql,
)


def format_with_mask(spark, value, mask):
    return spark.sql(f"SELECT {format_number_sql(value, mask)}").first()[0]


@pytest.mark.parametrize(
    ("value", "mask", "text"),
    [
        ("0", COUNT_MASK, "           0"),
        ("999999999", COUNT_MASK, " 999,999,999"),
        ("1000000000", COUNT_MASK, " ###,###,###"),
        ("-1234.5", MONEY_MASK, "      -$1,235"),
        ("-0.4", MONEY_MASK, "           $0"),
        ("-999999999.4", MONEY_MASK, "-$999,999,999"),
        ("-999999999.5", MONEY_MASK, " $###,###,###"),
        ("2.5", RATE_MASK, "  3%"),
        ("99.4", RATE_MASK, " 99%"),
        ("99.5", RATE_MASK, " ##%"),
        ("1400", WIDE_RATE_MASK, "  1400%"),
        ("-100", WIDE_RATE_MASK, "  -100%"),
        ("CAST(NULL AS INT)", MONEY_MASK, None),
    ],
)
def test_numbers_are_rounded_signed_and_aligned(spark, value, mask, text):
    assert format_with_mask(spark, value, mask) == text


@pytest.mark.parametrize(
    ("part", "whole", "text"),
    [
        ("1", "40", "     3%"),
        ("-1", "40", "    -3%"),
        ("24999999999", "1000000000000", "     2%"),
        ("1", "0", None),
    ],
)
def test_exact_percent_avoids_double_rounding(spark, part, whole, text):
    assert (
        format_with_mask(spark, exact_percent_sql(part, whole), WIDE_RATE_MASK) == text
    )

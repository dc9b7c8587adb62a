"""Parsers for date, month and money strings in the raw tables. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    lit,
    make_date,
    overlay,
    regexp_replace,
    replace,
    trim,
    when,
)

from leadyield.functions.text import ascii_lower

# The English month abbreviations used in labels such as "Mar-24".
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Full-match patterns for date strings and month labels.
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_PATTERN = rf"(?i)\A({'|'.join(MONTH_NAMES)})-[0-9]{{2}}\z"


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-mm-dd``. The CRM often drops the century, so year ``0024`` is read as 2024."""
    normalized = when(text.startswith("00"), overlay(text, lit("20"), 1)).otherwise(
        text
    )
    return when(text.rlike(_DATE_PATTERN), normalized.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a case-insensitive label such as ``Mar-24`` as the first day of that month in 20yy."""
    month = find_in_set(ascii_lower(text.substr(1, 3)), lit(",".join(MONTH_NAMES)))
    year = text.substr(5, 2).cast("int") + 2000
    return when(text.rlike(_MONTH_PATTERN), make_date(year, month, lit(1)))


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``US$ 12 480,75`` as 12480.75, rounding half up to cents.

    Only digits and the decimal comma are kept. All other characters, including signs and periods,
    are stripped, so ``-1.234,5`` becomes 1234.50.
    """
    number = regexp_replace(text, "[^0-9,]", "")
    return replace(number, lit(","), lit(".")).try_cast("decimal(18,2)")


def parse_currency(text: Column) -> Column:
    """Extract the currency symbol, such as ``US$``, by stripping digits and commas."""
    return trim(regexp_replace(text, "[0-9,]", ""))

"""Checksum and format validators for matched identifiers. Each accepts any string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def extract_digits(text: Column) -> Column:
    """Extract the digits in the text as an array of integers."""
    return regexp_extract_all(text, lit("[0-9]"), 0).cast("array<int>")


def luhn(text: Column) -> Column:
    """Validate a card checksum: every second digit from the right is doubled and digit-summed."""

    def apply_weight(digit: Column, index: Column) -> Column:
        return when((index % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    return _array_sum(transform(reverse(extract_digits(text)), apply_weight)) % 10 == 0


def mod97(text: Column) -> Column:
    """Validate an IBAN (ISO 7064): rotated by four, with letters as 10 to 35, it is 1 mod 97."""
    rotated = regexp_replace(text, "(?s)^(.{4})(.*)", "$2$1")
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def routing_checksum(text: Column) -> Column:
    """Validate a US bank routing checksum: digits weighted 3, 7, 1 sum to a multiple of ten."""
    weighted = transform(
        extract_digits(text),
        lambda digit, index: digit * get(lit([3, 7, 1]), index % 3),
    )
    return _array_sum(weighted) % 10 == 0


def card_number(text: Column) -> Column:
    """Check that the text has 12 to 19 digits that pass the Luhn check."""
    return size(extract_digits(text)).between(12, 19) & luhn(text)


def phone_number(text: Column) -> Column:
    """Check that the text has the 9 to 15 digits of a full phone number."""
    return size(extract_digits(text)).between(9, 15)


def ip_address(text: Column) -> Column:
    """Check that the text is an IPv4 address: four dot-separated octets of at most 255."""
    return text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")


def social_security_number(text: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~text.rlike(r"^(?:000|666|9)|-00-|-0000")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)

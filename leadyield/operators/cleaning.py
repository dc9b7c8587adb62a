"""Operators for cleaning raw columns. Only ``dedupe_rows`` triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from leadyield.functions.parsing import (
    parse_currency,
    parse_date,
    parse_money,
    parse_month,
)


def standardize_columns(
    rows: DataFrame, trim: Sequence[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip leading and trailing spaces from the ``trim`` columns, then apply ``rename``."""
    trimmed = rows.withColumns({name: F.trim(name) for name in trim}) if trim else rows
    return trimmed.withColumnsRenamed(dict(rename or {}))


def repair_dates(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse date strings. Invalid values become null, or fail the job if ``strict``."""
    return _parse_columns(rows, columns, parse_date, strict)


def clean_amounts(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse money strings as decimals. Invalid values become null, or fail if ``strict``."""
    return _parse_columns(rows, columns, parse_money, strict)


def normalize_months(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse labels as month start dates. Invalid values become null, or fail if ``strict``."""
    return _parse_columns(rows, columns, parse_month, strict)


def extract_currency(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Extract the currency from money strings. ``columns`` maps input to output columns."""
    return rows.withColumns(
        {dst: parse_currency(col(src)) for src, dst in columns.items()}
    )


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. Rows that share a key but differ in other columns are kept.

    Each partition is deduplicated before the shuffle, so heavy duplication does not cause skew.
    """
    return rows.distinct()


def _parse_columns(
    rows: DataFrame,
    columns: Sequence[str],
    parse: Callable[[Column], Column],
    strict: bool,
) -> DataFrame:
    def parse_column(name: str) -> Column:
        text = col(name).cast("string")
        if not strict:
            return parse(text)
        parse_error = raise_error(concat(lit(f"unreadable value in {name}: "), text))
        return when(text.isNotNull(), coalesce(parse(text), parse_error))

    return rows.withColumns({name: parse_column(name) for name in columns})

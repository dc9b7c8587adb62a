"""Expressions for labels and free text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract_all, translate, trim


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def clean_label(text: Column) -> Column:
    """Trim and lowercase a picklist label, returning null if the result is empty."""
    return nullif(ascii_lower(trim(text)), lit(""))


def words(text: Column) -> Column:
    """Tokenize text into words of three or more letters, in order, lowercasing ASCII letters."""
    return regexp_extract_all(ascii_lower(text), lit(r"\p{L}{3,}"), 0)

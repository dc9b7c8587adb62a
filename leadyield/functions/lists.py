"""Expressions for parsing list strings such as ``['Pizza', 'Wings']``.

The strings are not JSON and are simply split on every comma, even inside quotes. Higher-order
functions are avoided because Spark interprets them instead of using code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split,
    trim,
)

# The brackets and quotes that enclose a list and its items.
LIST_SYNTAX_CHARS = "[]'"


def split_list(text: Column) -> Column:
    """Split a string on commas into raw tokens, keeping empty ones."""
    return split(text, ",")


def parse_list_item(token: Column) -> Column:
    """Strip list syntax from a raw token and trim it, returning null if the result is empty."""
    return nullif(trim(_strip_list_syntax(token)), lit(""))


def count_pieces(text: Column) -> Column:
    """Count distinct untrimmed tokens: ``[]`` counts as 1 and ``['A', 'A']`` as 2."""
    return array_size(array_distinct(split_list(_strip_list_syntax(text))))


def distinct_items(text: Column) -> Column:
    """Return the distinct items in a list, or an empty array for a null or empty list."""
    return array_remove(array_distinct(split_list(_normalize_list(text, ","))), "")


def tagged_items(lists: Mapping[str, Column]) -> Column:
    """Return the sorted, distinct items of several lists, formatted as ``<list name>:<item>``."""
    tagged_lists = (
        concat(lit(f"{name}:"), _normalize_list(text, f",{name}:"))
        for name, text in lists.items()
    )
    empty_tags = lit([f"{name}:" for name in lists])
    return sort_array(
        array_except(split_list(concat_ws(",", *tagged_lists)), empty_tags)
    )


def _normalize_list(text: Column, separator: str) -> Column:
    """Join a list's trimmed items with ``separator``, keeping empty ones."""
    return regexp_replace(
        trim(_strip_list_syntax(coalesce(text, lit("")))), " *, *", separator
    )


def _strip_list_syntax(text: Column) -> Column:
    for char in LIST_SYNTAX_CHARS:
        text = replace(text, lit(char))
    return text

"""Operators for exploding and counting string-encoded lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, concat, explode, sha2, trim, when

from leadyield.functions.lists import (
    count_pieces,
    distinct_items,
    split_list,
    parse_list_item,
)


def explode_list(df: DataFrame, key: str, list_col: str, output_col: str) -> DataFrame:
    """Explode a list string into ``key``, the raw ``piece`` and the parsed item in ``output_col``.

    A null list yields no rows, and an empty list one row with a null item. Duplicates are kept.
    """
    exploded = df.select(key, explode(split_list(col(list_col))).alias("piece"))
    return exploded.withColumn(output_col, parse_list_item(col("piece")))


def natural_key(key: str, piece_col: str) -> Column:
    """Concatenate ``key`` and the trimmed ``piece_col`` into a row key; null if either is null."""
    return concat(key, trim(piece_col))


def add_surrogate_key(
    df: DataFrame, key: str, piece_col: str, output_col: str
) -> DataFrame:
    """Add the hex SHA-256 of each row's :func:`natural_key`."""
    return df.withColumn(output_col, sha2(natural_key(key, piece_col), 256))


def count_list_items(
    df: DataFrame, columns: Mapping[str, str], clean_items: bool = False
) -> DataFrame:
    """Add item counts for list strings. ``columns`` maps each list column to its count column.

    By default this counts distinct untrimmed elements, so an empty list counts as 1. With
    ``clean_items`` it counts distinct parsed items instead. A null list yields null in
    both modes.
    """
    counts = {}
    for list_col, output_col in columns.items():
        text = col(list_col)
        if clean_items:
            counts[output_col] = when(
                text.isNotNull(), array_size(distinct_items(text))
            )
        else:
            counts[output_col] = count_pieces(text)
    return df.withColumns(counts)

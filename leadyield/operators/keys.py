"""Uniqueness and null checks for keys that are declared but not enforced."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from leadyield.functions.measures import sum_or_zero
from leadyield.operators.rows import union_all


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` for each key value, including null."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the key values that occur more than once, with their ``row_count``."""
    return count_by_key(df, key).where(col("row_count") > 1)


def audit_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count null and duplicate keys, one row per table. ``tables`` maps names to (df, key)."""
    return union_all(_audit_key(name, df, key) for name, (df, key) in tables.items())


def _audit_key(table_name: str, df: DataFrame, key: str) -> DataFrame:
    row_count = col("row_count")
    is_null = col(key).isNull()
    is_duplicate = ~is_null & (row_count > 1)
    return count_by_key(df, key).agg(
        lit(table_name).alias("table_name"),
        lit(key).alias("key_column"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(is_null, row_count)).alias("null_key_rows"),
        count_if(is_duplicate).alias("repeated_keys"),
        sum_or_zero(when(is_duplicate, row_count)).alias("repeated_key_rows"),
        (count_if(is_null | is_duplicate) == 0).alias("passed"),
    )

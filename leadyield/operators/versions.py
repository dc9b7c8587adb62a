"""Deduplication of tables that contain multiple versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from leadyield.operators.skew import skew_join


def get_latest_versions(df: DataFrame, key: str, newest_by: Sequence[str]) -> DataFrame:
    """Return the latest row per non-null key, with the key's row count as ``version_count``.

    Rows are ranked by ``newest_by`` descending, with nulls last. The remaining columns break ties,
    so the result does not depend on input order.
    """
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(_ranking_struct(df, key, newest_by)).alias("_row"),
            count("*").alias("version_count"),
        )
        .select(key, "_row.*", "version_count")
        .select(*df.columns, "version_count")
    )


def get_rejected_versions(
    df: DataFrame, key: str, latest_df: DataFrame, has_key: Column
) -> DataFrame:
    """Return rows that have no key or differ from their key's latest version, with a ``reason``."""
    row_struct = _ranking_struct(df, key, newest_by=())
    multi_version_df = latest_df.where(col("version_count") > 1).select(
        key, row_struct.alias("_winner")
    )
    reason = when(~has_key, "no_id").when(row_struct != col("_winner"), "outdated")
    return (
        skew_join(df, multi_version_df, key, "left", unique_right=True)
        .select(*df.columns, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def _ranking_struct(df: DataFrame, key: str, newest_by: Sequence[str]) -> Column:
    tiebreaker_cols = [name for name in df.columns if name not in (key, *newest_by)]
    return struct(*newest_by, *tiebreaker_cols)

"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from leadyield.operators.rows import union_all
from leadyield.session import broadcast_limit, estimated_bytes, shuffle_partitions

# A key with more rows than this setting is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT_BUCKET_SETTING = "spark.leadyield.sliceRows"
DEFAULT_ROWS_PER_SALT_BUCKET = 100_000

# Caps the broadcast list of hot keys. A key beyond the cap accounts for less than 1/MAX_HOT_KEYS
# of the rows, and is processed like any non-skewed key.
MAX_HOT_KEYS = 10_000

JoinType = Literal["inner", "left", "left_semi", "left_anti"]
ColumnNames = Sequence[str] | None

_UNSTABLE_TYPES = r"\b(map|variant|float|double)\b"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket count beyond which more buckets no longer reduce shuffle skew."""
    return 4 * shuffle_partitions(spark)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_buckets_col: str = "slices"
) -> DataFrame:
    """Return the keys with too many rows for one task, with the salt bucket count each needs."""
    return _select_hot_keys(
        df.groupBy(*keys).agg(count("*").alias("_rows")), keys, num_buckets_col
    )


def salt_bucket(num_buckets: Column | int, spread_by: Sequence[str] = ()) -> Column:
    """Assign each row a salt bucket from its partition id and a hash of the ``spread_by`` columns.

    The hash spreads the rows of one partition, and the partition id spreads identical rows from
    different partitions. Unlike a random salt, both are deterministic across task retries.
    """
    return pmod(
        F.hash(lit(0), *spread_by).cast("long") + spark_partition_id(), num_buckets
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: JoinType = "inner",
    *,
    unique_right: bool = False,
    spread_by: ColumnNames = None,
    left_counts: DataFrame | None = None,
    nulls_stay: bool = False,
) -> DataFrame:
    """Run a skew-aware equi-join on one column, equivalent to ``left.join(right, on, how)``.

    The right side is broadcast if it fits the threshold. Otherwise the hot keys of either side are
    salted, as are null keys, which never match.

    Args:
        unique_right: Whether the right side has one row per key. Skips hot key detection on it.
        spread_by: Columns from either side to hash into the salt. Defaults to all columns, so pass
            a subset to allow column pruning.
        left_counts: Precomputed row counts per key for the left side, if available.
        nulls_stay: Whether rows with a null key bypass the shuffle in a left join. This requires a
            second scan of the left side, and is worthwhile if such rows are numerous and wide.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), on, how)
    if how in ("left_semi", "left_anti") and not unique_right:
        right = right.select(on).distinct()
        unique_right = True
    has_key = col(on).isNotNull()
    if nulls_stay and how == "left":
        options = {
            "unique_right": unique_right,
            "spread_by": spread_by,
            "left_counts": left_counts,
        }
        joined_df = skew_join(left.where(has_key), right, on, how, **options)
        return union_all([joined_df, left.where(~has_key)])
    counts_df = left.groupBy(on).count() if left_counts is None else left_counts
    hot_keys_df = _select_hot_keys(
        counts_df.toDF(on, "_rows").where(has_key), [on], "_left_slices"
    )
    join_fn = _salted_join if unique_right else _two_sided_salted_join
    return join_fn(left, right.where(has_key), on, how, hot_keys_df, spread_by)


def merge_join(left: DataFrame, right: DataFrame, on: str, how: JoinType) -> DataFrame:
    """Join like :func:`skew_join`, but use a sort-merge join so the right side is never broadcast.

    The right side must have one row per key.
    """
    hot_keys_df = find_hot_keys(left.where(col(on).isNotNull()), [on], "_left_slices")
    return _salted_join(left, right, on, how, hot_keys_df, None, merge=True)


def exclude_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the batch rows whose ``key`` is not in ``existing_df``, which may be far larger.

    Spark cannot broadcast the left side of an anti join. For a small batch, ``existing_df`` is
    first filtered to the batch's keys with a broadcast semi join, which avoids shuffling all of it.
    """
    existing_keys_df = existing_df.select(key)
    if fits_broadcast(batch_df.select(key)):
        existing_keys_df = existing_keys_df.join(
            broadcast(batch_df.select(key)), key, "left_semi"
        )
    return skew_join(batch_df, existing_keys_df, key, "left_anti")


def _select_hot_keys(
    counts_df: DataFrame, keys: Sequence[str], num_buckets_col: str
) -> DataFrame:
    spark = counts_df.sparkSession
    rows_per_bucket = int(
        spark.conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET))
    )
    num_buckets = least(
        ceil(col("_rows") / rows_per_bucket), lit(max_salt_buckets(spark))
    )
    return (
        counts_df.where(col("_rows") > rows_per_bucket)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_buckets.alias(num_buckets_col))
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: JoinType,
    hot: DataFrame,
    spread_by: ColumnNames,
    merge: bool = False,
) -> DataFrame:
    """Join by salting the left side's hot keys and replicating their right row to each bucket."""
    hot = broadcast(hot)
    salted_df = left.join(hot, on, "left").withColumn(
        "_slice", _left_salt(left, on, spread_by)
    )
    replicated_df = right.join(hot, on, "left").withColumn(
        "_slice", _explode_salts("_left_slices")
    )
    replicated_df = replicated_df.drop("_left_slices")
    joined_df = salted_df.join(
        replicated_df.hint("merge") if merge else replicated_df, [on, "_slice"], how
    )
    return joined_df.drop("_left_slices", "_slice")


def _two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: JoinType,
    hot: DataFrame,
    spread_by: ColumnNames,
) -> DataFrame:
    """Salt the hot keys of both sides, joining each pair of left and right buckets exactly once."""
    bucket_counts_df = broadcast(
        union_all([hot, find_hot_keys(right, [on], "_right_slices")])
        .groupBy(on)
        .agg(*(F.max(name).alias(name) for name in ("_left_slices", "_right_slices")))
    )
    salted_left_df = (
        left.join(bucket_counts_df, on, "left")
        .withColumn("_left_slice", _left_salt(left, on, spread_by))
        .withColumn("_right_slice", _explode_salts("_right_slices"))
    )
    right_salt = _assign_salt(col("_right_slices"), _salt_columns(right, spread_by))
    salted_right_df = (
        right.join(bucket_counts_df, on, "left")
        .withColumns({"_right_slice": right_salt, "_matched": lit(True)})
        .withColumn("_left_slice", _explode_salts("_left_slices"))
        .drop("_left_slices", "_right_slices")
    )
    joined_df = salted_left_df.join(
        salted_right_df, [on, "_left_slice", "_right_slice"], how
    )
    if how == "left":
        # A key that is hot on the right always matches, so drop unmatched rows from empty buckets.
        joined_df = joined_df.where(col("_matched") | col("_right_slices").isNull())
    return joined_df.drop(
        "_left_slices", "_right_slices", "_left_slice", "_right_slice", "_matched"
    )


def _salt_columns(df: DataFrame, spread_by: ColumnNames) -> list[str]:
    """Return the columns to hash into the salt.

    Excludes unhashable types, and floats, whose last digits may differ across task retries.
    """
    stable_cols = (
        name for name, dtype in df.dtypes if not re.search(_UNSTABLE_TYPES, dtype)
    )
    return [name for name in stable_cols if spread_by is None or name in spread_by]


def _left_salt(left: DataFrame, on: str, spread_by: ColumnNames) -> Column:
    num_buckets = when(isnull(on), max_salt_buckets(left.sparkSession)).otherwise(
        col("_left_slices")
    )
    return _assign_salt(num_buckets, _salt_columns(left, spread_by))


def _assign_salt(num_buckets: Column, spread_by: Sequence[str]) -> Column:
    return when(num_buckets.isNull(), 0).otherwise(salt_bucket(num_buckets, spread_by))


def _explode_salts(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(num_buckets_col, lit(1)) - 1))

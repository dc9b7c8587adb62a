"""Helpers to union, replicate, deduplicate and rank rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from leadyield.session import shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that explodes each row into one row per variant.

    All variants must define the same columns in the same order.
    """
    structs = [
        struct(*(value.alias(name) for name, value in v.items())) for v in variants
    ]
    return inline(array(*structs))


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Large counts are split into chunks that are repartitioned across the cluster before exploding.
    """
    count = col(count_col)
    start = col("_chunk_start")
    chunk_starts = sequence(lit(1).cast("long"), count, lit(_COPIES_PER_CHUNK))
    chunks_df = df.where(count > 0).withColumn("_chunk_start", explode(chunk_starts))
    indices = sequence(start, least(start + (_COPIES_PER_CHUNK - 1), count))
    return (
        chunks_df.repartition(shuffle_partitions(df.sparkSession), *chunks_df.columns)
        .withColumn(index_col, explode(indices))
        .drop("_chunk_start")
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``order`` columns for each group.

    This uses an aggregate rather than a window, so a large group is reduced to one row per
    partition before the shuffle.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    last_df = df.groupBy(*keys).agg(max_by(payload, struct(*order)).alias("_last"))
    return last_df.select(*keys, "_last.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], size: int, rank: str
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit within each input partition before the shuffle, so no single task
    receives all rows of a large group. This optimization only applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= size)


def create_local_df(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local values, using Arrow to avoid a Python worker task."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)

"""Window functions over skewed groups that may be too large for one task.

A Spark window sorts each group in a single task. Here a hot group is first range-partitioned into
blocks of consecutive rows. The window runs within each block, and one summary row per block
propagates boundary values and sums across blocks. Other groups form a single block and only incur
the cost of a regular window.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from leadyield.operators.skew import find_hot_keys, max_salt_buckets
from leadyield.sources.scratch import materialize

_BLOCK = "_block"
_UNSPLIT_BLOCK = -1


@dataclasses.dataclass(frozen=True)
class BlockFunction:
    """A window function decomposed into four steps so that it can be evaluated per block.

    Attributes:
        within: Evaluates the function over a window of the rows in one block.
        summary: Aggregates one block, given the sort key of each row.
        across: Computes the contribution of the other blocks over a window of block summaries.
        combine: Merges the ``within`` and ``across`` results. The latter is null for unsplit groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> BlockFunction:
    """Build a block-wise lag. ``value`` must be non-null; wrap nullable values in a struct."""
    return BlockFunction(
        within=F.lag(value).over,
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda last_value, window: F.lag(last_value).over(window),
        combine=coalesce,
    )


def lead(value: Column) -> BlockFunction:
    """Build a block-wise lead. ``value`` must be non-null; wrap nullable values in a struct."""
    return BlockFunction(
        within=F.lead(value).over,
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda first_value, window: F.lead(first_value).over(window),
        combine=coalesce,
    )


def running_sum(value: Column) -> BlockFunction:
    """Build a block-wise running sum of a non-null value, including the current row."""
    return BlockFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.currentRow)
        ),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(_cumulative_window(window, -1)),
        combine=lambda block_sum, offset: block_sum + coalesce(offset, lit(0)),
    )


def group_sum(value: Column) -> BlockFunction:
    """Build a block-wise sum of a value over the entire group."""
    return BlockFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        combine=lambda block_total, group_total: coalesce(group_total, block_total),
    )


@dataclasses.dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, with hot groups split into blocks."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect hot groups and split them into blocks. ``order`` must be unique within a group.

        Block assignments are materialized, so downstream steps and retried tasks all see the same
        boundaries.
        """
        spark = df.sparkSession
        df = materialize(df)
        hot_keys = find_hot_keys(df, keys).toArrow()
        if hot_keys.num_rows == 0:
            return cls(
                df.withColumn(_BLOCK, lit(_UNSPLIT_BLOCK)), keys, order, has_cuts=False
            )
        hot_keys_df = spark.createDataFrame(hot_keys.select(keys))
        block_count = min(sum(hot_keys["slices"].to_pylist()), max_salt_buckets(spark))
        split_df = materialize(
            _null_safe_broadcast_join(df, hot_keys_df, keys, "left_semi")
            .repartitionByRange(block_count, *keys, *order)
            .withColumn(_BLOCK, spark_partition_id())
        )
        unsplit_df = _null_safe_broadcast_join(
            df, hot_keys_df, keys, "left_anti"
        ).withColumn(_BLOCK, lit(_UNSPLIT_BLOCK))
        return cls(split_df.unionByName(unsplit_df), keys, order, has_cuts=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, without the internal block id."""
        return self.blocks.drop(_BLOCK)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows that subsequent window functions see, without another shuffle."""
        return dataclasses.replace(self, blocks=self.blocks.where(condition))

    def with_columns(self, **functions: BlockFunction) -> OrderedGroups:
        """Add one column per function, equivalent to evaluating a window over entire groups."""
        block_keys = [*self.keys, _BLOCK]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        blocks_df = self.blocks.withColumns(
            {name: fn.within(block_window) for name, fn in functions.items()}
        )
        if self.has_cuts:
            combined_cols = {
                name: fn.combine(col(name), col(f"_across.{name}"))
                for name, fn in functions.items()
            }
            blocks_df = _null_safe_broadcast_join(
                blocks_df, self._across_blocks(functions), block_keys, "left"
            )
            blocks_df = blocks_df.withColumns(combined_cols).drop("_across")
        return dataclasses.replace(self, blocks=blocks_df)

    def _across_blocks(self, functions: dict[str, BlockFunction]) -> DataFrame:
        """Compute the cross-block contributions, with one row per block of a hot group.

        The result has at most ``MAX_HOT_KEYS`` plus ``max_salt_buckets`` rows.
        """
        sort_key = struct(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        cross_block_cols = [
            fn.across(col(name), group_window).alias(name)
            for name, fn in functions.items()
        ]
        return (
            self.blocks.where(col(_BLOCK) != _UNSPLIT_BLOCK)
            .groupBy(*self.keys, _BLOCK)
            .agg(*(fn.summary(sort_key).alias(name) for name, fn in functions.items()))
            .select(*self.keys, _BLOCK, struct(*cross_block_cols).alias("_across"))
        )


def _cumulative_window(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _null_safe_broadcast_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast ``lookup_df`` and join on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_small_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(
        broadcast(lookup_df.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())

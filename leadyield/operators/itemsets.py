"""Level-wise frequent itemset mining over tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    element_at,
    explode,
    lit,
    sequence,
)

from leadyield.operators.rows import union_all
from leadyield.operators.skew import fits_broadcast, skew_join
from leadyield.sources.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, support_col: str, min_support: int, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Find all itemsets whose ``support_col``, summed over baskets, is at least ``min_support``.

    ``baskets`` needs a ``tags`` array of sorted, distinct strings without commas. The result has
    the itemset as the comma-separated ``bundle``, its ``bundle_size``, and the sums of
    ``support_col`` and the ``also_sum`` columns. MLlib's FP-growth cannot compute these sums.

    An itemset can only be frequent if its prefix is, so each level extends only a basket's frequent
    prefixes with one of its later tags. Only partial sums are shuffled.
    """
    measures = [support_col, *also_sum]
    prefixes = baskets.withColumns({"bundle": lit(None).cast("string"), "last": lit(0)})
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        candidates = _extend_prefixes(prefixes)
        level = materialize(
            candidates.groupBy("bundle")
            .agg(
                lit(len(levels) + 1).alias("bundle_size"),
                *(F.sum(c).alias(c) for c in measures),
            )
            .where(col(support_col) >= min_support)
        )
        levels.append(level)
        frequent = level.select("bundle")
        prefixes = skew_join(candidates, frequent, "bundle", "left_semi")
        if not fits_broadcast(frequent):
            # Broadcast joins are cheap for later levels to recompute, but shuffle joins are not.
            prefixes = materialize(prefixes)
    return union_all(levels)


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Generate candidates by extending each prefix with each tag after 1-based index ``last``."""
    num_tags = array_size("tags")
    last_index = col("last")
    return (
        prefixes.where(last_index < num_tags)
        .withColumn("last", explode(sequence(last_index + 1, num_tags)))
        .withColumn("bundle", concat_ws(",", "bundle", element_at("tags", last_index)))
    )

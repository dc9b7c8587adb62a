"""Operators for applying a change data capture (CDC) feed to a table.

Each change holds the record's full after-image. Changes are ordered by ``changed_at`` and then
``change_id``, so out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from leadyield.operators.membership import KeySet
from leadyield.operators.rows import last_per_group
from leadyield.terms import DELETE

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def change_sort_key() -> Column:
    """Return a sort key that orders a record's changes chronologically."""
    return struct(*CHANGE_ORDER_COLUMNS)


def is_delete() -> Column:
    """Return a predicate matching deletes. Every other change type is an upsert."""
    return col("change_type").eqNullSafe(DELETE)


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, which determines the record's final state."""
    return last_per_group(changes, keys, CHANGE_ORDER_COLUMNS)


def replace_records(target_df: DataFrame, keys: KeySet, new_df: DataFrame) -> DataFrame:
    """Drop all rows of ``target_df`` that match ``keys``, and append ``new_df``."""
    return new_df.select(*target_df.columns).unionByName(keys.others(target_df))


def apply_changes(target_df: DataFrame, latest_df: DataFrame, key: str) -> DataFrame:
    """Merge ``latest_df``, which must hold one change per key, into ``target_df``.

    A delete removes all rows with its key, and an upsert replaces them with the new record.
    """
    return replace_records(
        target_df, KeySet.of(latest_df, key, unique=True), latest_df.where(~is_delete())
    )

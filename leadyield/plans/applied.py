"""Tracking of the changes applied to a staged table since its last full rebuild.

The tracking table ``<table>_applied`` holds a narrow row for each changed key, including deletes:
the feed position of its latest applied change, and the staged table version it was merged into.
The staged table's watermarks (``marks``) define the version up to which these rows are valid. They
are committed atomically with its data, so a merge that fails midway records nothing, and a full
rebuild, which sets no watermarks, resets the tracking state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadyield.operators.changes import CHANGE_ORDER_COLUMNS, change_sort_key
from leadyield.operators.rows import last_per_group, create_local_df, union_all
from leadyield.plans.staging import StagedTable
from leadyield.sources.warehouse import Warehouse

_MERGED_IN = "merged_in"


@dataclass(frozen=True)
class AppliedChanges:
    """Tracks the changes applied to one staged table in a warehouse."""

    warehouse: Warehouse
    table: StagedTable

    @property
    def name(self) -> str:
        """The name of the tracking table."""
        return f"{self.table.name}_applied"

    @property
    def base(self) -> int:
        """The version of the staged table's last full rebuild, or 0 if a merge created it."""
        return self._marks.get("base", self.warehouse.number(self.table.name))

    def latest(self) -> DataFrame:
        """Return the last applied ``changed_at`` and ``change_id`` for each changed key."""
        return last_per_group(self._committed(), [self.table.key], [_MERGED_IN])

    def keys_since(self, version: int) -> DataFrame | None:
        """Return the distinct keys changed after ``version``, or None if no merge has run since."""
        if self._marks.get("merged", 0) <= version:
            return None
        return (
            self._committed()
            .where(col(_MERGED_IN) > version)[[self.table.key]]
            .distinct()
        )

    def not_yet_applied(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes that are newer than the last change applied to their key, if any.

        ``changes_df`` must have at most one row per key.
        """
        applied_df = self.latest().select(
            self.table.key, change_sort_key().alias("_held")
        )
        is_newer = col("_held").isNull() | (change_sort_key() > col("_held"))
        return (
            changes_df.join(applied_df, self.table.key, "left")
            .where(is_newer)
            .drop("_held")
        )

    def record(self, changes_df: DataFrame) -> dict[str, int]:
        """Record changes for the table's next version and return the watermarks to commit with it.

        Keys without a feed position are treated as older than any change.
        """
        next_version = self.warehouse.number(self.table.name) + 1
        tracked_cols = [
            name
            for name in (self.table.key, *CHANGE_ORDER_COLUMNS)
            if name in changes_df.columns
        ]
        new_entries_df = changes_df.select(
            *tracked_cols, lit(next_version).cast("long").alias(_MERGED_IN)
        )
        self.warehouse.replace(self.name, union_all([self.latest(), new_entries_df]))
        return {"base": self.base, "merged": next_version}

    @property
    def _marks(self) -> dict[str, int]:
        return self.warehouse.marks(self.table.name)

    def _committed(self) -> DataFrame:
        if merged_version := self._marks.get("merged"):
            return self.warehouse.read(self.name).where(
                col(_MERGED_IN) <= merged_version
            )
        key = self.table.key
        schema = (
            f"{key} string, changed_at timestamp_ntz, change_id long, {_MERGED_IN} long"
        )
        columns = dict.fromkeys([key, *CHANGE_ORDER_COLUMNS, _MERGED_IN], ())
        return create_local_df(self.warehouse.spark, columns, schema)

"""Dry runs that exercise operations on real data in a scratch mart before production use."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from leadyield.operators.rows import union_all
from leadyield.plans.fact import build_current_fact, store_fact
from leadyield.plans.merges import apply_lead_feed
from leadyield.plans.refresh import build_mart, finish_refresh
from leadyield.plans.reports import VIEWS
from leadyield.sources.scratch import materialize, scratch_path
from leadyield.sources.warehouse import Warehouse, open_warehouse
from leadyield.terms import FACT_TABLE

log = logging.getLogger(__name__)


class SimulatedCrashError(Exception):
    """Raised to simulate a crash at a specific point in a refresh."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after writing the fact table's files but before committing them."""

    def write_files(
        self, table: str, df: DataFrame, month_column: str | None
    ) -> dict[str, str]:
        """Write the files, raising :class:`SimulatedCrashError` before the fact table commit."""
        folders = super().write_files(table, df, month_column)
        if table == FACT_TABLE:
            raise SimulatedCrashError(f"stopped while writing {table}")
        return folders


def resume_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Simulate a crash during the fact table write, then resume the refresh.

    Returns a summary of the completed mart, showing which tables the second run reused. To recover
    from a real crash, run ``finish_refresh`` on the same target.
    """
    target = scratch_path(spark, "mart")
    try:
        build_mart(FaultInjectingWarehouse(spark, target), source)
    except SimulatedCrashError as exc:
        log.info("%s; starting again", exc)
    return finish_refresh(spark, source, target)


def views_after_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Preview lead changes by reading the report views before and after applying them.

    The views are published once, in a scratch mart, and only their underlying tables are replaced.
    Returns both snapshots of the four views, with ``reading`` set to ``before`` or ``after``.
    """
    warehouse = open_warehouse(spark, None)
    build_mart(warehouse, source)
    before = materialize(read_views(warehouse, "before"))
    apply_lead_feed(warehouse, source)
    store_fact(warehouse, build_current_fact(warehouse, source))
    return before.unionByName(read_views(warehouse, "after"))


def read_views(warehouse: Warehouse, snapshot_label: str) -> DataFrame:
    """Union all report views, with the ``reading`` column set to ``snapshot_label``."""
    return union_all(
        warehouse.database.read(name).select(
            lit(snapshot_label).alias("reading"),
            lit(name).alias("view_name"),
            "sales_channel",
            expr(f"CAST({report.segment or 'NULL'} AS STRING) AS segment"),
            *report.measures,
        )
        for name, report in VIEWS.items()
    )

"""Full refresh: build the mart's eight tables and four views from the four raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from leadyield.operators.rows import union_all
from leadyield.plans.bridges import BRIDGES
from leadyield.plans.fact import build_current_fact, report_repeated_leads, store_fact
from leadyield.plans.reports import VIEWS, publish_views
from leadyield.plans.staging import LEADS, STAGED_TABLES, stage_tables
from leadyield.session import run_concurrently
from leadyield.sources.schemas import MART_SOURCES
from leadyield.sources.tables import source_fingerprint
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.terms import FACT_TABLE, REPORT_PERIOD, Period

MART_TABLES = (*(table.name for table in (*STAGED_TABLES, *BRIDGES)), FACT_TABLE)


def build_mart(
    warehouse: Warehouse,
    source: str,
    period: Period = REPORT_PERIOD,
    resume: bool = False,
) -> list[str]:
    """Rebuild the mart tables, publish the views and return the names of any reused tables.

    The tables contain all months; ``period`` applies only to the views. Each table is tagged with a
    source fingerprint. With ``resume``, tables completed by an earlier run with the same
    fingerprint are reused, so a restart builds only the remaining ones.
    """
    spark = warehouse.spark
    # Fingerprint before reading, so that a restart rebuilds if the source changed in between.
    fingerprint = source_fingerprint(spark, source, MART_SOURCES)
    reused_tables = [
        name for name in MART_TABLES if resume and warehouse.has_tag(name, fingerprint)
    ]
    stage_tables(
        warehouse,
        source,
        [t for t in STAGED_TABLES if t.name not in reused_tables],
        fingerprint,
    )
    if FACT_TABLE not in reused_tables:
        store_fact(warehouse, build_current_fact(warehouse, source), fingerprint)
    leads = warehouse.read(LEADS.name)
    bridge_tasks = [
        partial(b.store, warehouse, leads, fingerprint)
        for b in BRIDGES
        if b.name not in reused_tables
    ]
    audit_task = partial(report_repeated_leads, warehouse)
    # From here on, tables are registered on write, so the views need not wait for the bridges.
    warehouse.publish()
    run_concurrently(
        spark, [*bridge_tasks, audit_task, partial(publish_views, warehouse, period)]
    )
    return reused_tables


def describe_mart(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each table and view, as read through the SQL catalog."""
    object_kinds = dict.fromkeys(MART_TABLES, "table") | dict.fromkeys(VIEWS, "view")

    def describe_object(name: str) -> DataFrame:
        df = warehouse.database.read(name)
        return df.agg(
            lit(name).alias("object_name"),
            lit(object_kinds[name]).alias("object_kind"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_all(
        run_concurrently(
            warehouse.spark, (partial(describe_object, name) for name in object_kinds)
        )
    )


def refresh_mart(
    spark: SparkSession,
    source: str,
    target: Target = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Rebuild the entire mart from the raw tables. Use this job for scheduled runs.

    Validates all raw schemas, overwrites the four staged tables, the fact table and the three
    bridge tables, and publishes the four report views. Returns the row and column counts of each.
    """
    warehouse = open_warehouse(spark, target)
    build_mart(warehouse, source, period)
    return describe_mart(warehouse)


def finish_refresh(
    spark: SparkSession,
    source: str,
    target: Target = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Resume an interrupted refresh, building only the missing tables.

    Nothing is reused if the source has changed since. Returns the same summary as ``refresh_mart``,
    plus a ``reused`` flag for tables that were already complete.
    """
    warehouse = open_warehouse(spark, target)
    reused_tables = build_mart(warehouse, source, period, resume=True)
    return describe_mart(warehouse).withColumn(
        "reused", col("object_name").isin(reused_tables)
    )

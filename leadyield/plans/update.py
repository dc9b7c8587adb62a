"""Incrementally update the mart from both change feeds and finance's expense revisions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from leadyield.functions import measures
from leadyield.functions.calendar import start_of_day
from leadyield.operators.rows import union_all
from leadyield.plans.bridges import BRIDGES
from leadyield.plans.fact import DUPLICATE_LEADS_TABLE, report_repeated_leads
from leadyield.plans.incremental import catch_up_bridges, catch_up_fact
from leadyield.plans.merges import merge_changes
from leadyield.plans.refresh import MART_TABLES, build_mart
from leadyield.plans.reports import publish_views
from leadyield.plans.restatement import apply_revisions
from leadyield.plans.staging import (
    LEADS,
    OPPORTUNITIES,
    load_lead_changes,
    load_opportunity_changes,
)
from leadyield.session import run_concurrently
from leadyield.sources.scratch import materialize
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.terms import COHORT_KEYS, FACT_TABLE

DEFAULT_CUTOFF_DATE = date(2024, 10, 15)


def apply_update(
    warehouse: Warehouse,
    lead_changes: DataFrame,
    opportunity_changes: DataFrame,
    revisions: DataFrame,
) -> None:
    """Propagate cleaned changes and raw revisions to all tables and views of an existing mart.

    Each step detects its own unprocessed input, so a rerun writes nothing and an interrupted
    update is completed by the next run.
    """
    spark = warehouse.spark
    mart_source = f"mart:{warehouse.root.location}"
    merge_tasks = [
        partial(merge_changes, warehouse, LEADS, mart_source, lead_changes),
        partial(
            merge_changes, warehouse, OPPORTUNITIES, mart_source, opportunity_changes
        ),
        partial(apply_revisions, warehouse, mart_source, revisions),
    ]
    run_concurrently(spark, merge_tasks)
    downstream_tasks = [
        partial(catch_up_fact, warehouse, mart_source),
        partial(catch_up_bridges, warehouse),
    ]
    run_concurrently(spark, downstream_tasks)
    if warehouse.marks(DUPLICATE_LEADS_TABLE).get(FACT_TABLE) != warehouse.number(
        FACT_TABLE
    ):
        report_repeated_leads(warehouse)
    if not warehouse.database.exists():
        publish_views(warehouse)


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return fact table totals and bridge row counts per channel and month."""
    lead_totals = (
        warehouse.read(FACT_TABLE)
        .groupBy(*COHORT_KEYS, "lead_id")
        .agg(
            count("*").alias("fact_rows"),
            count_if(measures.is_converted()).alias("converted_count"),
            measures.won_count(),
            measures.total_ltv(),
            measures.total_cac(),
        )
    )
    bridge_lead_ids = union_all(
        warehouse.read(bridge.name).select("lead_id") for bridge in BRIDGES
    )
    bridge_counts = bridge_lead_ids.groupBy("lead_id").agg(
        count("*").alias("bridge_rows")
    )
    # Sort-merge join: both sides cover nearly every lead, with at most one row per ID and cohort.
    joined = lead_totals.join(bridge_counts.hint("merge"), "lead_id", "left")
    sum_cols = joined.drop(*COHORT_KEYS, "lead_id").columns
    return joined.groupBy(*COHORT_KEYS).agg(
        *(measures.sum_or_zero(name).alias(name) for name in sum_cols)
    )


def apply_feeds(spark: SparkSession, source: str, target: Target = None) -> DataFrame:
    """Incrementally update all tables and views. Schedule this job between full refreshes.

    Applies new records from both change feeds and the expense revisions, building the mart first
    if the target has none. Returns the updated totals per channel and month.
    """
    warehouse = open_warehouse(spark, target)
    feeds = _load_feeds(spark, source)
    if not all(map(warehouse.version, MART_TABLES)):
        build_mart(warehouse, source)
    apply_update(warehouse, *(df for df, _ in feeds))
    return mart_totals(warehouse)


def update_mart(
    spark: SparkSession,
    source: str,
    target: Target = None,
    cut: date = DEFAULT_CUTOFF_DATE,
) -> DataFrame:
    """Run a full refresh, then two incremental updates split at the cutoff date ``cut``.

    Returns the stored totals per channel and month after each run, numbered from 0.
    The final totals do not depend on the cutoff date.
    """
    warehouse = open_warehouse(spark, target)
    feeds = [
        (df, col(arrival_col) < start_of_day(cut))
        for df, arrival_col in _load_feeds(spark, source)
    ]
    runs = [
        partial(build_mart, warehouse, source),
        partial(
            apply_update,
            warehouse,
            *(df.where(before_cutoff) for df, before_cutoff in feeds),
        ),
        partial(
            apply_update,
            warehouse,
            *(df.where(~before_cutoff) for df, before_cutoff in feeds),
        ),
    ]
    totals = []
    for run_no, run in enumerate(runs):
        run()
        totals.append(
            materialize(mart_totals(warehouse)).selectExpr(f"{run_no} AS run_no", "*")
        )
    return union_all(totals)


def _load_feeds(spark: SparkSession, source: str) -> list[tuple[DataFrame, str]]:
    """Load the inputs to :func:`apply_update`, each paired with its arrival timestamp column."""
    return [
        (load_lead_changes(spark, source), "published_at"),
        (load_opportunity_changes(spark, source), "published_at"),
        (read_source(spark, source, "expense_revisions"), "revised_at"),
    ]

"""Deduplication of CRM exports to one row per lead id and per opportunity id.

The standard mart assumes its keys are unique. A lead exported twice is double-counted and dilutes
the cost of other leads, and an opportunity with two versions fans out the join, duplicating its
lead along with the lead's full cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leadyield.operators.funnel import Report
from leadyield.operators.rows import union_all
from leadyield.operators.versions import get_rejected_versions, get_latest_versions
from leadyield.plans.fact import build_fact, load_inputs
from leadyield.plans.staging import LEADS, OPPORTUNITIES, StagedTable
from leadyield.sources.scratch import materialize
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.terms import REPORT_PERIOD, Period

# The columns that determine the latest version of a record, in priority order.
RECENCY_COLUMNS = {
    LEADS: ("last_sales_activity_ts", "last_sales_call_ts"),
    OPPORTUNITIES: ("last_sales_call_ts", "close_date"),
}


def has_id(table: StagedTable) -> Column:
    """Return whether a row has a valid id.

    An empty lead id is invalid. An empty opportunity id is valid, because leads join to it.
    """
    key = col(table.key)
    return key.isNotNull() & (key != "") if table == LEADS else key.isNotNull()


def get_latest_records(table: StagedTable, df: DataFrame) -> DataFrame:
    """Return the latest row for each valid id in a staged table, with its ``version_count``."""
    return get_latest_versions(
        df.where(has_id(table)), table.key, RECENCY_COLUMNS[table]
    )


def resolve_opportunity_conflicts(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Deduplicate opportunities so that leads and their costs are not double-counted.

    Keeps the version with the latest call, breaking ties by latest close date, and writes the
    result to ``opportunities_resolved``. Superseded versions and rows without an id are quarantined
    in ``opportunities_set_aside``.
    """
    return _resolve_conflicts(open_warehouse(spark, target), source, OPPORTUNITIES)


def resolve_lead_conflicts(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Deduplicate leads so that repeated exports do not inflate the funnel.

    Keeps the version with the latest activity, breaking ties by latest call, and writes the result
    to ``leads_resolved``. Superseded versions and rows without an id are quarantined in
    ``leads_set_aside``; exact duplicates of the retained row only count towards ``version_count``.
    """
    return _resolve_conflicts(open_warehouse(spark, target), source, LEADS)


def deduplicated_channel_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the unformatted channel report after deduplicating leads and opportunities.

    Compare it with ``channel_return`` to see how duplicate keys affect the standard metrics.
    Leads with a null or empty id cannot be deduplicated, so they are all retained.
    """
    leads_df, opportunities_df, spend_df = load_inputs(spark, source)
    missing_id_df = leads_df.where(~has_id(LEADS))
    deduped_leads_df = materialize(
        union_all([get_latest_records(LEADS, leads_df), missing_id_df])
    )
    fact_df = build_fact(
        deduped_leads_df,
        get_latest_records(OPPORTUNITIES, opportunities_df),
        spend_df,
        period,
    )
    return Report(period=period).of(fact_df, formatted=False)


def _resolve_conflicts(
    warehouse: Warehouse, source: str, table: StagedTable
) -> DataFrame:
    staged_df = table.current(warehouse, source)
    latest_df = get_latest_records(table, staged_df)
    latest_df = warehouse.replace(
        f"{table.raw_name}_resolved", latest_df, key=table.key
    )
    rejected_df = get_rejected_versions(staged_df, table.key, latest_df, has_id(table))
    warehouse.replace(f"{table.raw_name}_set_aside", rejected_df)
    return latest_df

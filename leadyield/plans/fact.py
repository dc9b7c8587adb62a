"""Build the lead fact table, with segments, opportunity outcome, account value and allocated cost.

The grain is one row per lead, provided the source keys are unique. An opportunity staged with
conflicting versions fans out its lead, and each resulting row carries the lead's full cost.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadyield.functions.calendar import in_months
from leadyield.functions.hashing import row_hash
from leadyield.operators.keys import find_duplicate_keys
from leadyield.operators.skew import skew_join
from leadyield.plans.costs import COST_COLUMNS, with_costs
from leadyield.plans.leads import (
    STANDARD_RULES,
    LeadRules,
    with_attribution,
    with_segments,
)
from leadyield.plans.spend import EXPENSE_TABLES, SPEND_TABLE, current_spend, load_spend
from leadyield.plans.staging import (
    LEADS,
    OPPORTUNITIES,
    STAGED_TABLES,
    StagedTable,
    clean_opportunities,
    stage_tables,
)
from leadyield.session import estimated_bytes, run_concurrently
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import (
    Target,
    Warehouse,
    prepare_partitioned_write,
    open_warehouse,
    source_mart,
)
from leadyield.terms import OPPORTUNITY_JOIN_KEY, FACT_TABLE, Period

log = logging.getLogger(__name__)

DUPLICATE_LEADS_TABLE = "repeated_leads"

# Opportunity columns included in the fact table.
OPPORTUNITY_COLUMNS = (
    "opportunity_id",
    "stage_name",
    "lost_reason_c",
    "closed_lost_notes_c",
    "business_issue_c",
    "how_did_you_hear_about_us_c",
    "account_id",
    "created_ts",
    "close_date",
)

# Salt columns: they vary across an opportunity's leads and versions, and are cheap to read.
_SALT_COLUMNS = (
    "form_submission_date",
    "first_sales_call_ts",
    "predicted_sales_amount",
    "created_ts",
)

# Columns of the stored fact table, in order.
FACT_COLUMNS = (
    "lead_id",
    "sales_channel",
    "marketplaces_used_json",
    "online_ordering_used_json",
    "cuisine_types_json",
    "marketplaces_count",
    "marketplaces_segment",
    "online_ordering_count",
    "online_ordering_segment",
    "cuisine_types_count",
    "location_count",
    "location_count_segment",
    "connected_with_decision_maker",
    "status",
    "converted_opportunity_id",
    *OPPORTUNITY_COLUMNS,
    "form_submission_date",
    "outbound_activity_ts",
    "sourced_month",
    "sales_call_count",
    "sales_text_count",
    "sales_email_count",
    "activity_score",
    "predicted_sales_amount",
    "annual_account_value",
    *COST_COLUMNS,
)


def join_opportunities(
    leads: DataFrame, opportunities: DataFrame, nulls_stay: bool = False
) -> DataFrame:
    """Left join leads to staged opportunities, leaving the added columns null if there is no match.

    Uses :func:`skew_join` because most leads have a null join key, and a franchise-wide opportunity
    can match a very large number of leads.
    """
    keyed_opportunities = opportunities.select(
        col("opportunity_id").alias(OPPORTUNITY_JOIN_KEY),
        *OPPORTUNITY_COLUMNS,
        "demo_ts",
    )
    return skew_join(
        leads,
        keyed_opportunities,
        OPPORTUNITY_JOIN_KEY,
        "left",
        spread_by=_SALT_COLUMNS,
        nulls_stay=nulls_stay,
    )


def build_fact(
    leads: DataFrame,
    opportunities: DataFrame,
    spend: DataFrame | None,
    period: Period | None = None,
    *,
    channel: str | None = None,
    rules: LeadRules = STANDARD_RULES,
) -> DataFrame:
    """Build fact rows from staged leads, retaining all staged lead columns.

    Cost columns are omitted if ``spend`` is None. The ``period`` and ``channel`` filters are
    applied early, which is safe because costs are allocated within each channel and month.
    """
    attributed = _filter_period_and_channel(
        with_attribution(leads, rules), period, channel
    )
    if spend is not None:
        attributed = with_costs(attributed, spend)
    return join_opportunities(with_segments(attributed, rules), opportunities)


def build_full_fact(
    leads: DataFrame, opportunities: DataFrame, spend: DataFrame, gathered: bool = False
) -> DataFrame:
    """Build the same rows as :func:`build_fact`, for callers that need all of ``FACT_COLUMNS``.

    Wide rows are expensive to shuffle, so only leads with a non-null join key are shuffled for the
    join, and segments and costs are added after the last shuffle. ``gathered`` prepares the rows
    for a write partitioned by month, which adds a shuffle only when the leads input is small.
    """
    attributed = with_attribution(leads)
    joined = join_opportunities(attributed, opportunities, nulls_stay=True)
    if gathered:
        joined = prepare_partitioned_write(
            joined, "sourced_month", estimated_bytes(leads)
        )
    return with_segments(with_costs(joined, spend, among=attributed)).selectExpr(
        *FACT_COLUMNS
    )


def load_deals(spark: SparkSession, source: str) -> DataFrame:
    """Load staged opportunities for callers that need only a subset of the columns.

    Rows with the same id are deduplicated by row hash, which keeps unused columns, such as long
    notes, out of the shuffle.
    """
    if source_mart(spark, source):
        return OPPORTUNITIES.load(spark, source)
    opportunities = clean_opportunities(
        read_source(spark, source, OPPORTUNITIES.raw_name)
    )
    dedup_keys = [
        "opportunity_id",
        "stage_name",
        "how_did_you_hear_about_us_c",
        "_hash",
    ]
    return (
        opportunities.withColumn("_hash", row_hash(opportunities.columns))
        .dropDuplicates(dedup_keys)
        .drop("_hash")
    )


def load_inputs(
    spark: SparkSession, source: str, expenses: Sequence[StagedTable] = EXPENSE_TABLES
) -> list[DataFrame]:
    """Load a source's staged leads, staged opportunities and spend concurrently."""
    loaders = (LEADS.load, load_deals, partial(load_spend, expenses=expenses))
    return run_concurrently(
        spark, (partial(loader, spark, source) for loader in loaders)
    )


def load_fact(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    *,
    channel: str | None = None,
    expenses: Sequence[StagedTable] = EXPENSE_TABLES,
) -> DataFrame:
    """Read the fact table if the source is a mart; otherwise compute it using ``expenses``.

    In both cases, column pruning limits the scan to the columns that the caller uses.
    """
    if mart := source_mart(spark, source):
        return _filter_period_and_channel(mart.read(FACT_TABLE), period, channel)
    return build_fact(*load_inputs(spark, source, expenses), period, channel=channel)


def load_outcomes(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Load the fact table without cost columns. No expense tables are required."""
    if source_mart(spark, source):
        return load_fact(spark, source, period).drop(*COST_COLUMNS)
    return load_journeys(spark, source, period)


def load_journeys(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    *,
    channel: str | None = None,
) -> DataFrame:
    """Load lead outcomes with all touch and demo timestamps, which the stored fact table omits."""
    loaders = (partial(loader, spark, source) for loader in (LEADS.load, load_deals))
    return build_fact(*run_concurrently(spark, loaders), None, period, channel=channel)


def build_current_fact(
    warehouse: Warehouse, source: str, months: Collection[date | None] | None = None
) -> DataFrame:
    """Build fact rows from the warehouse's current staged tables, optionally limited to ``months``.

    Tables missing from the warehouse are staged from the source. The result is ready to write.
    """
    readers = (LEADS.current, OPPORTUNITIES.current, current_spend)
    leads, opportunities, spend = run_concurrently(
        warehouse.spark, (partial(reader, warehouse, source) for reader in readers)
    )
    if months is not None:
        filtered = with_attribution(leads).where(in_months("sourced_month", months))
        leads = filtered.selectExpr(*leads.columns)
    return build_full_fact(leads, opportunities, spend, gathered=True)


def store_fact(
    warehouse: Warehouse, fact: DataFrame, tag: str | None = None
) -> DataFrame:
    """Write the result of :func:`build_current_fact`, partitioned by month, and read it back."""
    input_versions = _input_versions(warehouse)
    return warehouse.replace(
        FACT_TABLE,
        fact,
        month_column="sourced_month",
        gathered=True,
        tag=tag,
        marks=input_versions,
    )


def get_or_build_fact(warehouse: Warehouse, source: str) -> DataFrame:
    """Return the stored fact table, building it first if it does not exist."""
    if warehouse.version(FACT_TABLE):
        return warehouse.read(FACT_TABLE)
    return store_fact(warehouse, build_current_fact(warehouse, source))


def rebuild_months(
    warehouse: Warehouse, source: str, months: Collection[date | None]
) -> DataFrame:
    """Atomically rebuild the given month partitions and return the full fact table.

    A month is the smallest unit that can be rebuilt, since one lead affects the others' costs.
    The table is then marked as up to date, so ``months`` must include every stale month.
    """
    if not months:
        return warehouse.read(FACT_TABLE)
    rebuilt = build_current_fact(warehouse, source, months)
    input_versions = _input_versions(warehouse)
    return warehouse.replace_months(
        FACT_TABLE, rebuilt, months, input_versions, gathered=True
    )


def report_repeated_leads(warehouse: Warehouse) -> None:
    """Write the fact table's duplicate lead ids to an audit table, and warn if there are any."""
    duplicates = find_duplicate_keys(warehouse.read(FACT_TABLE), "lead_id")
    input_versions = {FACT_TABLE: warehouse.number(FACT_TABLE)}
    stored = warehouse.replace(
        DUPLICATE_LEADS_TABLE, duplicates, key="lead_id", marks=input_versions
    )
    if count := stored.count():
        log.warning(
            "%d lead ids repeat in %s; see %s", count, FACT_TABLE, DUPLICATE_LEADS_TABLE
        )


def lead_opportunity_fact(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the fact table with each lead's channel, month, segments, outcome, value and cost.

    Stages the four raw tables, then overwrites and returns ``f_lead_opportunity``. Duplicate lead
    ids do not fail the job; they trigger a warning and are written to ``repeated_leads``.
    """
    warehouse = open_warehouse(spark, target)
    stage_tables(warehouse, source)
    fact = store_fact(warehouse, build_current_fact(warehouse, source))
    report_repeated_leads(warehouse)
    return fact


def _input_versions(warehouse: Warehouse) -> dict[str, int]:
    table_names = (*(table.name for table in STAGED_TABLES), SPEND_TABLE)
    return {name: warehouse.number(name) for name in table_names}


def _filter_period_and_channel(
    df: DataFrame, period: Period | None, channel: str | None
) -> DataFrame:
    if period:
        df = df.where(period.condition)
    return df.where(col("sales_channel") == channel) if channel else df

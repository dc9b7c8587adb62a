"""Incrementally refresh the fact and bridge tables with changes and new leads.

Each table records the versions of the inputs it was built from and processes only what has changed
since. This works regardless of which job made the changes, and even if that job failed before
completing.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadyield.functions.measures import VALUE_TOTAL_TYPE, is_won, won_value
from leadyield.operators.changes import replace_records
from leadyield.operators.membership import KeySet
from leadyield.operators.rows import union_all
from leadyield.plans.applied import AppliedChanges
from leadyield.plans.bridges import BRIDGES, BridgeTable
from leadyield.plans.diffs import compare_cohorts
from leadyield.plans.fact import (
    build_current_fact,
    rebuild_months,
    store_fact,
    get_or_build_fact,
)
from leadyield.plans.leads import with_attribution
from leadyield.plans.loading import load_lead_exports
from leadyield.plans.merges import add_unknown_leads, apply_lead_feed, merge_changes
from leadyield.plans.spend import SPEND_TABLE, revised_months
from leadyield.plans.staging import (
    LEADS,
    OPPORTUNITIES,
    STAGED_TABLES,
    clean_leads,
    load_opportunity_changes,
)
from leadyield.session import run_concurrently
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.terms import OPPORTUNITY_JOIN_KEY, FACT_TABLE


def find_months_with_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> list[date | None]:
    """Return the distinct sourced months, including null, of rows whose ``key`` is in ``keys``."""
    matched = KeySet.of(keys, key).matching(df.select(key, "sourced_month"))
    return [
        row.sourced_month
        for row in matched.select("sourced_month").distinct().collect()
    ]


def find_stale_months(warehouse: Warehouse) -> set[date | None] | None:
    """Return the fact table's stale months, or None if one of its inputs was fully rebuilt."""
    input_versions = Counter(warehouse.marks(FACT_TABLE))
    fact = warehouse.read(FACT_TABLE)
    if any(
        AppliedChanges(warehouse, t).base > input_versions[t.name]
        for t in STAGED_TABLES
    ):
        return None
    changed_lead_ids, changed_opportunity_ids = (
        AppliedChanges(warehouse, table).keys_since(input_versions[table.name])
        for table in (LEADS, OPPORTUNITIES)
    )
    months = set(revised_months(warehouse, input_versions[SPEND_TABLE]))
    if changed_lead_ids is not None:
        current_leads = with_attribution(warehouse.read(LEADS.name))
        lead_months = union_all(
            df.select(LEADS.key, "sourced_month") for df in (fact, current_leads)
        )
        months.update(find_months_with_keys(lead_months, changed_lead_ids, LEADS.key))
    if changed_opportunity_ids is not None:
        months.update(
            find_months_with_keys(
                fact,
                changed_opportunity_ids.toDF(OPPORTUNITY_JOIN_KEY),
                OPPORTUNITY_JOIN_KEY,
            )
        )
    return months


def catch_up_fact(warehouse: Warehouse, source: str) -> DataFrame:
    """Update the fact table to match a full rebuild, rewriting as few partitions as possible."""
    stale_months = find_stale_months(warehouse)
    if stale_months is None:
        return store_fact(warehouse, build_current_fact(warehouse, source))
    return rebuild_months(warehouse, source, stale_months)


def refresh_changed_months(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Apply lead changes to the fact table, rewriting only the affected month partitions.

    The result matches a full rebuild, and files in other partitions are untouched. An interrupted
    run is safe to retry, and a run with no new changes writes nothing. Returns the full updated
    fact table.
    """
    warehouse = open_warehouse(spark, target)
    get_or_build_fact(warehouse, source)
    apply_lead_feed(warehouse, source)
    return catch_up_fact(warehouse, source)


def refresh_changed_deals(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Apply opportunity changes to the fact table and report the change in monthly wins.

    Opportunities close long after their leads are sourced, so past months keep changing. Only
    months with a lead linked to a changed opportunity are rewritten. Returns one row per channel
    and month.
    """
    warehouse = open_warehouse(spark, target)
    before = get_or_build_fact(warehouse, source)
    merge_changes(
        warehouse, OPPORTUNITIES, source, load_opportunity_changes(spark, source)
    )
    after = catch_up_fact(warehouse, source)
    wins = is_won().cast("int")
    value = won_value().cast(VALUE_TOTAL_TYPE)
    return compare_cohorts(before, after, wins=wins, ltv=value)


def admit_exported_leads(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Load the lead exports and insert the leads that are new to the mart.

    Exports never overwrite CRM records or restore leads deleted by the change feed. New leads are
    added to the staged table, the existing bridge tables and the fact table, where they are
    allocated a share of their month's spend. Returns the fact row counts per channel and month,
    before and after.
    """
    warehouse = open_warehouse(spark, target)
    LEADS.stored(warehouse, source)
    before = get_or_build_fact(warehouse, source)
    add_unknown_leads(
        warehouse, source, clean_leads(load_lead_exports(spark, source, warehouse))
    )
    catch_up_bridges(warehouse)
    return compare_cohorts(before, catch_up_fact(warehouse, source), rows=lit(1))


def catch_up_bridges(warehouse: Warehouse) -> list[DataFrame]:
    """Run :func:`sync_bridge` concurrently for all existing bridge tables."""
    existing_bridges = [bridge for bridge in BRIDGES if warehouse.version(bridge.name)]
    return run_concurrently(
        warehouse.spark, (partial(sync_bridge, warehouse, b) for b in existing_bridges)
    )


def sync_bridge(warehouse: Warehouse, bridge: BridgeTable) -> DataFrame:
    """Replace the bridge rows of leads that have changed since the bridge table was built.

    Returns the net diff, where ``row_delta`` is the change in each bridge row's occurrence count.
    """
    stored = warehouse.read(bridge.name)
    applied = AppliedChanges(warehouse, LEADS)
    input_version = warehouse.marks(bridge.name).get(LEADS.name, 0)
    old_rows = new_rows = stored.limit(0)
    if applied.base > input_version:
        old_rows = stored
        new_rows = bridge.store(warehouse, warehouse.read(LEADS.name))
    elif (changed_ids := applied.keys_since(input_version)) is not None:
        lead_lists = warehouse.read(LEADS.name).select("lead_id", bridge.list_column)
        changed_keys = KeySet.of(changed_ids, "lead_id", unique=True)
        old_rows = changed_keys.matching(stored)
        new_rows = bridge.build(changed_keys.matching(lead_lists))
        bridge.store_rows(warehouse, replace_records(stored, changed_keys, new_rows))
    return (
        union_all(
            [new_rows.withColumn("sign", lit(1)), old_rows.withColumn("sign", lit(-1))]
        )
        .groupBy(
            col(bridge.key).alias("bridge_id"),
            "lead_id",
            col(bridge.kind).alias("item"),
        )
        .agg(F.sum("sign").alias("row_delta"))
        .where(col("row_delta") != 0)
        .select(lit(bridge.kind).alias("list_kind"), "*")
    )


def sync_lead_bridges(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Apply lead changes to the three bridge tables and report the added and removed rows.

    Only the lists of changed leads are exploded and hashed again. Returns one row per bridge row
    whose occurrence count changed, so downstream replicas of the bridge tables can stay in sync.
    """
    warehouse = open_warehouse(spark, target)
    missing_bridges = [
        bridge for bridge in BRIDGES if not warehouse.version(bridge.name)
    ]
    run_concurrently(
        spark,
        (partial(bridge.rebuild, warehouse, source) for bridge in missing_bridges),
    )
    apply_lead_feed(warehouse, source)
    return union_all(catch_up_bridges(warehouse))

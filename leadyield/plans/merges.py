"""Merge the CRM change feeds into the staged lead and opportunity tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadyield.functions.calendar import start_of_day
from leadyield.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    apply_changes,
    get_latest_changes,
)
from leadyield.operators.membership import KeySet
from leadyield.operators.rows import last_per_group, union_all
from leadyield.operators.skew import skew_join, exclude_existing_keys
from leadyield.plans.applied import AppliedChanges
from leadyield.plans.staging import (
    LEADS,
    OPPORTUNITIES,
    StagedTable,
    load_lead_changes,
    load_opportunity_changes,
)
from leadyield.sources.scratch import materialize
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.terms import SNAPSHOT_DATE


def merge_changes(
    warehouse: Warehouse, table: StagedTable, source: str, changes: DataFrame
) -> DataFrame:
    """Merge cleaned changes into a staged table and return the updated table.

    A change is applied only if it is newer than the last one applied to its key, so stale changes
    cannot overwrite a record or restore a deleted one. A replayed batch is detected by reading just
    three columns and writes nothing. To recover from a crash, rerun the batch.
    """
    current = table.current(warehouse, source)
    applied = AppliedChanges(warehouse, table)

    def get_pending_changes(feed: DataFrame) -> DataFrame:
        return applied.not_yet_applied(get_latest_changes(feed, [table.key]))

    if get_pending_changes(changes.select(table.key, *CHANGE_ORDER_COLUMNS)).isEmpty():
        return current
    pending = materialize(get_pending_changes(changes))
    merged = apply_changes(current, pending, table.key)
    return warehouse.replace(
        table.name, merged, key=table.key, marks=applied.record(pending)
    )


def apply_lead_feed(warehouse: Warehouse, source: str) -> DataFrame:
    """Merge the source's lead changes into the staged leads and return the updated table."""
    return merge_changes(
        warehouse, LEADS, source, load_lead_changes(warehouse.spark, source)
    )


def add_unknown_leads(warehouse: Warehouse, source: str, exported: DataFrame) -> None:
    """Append cleaned export rows to the staged leads if their id has never appeared in the mart.

    Keeps the last line for each id and drops rows with a null or empty id.
    """
    key = LEADS.key
    staged = LEADS.stored(warehouse, source)
    applied = AppliedChanges(warehouse, LEADS)
    known_ids = union_all(df.select(key) for df in (staged, applied.latest()))
    known_ids = KeySet.of(exported, key).matching(known_ids)
    deduplicated = last_per_group(exported.where(col(key) != ""), [key], ["line_id"])
    new_leads = materialize(
        exclude_existing_keys(deduplicated, known_ids, key).select(*staged.columns)
    )
    if not new_leads.isEmpty():
        warehouse.append(
            LEADS.name, new_leads, key=key, marks=applied.record(new_leads)
        )


def merge_lead_changes(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Apply inserts, updates and deletes from the change feed to the staged leads.

    The latest change for a lead id replaces all of its rows, and the job is idempotent. Leads are
    staged first if the target has no staged lead table. Returns the full updated table.
    """
    warehouse = open_warehouse(spark, target)
    LEADS.stored(warehouse, source)
    return apply_lead_feed(warehouse, source)


def merge_opportunity_changes(
    spark: SparkSession, source: str, target: Target = None, cut: date = SNAPSHOT_DATE
) -> DataFrame:
    """Merge the opportunity change feed into the staged opportunities in two batches.

    Changes published before ``cut`` form the first batch and the rest form the second. A
    late-arriving change never overwrites a newer one, so the result does not depend on ``cut``.
    Returns the full updated table, with each row's ``last_change_id``.
    """
    warehouse = open_warehouse(spark, target)
    opportunities = OPPORTUNITIES.stored(warehouse, source)
    changes = load_opportunity_changes(spark, source)
    is_before_cutoff = col("published_at") < start_of_day(cut)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        opportunities = merge_changes(
            warehouse, OPPORTUNITIES, source, changes.where(batch_filter)
        )
    applied = AppliedChanges(warehouse, OPPORTUNITIES).latest()
    last_changes = applied.select(
        OPPORTUNITIES.key, col("change_id").alias("last_change_id")
    )
    return skew_join(
        opportunities, last_changes, OPPORTUNITIES.key, "left", unique_right=True
    )

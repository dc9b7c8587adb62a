"""Incrementally maintain funnel counts from the lead change feed.

An append-only *ledger* records each lead version's contribution to the counts. For each batch,
the job looks up the superseded versions, subtracts them from the stored counts, adds the new
versions, and appends those to the ledger. I/O scales with the batch, not the total lead count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from leadyield.functions.measures import is_converted
from leadyield.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    change_sort_key,
    is_delete,
    get_latest_changes,
)
from leadyield.operators.rows import union_all
from leadyield.plans.leads import with_attribution
from leadyield.plans.staging import LEADS, clean_leads
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.streaming.job import StreamJob
from leadyield.streaming.keyed_log import KeyedLog
from leadyield.terms import COHORT_KEYS

FUNNEL_TABLE = "live_funnel"
LEDGER_TABLE = "live_funnel_ledger"

_COUNT_COLUMNS = ("lead_count", "connected_count", "converted_count", "month_score")
_INITIAL_BATCH = "opening"


def initialize_ledger(warehouse: Warehouse, leads: DataFrame) -> None:
    """Initialize the ledger and counts from staged leads, which sort before any change."""
    snapshot = leads.selectExpr(
        "*",
        "CAST(NULL AS STRING) AS change_type",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
    )
    entries = _sum_counts(
        _contributions(snapshot), "lead_id", *CHANGE_ORDER_COLUMNS, *COHORT_KEYS
    )
    initial_entries = _append_to_ledger(warehouse, entries, _INITIAL_BATCH)
    warehouse.replace(
        FUNNEL_TABLE, _sum_counts(initial_entries, *COHORT_KEYS), tag=_INITIAL_BATCH
    )


def post_changes(warehouse: Warehouse, changes: DataFrame, batch: str) -> None:
    """Apply a batch of cleaned changes to the stored counts, unless it was already applied."""
    if warehouse.has_tag(FUNNEL_TABLE, batch):
        return
    new_entries = _append_to_ledger(
        warehouse, get_latest_changes(_contributions(changes), ["lead_id"]), batch
    )
    entries = _ledger(warehouse).rows_of(new_entries)
    counts = _sum_counts(
        union_all([warehouse.read(FUNNEL_TABLE), _compute_deltas(entries, batch)]),
        *COHORT_KEYS,
    )
    warehouse.replace(FUNNEL_TABLE, counts.where(col("lead_count") > 0), tag=batch)


def live_funnel_job(warehouse: Warehouse, source: str) -> StreamJob:
    """Build the job that maintains funnel counts, initializing the ledger on the first call."""
    if not warehouse.version(FUNNEL_TABLE):
        initialize_ledger(warehouse, LEADS.current(warehouse, source))
    return StreamJob(
        "live_funnel", warehouse, ("lead_changes",), clean_leads, post_changes
    )


def stream_live_funnel(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Stream the lead changes and return funnel counts by channel and month.

    When a lead is deleted or moves to another month, its previous contribution is retracted.
    """
    warehouse = open_warehouse(spark, target)
    live_funnel_job(warehouse, source).backfill(source)
    return warehouse.read(FUNNEL_TABLE)


def _contributions(changes: DataFrame) -> DataFrame:
    """Compute each lead version's contribution to the counts. Deletes contribute zero."""
    is_connected = col("connected_with_decision_maker").eqNullSafe(True)
    values = (lit(1), is_connected, is_converted(), col("activity_score"))
    counts = (
        when(is_delete(), 0).otherwise(value.cast("long")).alias(name)
        for name, value in zip(_COUNT_COLUMNS, values, strict=True)
    )
    return with_attribution(changes).select(
        "lead_id", *CHANGE_ORDER_COLUMNS, *COHORT_KEYS, *counts
    )


def _compute_deltas(entries: DataFrame, batch: str) -> DataFrame:
    """Return the new counts and negated old counts for leads with a newer change in the batch.

    Window partitions are small: a lead has one entry per batch, plus one per staged cohort.
    """
    lead_window = Window.partitionBy("lead_id")
    is_new = col("batch") == batch
    # A redelivered change has entries in two batches; break the tie so that only one counts.
    version = struct(change_sort_key().alias("position"), "batch")
    prev_version = F.max(when(~is_new, version)).over(lead_window)
    is_superseded = (
        ~F.max(change_sort_key()).over(lead_window).eqNullSafe(prev_version["position"])
    )
    sign = when(is_superseded, when(is_new, 1).when(version == prev_version, -1))
    return (
        entries.withColumn("sign", sign)
        .where(col("sign").isNotNull())
        .select(
            *COHORT_KEYS,
            *((col(name) * col("sign")).alias(name) for name in _COUNT_COLUMNS),
        )
    )


def _ledger(warehouse: Warehouse) -> KeyedLog:
    return KeyedLog(warehouse, LEDGER_TABLE, "lead_id")


def _append_to_ledger(
    warehouse: Warehouse, entries: DataFrame, batch: str
) -> DataFrame:
    return _ledger(warehouse).append(entries.withColumn("batch", lit(batch)), batch)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

"""Flag inactive open deals, correcting the flags when changes arrive late.

Instead of individual changes, the job stores each deal's *bursts*: session windows of changes with
no long inactivity gap. A late change can extend or merge bursts but never split one, so no other
state is needed. Each stored burst has a ``stalled`` flag. A batch appends a new version of the
bursts for the deals it contains, and for deals whose deadline expired as it advanced the watermark
(the latest change time seen so far). No other deals are read or written.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lead, lit, struct, when

from leadyield.functions.calendar import day_of, start_of_day, seconds_between
from leadyield.functions.measures import is_closed
from leadyield.operators.changes import CHANGE_ORDER_COLUMNS, is_delete
from leadyield.operators.rows import union_all
from leadyield.plans.staging import clean_opportunities
from leadyield.sources.scratch import materialize
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.streaming.job import StreamJob
from leadyield.streaming.keyed_log import KeyedLog

BURSTS_TABLE = "deal_bursts"
# A deal is stalled once it has been inactive for longer than this. Must be at least one day.
INACTIVITY_THRESHOLD = timedelta(days=14)

_KEY = "opportunity_id"
_BURST_END_COLUMN = "last.changed_at"
_MIN_TIMESTAMP_MICROS = -(1 << 62)


def daily_bursts(changes: DataFrame) -> DataFrame:
    """Build one burst per deal and day, with its start time (``began``) and ``last`` change."""
    is_open = (~is_delete() & ~is_closed()).alias("is_open")
    last_change = F.max(struct(*CHANGE_ORDER_COLUMNS, "stage_name", is_open)).alias(
        "last"
    )
    daily_groups = changes.groupBy(_KEY, day_of("changed_at").alias("day"))
    return daily_groups.agg(F.min("changed_at").alias("began"), last_change).drop("day")


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge a deal's bursts within the inactivity threshold and add the next burst's start time.

    The windows process at most a few rows per deal and day, however often the deal changes.
    """
    deal_window = Window.partitionBy(_KEY).orderBy("began", "last")
    prev_end = F.max(_BURST_END_COLUMN).over(
        deal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "after_silence", _exceeds_inactivity_threshold(prev_end, col("began"))
        )
        .withColumn("burst_no", count_if("after_silence").over(deal_window))
        .groupBy(_KEY, "burst_no")
        .agg(F.min("began").alias("began"), F.max("last").alias("last"))
        .select(
            _KEY, "began", "last", lead("began").over(deal_window).alias("resumed_at")
        )
    )


def flag_stalled_bursts(bursts: DataFrame, watermark: int) -> DataFrame:
    """Set ``stalled`` on bursts that left a deal open and inactive beyond the threshold.

    A burst that could still stall gets a ``deadline``, and stalls once the watermark passes it.
    """
    deadline = _epoch_micros(
        col(_BURST_END_COLUMN)
    ) + INACTIVITY_THRESHOLD // timedelta(microseconds=1)
    is_open = col("last.is_open")
    is_inactive = col("resumed_at").isNotNull() | (deadline < watermark)
    return bursts.withColumns(
        {
            "stalled": is_open & is_inactive,
            "deadline": when(is_open & ~is_inactive, deadline),
        }
    )


def update_flags(warehouse: Warehouse, changes: DataFrame, batch: str) -> None:
    """Add, update and retract the stored flags for a batch of cleaned changes."""
    log = KeyedLog(warehouse, BURSTS_TABLE, _KEY)
    table_version = warehouse.version(BURSTS_TABLE)
    if table_version and batch in table_version.folders:
        return
    bursts = materialize(daily_bursts(changes))
    prev_watermark = (
        table_version.marks["clock"] if table_version else _MIN_TIMESTAMP_MICROS
    )
    (watermark,) = bursts.agg(
        greatest(_epoch_micros(F.max(_BURST_END_COLUMN)), lit(prev_watermark))
    ).first()
    if table_version:
        # Deadlines are clustered by batch, so Parquet data skipping prunes all but recent batches.
        expired = warehouse.read(BURSTS_TABLE).where(
            col("deadline").between(prev_watermark, watermark - 1)
        )
        affected_keys = union_all(df.select(_KEY) for df in (bursts, expired))
        bursts = union_all(
            [_get_latest_burst_versions(log.rows_of(affected_keys)), bursts]
        )
    next_version = lit(warehouse.number(BURSTS_TABLE) + 1)
    flagged = flag_stalled_bursts(merge_bursts(bursts), watermark).withColumn(
        "edition", next_version
    )
    log.append(flagged, batch, marks={"clock": watermark})


def stalled_deals(warehouse: Warehouse) -> DataFrame:
    """Return each stored change after which an open deal exceeded the inactivity threshold."""
    flagged = _get_latest_burst_versions(warehouse.read(BURSTS_TABLE)).where("stalled")
    quiet_since = col(_BURST_END_COLUMN).alias("quiet_since")
    return flagged.select(
        "last.change_id", _KEY, "last.stage_name", quiet_since, "resumed_at"
    )


def stalled_deals_job(warehouse: Warehouse) -> StreamJob:
    """Build the job that maintains stalled-deal flags from the opportunity change feed."""
    tables = ("opportunity_changes",)
    return StreamJob(
        "stalled_deals", warehouse, tables, clean_opportunities, update_flags
    )


def stream_stalled_deals(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Stream the deal changes and flag open deals that are inactive for more than 14 days.

    Returns one row per inactivity gap. Gaps with a null ``resumed_at`` are ongoing and need
    follow-up.
    """
    warehouse = open_warehouse(spark, target)
    stalled_deals_job(warehouse).backfill(source)
    return stalled_deals(warehouse)


def _get_latest_burst_versions(bursts: DataFrame) -> DataFrame:
    """Return the latest version of each deal's bursts.

    The window processes at most one version per batch, however often a deal changes.
    """
    is_latest = col("edition") == F.max("edition").over(Window.partitionBy(_KEY))
    return bursts.withColumn("is_latest", is_latest).where("is_latest")


def _epoch_micros(timestamp: Column) -> Column:
    return (
        seconds_between(start_of_day(date(1970, 1, 1)), timestamp) * 1_000_000
    ).cast("long")


def _exceeds_inactivity_threshold(start: Column, end: Column) -> Column:
    return end - start > lit(INACTIVITY_THRESHOLD)

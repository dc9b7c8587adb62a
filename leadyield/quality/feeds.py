"""Freshness and snapshot consistency checks for the CRM change feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from leadyield.functions.calendar import day_of, start_of_day, seconds_between
from leadyield.functions.measures import safe_divide
from leadyield.operators.changes import is_delete, get_latest_changes
from leadyield.operators.rows import union_all
from leadyield.plans.conflicts import get_latest_records
from leadyield.plans.staging import OPPORTUNITIES, load_opportunity_changes
from leadyield.sources.schemas import CHANGE_HEADER
from leadyield.sources.tables import read_source
from leadyield.terms import SNAPSHOT_DATE

FEEDS = ("lead_changes", "opportunity_changes")
# A change is late if the lag from event time to publish time exceeds this threshold.
LATE_AFTER_MINUTES = 60


def delivery_delays(changes: DataFrame) -> DataFrame:
    """Compute change counts, delivery counts and lag metrics per publish date."""
    lag_seconds = seconds_between(col("changed_at"), col("published_at"))
    return (
        changes.groupBy(*CHANGE_HEADER.names)
        .count()
        .groupBy(day_of("published_at").alias("published_date"))
        .agg(
            count("*").alias("change_count"),
            F.sum("count").alias("delivery_count"),
            count_if(is_delete()).alias("delete_count"),
            count_if(lag_seconds > LATE_AFTER_MINUTES * 60).alias("late_count"),
            safe_divide(F.sum(lag_seconds), count("*") * 60).alias("mean_lag_minutes"),
            safe_divide(F.max(lag_seconds), lit(60)).alias("max_lag_minutes"),
        )
    )


def feed_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Measure daily lag and duplicate deliveries for each change feed.

    The maximum lag indicates how long to wait before treating a month's metrics as final. Returns
    one row per feed and publish date.
    """
    return union_all(
        delivery_delays(read_source(spark, source, feed)).select(
            lit(feed).alias("feed"), "*"
        )
        for feed in FEEDS
    )


def snapshot_differences(
    snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the keys for which the snapshot does not match the latest change.

    The snapshot must have one row per key. ``differing_columns`` lists the mismatched columns in
    schema order.
    """
    value_cols = [
        name for name in snapshot.columns if name != key and name in changes.columns
    ]
    snapshot_records = snapshot.select(key, struct(*value_cols).alias("held"))
    joined = snapshot_records.join(get_latest_changes(changes, [key]), key, "full")
    diffs = (
        when(~col("held")[name].eqNullSafe(col(name)), name) for name in value_cols
    )
    differing_cols = concat_ws(",", *diffs)
    issue = (
        when(col("changed_at").isNull(), "missing_from_feed")
        .when(col("held").isNull(), when(~is_delete(), "missing_from_snapshot"))
        .when(is_delete(), "deleted_in_feed")
        .when(differing_cols != "", "differs")
    )
    return (
        joined.withColumn("issue", issue)
        .where(col("issue").isNotNull())
        .select(
            key,
            "issue",
            when(col("issue") == "differs", differing_cols).alias("differing_columns"),
            col("changed_at").alias("last_changed_at"),
        )
    )


def snapshot_feed_drift(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """List the opportunities that differ between the snapshot and the change feed.

    The feed is replayed up to the start of ``as_of``, when the snapshot was taken. Reports read
    the snapshot while the stage history reads the feed, so they are inconsistent for these records.
    """
    snapshot = get_latest_records(OPPORTUNITIES, OPPORTUNITIES.load(spark, source))
    changes = load_opportunity_changes(spark, source).where(
        col("changed_at") < start_of_day(as_of)
    )
    return snapshot_differences(snapshot, changes, OPPORTUNITIES.key)

"""Deal stage transitions and daily open deal counts, derived from stage history intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from leadyield.functions.calendar import day_of, ceil_to_day, seconds_between
from leadyield.functions.measures import is_closed, safe_divide
from leadyield.operators.rows import explode_variants
from leadyield.plans.history import STAGE_CHANGE, build_stage_intervals
from leadyield.plans.staging import load_opportunity_changes

STALE_AFTER_DAYS = 30
_SECONDS_PER_HOUR = 3600


def count_stage_transitions(intervals: DataFrame) -> DataFrame:
    """Count transitions and distinct deals per stage pair, with the mean time to transition."""
    transition_count = count("*")
    total_seconds = F.sum(seconds_between(col("valid_from"), col("valid_to")))
    return (
        intervals.where(col("ended_by") == STAGE_CHANGE)
        .withColumnsRenamed({"stage_name": "from_stage", "next_stage": "to_stage"})
        .groupBy("from_stage", "to_stage")
        .agg(
            transition_count.alias("move_count"),
            count_distinct("opportunity_id").alias("opportunity_count"),
            safe_divide(
                transition_count,
                F.sum(transition_count).over(Window.partitionBy("from_stage")),
            ).alias("move_share"),
            safe_divide(total_seconds, transition_count * _SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )


def stage_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count stage transitions and compute the mean time in stage before each.

    Returns one row per pair of stages, showing where deals stall or revert to an earlier stage.
    """
    return count_stage_transitions(
        build_stage_intervals(load_opportunity_changes(spark, source))
    )


def count_daily_open_deals(intervals: DataFrame, last_day: Column) -> DataFrame:
    """Count open and stale deals per stage at every midnight through ``last_day``.

    To avoid exploding each interval into daily rows, emit a +1 delta on its start date and a -1
    delta on its end date, then take a running sum per stage.
    """
    start = col("start")
    stale_from = col("stale_from")
    end = col("end")
    stale_delta = (stale_from < end).cast("int")
    deltas = [
        {"day": start, "open_count": lit(1), "stale_count": lit(0)},
        {
            "day": least(stale_from, end),
            "open_count": lit(0),
            "stale_count": stale_delta,
        },
        {"day": end, "open_count": lit(-1), "stale_count": -stale_delta},
    ]
    count_columns = ("open_count", "stale_count")
    stage_window = Window.partitionBy("stage_name").orderBy("day")
    return (
        intervals.where(~is_closed())
        .select(
            "stage_name",
            ceil_to_day("valid_from").alias("start"),
            date_add(day_of("valid_from"), STALE_AFTER_DAYS + 1).alias("stale_from"),
            coalesce(ceil_to_day("valid_to"), date_add(last_day, 1)).alias("end"),
        )
        .select("stage_name", explode_variants(deltas))
        .groupBy("stage_name", "day")
        .agg(
            *(
                F.sum(F.sum(name)).over(stage_window).alias(name)
                for name in count_columns
            )
        )
        .withColumn("lasts", datediff(lead("day").over(stage_window), "day"))
        .where(col("open_count") > 0)
        .withColumn("offset", explode(sequence(lit(0), col("lasts") - 1)))
        .select(
            date_add("day", col("offset")).alias("snapshot_date"),
            "stage_name",
            *count_columns,
        )
    )


def open_deals_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct daily counts of open deals and stale deals (over a month in stage).

    Returns one row per day and stage, equivalent to a daily snapshot taken at midnight.
    """
    changes = load_opportunity_changes(spark, source)
    last_snapshot_date = changes.agg(date_add(F.max(day_of("changed_at")), 1)).scalar()
    return count_daily_open_deals(build_stage_intervals(changes), last_snapshot_date)

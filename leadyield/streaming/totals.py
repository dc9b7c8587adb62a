"""Streaming aggregations for running totals. State is small: a few rows per day or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from leadyield.functions import measures
from leadyield.functions.calendar import day_of
from leadyield.functions.measures import safe_divide
from leadyield.operators.attribution import TOUCH_TIME_COLUMNS
from leadyield.operators.rows import explode_variants, union_all
from leadyield.plans.leads import with_attribution
from leadyield.plans.spend import ADVERTISING_LINE, cost_line_channel, current_spend
from leadyield.plans.staging import clean_leads
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.streaming.job import SMALL_STATE_SETTINGS, StreamJob

UNIT_COSTS_TABLE = "monthly_unit_costs"
WEEKLY_TOUCHES_TABLE = "weekly_touches"

WINDOW_DAYS = 7


def monthly_effort(raw_leads: DataFrame) -> DataFrame:
    """Count leads and sales touches by channel and month."""
    return (
        with_attribution(clean_leads(raw_leads))
        .groupBy("sales_channel", "sourced_month")
        .agg(measures.lead_count(), F.sum("activity_score").alias("month_score"))
    )


def unit_costs(monthly_totals: DataFrame, spend: DataFrame) -> DataFrame:
    """Add advertising cost per lead and salary per touch to monthly totals, defaulting to 0."""
    is_advertising = col("cost_line") == ADVERTISING_LINE.name
    amount = col("amount")
    costs = spend.where(col("month").isNotNull()).select(
        cost_line_channel().alias("sales_channel"),
        col("month").alias("sourced_month"),
        when(is_advertising, amount).alias("advertising"),
        when(~is_advertising, amount).alias("salary"),
    )
    lead_count = F.sum("lead_count")
    touch_count = F.sum("month_score")
    return (
        union_all([monthly_totals, costs])
        .groupBy("sales_channel", "sourced_month")
        .agg(
            lead_count.alias("lead_count"),
            touch_count.alias("month_score"),
            zeroifnull(safe_divide(F.sum("advertising"), lead_count)).alias(
                "advertising_per_lead"
            ),
            zeroifnull(safe_divide(F.sum("salary"), touch_count)).alias(
                "salary_per_touch"
            ),
        )
        .where(col("lead_count").isNotNull())
    )


def unit_costs_job(warehouse: Warehouse, source: str) -> StreamJob:
    """Build the job that updates monthly unit costs as leads arrive.

    Spend is read when the job is created.
    """
    spend = current_spend(warehouse, source)

    def write_batch(target: Warehouse, monthly_totals: DataFrame, batch: str) -> None:
        target.replace(UNIT_COSTS_TABLE, unit_costs(monthly_totals, spend), tag=batch)

    return StreamJob(
        "unit_costs",
        warehouse,
        ("leads",),
        monthly_effort,
        write_batch,
        "complete",
        SMALL_STATE_SETTINGS,
    )


def stream_monthly_unit_costs(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Aggregate the lead stream and return the monthly cost per lead and per sales touch.

    Each new lead lowers its month's unit costs, no matter how late it arrives.
    """
    warehouse = open_warehouse(spark, target)
    unit_costs_job(warehouse, source).backfill(source)
    return warehouse.read(UNIT_COSTS_TABLE)


def daily_touches(raw_leads: DataFrame) -> DataFrame:
    """Count touches by day, channel and touch kind."""
    touches = explode_variants(
        {"touch_kind": lit(k), "day": day_of(c)} for k, c in TOUCH_TIME_COLUMNS.items()
    )
    return (
        with_attribution(clean_leads(raw_leads))
        .select("sales_channel", touches)
        .where(col("day").isNotNull())
        .groupBy("day", "sales_channel", "touch_kind")
        .count()
    )


def rolling_weekly_totals(daily_counts: DataFrame) -> DataFrame:
    """Sum daily counts over seven-day windows that slide by one day.

    Explodes the daily aggregates rather than individual touches.
    """
    return (
        daily_counts.withColumn(
            "offset", explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
        )
        .withColumn("window_start", date_sub("day", col("offset")))
        .groupBy("window_start", "sales_channel", "touch_kind")
        .agg(F.sum("count").alias("touch_count"))
    )


def weekly_touches_job(warehouse: Warehouse) -> StreamJob:
    """Build the job that updates touch counts for all seven-day windows as leads arrive."""

    def write_batch(target: Warehouse, daily_counts: DataFrame, batch: str) -> None:
        target.replace(
            WEEKLY_TOUCHES_TABLE, rolling_weekly_totals(daily_counts), tag=batch
        )

    return StreamJob(
        "weekly_touches",
        warehouse,
        ("leads",),
        daily_touches,
        write_batch,
        "complete",
        SMALL_STATE_SETTINGS,
    )


def stream_weekly_touches(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Stream leads and count forms, first calls, first texts and meetings in sliding windows.

    Seven-day windows smooth out the weekend dip. Returns one row per window start, channel and
    touch kind.
    """
    warehouse = open_warehouse(spark, target)
    weekly_touches_job(warehouse).backfill(source)
    return warehouse.read(WEEKLY_TOUCHES_TABLE)

"""Sales cycle length and time-to-close analyses.

Durations are whole days. Both analyses first count deals per duration, so window functions run over
a histogram whose size is bounded by the date range, and the results remain exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, product, when

from leadyield.functions.calendar import day_of
from leadyield.functions.measures import is_closed, safe_divide
from leadyield.operators.attribution import assign_sourced_month
from leadyield.plans.fact import load_outcomes
from leadyield.plans.staging import OPPORTUNITIES
from leadyield.terms import SNAPSHOT_DATE


def compute_sales_cycle_percentiles(
    outcomes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the mean and percentiles of days from sourcing to close, per channel, size and outcome.

    Percentiles use the nearest-rank method. Deals with a null or negative cycle length are excluded
    from the statistics and reported in ``excluded_count``.
    """
    group_cols = ["sales_channel", "location_count_segment", "stage_name"]
    cycle_days = datediff("close_date", "sourced_date")
    days = col("days")
    deals = col("deals")
    group_window = Window.partitionBy(*group_cols)
    percentile_exprs = (
        F.min(when(col("so_far") * 100 >= col("total") * p, days)).alias(f"p{p}_days")
        for p in percentiles
    )
    return (
        assign_sourced_month(outcomes.where(is_closed()))
        .withColumn("days", when(cycle_days >= 0, cycle_days))
        .groupBy(*group_cols, "days")
        .agg(count(days).alias("deals"), count_if(days.isNull()).alias("excluded"))
        .withColumn("so_far", F.sum(deals).over(group_window.orderBy(days)))
        .withColumn("total", F.sum(deals).over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum(deals).alias("deal_count"),
            F.sum("excluded").alias("excluded_count"),
            safe_divide(F.sum(days * deals), F.sum(deals)).alias("mean_days"),
            *percentile_exprs,
        )
    )


def sales_cycle_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact sales cycle percentiles by channel, size band and outcome.

    These indicate how long a cohort must mature before its win rate is meaningful.
    """
    return compute_sales_cycle_percentiles(load_outcomes(spark, source))


def estimate_survival_curves(
    opportunities: DataFrame, group_col: str, as_of: date
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a deal is still open after each duration.

    Deals that had not closed before ``as_of`` are right-censored at that date.
    """
    created_date = day_of("created_ts")
    closed = col("closed")
    end_date = when(closed, col("close_date")).otherwise(as_of)
    desc_window = Window.partitionBy(group_col).orderBy(desc("duration_days"))
    asc_window = Window.partitionBy(group_col).orderBy("duration_days")
    at_risk = F.sum(col("closed_count") + col("censored_count")).over(desc_window)
    survival_prob = product(1 - safe_divide("closed_count", "at_risk")).over(asc_window)
    return (
        opportunities.where(created_date < as_of)
        .withColumn(
            "closed", is_closed() & (col("close_date") < as_of).eqNullSafe(True)
        )
        .groupBy(group_col, datediff(end_date, created_date).alias("duration_days"))
        .agg(
            count_if(closed).alias("closed_count"),
            count_if(~closed).alias("censored_count"),
        )
        .where(col("duration_days") >= 0)
        .select(
            group_col,
            "duration_days",
            at_risk.alias("at_risk"),
            "closed_count",
            "censored_count",
        )
        .withColumn("still_open", survival_prob)
    )


def time_to_close_survival(
    spark: SparkSession, source: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate time-to-close survival curves per business issue, including deals still open.

    Averaging only closed deals would underestimate cycle length. Returns one row per issue and
    duration in days.
    """
    return estimate_survival_curves(
        OPPORTUNITIES.load(spark, source), "business_issue_c", as_of
    )

"""Reconcile the spend and leads that are excluded from the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from leadyield.functions import measures
from leadyield.functions.measures import COST_TOTAL_TYPE, sum_or_zero
from leadyield.operators.rows import explode_variants, union_all
from leadyield.plans.costs import with_costs
from leadyield.plans.fact import build_fact, load_inputs
from leadyield.plans.leads import load_attributed_leads
from leadyield.plans.spend import COST_LINES, load_spend
from leadyield.terms import REPORT_PERIOD, Period

# All amounts are assumed to be in this currency.
BOOK_CURRENCY = "US$"


def reconcile_spend(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Compare spend per month and cost line with the costs allocated to attributed leads."""
    cost_line_exprs = (
        {
            "cost_line": when(line.carriers, line.name),
            "allocated": col(line.share),
            "weight": col(line.weight or "lead_count"),
        }
        for line in COST_LINES
    )
    sum_cols = ["activity_score", *(line.share for line in COST_LINES)]
    allocations = (
        with_costs(leads, spend)
        .groupBy("sales_channel", col("sourced_month").alias("month"))
        .agg(measures.lead_count(), *(F.sum(name).alias(name) for name in sum_cols))
        .select("month", "lead_count", explode_variants(cost_line_exprs))
    )
    booked_spend = spend.where(col("amount").isNotNull())
    outcome = (
        when(col("spend").isNull(), "no_spend")
        .when(col("lead_count") == 0, "no_leads")
        .when(col("weight") == 0, "no_activity")
        .otherwise("allocated")
    )
    return (
        union_all([allocations, booked_spend])
        .where(col("month").isNotNull() & col("cost_line").isNotNull())
        .groupBy("month", "cost_line")
        .agg(
            F.sum("amount").cast("decimal(38,2)").alias("spend"),
            sum_or_zero("lead_count").alias("lead_count"),
            sum_or_zero("allocated").cast(COST_TOTAL_TYPE).alias("allocated"),
            F.sum("weight").alias("weight"),
            (count_if(col("currency") != BOOK_CURRENCY) > 0).alias("other_currency"),
        )
        .select(
            "month",
            "cost_line",
            "spend",
            "lead_count",
            "allocated",
            (col("spend") - col("allocated")).alias("unallocated"),
            outcome.alias("outcome"),
            "other_currency",
        )
    )


def spend_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each month's spend was allocated to leads, and why the rest was not.

    Unallocated spend is missing from every report, which overstates the return. Returns one row
    per month and cost line, flagging those that include another currency.
    """
    return reconcile_spend(
        load_attributed_leads(spark, source), load_spend(spark, source)
    )


def report_coverage(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate lead counts, wins and amounts for reported leads and for each exclusion reason.

    A lead is excluded if it was sourced outside the period, or has a null sourced month because
    it was only called, only texted or never contacted.
    """
    month = col("sourced_month")
    coverage = (
        when(month < period.start, "before_period")
        .when(month < period.end, "reported")
        .when(month.isNotNull(), "after_period")
        .when(col("first_sales_call_ts").isNotNull(), "call_only")
        .when(col("first_text_sent_ts").isNotNull(), "text_only")
        .otherwise("untouched")
    )
    return (
        build_fact(*load_inputs(spark, source))
        .groupBy("sales_channel", coverage.alias("coverage"))
        .agg(*measures.return_aggregates())
    )

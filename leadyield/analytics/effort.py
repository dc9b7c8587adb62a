"""Win rates by response time and sales effort, and prioritized call lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_if, datediff, desc, least, when

from leadyield.functions import measures
from leadyield.functions.measures import (
    COST_TOTAL_TYPE,
    is_converted,
    percent,
    safe_divide,
)
from leadyield.operators.attribution import FIRST_TOUCH_COLUMNS
from leadyield.operators.rows import top_n_per_group
from leadyield.plans.fact import load_fact, load_journeys
from leadyield.plans.leads import load_attributed_leads, with_segments
from leadyield.plans.staging import SALARIES
from leadyield.terms import DISQUALIFIED, INBOUND, REPORT_PERIOD, Period

# Response delay bands as (inclusive upper bound in days, label).
DELAY_BANDS = ((-1, "before_form"), (0, "0"), (1, "1"), (3, "2-3"), (7, "4-7"))
LONGEST_DELAY_BAND = "8+"


def count_outcomes_by_delay(journeys: DataFrame) -> DataFrame:
    """Compute inbound funnel counts by month and delay from form submission to first response."""
    delay_days = datediff(
        least(*FIRST_TOUCH_COLUMNS).cast("date"), "form_submission_date"
    )
    band = when(delay_days.isNull(), "never")
    for max_days, label in DELAY_BANDS:
        band = band.when(delay_days <= max_days, label)
    return (
        journeys.where(F.col("sales_channel") == INBOUND)
        .groupBy(
            "sourced_month", band.otherwise(LONGEST_DELAY_BAND).alias("delay_band")
        )
        .agg(
            measures.lead_count(),
            count_if("connected_with_decision_maker").alias("connected_count"),
            count_if(is_converted()).alias("converted_count"),
            measures.won_count(),
        )
        .withColumn("lead_won_rate", percent("won_count", "lead_count"))
    )


def speed_to_lead(spark: SparkSession, source: str) -> DataFrame:
    """Show whether faster responses to inbound forms lead to more connections and wins.

    Returns one row per month and delay band, which can be used to set a response time target.
    """
    return count_outcomes_by_delay(load_journeys(spark, source, channel=INBOUND))


def compute_response_curve(fact: DataFrame) -> DataFrame:
    """Compute wins, salary cost and their cumulative shares per channel and activity score.

    Each window partition has one row per distinct score, so its size grows at most with the square
    root of the number of touches.
    """
    channel_window = Window.partitionBy("sales_channel")
    running_window = channel_window.orderBy("activity_score")
    salary_cac = F.col("inbound_salary_cac") + F.col("outbound_salary_cac")
    leads_above = F.sum("lead_count").over(channel_window) - F.sum("lead_count").over(
        running_window
    )
    share_cols = {
        "won_share_to_here": "won_count",
        "salary_share_to_here": "salary_cac",
    }
    return (
        fact.groupBy("sales_channel", "activity_score")
        .agg(
            measures.lead_count(),
            measures.won_count(),
            F.sum(salary_cac).cast(COST_TOTAL_TYPE).alias("salary_cac"),
        )
        .select(
            "*",
            (leads_above + F.col("lead_count")).alias("leads_at_or_above"),
            *(
                safe_divide(
                    F.sum(col).over(running_window), F.sum(col).over(channel_window)
                ).alias(name)
                for name, col in share_cols.items()
            ),
        )
    )


def effort_response_curve(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Show how wins and salary cost grow with sales touches, to identify diminishing returns.

    Returns one row per channel and touch count. Once the salary share grows faster than the win
    share, effort is better spent on new leads.
    """
    return compute_response_curve(load_fact(spark, source, period, expenses=[SALARIES]))


def build_call_lists(segmented_leads: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` open leads by value per channel and segment. Requires segment columns."""
    group_cols = ["sales_channel", "location_count_segment", "online_ordering_segment"]
    value_col = "annual_account_value"
    is_resolved = is_converted() | F.col("status").eqNullSafe(DISQUALIFIED)
    candidates = (
        segmented_leads.where(F.col("converted_opportunity_id").isNull() & ~is_resolved)
        .groupBy(*group_cols, "lead_id")
        .agg(F.max(value_col).alias(value_col))
        .where(F.col("lead_id").isNotNull() & F.col(value_col).isNotNull())
    )
    sort_order = [desc(value_col), asc("lead_id")]
    ranked = top_n_per_group(candidates, group_cols, sort_order, size, "lead_rank")
    return ranked.select(*group_cols, "lead_rank", "lead_id", value_col)


def top_open_leads(spark: SparkSession, source: str, size: int = 25) -> DataFrame:
    """Build call lists of the highest-value open leads in each channel and segment.

    A lead is open if it has no deal and is neither converted nor disqualified.
    """
    return build_call_lists(with_segments(load_attributed_leads(spark, source)), size)

"""Monthly cohort analyses. A cohort is the set of leads sourced by one channel in one month.

Each analysis first aggregates its input to a few rows per cohort, so window partition sizes are
bounded by the date range.
"""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from leadyield.functions import measures
from leadyield.functions.calendar import day_of, month_index, ceil_to_day
from leadyield.functions.measures import VALUE_TOTAL_TYPE, is_won, percent, sum_or_zero
from leadyield.operators.changes import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
)
from leadyield.operators.rows import explode_variants, union_all
from leadyield.plans.fact import load_fact, load_journeys
from leadyield.plans.leads import load_attributed_leads
from leadyield.plans.staging import load_opportunity_changes
from leadyield.terms import COHORT_KEYS

_PAYMENTS_PER_YEAR = 12


def filter_cohort_rows(df: DataFrame) -> DataFrame:
    """Return the rows that belong to a cohort, i.e. those with a non-null ``sourced_month``."""
    return df.where(col("sourced_month").isNotNull())


def compute_payback_curves(fact: DataFrame, months: int = 24) -> DataFrame:
    """Compute each cohort's cumulative wins and revenue by age, and compare revenue with its CAC.

    A won deal pays its annual value in 12 equal installments, starting the month after it closes.
    """
    close_age = greatest(
        month_index("close_date") - month_index("sourced_month"), lit(0)
    )
    is_dated_win = is_won() & col("close_date").isNotNull()
    months_since_close = col("age_months") - col("close_age")
    payments = when(
        months_since_close > 0, least(months_since_close, lit(_PAYMENTS_PER_YEAR))
    )
    revenue = sum_or_zero(col("total_ltv") * payments) / _PAYMENTS_PER_YEAR
    return (
        filter_cohort_rows(fact)
        .groupBy(*COHORT_KEYS, when(is_dated_win, close_age).alias("close_age"))
        .agg(*measures.return_aggregates())
        .withColumn("age_months", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(*COHORT_KEYS, "age_months")
        .agg(
            sum_or_zero(when(months_since_close >= 0, col("won_count"))).alias(
                "wins_to_date"
            ),
            revenue.cast(VALUE_TOTAL_TYPE).alias("revenue_to_date"),
            measures.total_cac("cohort_cac"),
        )
        .withColumn("paid_back", col("revenue_to_date") - col("cohort_cac") >= 0)
    )


def cohort_payback(spark: SparkSession, source: str) -> DataFrame:
    """Track each cohort for 24 months to find when its revenue covers its acquisition cost.

    The return rate shows whether a channel is profitable; this shows its payback period. Returns
    one row per channel, month and age in months.
    """
    return compute_payback_curves(load_fact(spark, source))


def count_funnel_milestones(journeys: DataFrame) -> DataFrame:
    """Count rows per cohort and funnel step, split by whether they completed all earlier steps."""
    steps = {
        "sourced": lit(True),
        "contacted": coalesce("first_sales_call_ts", "first_text_sent_ts").isNotNull(),
        "meeting": col("first_meeting_booked_ts").isNotNull(),
        "opportunity": col("opportunity_id").isNotNull(),
        "demo": col("demo_ts").isNotNull(),
        "won": is_won(),
    }
    reached_counts = [
        count_if(all_steps_met) for all_steps_met in accumulate(steps.values(), and_)
    ]
    step_rows = (
        {
            "step_no": lit(index + 1),
            "step_name": lit(name),
            "reached_count": reached_counts[index],
            "skipped_count": count_if(condition) - reached_counts[index],
            "step_rate": percent(
                reached_counts[index], reached_counts[index - 1] if index else lit(None)
            ),
        }
        for index, (name, condition) in enumerate(steps.items())
    )
    return (
        filter_cohort_rows(journeys)
        .groupBy(*COHORT_KEYS)
        .agg(explode_variants(step_rows))
    )


def milestone_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report each cohort's funnel drop-off from first contact to win.

    Returns one row per channel, month and step. Leads that reach a step but missed an earlier one,
    usually due to missing CRM data, are counted separately as skipped.
    """
    return count_funnel_milestones(load_journeys(spark, source))


def count_deal_states_at_age(
    leads: DataFrame, changes: DataFrame, days: int
) -> DataFrame:
    """Count each cohort's attributed leads by their deal state ``days`` after sourcing.

    This is an as-of join at midnight boundaries. Both sides are reduced to one row per deal and day
    and then unioned, so window partitions stay small even for deals with many leads or changes.
    """
    lead_counts = (
        filter_cohort_rows(leads)
        .groupBy(
            col("converted_opportunity_id").alias("opportunity_id"),
            date_add("sourced_date", days).alias("day"),
            *COHORT_KEYS,
        )
        .agg(measures.lead_count())
    )
    state = struct(
        when(is_delete(), "deleted").otherwise("has_deal").alias("deal_state"),
        when(~is_delete(), col("stage_name")).alias("stage_name"),
    )
    daily_changes = changes.select(
        "opportunity_id",
        ceil_to_day("changed_at").alias("day"),
        *CHANGE_ORDER_COLUMNS,
        state.alias("state"),
    )
    deal_window = Window.partitionBy("opportunity_id").orderBy("day")
    last_change_date = changes.agg(F.max(day_of("changed_at"))).scalar()
    observed = col("observed")
    deal_state = when(observed, coalesce("state.deal_state", lit("no_deal")))
    return (
        union_all(
            [lead_counts, get_latest_changes(daily_changes, ["opportunity_id", "day"])]
        )
        .withColumn("state", last("state", ignorenulls=True).over(deal_window))
        .where(col("lead_count").isNotNull())
        .withColumn("observed", col("day") <= last_change_date)
        .groupBy(
            *COHORT_KEYS,
            deal_state.otherwise("too_young").alias("deal_state"),
            when(observed, col("state.stage_name")).alias("stage_name"),
        )
        .agg(F.sum("lead_count").alias("lead_count"))
    )


def stage_at_day_60(spark: SparkSession, source: str) -> DataFrame:
    """Compare cohorts at the same age, using their deal stages 60 days after sourcing.

    Returns the lead count per channel, month, deal state and stage. Leads whose day 60 falls after
    the end of the change feed are counted as ``too_young``.
    """
    leads = load_attributed_leads(spark, source)
    changes = load_opportunity_changes(spark, source)
    return count_deal_states_at_age(leads, changes, days=60)

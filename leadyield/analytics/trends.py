"""Month-over-month trends in cost, return and lead mix.

Each analysis first aggregates its input to a few rows per cohort, so window partition sizes are
bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, zeroifnull

from leadyield.analytics.cohorts import filter_cohort_rows
from leadyield.functions import measures
from leadyield.functions.calendar import month_index
from leadyield.functions.measures import COST_TOTAL_TYPE, exact_product, safe_divide
from leadyield.operators.rows import explode_variants
from leadyield.plans.fact import load_fact
from leadyield.plans.leads import SEGMENT_COLUMNS, load_attributed_leads, with_segments
from leadyield.terms import COHORT_KEYS


def compute_cost_trend(fact: DataFrame) -> DataFrame:
    """Compute cost per lead and per win by cohort, with month-over-month and rolling metrics."""
    rolling_window = _channel_month_window().rangeBetween(-2, 0)
    cac_per_lead = safe_divide("total_cac", "lead_count")
    return (
        filter_cohort_rows(fact)
        .groupBy(*COHORT_KEYS)
        .agg(measures.lead_count(), measures.won_count(), measures.total_cac())
        .withColumns(
            {
                "cac_per_lead": cac_per_lead,
                "cac_per_win": safe_divide("total_cac", "won_count"),
                "cac_per_lead_ratio": safe_divide(
                    cac_per_lead, _previous_month_value(cac_per_lead)
                ),
                "cac_per_win_3m": safe_divide(
                    F.sum("total_cac").over(rolling_window),
                    F.sum("won_count").over(rolling_window),
                ),
            }
        )
    )


def monthly_cac_trend(spark: SparkSession, source: str) -> DataFrame:
    """Track monthly cost per lead and per win to identify channels with rising costs.

    Returns one row per channel and month. Includes a rolling three-month cost per win, because a
    single month has few wins.
    """
    return compute_cost_trend(load_fact(spark, source))


def decompose_return_changes(fact: DataFrame) -> DataFrame:
    """Decompose each cohort's month-over-month change in net return into four effects.

    Net return is leads x (win rate x value per win - cost per lead). The factors are substituted
    sequentially in that order, so the four effects sum to the total change.
    """
    leads = col("lead_count")
    win_rate = safe_divide("won_count", "lead_count")
    value = zeroifnull(safe_divide("total_ltv", "won_count"))
    cost = safe_divide("total_cac", "lead_count")
    prev_leads = _previous_month_value(leads)
    prev_win_rate = _previous_month_value(win_rate)
    prev_value = _previous_month_value(value)
    prev_cost = _previous_month_value(cost)
    net_return = (col("total_ltv") - col("total_cac")).cast(COST_TOTAL_TYPE)
    return (
        filter_cohort_rows(fact)
        .groupBy(*COHORT_KEYS)
        .agg(*measures.return_aggregates())
        .select(
            *COHORT_KEYS,
            net_return.alias("net_return"),
            (net_return - _previous_month_value(net_return)).alias("return_change"),
            ((leads - prev_leads) * (prev_win_rate * prev_value - prev_cost)).alias(
                "volume_effect"
            ),
            (leads * (win_rate - prev_win_rate) * prev_value).alias("win_rate_effect"),
            (leads * win_rate * (value - prev_value)).alias("value_effect"),
            (leads * (prev_cost - cost)).alias("cost_effect"),
        )
        .where(col("return_change").isNotNull())
    )


def return_change_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down the monthly change in return by volume, win rate, deal value and cost.

    Returns one row per channel and month where the previous month also has leads.
    """
    return decompose_return_changes(load_fact(spark, source))


def compute_mix_shifts(leads: DataFrame) -> DataFrame:
    """Measure each cohort's segment mix drift from its channel baseline, given segmented leads.

    ``mix_shift`` is the total variation distance: the fraction of the cohort that would have to
    change segment to match the channel's mix over all months. ``top_segment`` is the segment
    furthest above its baseline share.
    """
    segments = (
        {"dimension": lit(name), "segment": col(name)} for name in SEGMENT_COLUMNS
    )

    def sum_counts(*extra_keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy("sales_channel", "dimension", *extra_keys)
        )

    # Keep the share difference as an integer numerator and denominator so that ties are exact.
    numerator = exact_product("count", "in_channel") - exact_product(
        "in_segment", "in_cohort"
    )
    denominator = F.max(exact_product("in_cohort", "in_channel"))
    return (
        filter_cohort_rows(leads)
        .select(*COHORT_KEYS, explode_variants(segments))
        .groupBy(*COHORT_KEYS, "dimension", "segment")
        .count()
        .withColumn("in_channel", sum_counts())
        .withColumns(
            {
                "in_cohort": sum_counts("sourced_month"),
                "in_segment": sum_counts("segment"),
            }
        )
        .withColumn("gap", numerator)
        .groupBy(*COHORT_KEYS, "dimension")
        .agg(
            F.sum("count").alias("lead_count"),
            safe_divide(F.sum(greatest("gap", lit(0))), denominator).alias("mix_shift"),
            F.max(struct("gap", "segment"))["segment"].alias("top_segment"),
            safe_divide(F.max("gap"), denominator).alias("top_segment_gain"),
        )
    )


def segment_mix_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect monthly drift in each channel's lead mix by business size and tool usage.

    A spike indicates a new campaign or a broken import, so that month's rates are not directly
    comparable with the others. Returns one row per channel, month and segment dimension.
    """
    return compute_mix_shifts(with_segments(load_attributed_leads(spark, source)))


def _channel_month_window() -> WindowSpec:
    return Window.partitionBy("sales_channel").orderBy(month_index("sourced_month"))


def _previous_month_value(value: Column) -> Column:
    """Return the channel's value for the previous calendar month, or null if it has no row."""
    return F.max(value).over(_channel_month_window().rangeBetween(-1, -1))

"""Sales touch attribution and connect rates by call time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    hour,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    weekday,
    when,
)

from leadyield.functions.calendar import day_of
from leadyield.functions.measures import (
    VALUE_TOTAL_TYPE,
    is_won,
    percent,
    safe_divide,
    sum_or_zero,
)
from leadyield.operators.attribution import TOUCH_TIME_COLUMNS
from leadyield.plans.fact import load_journeys
from leadyield.plans.leads import load_attributed_leads
from leadyield.terms import REPORT_PERIOD, Period

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def attribute_value_to_touches(journeys: DataFrame) -> DataFrame:
    """Attribute won value per channel and touch kind under three attribution models.

    The models are first-touch, last-touch and an equal split across distinct touch kinds. Touches
    are the form submission, first text, first meeting, and first and last call, on or before the
    close date. Emails are excluded because the CRM does not record when the first was sent.

    Timestamp ties are broken by kind name. Wins with no touches are attributed to ``none``, so
    each model sums to the channel's won value.
    """

    def build_touch(kind: str, time_column: str) -> Column:
        is_eligible = day_of(time_column) <= coalesce("close_date", day_of(time_column))
        timestamp = col(time_column).cast("timestamp_ntz")
        return when(is_eligible, struct(timestamp.alias("at"), lit(kind).alias("kind")))

    touches = (
        build_touch(*spec)
        for spec in (*TOUCH_TIME_COLUMNS.items(), ("call", "last_sales_call_ts"))
    )
    ordered_kinds = sort_array(array_compact(array(*touches)))["kind"]
    value = col("annual_account_value")
    path = col("path")
    kind = col("touch_kind")

    def sum_value_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, value)).cast(VALUE_TOTAL_TYPE)

    return (
        journeys.where(is_won())
        .withColumn("path", ordered_kinds)
        .withColumn("path", when(array_size(path) > 0, path).otherwise(lit(["none"])))
        .withColumn("touch_kind", explode(array_distinct(path)))
        .groupBy("sales_channel", "touch_kind")
        .agg(
            count("*").alias("touched_wins"),
            sum_value_if(kind == element_at(path, 1)).alias("first_touch_ltv"),
            sum_value_if(kind == element_at(path, -1)).alias("last_touch_ltv"),
            sum_or_zero(safe_divide(value, size(array_distinct(path)))).alias(
                "equal_share_ltv"
            ),
        )
    )


def touch_attribution(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Attribute won value to the preceding form, call, text and meeting touches.

    By contrast, the standard rule attributes the whole win to inbound whenever a form exists, even
    if a call came first. Returns one row per channel and touch kind.
    """
    return attribute_value_to_touches(load_journeys(spark, source, period))


def compute_connect_rate_by_call_time(leads: DataFrame) -> DataFrame:
    """Compute the connect rate of attributed leads by weekday and hour of their first call.

    Monday is weekday 1. ``assured_rate`` is the lower bound of the 95% Wilson score interval;
    sorting by it keeps small samples from ranking first by chance.
    """
    call_column = "first_sales_call_ts"
    call_count = col("called_count")
    rate = safe_divide("connected_count", call_count)
    z_squared = _Z_95**2
    margin = _Z_95 * sqrt(call_count * rate * (1 - rate) + z_squared / 4)
    lower_bound = percent(
        col("connected_count") + z_squared / 2 - margin, call_count + z_squared
    )
    return (
        leads.where(col(call_column).isNotNull())
        .groupBy(
            "sales_channel",
            (weekday(day_of(call_column)) + 1).alias("call_weekday"),
            hour(call_column).alias("call_hour"),
        )
        .agg(
            count("*").alias("called_count"),
            count_if("connected_with_decision_maker").alias("connected_count"),
        )
        .withColumns({"connected_rate": rate * 100, "assured_rate": lower_bound})
    )


def best_call_times(spark: SparkSession, source: str) -> DataFrame:
    """Report the decision-maker connect rate by weekday and hour of the first call.

    Returns one row per channel, weekday and hour, for shift planning.
    """
    return compute_connect_rate_by_call_time(load_attributed_leads(spark, source))

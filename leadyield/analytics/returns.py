"""Return on acquisition cost by dimensions that the standard reports do not cover."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    when,
)

from leadyield.functions import measures
from leadyield.functions.measures import (
    VALUE_TOTAL_TYPE,
    is_won,
    net_return_rate,
    sum_or_zero,
)
from leadyield.operators.ordered import OrderedGroups, group_sum, running_sum
from leadyield.operators.rows import explode_variants
from leadyield.plans.bridges import CUISINES, MARKETPLACES, ORDERING_TOOLS, BridgeTable
from leadyield.plans.fact import load_fact
from leadyield.terms import REPORT_PERIOD, Period

# Pricing scenarios are the Cartesian product of these three parameters.
TAKE_PERCENTS = (3, 5, 7)
MONTHLY_FEES = (0, 300, 500)
LIFETIME_MONTHS = (12, 24, 36)


def compute_return_by_item(fact: DataFrame, bridge: BridgeTable) -> DataFrame:
    """Compute return per channel and list item, counting each row in full for each of its items."""
    return (
        fact.withColumn(bridge.kind, explode_outer(bridge.items()))
        .groupBy("sales_channel", bridge.kind)
        .agg(*measures.return_aggregates())
        .withColumn("net_return_rate", net_return_rate())
    )


def cuisine_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute return on acquisition cost by channel and cuisine.

    A lead counts in full for each of its cuisines, so the rows sum to more than the channel total.
    """
    return compute_return_by_item(load_fact(spark, source, period), CUISINES)


def allocate_credit_by_item(
    fact: DataFrame, bridges: Sequence[BridgeTable]
) -> DataFrame:
    """Allocate leads, wins, value and cost to list items, splitting each row evenly among its items."""
    weight = 1 / greatest(array_size("items"), lit(1))
    credit_measures = {
        "lead_credit": lit(1),
        "won_credit": is_won(),
        "ltv_credit": measures.won_value(),
        "cac_credit": col("total_cac"),
    }
    item_lists = explode_variants(
        {"list_kind": lit(b.kind), "items": b.items()} for b in bridges
    )
    return (
        fact.select("*", item_lists)
        .withColumns(
            {
                name: expr.cast("double") * weight
                for name, expr in credit_measures.items()
            }
        )
        .withColumn("item", explode_outer("items"))
        .groupBy("sales_channel", "list_kind", "item")
        .agg(*(sum_or_zero(name).alias(name) for name in credit_measures))
    )


def platform_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Attribute fractional credit to marketplaces and ordering tools, preserving channel totals.

    Returns one row per channel and named platform, showing whose customers are worth acquiring.
    """
    return allocate_credit_by_item(
        load_fact(spark, source, period), [MARKETPLACES, ORDERING_TOOLS]
    )


def compute_return_by_pricing(
    fact: DataFrame, pricing_grid: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Compute return per channel and size band for each (take percent, monthly fee, lifetime months).

    Value is linear in sales, so the fact table is aggregated once and only the totals are repriced.
    """
    won_sales = when(is_won(), col("predicted_sales_amount"))
    group_cols = ["sales_channel", "location_count_segment"]
    pricing_cols = ("take_percent", "monthly_fee", "lifetime_months")
    scenarios = explode_variants(
        dict(zip(pricing_cols, map(lit, params), strict=True))
        for params in pricing_grid
    )
    commission = col("won_sales") * col("take_percent") * lit(Decimal("0.01"))
    ltv = (commission + col("accounts") * col("monthly_fee")) * col("lifetime_months")
    return (
        fact.groupBy(*group_cols)
        .agg(
            sum_or_zero(won_sales).alias("won_sales"),
            count(won_sales).alias("accounts"),
            measures.total_cac(),
        )
        .select("*", scenarios)
        .select(
            *group_cols,
            *pricing_cols,
            ltv.cast(VALUE_TOTAL_TYPE).alias("total_ltv"),
            "total_cac",
        )
        .withColumn("net_return_rate", net_return_rate())
    )


def return_by_pricing(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Show which segments would break even under alternative take rates, fees and lifetimes.

    Returns one row per channel, size band and pricing scenario (27, including the standard one).
    """
    pricing_grid = list(product(TAKE_PERCENTS, MONTHLY_FEES, LIFETIME_MONTHS))
    return compute_return_by_pricing(load_fact(spark, source, period), pricing_grid)


def compute_return_by_decile(fact: DataFrame) -> DataFrame:
    """Compute return per channel and exact decile of predicted sales. Tied amounts share a decile.

    The fact table is first aggregated per distinct amount, and those rows are then ranked in blocks.
    """
    totals_by_amount = fact.groupBy(
        "sales_channel", col("predicted_sales_amount").alias("amount")
    ).agg(*measures.return_aggregates())
    has_amount = col("amount").isNotNull()
    ranked_lead_count = when(has_amount, col("lead_count")).otherwise(0)
    ranked = OrderedGroups.of(
        totals_by_amount, ["sales_channel"], ["amount"]
    ).with_columns(
        up_to_here=running_sum(ranked_lead_count),
        in_channel=group_sum(ranked_lead_count),
    )
    decile = when(
        has_amount, F.expr("1 + 10 * (up_to_here - lead_count) div in_channel")
    )
    measure_cols = ("lead_count", "won_count", "total_ltv", "total_cac")
    return (
        ranked.rows.groupBy("sales_channel", decile.cast("int").alias("decile"))
        .agg(
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        .withColumn("net_return_rate", net_return_rate())
    )


def value_decile_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare wins, cost and return across deciles of predicted sales.

    Shows the predicted sales threshold below which a lead is not worth acquiring. Leads without a
    prediction have a null decile.
    """
    return compute_return_by_decile(load_fact(spark, source, period))

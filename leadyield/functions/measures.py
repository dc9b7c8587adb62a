"""Predicates, aggregates and ratios shared by the fact table analyses.

Monetary amounts use exact decimals so that sums do not depend on row order. Ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from leadyield.terms import CONVERTED, LOST, STANDARD_PRICING, WON, Pricing

VALUE_TOTAL_TYPE = "decimal(38,4)"
COST_TOTAL_TYPE = "decimal(38,6)"


def is_won() -> Column:
    """Check whether the deal is won. Null-safe: false if the row has no deal."""
    return col("stage_name").eqNullSafe(WON)


def is_closed() -> Column:
    """Check whether the deal is won or lost. Null-safe: false if the stage is null."""
    return is_won() | col("stage_name").eqNullSafe(LOST)


def is_converted() -> Column:
    """Check whether the lead's status marks it as converted to a deal."""
    return col("status").eqNullSafe(CONVERTED)


def won_value() -> Column:
    """Return the annual account value for won deals, or null otherwise."""
    return when(is_won(), col("annual_account_value"))


def account_value(monthly_sales: Column, pricing: Pricing = STANDARD_PRICING) -> Column:
    """Compute customer lifetime value from monthly sales under the given pricing."""
    return (
        monthly_sales * lit(pricing.take_rate) + pricing.monthly_fee
    ) * pricing.months


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(_as_double(numerator) * 100, _as_double(denominator))


def exact_product(left_column: str, right_column: str) -> Column:
    """Multiply two count columns as decimals to avoid overflow."""
    return col(left_column).cast("decimal(19,0)") * col(right_column)


def lead_count() -> Column:
    """Count all rows in the group."""
    return count("*").alias("lead_count")


def won_count() -> Column:
    """Count the won rows in the group."""
    return count_if(is_won()).alias("won_count")


def total_ltv() -> Column:
    """Sum the annual value of won rows, treating nulls as 0."""
    return sum_or_zero(won_value()).cast(VALUE_TOTAL_TYPE).alias("total_ltv")


def total_cac(alias: str = "total_cac") -> Column:
    """Sum the acquisition cost of all rows, regardless of outcome."""
    return F.sum("total_cac").cast(COST_TOTAL_TYPE).alias(alias)


def return_aggregates() -> list[Column]:
    """Build the aggregates used to report a return rate: leads, wins, value and cost."""
    return [lead_count(), won_count(), total_ltv(), total_cac()]


def net_return_rate() -> Column:
    """Compute ``total_ltv - total_cac`` as a percentage of ``total_cac``."""
    return percent(col("total_ltv") - col("total_cac"), "total_cac")


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")

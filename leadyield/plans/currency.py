"""Conversion of spend to USD. The standard mart sums amounts regardless of currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lead, regexp_replace, when

from leadyield.operators.allocation import (
    SHARE_TYPE,
    AllocationRule,
    allocate,
    add_total_acquisition_cost,
)
from leadyield.operators.cleaning import normalize_months
from leadyield.operators.rows import last_per_group
from leadyield.plans.costs import COST_COLUMNS
from leadyield.plans.leads import load_attributed_leads
from leadyield.plans.spend import COST_LINES, load_spend
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import Target, open_warehouse

CONVERTED_TABLE = "converted_spend"
UNCONVERTED_TABLE = "converted_spend_set_aside"

# Currency values that denote USD.
DOLLAR_SIGNS = ("", "$", "US$")

# Numeric signs and separators that staging leaves in the currency column.
_NUMBER_PUNCTUATION_PATTERN = "[.+\\- \u00a0\u202f]"
_MICROS = 1_000_000
_MAX_CENT_DIGITS = 18


def build_rate_periods(rates_df: DataFrame) -> DataFrame:
    """Return each valid exchange rate with its effective period, ``since`` to ``until`` (exclusive).

    Duplicate entries for a currency and month are resolved by keeping the highest ``rate_id``.
    """
    valid_df = normalize_months(rates_df, ["month"]).where("usd_micros > 0").dropna()
    next_rate_month = lead("month").over(
        Window.partitionBy("currency").orderBy("month")
    )
    return last_per_group(valid_df, ["currency", "month"], ["rate_id"]).select(
        col("currency").alias("rate_currency"),
        col("month").alias("since"),
        next_rate_month.alias("until"),
        "usd_micros",
    )


def convert_spend(spend_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the exchange rate and ``usd_amount`` to spend, dropping rows with a null month or amount.

    A month without a rate uses the most recent earlier rate. If conversion fails, ``reason``
    records why. The product uses integer arithmetic and is rounded once, half up, to cents.
    """
    month = col("month")
    is_effective = (month >= col("since")) & (
        (month < col("until")) | col("until").isNull()
    )
    rate = when(col("currency").isin(*DOLLAR_SIGNS), _MICROS).otherwise(
        col("usd_micros")
    )
    cents = (col("booked_amount") * 100).cast(f"decimal({_MAX_CENT_DIGITS},0)")
    offset_microcents = cents * col("usd_micros").cast("decimal(19,0)") + _MICROS // 2
    usd_amount = (
        (offset_microcents - offset_microcents % _MICROS) / (100 * _MICROS)
    ).try_cast("decimal(18,2)")
    reason = when(isnull("usd_micros"), "no_rate").when(
        isnull("usd_amount"), "too_large"
    )
    return (
        spend_df.dropna(subset=["month", "amount"])
        .withColumn(
            "currency", regexp_replace("currency", _NUMBER_PUNCTUATION_PATTERN, "")
        )
        .join(
            build_rate_periods(rates_df),
            (col("currency") == col("rate_currency")) & is_effective,
            "left",
        )
        .withColumn("usd_micros", rate)
        .selectExpr(
            "month", "cost_line", "amount AS booked_amount", "currency", "usd_micros"
        )
        .withColumn("usd_amount", usd_amount)
        .withColumn("reason", reason)
    )


def with_converted_costs(leads_df: DataFrame, converted_df: DataFrame) -> DataFrame:
    """Add each attributed lead's costs in USD, and ``cac_change`` relative to the booked amounts.

    Converted and booked amounts are allocated in a single pass over the leads.
    """
    amount_exprs, rules = {}, []
    for line in COST_LINES:
        for amount_col, share_col in (
            ("usd_amount", line.share),
            ("booked_amount", f"{line.name}_booked"),
        ):
            pool_col = f"{line.name}_{amount_col}"
            amount_exprs[pool_col] = when(
                col("cost_line") == line.name, col(amount_col)
            )
            rules.append(
                AllocationRule(pool_col, share_col, line.weight, line.carriers)
            )
    cost_pools_df = converted_df.withColumns(
        {"sourced_month": col("month"), **amount_exprs}
    )
    allocated_df = allocate(leads_df, cost_pools_df, "sourced_month", rules)
    lead_costs_df = add_total_acquisition_cost(
        allocated_df, [line.share for line in COST_LINES]
    )
    booked_cac = sum(col(f"{line.name}_booked") for line in COST_LINES)
    return lead_costs_df.withColumn(
        "cac_change", (col("total_cac") - booked_cac).cast(SHARE_TYPE)
    )


def convert_spend_currency(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Allocate spend in USD at finance's monthly rates and report the change in each lead's cost.

    Writes converted amounts and their rates to ``converted_spend``. Amounts that have no rate or
    overflow on conversion are quarantined in ``converted_spend_set_aside`` and excluded from the
    USD costs. Returns one row per lead.
    """
    warehouse = open_warehouse(spark, target)
    conversions_df = convert_spend(
        load_spend(spark, source), read_source(spark, source, "exchange_rates")
    )
    is_converted = col("reason").isNull()
    converted_df = warehouse.replace(
        CONVERTED_TABLE, conversions_df.where(is_converted).drop("reason")
    )
    rejected_df = warehouse.replace(
        UNCONVERTED_TABLE, conversions_df.where(~is_converted)
    )
    all_spend_df = converted_df.unionByName(rejected_df.drop("reason"))
    lead_costs_df = with_converted_costs(
        load_attributed_leads(spark, source), all_spend_df
    )
    return lead_costs_df.select(
        "lead_id", "sales_channel", "sourced_month", *COST_COLUMNS, "cac_change"
    )

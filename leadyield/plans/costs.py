"""Acquisition cost: allocation of each month's spend to the leads sourced in that month.

Spend with no eligible leads stays unallocated; ``spend_reconciliation`` reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadyield.operators.allocation import (
    AllocationRule,
    allocate,
    allocate_by_weight,
    allocate_evenly,
    add_total_acquisition_cost,
)
from leadyield.plans.leads import load_attributed_leads
from leadyield.plans.spend import (
    ADVERTISING_LINE,
    COST_LINES,
    INBOUND_SALARY,
    OUTBOUND_SALARY,
    CostLine,
    load_spend,
)
from leadyield.plans.staging import ADVERTISING, SALARIES

COST_COLUMNS = (*(line.share for line in COST_LINES), "total_cac")


def with_costs(
    leads_df: DataFrame, spend_df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add each attributed lead's share of the three cost lines, and their sum ``total_cac``.

    ``leads_df`` must contain complete months, because each lead affects the other shares in its
    month. If it is already joined to opportunities, ``among`` must provide the pre-join leads.
    """
    rules = [
        AllocationRule(line.name, line.share, line.weight, line.carriers)
        for line in COST_LINES
    ]
    allocated_df = allocate(
        leads_df, _pivot_by_cost_line(spend_df), "sourced_month", rules, among
    )
    allocated_df = allocated_df.drop(*(rule.divisor for rule in rules))
    return add_total_acquisition_cost(allocated_df, [line.share for line in COST_LINES])


def allocate_advertising(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each month's advertising spend evenly across that month's inbound leads.

    Returns one row per inbound lead, with ``month_leads`` so that the share can be checked manually.
    """
    line = ADVERTISING_LINE
    leads_df = load_attributed_leads(spark, source).where(line.carriers)
    spend_df = _pivot_by_cost_line(load_spend(spark, source, [ADVERTISING]))
    allocated_df = allocate_evenly(
        leads_df, spend_df, "sourced_month", line.name, line.share
    )
    month_leads = col(f"{line.share}_divisor").alias("month_leads")
    return allocated_df.select("lead_id", "sourced_month", month_leads, line.share)


def allocate_inbound_salary(spark: SparkSession, source: str) -> DataFrame:
    """Allocate the inbound team's monthly salary to inbound leads, weighted by sales activity.

    Returns one row per inbound lead, with its activity score and the monthly total ``month_score``.
    """
    return _allocate_salary(spark, source, INBOUND_SALARY)


def allocate_outbound_salary(spark: SparkSession, source: str) -> DataFrame:
    """Allocate the outbound team's monthly salary to outbound leads, weighted by sales activity.

    Returns one row per outbound lead. A lead that was not both called and texted has no sourced
    month, so it is allocated no cost.
    """
    return _allocate_salary(spark, source, OUTBOUND_SALARY)


def _allocate_salary(spark: SparkSession, source: str, line: CostLine) -> DataFrame:
    leads_df = load_attributed_leads(spark, source).where(line.carriers)
    spend_df = _pivot_by_cost_line(load_spend(spark, source, [SALARIES]))
    allocated_df = allocate_by_weight(
        leads_df, spend_df, "sourced_month", line.name, line.share, line.weight
    )
    month_score = col(f"{line.share}_divisor").alias("month_score")
    return allocated_df.select(
        "lead_id", "sourced_month", line.weight, month_score, line.share
    )


def _pivot_by_cost_line(spend_df: DataFrame) -> DataFrame:
    """Return spend rows with one amount column per cost line and ``sourced_month`` as the join key."""
    amount_exprs = (
        f"if(cost_line = '{line.name}', amount, NULL) AS {line.name}"
        for line in COST_LINES
    )
    return spend_df.selectExpr("month AS sourced_month", *amount_exprs)

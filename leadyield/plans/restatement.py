"""Restate the fact table after finance revises the spend for past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadyield.functions.measures import COST_TOTAL_TYPE
from leadyield.functions.parsing import parse_money, parse_month
from leadyield.operators.cleaning import (
    clean_amounts,
    extract_currency,
    normalize_months,
)
from leadyield.operators.rows import last_per_group, union_all
from leadyield.plans.diffs import compare_cohorts
from leadyield.plans.fact import get_or_build_fact
from leadyield.plans.incremental import catch_up_fact
from leadyield.plans.spend import (
    COST_LINES,
    SPEND_TABLE,
    STORED_IN,
    current_spend,
    store_spend,
)
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse
from leadyield.terms import COHORT_KEYS

REJECTED_REVISIONS_TABLE = "expense_revisions_set_aside"


def validate_revisions(revisions: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column to raw revisions. It is null for valid rows."""
    is_known_line = col("cost_line").isin([line.name for line in COST_LINES])
    reason = (
        when(parse_month(col("month")).isNull(), "unreadable_month")
        .when(parse_money(col("amount")).isNull(), "unreadable_amount")
        .when(~is_known_line.eqNullSafe(True), "unknown_cost_line")
    )
    return revisions.withColumn("reason", reason)


def get_valid_revisions(validated: DataFrame) -> DataFrame:
    """Convert revisions that passed validation to spend rows, keeping their ID and timestamp."""
    valid = validated.where(col("reason").isNull()).drop("reason")
    valid = extract_currency(normalize_months(valid, ["month"]), {"amount": "currency"})
    return clean_amounts(valid, ["amount"])


def revise_spend(spend: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision per month and cost line, replacing all matching spend rows.

    The result keeps each revision's timestamp and ID, so it can be revised again without a
    late-arriving older revision overwriting a newer one.
    """
    key_cols = ["month", "cost_line"]
    combined = union_all([spend, revisions])
    is_revision = col("revision_id").isNotNull()
    latest = last_per_group(
        combined.where(is_revision), key_cols, ["revised_at", "revision_id"]
    )
    return union_all([combined.join(latest, key_cols, "left_anti"), latest])


def apply_revisions(warehouse: Warehouse, source: str, revisions: DataFrame) -> None:
    """Apply raw revisions to the stored spend and quarantine invalid ones.

    Idempotent: nothing is written for revisions that were already applied or quarantined.
    """
    validated = validate_revisions(revisions)
    rejected = validated.where(col("reason").isNotNull())
    if rejected_version := warehouse.version(REJECTED_REVISIONS_TABLE):
        rejected = rejected.subtract(warehouse.read(REJECTED_REVISIONS_TABLE))
    if not rejected_version or not rejected.isEmpty():
        warehouse.append(REJECTED_REVISIONS_TABLE, rejected, key="revision_id")
    spend = current_spend(warehouse, source)
    incoming = get_valid_revisions(validated)
    if STORED_IN in spend.columns:
        incoming = incoming.subtract(spend.select(*incoming.columns))
    next_version = warehouse.number(SPEND_TABLE) + 1
    revised = revise_spend(spend, incoming.withColumn(STORED_IN, lit(next_version)))
    if not revised.where(col(STORED_IN) == next_version).isEmpty():
        store_spend(warehouse, revised)


def compare_costs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare acquisition cost per channel and month between two versions of the fact table."""
    costs = compare_cohorts(
        before, after, rows=lit(1), cac=col("total_cac").cast(COST_TOTAL_TYPE)
    )
    return costs.where(col("sourced_month").isNotNull()).select(
        *COHORT_KEYS,
        col("rows_after").alias("fact_rows"),
        "cac_before",
        "cac_after",
        (col("cac_after") - col("cac_before")).alias("cac_change"),
    )


def restate_expenses(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Apply expense revisions to the stored fact table and report the cost change per month.

    The revised spend is stored in ``monthly_spend``, and only the affected months of the fact
    table are rewritten. Invalid revisions are quarantined in ``expense_revisions_set_aside`` with
    a rejection reason. Returns one row per channel and month, with the cost before and after.
    """
    warehouse = open_warehouse(spark, target)
    revisions = read_source(spark, source, "expense_revisions")
    before = get_or_build_fact(warehouse, source)
    apply_revisions(warehouse, source, revisions)
    return compare_costs(before, catch_up_fact(warehouse, source))

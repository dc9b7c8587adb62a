"""Primary key, referential integrity and date order checks for the staging tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from leadyield.functions.calendar import day_of
from leadyield.functions.measures import is_converted
from leadyield.operators.keys import audit_keys, count_by_key, find_duplicate_keys
from leadyield.operators.rows import explode_variants, union_all
from leadyield.operators.skew import skew_join
from leadyield.plans.bridges import BRIDGES
from leadyield.plans.fact import load_outcomes
from leadyield.plans.staging import LEADS, OPPORTUNITIES, STAGED_TABLES
from leadyield.terms import OPPORTUNITY_JOIN_KEY

# A rule is violated if its first column falls on an earlier day than its second.
LEAD_TIMELINE_RULES = {
    "call_before_form": ("first_sales_call_ts", "form_submission_date"),
    "last_call_before_first": ("last_sales_call_ts", "first_sales_call_ts"),
    "last_activity_before_call": ("last_sales_activity_ts", "last_sales_call_ts"),
    "last_activity_before_email": ("last_sales_activity_ts", "last_sales_email_ts"),
}
OPPORTUNITY_TIMELINE_RULES = {
    "closed_before_created": ("close_date", "created_ts"),
    "closed_before_demo_set": ("close_date", "demo_set_date"),
}


def fact_duplicate_leads(spark: SparkSession, source: str) -> DataFrame:
    """List lead IDs with multiple fact rows due to duplicate leads or conflicting opportunities.

    Each extra row double-counts a lead and its cost. An empty result means the grain holds.
    """
    return find_duplicate_keys(load_outcomes(spark, source), "lead_id")


def audit_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check the primary key of every staging and bridge table for nulls and duplicates.

    Keys are declared but not enforced, so only this audit surfaces violations.
    Returns one row per table.
    """
    tables = {
        table.name: (table.load(spark, source), table.key) for table in STAGED_TABLES
    }
    leads, _ = tables[LEADS.name]
    bridges = {
        bridge.name: (bridge.unhashed_keys(leads), bridge.key) for bridge in BRIDGES
    }
    return audit_keys(tables | bridges)


def find_link_issues(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count lead and opportunity integrity violations per ``issue`` and ``record_id``."""
    return union_all(
        check(leads, opportunities) for check in (_lead_issues, _opportunity_issues)
    )


def link_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """List missing, dangling and shared foreign keys, and conflicting or orphaned opportunities.

    Each drops or double-counts a win in the fact table. Returns one row per issue and record.
    """
    return find_link_issues(
        LEADS.load(spark, source), OPPORTUNITIES.load(spark, source)
    )


def find_timeline_violations(
    df: DataFrame, key: str, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per input row and violated rule, with the date gap in ``days_early``."""
    checks = (
        {
            "rule_name": lit(name),
            "days_early": datediff(day_of(earlier_col), day_of(later_col)),
        }
        for name, (later_col, earlier_col) in rules.items()
    )
    results = df.select(col(key).alias("record_id"), explode_variants(checks))
    return results.where(col("days_early") > 0).select(
        "rule_name", "record_id", "days_early"
    )


def timeline_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the leads and opportunities whose dates are out of order.

    Includes inbound leads called before their form submission, which arguably should be
    attributed to outbound. Returns one row per record and violated rule.
    """
    checks = ((LEADS, LEAD_TIMELINE_RULES), (OPPORTUNITIES, OPPORTUNITY_TIMELINE_RULES))
    return union_all(
        find_timeline_violations(t.load(spark, source), t.key, rules)
        for t, rules in checks
    )


def _lead_issues(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    opp_ids = opportunities.select(
        col("opportunity_id").alias(OPPORTUNITY_JOIN_KEY)
    ).distinct()
    opp_lookup = opp_ids.withColumn("deal_exists", lit(True))
    is_linked = col(OPPORTUNITY_JOIN_KEY).isNotNull()
    checks = {
        "converted_without_link": is_converted() & ~is_linked,
        "link_without_status": is_linked & ~is_converted(),
        "dangling_link": is_linked & col("deal_exists").isNull(),
    }
    issues = explode_variants(
        {"issue": when(cond, name)} for name, cond in checks.items()
    )
    violations = (
        skew_join(leads, opp_lookup, OPPORTUNITY_JOIN_KEY, "left", unique_right=True)
        .select(issues, col("lead_id").alias("record_id"))
        .where(col("issue").isNotNull())
    )
    return count_by_key(violations, "issue", "record_id")


def _opportunity_issues(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Find orphaned, conflicting and shared opportunities, aggregating a union to avoid a join."""
    combined = union_all(
        [
            leads.selectExpr(
                f"{OPPORTUNITY_JOIN_KEY} AS record_id", "1 AS link"
            ).dropna(),
            opportunities.selectExpr("opportunity_id AS record_id", "1 AS version"),
        ]
    )
    links = col("links")
    versions = col("versions")
    has_id = col("record_id").isNotNull()
    counts: dict[str, Column] = {
        "orphan_opportunity": when(links == 0, versions),
        "conflicting_opportunity": when(has_id & (versions > 1), versions),
        "shared_opportunity": when((versions > 0) & (links > 1), links),
    }
    issues = explode_variants(
        {"issue": lit(name), "row_count": count} for name, count in counts.items()
    )
    return (
        combined.groupBy("record_id")
        .agg(F.count("link").alias("links"), F.count("version").alias("versions"))
        .select("record_id", issues)
        .where(col("row_count").isNotNull())
    )

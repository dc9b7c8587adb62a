"""Account-level rollups and grouping of linked accounts into families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    nullif,
    when,
)

from leadyield.functions import measures
from leadyield.functions.measures import VALUE_TOTAL_TYPE, is_won, sum_or_zero
from leadyield.operators.components import connected_components
from leadyield.operators.rows import union_all
from leadyield.operators.skew import skew_join
from leadyield.plans.fact import load_fact
from leadyield.plans.staging import clean_opportunities
from leadyield.sources.scratch import materialize
from leadyield.sources.tables import read_source
from leadyield.terms import INBOUND, OUTBOUND


def aggregate_by_account(fact: DataFrame) -> DataFrame:
    """Aggregate totals per account, counting each won deal once even if several leads share it.

    Grouping sets aggregate by deal and by lead in a single pass. Counting those groups gives the
    distinct counts, so no task has to hold all the IDs of a large account.
    """
    grouping_sets = [["account_id", "opportunity_id"], ["account_id", "lead_id"]]
    is_deal_level = grouping("lead_id") == 1
    deal_measures = {
        "fact_rows": count("*"),
        "inbound_rows": count_if(col("sales_channel") == INBOUND),
        "won": F.max(is_won()),
        "won_value": F.max(measures.won_value()),
        "won_date": F.min(when(is_won(), col("close_date"))),
        "total_cac": F.sum("total_cac"),
        "sourced_month": F.min("sourced_month"),
    }
    fact_rows = F.sum("fact_rows")
    inbound_rows = F.sum("inbound_rows")
    channel_mix = when(inbound_rows == fact_rows, INBOUND).when(
        inbound_rows == 0, OUTBOUND
    )
    return (
        fact.where(col("account_id").isNotNull())
        .groupingSets(grouping_sets, "account_id", "opportunity_id", "lead_id")
        .agg(
            *(
                when(is_deal_level, expr).alias(name)
                for name, expr in deal_measures.items()
            )
        )
        .groupBy("account_id")
        .agg(
            fact_rows.alias("fact_rows"),
            count("lead_id").alias("lead_count"),
            count("opportunity_id").alias("opportunity_count"),
            count_if("won").alias("won_opportunities"),
            sum_or_zero("won_value").cast(VALUE_TOTAL_TYPE).alias("account_value"),
            measures.total_cac(),
            F.min("sourced_month").alias("first_sourced_month"),
            F.min("won_date").alias("first_won_date"),
            channel_mix.otherwise("Both").alias("channel_mix"),
        )
    )


def account_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate leads, deals, value and cost per customer account.

    The standard reports count a won deal once per linked lead. This rollup counts it only once, so
    the value of a restaurant group is not overstated. Returns one row per account.
    """
    return aggregate_by_account(load_fact(spark, source))


def find_linked_accounts(opportunities: DataFrame) -> DataFrame:
    """Group accounts linked by a shared ``opportunity_id``, directly or transitively.

    Each deal links its accounts to the one with the smallest ID. This gives the same connected
    components as linking every pair, with only one edge per account.
    """
    deal_accounts = materialize(
        opportunities.where(col("account_id").isNotNull())
        .select(nullif("opportunity_id", lit("")).alias("deal"), "account_id")
        .distinct()
    )
    multi_account_deals = (
        deal_accounts.groupBy("deal")
        .agg(
            F.min("account_id").alias("first_account"), count("deal").alias("accounts")
        )
        .where(col("accounts") > 1)
    )
    edges = skew_join(
        deal_accounts, multi_account_deals, "deal", unique_right=True
    ).selectExpr("account_id AS a", "first_account AS b")
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    families = components.groupBy("component").agg(
        F.min("account_id").alias("family_id"), count("*").alias("family_size")
    )
    members = skew_join(components, families, "component", unique_right=True)
    accounts = deal_accounts.select("account_id").distinct()
    return accounts.join(members, "account_id", "left").select(
        "account_id",
        coalesce("family_id", "account_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def account_families(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into families based on deals reassigned between them.

    Linked accounts are usually one business that was entered, sold or merged under several IDs.
    Returns one row per account, where ``family_id`` is the smallest account ID in its family.
    """
    return find_linked_accounts(
        union_all(
            clean_opportunities(read_source(spark, source, table))
            for table in ("opportunities", "opportunity_changes")
        )
    )

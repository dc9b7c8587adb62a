"""Forecasts of expected wins and value from open deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from leadyield.analytics.cohorts import filter_cohort_rows
from leadyield.analytics.stages import stage_transitions
from leadyield.functions import measures
from leadyield.functions.measures import (
    is_closed,
    net_return_rate,
    percent,
    sum_or_zero,
)
from leadyield.operators.markov import compute_absorption_probabilities
from leadyield.operators.rows import union_all
from leadyield.plans.fact import load_fact
from leadyield.sources.scratch import materialize
from leadyield.terms import COHORT_KEYS, LOST, WON


def compute_close_probabilities(transitions: DataFrame, chain_key: Column) -> DataFrame:
    """Compute each stage's win and loss probabilities, modeling ``transitions`` as a Markov chain.

    Transitions with the same ``chain_key`` string belong to the same chain.
    """
    edges = transitions.withColumn("chain", chain_key).selectExpr(
        "chain",
        "from_stage AS origin",
        "to_stage AS destination",
        "move_count AS weight",
    )
    absorbing_states = {"win_probability": WON, "loss_probability": LOST}
    return compute_absorption_probabilities(
        edges.dropna(), absorbing_states
    ).withColumnRenamed("state", "stage_name")


def stage_win_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the win and loss probabilities of each deal stage from historical transitions.

    Returns one row per stage. Transitions of deals that are still open also contribute to the
    estimate.
    """
    return compute_close_probabilities(stage_transitions(spark, source), lit("")).drop(
        "chain"
    )


def open_deals(fact: DataFrame) -> DataFrame:
    """Return one row per deal that has no closed version, deduplicated across its linked leads.

    Each deal takes the value and cohort of its highest-value lead, with ties going to the latest.
    """
    top_lead = F.max(
        struct("annual_account_value", "sourced_month", "sales_channel", "stage_name")
    )
    return (
        fact.where(col("opportunity_id").isNotNull())
        .groupBy("opportunity_id")
        .agg(top_lead.alias("best"), bool_or(is_closed()).alias("closed"))
        .where(~col("closed"))
        .select("best.*")
    )


def forecast_cohorts(fact: DataFrame, stage_probabilities: DataFrame) -> DataFrame:
    """Compute each cohort's wins and return to date, and the expected values once open deals close.

    Each open deal counts once, weighted by its stage's ``win_probability`` in ``stage_probabilities``.
    Deals in a stage with no probability contribute nothing and are counted in ``unrated_count``.
    """
    win_prob = col("win_probability")
    open_count = col("open_count")
    expected_return = col("expected_ltv") - col("total_cac")
    actuals = (
        filter_cohort_rows(fact)
        .groupBy(*COHORT_KEYS)
        .agg(*measures.return_aggregates())
    )
    open_deal_totals = (
        open_deals(filter_cohort_rows(fact))
        .groupBy(*COHORT_KEYS, "stage_name")
        .agg(
            count("*").alias("open_count"),
            F.sum("annual_account_value").alias("open_value"),
        )
        .join(stage_probabilities, "stage_name", "left")
    )
    return (
        union_all([actuals, open_deal_totals])
        .groupBy(*COHORT_KEYS)
        .agg(
            F.sum("won_count").alias("won_count"),
            sum_or_zero(open_count).alias("open_count"),
            sum_or_zero(when(win_prob.isNull(), open_count)).alias("unrated_count"),
            (F.sum("won_count") + sum_or_zero(open_count * win_prob)).alias(
                "expected_wins"
            ),
            F.sum("total_ltv").alias("total_ltv"),
            (F.sum("total_ltv") + sum_or_zero(col("open_value") * win_prob)).alias(
                "expected_ltv"
            ),
            measures.total_cac(),
        )
        .withColumn("net_return_rate", net_return_rate())
        .withColumn("expected_return_rate", percent(expected_return, "total_cac"))
    )


def open_deal_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each cohort's return once its open deals have closed.

    A recent cohort has incurred all its cost but realized few of its wins, so the reports understate
    its return. Returns one row per channel and month, with both actual and expected values.
    """
    required_cols = (
        *COHORT_KEYS,
        "opportunity_id",
        "stage_name",
        "annual_account_value",
        "total_cac",
    )
    fact = materialize(load_fact(spark, source).select(*required_cols))
    return forecast_cohorts(fact, stage_win_probability(spark, source))

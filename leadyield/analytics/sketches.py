"""Approximate aggregations using fixed-size, single-pass, mergeable sketches.

Each input partition builds one sketch per group. Sketches are merged in two stages, first by salt
bucket and then by group, so that no single task has to merge all the sketches of a large table.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from leadyield.analytics.cohorts import filter_cohort_rows
from leadyield.functions.measures import COST_TOTAL_TYPE
from leadyield.operators.rows import explode_variants
from leadyield.operators.skew import salt_bucket
from leadyield.plans.bridges import MARKETPLACES, ORDERING_TOOLS, BridgeTable
from leadyield.plans.fact import load_fact, load_outcomes
from leadyield.plans.staging import LEADS
from leadyield.session import shuffle_partitions
from leadyield.sources.scratch import materialize
from leadyield.sources.warehouse import Target, open_warehouse
from leadyield.terms import COHORT_KEYS

REACH_TABLE = "reach_sketches"
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Sketches hold 2^14 entries, which gives distinct counts a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14
# This size keeps the rank error of an estimated quantile below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# A double has 15 significant digits, enough for six decimal places on amounts below this limit.
_EXACT_DOUBLE_LIMIT = 1e9


def build_reach_sketches(outcomes: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the lead IDs and account IDs in each cohort."""
    return (
        filter_cohort_rows(outcomes)
        .groupBy(*COHORT_KEYS, _merge_salt(outcomes))
        .agg(
            count("*").alias("fact_rows"),
            hll_sketch_agg(_hash_id("lead_id"), SKETCH_SIZE_LOG2).alias("leads"),
            hll_sketch_agg(_hash_id("account_id"), SKETCH_SIZE_LOG2).alias("accounts"),
        )
        .groupBy(*COHORT_KEYS)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            *(hll_union_agg(name).alias(name) for name in ("leads", "accounts")),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct leads, accounts and cumulative accounts per cohort from the sketches."""
    cumulative_window = Window.partitionBy("sales_channel").orderBy("sourced_month")
    return sketches.select(
        *COHORT_KEYS,
        "fact_rows",
        hll_sketch_estimate("leads").alias("distinct_leads"),
        hll_sketch_estimate("accounts").alias("distinct_accounts"),
        hll_sketch_estimate(hll_union_agg("accounts").over(cumulative_window)).alias(
            "accounts_to_date"
        ),
    )


def approx_distinct_reach(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Estimate the distinct leads and accounts that each channel reached, monthly and to date.

    Distinct counts are not additive across months, but sketches can be merged. They are persisted
    in ``reach_sketches``, so other month ranges can be queried without rescanning the fact table.
    """
    sketches = build_reach_sketches(load_outcomes(spark, source))
    return estimate_reach(open_warehouse(spark, target).replace(REACH_TABLE, sketches))


def estimate_quantiles(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quantiles of monetary columns per channel and month using KLL sketches.

    Each estimate is an actual input value. The sketches store doubles, which lose precision from
    one billion upward. The fact table is rescanned for the exact amount only if a quantile is that
    large.
    """
    measure_variants = ({"measure": lit(name), "amount": col(name)} for name in columns)
    amounts = fact.select(*COHORT_KEYS, explode_variants(measure_variants))
    amounts = amounts.withColumn("point", col("amount").cast("double"))
    group_keys = [*COHORT_KEYS, "measure"]
    estimates = materialize(_estimate_group_quantiles(amounts, group_keys))
    value, is_inexact = (
        col("point").cast(COST_TOTAL_TYPE),
        F.abs("point") >= _EXACT_DOUBLE_LIMIT,
    )
    if not estimates.where(is_inexact).isEmpty():
        join_key = struct(*group_keys, "point").alias("spot")
        exact_amounts = (
            amounts.where(is_inexact)
            .groupBy(join_key)
            .agg(F.max("amount").alias("amount"))
        )
        estimates = estimates.select("*", join_key).join(exact_amounts, "spot", "left")
        value = coalesce("amount", value)
    index = col("place")
    quantiles = (
        F.max(when(index == i, value)).alias(name) for i, name in enumerate(QUANTILES)
    )
    return estimates.groupBy(*group_keys, "value_count").agg(*quantiles)


def approx_cost_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distribution of lead cost and annual value per channel and month.

    Both are long-tailed, so their means are not representative of a typical lead. Returns the
    quartiles and the 95th percentile per channel, month and measure.
    """
    return estimate_quantiles(
        load_fact(spark, source), ["total_cac", "annual_account_value"]
    )


def build_audience_sketches(leads: DataFrame, bridge: BridgeTable) -> DataFrame:
    """Build a theta sketch of lead IDs for each list item, in the column ``<kind>_audience``."""
    return (
        leads.where(col("lead_id").isNotNull())
        .select(
            _hash_id("lead_id").alias("id"), explode(bridge.items()).alias(bridge.kind)
        )
        .groupBy(bridge.kind, _merge_salt(leads))
        .agg(theta_sketch_agg("id", SKETCH_SIZE_LOG2).alias("part"))
        .groupBy(bridge.kind)
        .agg(theta_union_agg("part", SKETCH_SIZE_LOG2).alias(f"{bridge.kind}_audience"))
    )


def estimate_overlap(leads: DataFrame) -> DataFrame:
    """Estimate the audience sizes and overlap for each pair of marketplace and ordering tool.

    Uses a block-partitioned cross join: the marketplace-by-tool matrix is split into tiles, about
    one per shuffle partition, and each sketch is replicated to the tiles in its row or column.
    This avoids both a lead-level join and a broadcast.
    """
    grid_size = isqrt(shuffle_partitions(leads.sparkSession))

    def build_tiled_sketches(
        bridge: BridgeTable, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        return build_audience_sketches(leads, bridge).select(
            "*",
            pmod(xxhash64(bridge.kind), lit(grid_size)).cast("int").alias(hash_axis),
            explode(sequence(lit(0), lit(grid_size - 1))).alias(replication_axis),
        )

    marketplaces = build_tiled_sketches(MARKETPLACES, "tile_row", "tile_column")
    tools = build_tiled_sketches(ORDERING_TOOLS, "tile_column", "tile_row")
    intersection = theta_intersection(
        "marketplace_audience", "online_ordering_audience"
    )
    return marketplaces.join(tools.hint("merge"), ["tile_row", "tile_column"]).select(
        "marketplace",
        "online_ordering",
        theta_sketch_estimate("marketplace_audience").alias("marketplace_leads"),
        theta_sketch_estimate("online_ordering_audience").alias("ordering_leads"),
        theta_sketch_estimate(intersection).alias("shared_leads"),
    )


def approx_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many leads each marketplace shares with each ordering tool.

    Returns one row per marketplace and tool, for sizing campaigns that target users of both.
    """
    return estimate_overlap(LEADS.load(spark, source))


def _estimate_group_quantiles(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Estimate ``QUANTILES`` of ``point``, with one row per group and quantile index ``place``."""
    quantiles = kll_sketch_get_quantile_double("sketch", lit(list(QUANTILES.values())))
    return (
        df.where(col("point").isNotNull())
        .groupBy(*group_keys, _merge_salt(df))
        .agg(kll_sketch_agg_double("point", QUANTILE_SKETCH_SIZE).alias("part"))
        .groupBy(*group_keys)
        .agg(kll_merge_agg_double("part", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            *group_keys,
            kll_sketch_get_n_double("sketch").alias("value_count"),
            posexplode(quantiles).alias("place", "point"),
        )
    )


def _merge_salt(df: DataFrame) -> Column:
    return salt_bucket(isqrt(shuffle_partitions(df.sparkSession)))


def _hash_id(column: str) -> Column:
    """Hash an ID to a long, because sketches ignore empty strings. Nulls are preserved."""
    return when(col(column).isNotNull(), xxhash64(column))

"""Measure the impact of correcting known flaws in the standard business rules."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    trim,
)

from leadyield.functions import measures
from leadyield.operators.funnel import build_funnel_cells
from leadyield.operators.rows import explode_variants, union_all
from leadyield.plans.bridges import BRIDGES
from leadyield.plans.fact import build_fact, load_inputs
from leadyield.plans.leads import LeadRules, with_segments
from leadyield.plans.staging import LEADS
from leadyield.terms import REPORT_PERIOD, Period

SEGMENTED_DIMENSIONS = ("marketplaces", "online_ordering", "location_count")


def corrected_channel_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare the standard channel return with one that includes the omitted leads and costs.

    The standard rules drop call-only and text-only outbound leads, and exclude the cost of wins
    with an unknown value. The corrected version includes both and treats unknown values as 0.
    """
    inputs = load_inputs(spark, source)
    corrected = (
        build_fact(*inputs, period, rules=LeadRules(one_sided_touches=True))
        .groupBy("sales_channel")
        .agg(*measures.return_aggregates())
        .withColumn("total_return", col("total_ltv") - col("total_cac"))
        .withColumn("return_rate", measures.net_return_rate())
    )
    standard = (
        build_funnel_cells(build_fact(*inputs, period), period)
        .groupBy("sales_channel")
        .agg(
            F.sum("lead_total_count").alias("standard_lead_count"),
            F.sum("total_return").alias("standard_return"),
        )
    )
    return corrected.join(standard, "sales_channel", "left")


def count_segment_changes(leads: DataFrame, rules: LeadRules) -> DataFrame:
    """Count staged leads by their standard segment and their segment under ``rules``."""
    standard = with_segments(leads).withColumnsRenamed(
        {f"{name}_segment": f"standard_{name}" for name in SEGMENTED_DIMENSIONS}
    )
    segment_pairs = with_segments(standard, rules).select(
        explode_variants(
            {
                "dimension": lit(name),
                "standard_segment": col(f"standard_{name}"),
                "corrected_segment": col(f"{name}_segment"),
            }
            for name in SEGMENTED_DIMENSIONS
        )
    )
    return segment_pairs.groupBy(*segment_pairs.columns).agg(measures.lead_count())


def corrected_segment_shift(spark: SparkSession, source: str) -> DataFrame:
    """Count the leads that change segment when lists and unknown sizes are handled correctly.

    The standard rules count an empty list as one tool and put leads of unknown size in the
    largest bucket. Returns one row per dimension, standard segment and corrected segment.
    """
    rules = LeadRules(clean_items=True, unknown_size_label="Unknown")
    return count_segment_changes(LEADS.load(spark, source), rules)


def find_spelling_variants(leads: DataFrame) -> DataFrame:
    """Map each distinct list item to the most frequent item with the same normalized spelling.

    Items are aggregated first, so normalization and ranking run once per distinct spelling.
    """
    mentions = union_all(
        bridge.build(leads).selectExpr(
            f"'{bridge.kind}' AS list_kind", f"{bridge.kind} AS item"
        )
        for bridge in BRIDGES
    )
    window = Window.partitionBy("list_kind", "folded_item").orderBy(
        desc("mention_count"), "item"
    )
    canonical = first("item").over(window).alias("canonical_item")
    return (
        mentions.groupBy("list_kind", "item")
        .agg(count("item").alias("mention_count"))
        .where(col("mention_count") > 0)
        .withColumn("folded_item", _normalize_spelling(col("item")))
        .select("list_kind", "item", "folded_item", canonical, "mention_count")
    )


def list_item_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map the spellings of each cuisine, marketplace and ordering tool to the most frequent one.

    Reports use exact matching, so ``Pizza`` and ``pizza`` count as different cuisines. Returns one
    row per spelling, as a lookup table for cleaning the CRM.
    """
    return find_spelling_variants(LEADS.load(spark, source))


def _normalize_spelling(item: Column) -> Column:
    """Normalize Unicode form, case, double quotes and spaces. Uses a UDF as Spark lacks NFKC."""

    @pandas_udf("string")
    def normalize_and_lower(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC").str.lower()

    return trim(regexp_replace(replace(normalize_and_lower(item), lit('"')), " +", " "))

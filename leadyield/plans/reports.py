"""Funnel and return reports on the fact table, for leads sourced in the report period."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadyield.operators import funnel
from leadyield.operators.funnel import (
    FUNNEL_COUNTS,
    MEASURE_MASKS,
    SEGMENT_DIMENSIONS,
    Report,
)
from leadyield.operators.rows import explode_variants
from leadyield.plans.fact import load_fact, load_outcomes, get_or_build_fact
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse, source_mart
from leadyield.terms import FACT_TABLE, INBOUND, OUTBOUND, REPORT_PERIOD, Period

# Reports published by the mart, keyed by view name.
VIEWS = {
    "channel_return_v": Report(),
    "location_count_return_v": Report("location_count_segment", INBOUND),
    "marketplaces_count_return_v": Report("marketplaces_count", INBOUND),
    "online_ordering_return_v": Report("online_ordering_segment", INBOUND),
}

_SEGMENT_KEY = ("sales_channel", "dimension", "segment")


def run_report(spark: SparkSession, source: str, report: Report) -> DataFrame:
    """Return a formatted report, reading only the fact rows for its period and channel."""
    return report.of(load_fact(spark, source, report.period, channel=report.channel))


def publish_views(
    warehouse: Warehouse,
    period: Period = REPORT_PERIOD,
    views: Collection[str] = tuple(VIEWS),
) -> None:
    """Register report views on the fact table in the catalog, publishing the tables if needed."""
    database = warehouse.database
    if not database.exists():
        warehouse.publish()
    for name in views:
        report = replace(VIEWS[name], period=period)
        database.publish_view(name, report.sql(database.qualified(FACT_TABLE)))


def channel_return(
    spark: SparkSession,
    source: str,
    target: Target = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Publish the main report: conversion, cost and return for inbound and outbound leads.

    Returns the ``channel_return_v`` view, with one row per channel formatted as aligned text.
    """
    return _publish_and_read_view(spark, source, target, period, "channel_return_v")


def location_count_return(
    spark: SparkSession,
    source: str,
    target: Target = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Publish funnel and return metrics for inbound leads by location count.

    Returns the ``location_count_return_v`` view, with one row per size bucket.
    """
    return _publish_and_read_view(
        spark, source, target, period, "location_count_return_v"
    )


def marketplaces_count_return(
    spark: SparkSession,
    source: str,
    target: Target = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Publish funnel and return metrics for inbound leads by marketplace count.

    Returns the ``marketplaces_count_return_v`` view, with one row per count and one for unknown.
    """
    return _publish_and_read_view(
        spark, source, target, period, "marketplaces_count_return_v"
    )


def online_ordering_return(
    spark: SparkSession,
    source: str,
    target: Target = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Publish funnel and return metrics for inbound leads by ordering tool count.

    Returns the ``online_ordering_return_v`` view, with rows for a single tool, multiple tools
    and a missing tool list.
    """
    return _publish_and_read_view(
        spark, source, target, period, "online_ordering_return_v"
    )


def monthly_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report funnel and return metrics by channel and month, for trend analysis.

    Also includes the counts and won value from which the standard measures are derived.
    """
    report = Report("sourced_month", measures=tuple(MEASURE_MASKS), period=period)
    return run_report(spark, source, report)


def referral_source_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report funnel and return metrics by channel and referral source.

    Only opportunities record a referral source, so leads with no opportunity group under null.
    """
    report = Report("how_did_you_hear_about_us_c", period=period)
    return run_report(spark, source, report)


def outbound_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report funnel and return metrics for outbound leads by location count.

    The outbound counterpart of ``location_count_return``. Shows which sizes are worth calling.
    """
    report = Report("location_count_segment", OUTBOUND, period=period)
    return run_report(spark, source, report)


def funnel_cells(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Pre-aggregate the fact table to the base grain from which all reports are rolled up.

    Returns one row (cell) per channel, stage and combination of the five report dimensions.
    """
    return funnel.build_funnel_cells(load_fact(spark, source, period), period)


def funnel_rates(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute funnel counts and rates as numeric columns, for charts and further aggregation.

    Returns one row per channel, report dimension and segment.
    """
    cells = funnel.build_funnel_count_cells(
        load_outcomes(spark, source, period), period
    )
    return funnel.compute_funnel_rates(_unpivot_dimensions(cells), _SEGMENT_KEY)


def segment_return(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute LTV, CAC and return as numeric columns, for charts and further aggregation.

    Returns one row per channel, report dimension and segment.
    """
    cells = funnel_cells(spark, source, period)
    return funnel.compute_segment_return(_unpivot_dimensions(cells), _SEGMENT_KEY)


def return_cube(
    spark: SparkSession, source: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Build a cube of funnel and return metrics over the report dimensions, for dashboards.

    ``rolled_up`` is the grouping ID, with one bit set per aggregated dimension to distinguish
    subtotal nulls from data nulls. Cubing the pre-aggregated cells avoids a 64x expansion of the
    fact table.
    """
    dimensions = ["sales_channel", *SEGMENT_DIMENSIONS]
    measures = [*FUNNEL_COUNTS, "total_ltv", "total_cac", "total_return"]
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return (
        funnel_cells(spark, source, period)
        .cube(*dimensions)
        .agg(grouping_id, *(F.sum(name).alias(name) for name in measures))
        .select("rolled_up", *dimensions, *measures)
    )


def _publish_and_read_view(
    spark: SparkSession, source: str, target: Target, period: Period, view: str
) -> DataFrame:
    """Publish a report view and read it.

    With a target, creates a catalog view on the target's fact table, building the table if needed.
    Otherwise, creates a temporary view on the source's fact table. A mart's fact table is
    referenced by its catalog name so that the view reflects later writes.
    """
    if target is None:
        report = replace(VIEWS[view], period=period)
        if mart := source_mart(spark, source):
            mart.publish()
            query = report.sql(mart.database.qualified(FACT_TABLE))
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
            return spark.table(view)
        report_df = run_report(spark, source, report)
        report_df.createOrReplaceTempView(view)
        return report_df
    warehouse = open_warehouse(spark, target)
    get_or_build_fact(warehouse, source)
    publish_views(warehouse, period, [view])
    return warehouse.database.read(view)


def _unpivot_dimensions(cells: DataFrame) -> DataFrame:
    """Unpivot each cell to one row per report dimension, with its value in ``segment``."""
    segments = (
        {"dimension": lit(name), "segment": col(name).cast("string")}
        for name in SEGMENT_DIMENSIONS
    )
    return cells.select("*", explode_variants(segments))

"""Row-level lead enrichment: attribution, segments and account value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadyield.operators.attribution import (
    assign_sourced_month,
    attribute_channel,
    add_first_touch,
    score_activity,
)
from leadyield.operators.lists import count_list_items
from leadyield.operators.segments import (
    segment_by_count,
    segment_by_range,
    add_account_value,
)
from leadyield.plans.staging import LEADS
from leadyield.terms import STANDARD_PRICING, Pricing

# Map list columns to count columns, and count columns to segment columns where applicable.
LIST_COUNTS = {
    "marketplaces_used_json": "marketplaces_count",
    "online_ordering_used_json": "online_ordering_count",
    "cuisine_types_json": "cuisine_types_count",
}
COUNT_SEGMENTS = {
    "marketplaces_count": "marketplaces_segment",
    "online_ordering_count": "online_ordering_segment",
}
SEGMENT_COLUMNS = ("location_count_segment", *COUNT_SEGMENTS.values())


@dataclass(frozen=True)
class LeadRules:
    """Lead enrichment rules. The defaults are the mart's standard rules; each option corrects one.

    Attributes:
        one_sided_touches: Assign a first touch even if the lead was only called or only texted.
        clean_items: Count only actual list items, so that an empty list has a count of zero.
        unknown_size_label: The size segment for a null or invalid location count, which
            otherwise falls into the largest size segment.
        pricing: The pricing used to compute annual account value.
    """

    one_sided_touches: bool = False
    clean_items: bool = False
    unknown_size_label: str | None = None
    pricing: Pricing = STANDARD_PRICING


STANDARD_RULES = LeadRules()


def with_attribution(leads: DataFrame, rules: LeadRules = STANDARD_RULES) -> DataFrame:
    """Add channel, first outbound touch, sourced date and month, and activity score."""
    with_first_touch = add_first_touch(
        attribute_channel(leads), skip_nulls=rules.one_sided_touches
    )
    return score_activity(assign_sourced_month(with_first_touch))


def with_segments(leads: DataFrame, rules: LeadRules = STANDARD_RULES) -> DataFrame:
    """Add list counts, tool and size segments, and annual account value."""
    with_counts = count_list_items(leads, LIST_COUNTS, rules.clean_items)
    segmented = segment_by_range(
        segment_by_count(with_counts, COUNT_SEGMENTS),
        "location_count",
        "location_count_segment",
        unknown_label=rules.unknown_size_label,
    )
    return add_account_value(segmented, pricing=rules.pricing)


def load_attributed_leads(spark: SparkSession, source: str) -> DataFrame:
    """Load a source's staged leads and add the :func:`with_attribution` columns."""
    return with_attribution(LEADS.load(spark, source))


def attribute_leads(spark: SparkSession, source: str) -> DataFrame:
    """Compute each lead's channel, first outbound touch, sourced month and activity score.

    These determine which month's spend is allocated to a lead, and how much. A lead is inbound if
    it submitted the web form. Its sourced date is the form date, falling back to its first touch.
    """
    return load_attributed_leads(spark, source).select(
        "lead_id",
        "sales_channel",
        "outbound_activity_ts",
        "sourced_date",
        "sourced_month",
        "activity_score",
    )


def segment_leads(spark: SparkSession, source: str) -> DataFrame:
    """Compute each lead's list counts, segments and annual account value.

    The segments bucket leads by number of locations, marketplaces and ordering tools, and are the
    dimensions that the reports group by.
    """
    return with_segments(LEADS.load(spark, source)).select(
        "lead_id",
        "marketplaces_count",
        "marketplaces_segment",
        "online_ordering_count",
        "online_ordering_segment",
        "cuisine_types_count",
        "location_count_segment",
        "annual_account_value",
    )

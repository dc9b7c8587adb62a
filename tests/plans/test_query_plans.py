"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from leadyield.analytics.effort import top_open_leads
from leadyield.plans.bridges import CUISINES
from leadyield.plans.fact import load_fact, get_or_build_fact
from leadyield.plans.leads import segment_leads
from leadyield.plans.reports import channel_return, funnel_cells
from leadyield.plans.staging import LEADS
from tests.support.sessions import create_isolated_session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def verbose_spark(spark):
    return create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    )


def get_leading_shuffle_keys(plan):
    return set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_lead_cleaning_segments_and_bridges_do_not_shuffle(
    spark, sample_source, plan_of
):
    leads_df = LEADS.load(spark, sample_source)
    for df in (leads_df, CUISINES.build(leads_df), segment_leads(spark, sample_source)):
        assert "Exchange" not in plan_of(df)


def test_fact_shuffles_only_monthly_totals_and_opportunities(
    spark, sample_source, plan_of
):
    plan = plan_of(load_fact(spark, sample_source))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "converted_opportunity_id" not in get_leading_shuffle_keys(plan)
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)


def test_opportunities_too_large_to_broadcast_use_salted_join(
    large_data_spark, sample_source, plan_of
):
    plan = plan_of(load_fact(large_data_spark, sample_source))
    assert re.search(r"SortMergeJoin \[converted_opportunity_id#\d+, _left_slice", plan)
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)


def test_report_scans_large_leads_table_three_times(
    large_data_spark, sample_source, plan_of
):
    report_df = channel_return(large_data_spark, sample_source)
    report_df.collect()
    final_plan = plan_of(report_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*form_submission_date", final_plan))
        == 3
    )


def test_fact_has_one_file_per_month_regardless_of_input_partitions(
    warehouse, odd_source
):
    fact_df = get_or_build_fact(warehouse, odd_source)
    assert (
        len(fact_df.inputFiles()) == fact_df.select("sourced_month").distinct().count()
    )


def test_report_prunes_unused_lead_columns(verbose_spark, sample_source, plan_of):
    plan = plan_of(channel_return(verbose_spark, sample_source))
    read_schemas = "".join(re.findall(r"ReadSchema: .*", plan))
    assert "marketplaces_used" in read_schemas
    assert not re.search("lead_id|cuisine_types|last_sales_email_date", read_schemas)


def test_mart_report_prunes_month_partitions(
    verbose_spark, warehouse, example_source, plan_of
):
    get_or_build_fact(warehouse, example_source)
    plan = plan_of(funnel_cells(verbose_spark, f"mart:{warehouse.root.location}"))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2024-01-01[^\]]*< 2024-07-01", plan)
    assert "Join" not in plan


def test_top_open_leads_applies_group_limit_before_shuffle(
    spark, sample_source, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(top_open_leads(spark, sample_source))
    )

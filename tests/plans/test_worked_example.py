"""Tests comparing the seven-lead example mart with hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from leadyield.operators.funnel import Report
from leadyield.plans import reports
from leadyield.plans.costs import COST_COLUMNS
from leadyield.plans.refresh import build_mart
from leadyield.quality.corrections import corrected_channel_return
from leadyield.quality.reconciliation import report_coverage, spend_reconciliation
from leadyield.sources.warehouse import open_warehouse
from leadyield.terms import FACT_TABLE, Period
from tests.support.compare import assert_same_rows

JANUARY, FEBRUARY, MARCH, JULY = (date(2024, month, 1) for month in (1, 2, 3, 7))

# The nine expected metrics for report rows that contain a single lead.
L1 = ["1", "##%", "##%", "1", "##%", "##%", "$800", "$11,200", "1400%"]
L2 = ["1", "0%", None, "0", None, "0%", "$600", "-$600", "-100%"]
L3 = ["1", "##%", "##%", "1", "##%", "##%", "$600", None, None]
EXPECTED_REPORTS = {
    "channel_return": [
        ["Inbound", "3", "67%", "##%", "2", "##%", "67%", "$2,000", "$10,600", "530%"],
        ["Outbound", "2", "50%", "##%", "1", "50%", "50%", "$9,000", "-$1,800", "-20%"],
    ],
    "location_count_return": [
        ["Inbound", "1", *L1],
        ["Inbound", "1-5", *L2],
        ["Inbound", "100+", *L3],
    ],
    "marketplaces_count_return": [
        ["Inbound", 1, *L2],
        ["Inbound", 2, *L1],
        ["Inbound", None, *L3],
    ],
    "online_ordering_return": [
        ["Inbound", "1", *L1],
        ["Inbound", ">1", *L3],
        ["Inbound", "None", *L2],
    ],
}


@pytest.fixture(scope="module")
def mart(spark, example_source):
    warehouse = open_warehouse(spark, None)
    build_mart(warehouse, example_source)
    return warehouse


def collect_unpadded_rows(report_df):
    return [
        [v.lstrip() if isinstance(v, str) else v for v in row]
        for row in report_df.collect()
    ]


def test_fact_matches_expected_rows(mart):
    lead_columns = ["lead_id", "sales_channel", "sourced_month", "activity_score"]
    value_columns = ["location_count_segment", "annual_account_value", *COST_COLUMNS]
    assert sorted(
        mart.read(FACT_TABLE).select(*lead_columns, *value_columns).collect()
    ) == [
        ("L1", "Inbound", JANUARY, 3, "1", 12000, 500, 300, 0, 800),
        ("L2", "Inbound", JANUARY, 1, "1-5", None, 500, 100, 0, 600),
        ("L3", "Inbound", FEBRUARY, 0, "100+", None, 600, 0, 0, 600),
        ("L4", "Outbound", JANUARY, 2, "5-20", 7200, 0, 0, 3000, 3000),
        ("L5", "Outbound", JANUARY, 4, "20-100", 6300, 0, 0, 6000, 6000),
        ("L6", "Outbound", None, 3, "100+", None, 0, 0, 0, 0),
        ("L7", "Inbound", JULY, 1, "100+", None, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_published_view_returns_expected_rows_in_order(mart, name):
    assert (
        collect_unpadded_rows(mart.database.read(f"{name}_v")) == EXPECTED_REPORTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_without_target_creates_temp_view(spark, example_source, name):
    getattr(reports, name)(spark, example_source)
    assert collect_unpadded_rows(spark.table(f"{name}_v")) == EXPECTED_REPORTS[name]


def test_report_builds_fact_if_missing_from_target(spark, example_source, warehouse):
    report_df = reports.channel_return(spark, example_source, warehouse)
    assert collect_unpadded_rows(report_df) == EXPECTED_REPORTS["channel_return"]
    assert warehouse.tables() == [FACT_TABLE]


@pytest.mark.parametrize(
    ("missing_value_as_zero", "inbound"), [(False, 10600), (True, 10000)]
)
def test_return_excludes_cost_of_null_value_win_by_default(
    mart, missing_value_as_zero, inbound
):
    report = Report(missing_value_as_zero=missing_value_as_zero)
    assert (
        report.of(mart.read(FACT_TABLE), formatted=False).first().total_return
        == inbound
    )


def test_report_filters_by_period(spark, example_source):
    report_df = reports.monthly_return(
        spark, example_source, Period.parse("2024-02:2024-07")
    )
    assert [row.sourced_month for row in report_df.collect()] == [FEBRUARY, JULY]


def test_view_can_be_published_for_custom_period(spark, example_source, warehouse):
    reports.channel_return(
        spark, example_source, warehouse, Period.parse("2024-07:2024-07")
    )
    assert [
        row[:2]
        for row in collect_unpadded_rows(warehouse.database.read("channel_return_v"))
    ] == [["Inbound", "1"]]


def test_corrected_report_includes_call_only_lead(spark, example_source):
    columns = ["sales_channel", "standard_lead_count", "lead_count", "total_return"]
    corrected_df = corrected_channel_return(spark, example_source).select(*columns)
    assert_same_rows(
        corrected_df, [("Inbound", 3, 3, 10000), ("Outbound", 2, 3, -1800)]
    )


def test_every_lead_is_reported_or_has_exclusion_reason(spark, example_source):
    coverage_df = report_coverage(spark, example_source).select(
        "coverage", "lead_count"
    )
    exclusions = [("after_period", 1), ("call_only", 1)]
    assert_same_rows(coverage_df, [("reported", 3), ("reported", 2), *exclusions])


def test_reconciliation_explains_unallocated_spend(spark, example_source):
    unallocated_df = spend_reconciliation(spark, example_source).where(
        "unallocated > 0"
    )
    assert_same_rows(
        unallocated_df.select(
            "month", "cost_line", "unallocated", "outcome", "other_currency"
        ),
        [
            (FEBRUARY, "inbound_salary", 300, "no_activity", False),
            (FEBRUARY, "outbound_salary", 500, "no_leads", True),
            (MARCH, "advertising", Decimal("12480.75"), "no_leads", False),
        ],
    )

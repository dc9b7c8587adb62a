from datetime import date
from decimal import Decimal

import pytest

from leadyield.analytics.stages import open_deals_by_day
from leadyield.plans.history import opportunity_stage_history
from leadyield.plans.ledger import allocate_salary_by_days_worked, allocate_to_the_cent
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    parse_timestamp,
    make_change,
    make_lead,
    make_opportunity,
    write_source,
)


def write_source_with_salaries(directory, leads, **salary_by_month):
    salaries = [
        {"month": f"{m}-24", "inbound_sales_team": s}
        for m, s in salary_by_month.items()
    ]
    return write_source(
        directory, leads=leads, expenses_salary_and_commissions=salaries
    )


@pytest.mark.parametrize(
    ("salary", "claims"),
    [
        ("0,10", [("a", 1, 1), ("b", 2, 3), ("c", 4, 6)]),
        ("0,02", [("a", 1, 0), ("b", 3, 2)]),
        ("0,06", [("B", 1, 2), ("a", 1, 2), ("b", 1, 1), (None, 1, 1)]),
        ("0,03", [("a", 1, 1), ("b", 1, 1), ("b", 1, 1), ("b", 1, 0), ("c", 1, 0)]),
        ("0,06", [("a", 1, 2), ("b", 2, 4)]),
    ],
    ids=[
        "largest remainder",
        "larger weight",
        "smaller id",
        "some of the copies",
        "none left",
    ],
)
def test_allocates_leftover_cents_by_largest_remainder_with_tiebreakers(
    spark, tmp_path, salary, claims
):
    leads = [
        make_lead(lead_id, "2024-01-05", sales_call_count=weight)
        for lead_id, weight, _ in claims
    ]
    allocated_df = allocate_to_the_cent(
        spark, write_source_with_salaries(tmp_path, leads, Jan=salary)
    )
    expected = [
        (lead_id, weight, Decimal(cents) / 100) for lead_id, weight, cents in claims
    ]
    assert_same_rows(allocated_df.select("lead_id", "weight", "amount"), expected)


def test_allocates_salary_for_every_month_a_lead_was_worked(spark, tmp_path):
    leads = [
        make_lead(
            "long",
            "2024-01-31",
            sales_call_count=31,
            last_sales_activity_date=parse_timestamp("2024-03-01"),
        ),
        make_lead(
            "short",
            "2024-02-10",
            sales_call_count=1,
            last_sales_activity_date=parse_timestamp("2024-01-01"),
        ),
    ]
    allocated_df = allocate_salary_by_days_worked(
        spark, write_source_with_salaries(tmp_path, leads, Feb="300")
    )
    assert_same_rows(
        allocated_df.selectExpr(
            "lead_id", "month(work_month)", "days_worked", "salary_cac"
        ),
        [
            ("long", 1, 1, 0.0),
            ("long", 2, 29, 290.0),
            ("long", 3, 1, 0.0),
            ("short", 2, 1, 10.0),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_stage_intervals_end_on_stage_change_or_delete(request, tmp_path, session):
    changes = [
        make_change(1, "2024-01-01", make_opportunity("O1", "Discovery")),
        make_change(2, "2024-01-02", make_opportunity("O1 ", "Discovery")),
        make_change(4, "2024-01-03", make_opportunity("O1", "Proposal")),
        make_change(3, "2024-01-03", make_opportunity("O1", None)),
        make_change(5, "2024-01-04", make_opportunity("O1"), "delete"),
        make_change(6, "2024-01-05", make_opportunity("O1", "Proposal")),
    ]
    source = write_source(tmp_path, opportunity_changes=changes * 2)
    history_df = opportunity_stage_history(request.getfixturevalue(session), source)
    assert sorted(history_df.drop("opportunity_id").collect()) == [
        (
            1,
            "Discovery",
            parse_timestamp("2024-01-01"),
            parse_timestamp("2024-01-03"),
            2,
            "stage_change",
        ),
        (
            2,
            None,
            parse_timestamp("2024-01-03"),
            parse_timestamp("2024-01-03"),
            1,
            "stage_change",
        ),
        (
            3,
            "Proposal",
            parse_timestamp("2024-01-03"),
            parse_timestamp("2024-01-04"),
            1,
            "delete",
        ),
        (4, "Proposal", parse_timestamp("2024-01-05"), None, 1, None),
    ]


def test_deal_is_stale_only_after_more_than_thirty_days(spark, tmp_path):
    changes = [
        make_change(1, "2024-01-01", make_opportunity("O1", "Proposal")),
        make_change(2, "2024-02-02", make_opportunity("O1", "Closed Won")),
    ]
    open_deals_df = open_deals_by_day(
        spark, write_source(tmp_path, opportunity_changes=changes)
    )
    non_stale_rows = [(date(2024, 1, day), "Proposal", 1, 0) for day in range(1, 32)]
    assert_same_rows(
        open_deals_df, [*non_stale_rows, (date(2024, 2, 1), "Proposal", 1, 1)]
    )

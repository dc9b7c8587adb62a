"""Tests for spend currency conversion. All amounts and exchange rates are synthetic."""

from decimal import Decimal

from leadyield.plans.currency import (
    CONVERTED_TABLE,
    UNCONVERTED_TABLE,
    convert_spend_currency,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import make_lead, write_source


def test_converts_each_amount_using_latest_rate_as_of_its_month(
    spark, warehouse, tmp_path
):
    spend = [
        ("Jan-24", "€ 100"),
        ("Feb-24", "€ 1.000,01"),
        ("Mar-24", "€ 100"),
        ("Mar-24", "$ 7"),
        ("Mar-24", "X 9 999 999 999 999 999"),
    ]
    rates = [
        ("Feb-24", "€", 9_000_000),
        ("Feb-24", "€", 1_500_000),
        ("Mar-24", "€", 0),
        ("Apr-24", "€", 3_000_000),
        ("Jan-24", "$", 2_000_000),
        ("Jan-24", "X", 2**63 - 1),
    ]
    source = write_source(
        tmp_path / "raw",
        leads=[make_lead(f"L{month}", f"2024-0{month}-05") for month in (1, 2)],
        expenses_advertising=[
            {"month": month, "advertising": raw_amount} for month, raw_amount in spend
        ],
        exchange_rates=[
            {
                "rate_id": rate_id,
                "month": month,
                "currency": currency,
                "usd_micros": micros,
            }
            for rate_id, (month, currency, micros) in enumerate(rates)
        ],
    )
    costs_df = convert_spend_currency(spark, source, warehouse)
    assert_matches_sql(costs_df, source, "convert_spend_currency")
    expected = [("L1", 0, -100), ("L2", Decimal("1500.02"), Decimal("500.01"))]
    assert_same_rows(costs_df.select("lead_id", "total_cac", "cac_change"), expected)
    converted_df = warehouse.read(CONVERTED_TABLE).select("usd_amount")
    assert_same_rows(converted_df, [(Decimal("1500.02"),), (150,), (7,)])
    unconverted_df = warehouse.read(UNCONVERTED_TABLE).select("currency", "reason")
    assert_same_rows(unconverted_df, [("€", "no_rate"), ("X", "too_large")])

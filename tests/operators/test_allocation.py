from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from leadyield.operators.allocation import allocate_by_weight, allocate_evenly
from tests.support.tables import create_df

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def tables(spark, weights, costs):
    return (
        create_df(spark, "month date, weight long", weights),
        create_df(
            spark,
            "month date, cost decimal(18,2)",
            [(m, c and Decimal(c)) for m, c in costs],
        ),
    )


def shares(allocated_df):
    return [row.share for row in allocated_df.collect()]


def test_monthly_costs_are_summed_and_allocated_evenly(spark):
    costs = [(JANUARY, "60"), (JANUARY, "40"), (JANUARY, None)]
    allocated_df = allocate_evenly(
        *tables(spark, [(JANUARY, 0)] * 3, costs), "month", "cost", "share"
    )
    assert shares(allocated_df) == [Decimal("33.333333")] * 3


def test_allocates_only_to_eligible_rows(spark):
    weights_df, costs_df = tables(
        spark, [(JANUARY, 1), (JANUARY, 2), (JANUARY, 3)], [(JANUARY, "10")]
    )
    allocated_df = allocate_evenly(
        weights_df, costs_df, "month", "cost", "share", col("weight") > 1
    )
    assert shares(allocated_df) == [0, 5, 5]


def test_share_is_zero_for_null_month_missing_cost_or_zero_weight(spark):
    weights = [(None, 1), (FEBRUARY, 1), (JANUARY, 0)]
    weights_df, costs_df = tables(spark, weights, [(None, "10"), (JANUARY, "10")])
    assert shares(
        allocate_by_weight(weights_df, costs_df, "month", "cost", "share", "weight")
    ) == [0, 0, 0]


def test_share_just_below_rounding_midpoint_is_not_double_rounded(spark):
    weights = [(JANUARY, 49_999_999_999), (JANUARY, 10**15 - 49_999_999_999)]
    weights_df, costs_df = tables(spark, weights, [(JANUARY, "0.01")])
    assert (
        shares(
            allocate_by_weight(weights_df, costs_df, "month", "cost", "share", "weight")
        )[0]
        == 0
    )


@given(
    st.integers(0, 10**18 - 1), st.lists(st.integers(1, 10**9), min_size=1, max_size=40)
)
def test_shares_match_exact_quotients_rounded_half_up(spark, cents, weights):
    cost = Decimal(cents).scaleb(-2)
    weights_df, costs_df = tables(
        spark, [(JANUARY, weight) for weight in weights], [(JANUARY, cost)]
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [round(cost * weight / sum(weights), 6) for weight in weights]
    assert (
        shares(
            allocate_by_weight(weights_df, costs_df, "month", "cost", "share", "weight")
        )
        == expected
    )


def test_rejects_non_date_key_to_limit_broadcast_size(spark):
    df = create_df(spark, "account string, cost long", [])
    with pytest.raises(TypeError, match="date column"):
        allocate_evenly(df, df, "account", "cost", "share")

"""Allocation of monthly costs across the rows of each month.

The input rows are never shuffled. One aggregation computes each month's costs and weights, and the
result is broadcast-joined to the input. It has one row per date, so the date range bounds its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide, when

from leadyield.operators.rows import union_all

SHARE_TYPE = "decimal(24,6)"


@dataclass(frozen=True)
class AllocationRule:
    """Rule for allocating one cost.

    Attributes:
        amount: Column of the cost table that holds the cost.
        out: Output column for each row's share.
        weight: Weight column for proportional allocation; None to split evenly.
        eligible: Predicate selecting the rows that receive a share; None for all rows.
    """

    amount: str
    out: str
    weight: str | None = None
    eligible: Column | None = None

    @property
    def divisor(self) -> str:
        """Name of the output column for the total weight of the row's month."""
        return f"{self.out}_divisor"

    def if_eligible(self, value: Column) -> Column:
        """Return ``value`` for eligible rows and null otherwise."""
        return value if self.eligible is None else when(self.eligible, value)


def allocate(
    df: DataFrame,
    costs: DataFrame,
    on: str,
    rules: Sequence[AllocationRule],
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Add each row's allocated share and its divisor for every rule.

    ``on`` is the join key, a date column identifying the month. Costs are summed per month.
    Shares are multiplied before dividing and rounded once, half away from zero, to six decimals.
    A share is 0 if the row is ineligible, has no month, or its month has no cost or no weight.

    If a join has duplicated rows in ``df``, pass the pre-join rows as ``base_df`` for the divisors.
    """
    if dict(df.dtypes)[on] != "date":
        raise TypeError(
            f"{on} must be a date column, which is what bounds the broadcast"
        )
    totals = _compute_monthly_totals(
        df if base_df is None else base_df, costs, on, rules
    )
    return (
        df.join(broadcast(totals), on, "left")
        .withColumns({rule.out: _allocated_share(rule) for rule in rules})
        .drop(*(_pool_column_name(rule) for rule in rules))
    )


def allocate_evenly(
    df: DataFrame,
    costs: DataFrame,
    on: str,
    amount_col: str,
    output_col: str,
    eligible: Column | None = None,
) -> DataFrame:
    """Allocate one cost in equal shares. See :func:`allocate`."""
    return allocate(
        df, costs, on, [AllocationRule(amount_col, output_col, None, eligible)]
    )


def allocate_by_weight(
    df: DataFrame,
    costs: DataFrame,
    on: str,
    amount_col: str,
    output_col: str,
    weight_col: str,
    eligible: Column | None = None,
) -> DataFrame:
    """Allocate one cost in proportion to an integer weight. See :func:`allocate`."""
    return allocate(
        df, costs, on, [AllocationRule(amount_col, output_col, weight_col, eligible)]
    )


def add_total_acquisition_cost(df: DataFrame, cost_cols: Sequence[str]) -> DataFrame:
    """Add ``total_cac``, the sum of ``cost_cols`` with nulls treated as 0."""
    total = reduce(add, (coalesce(name, lit(0)) for name in cost_cols))
    return df.withColumn("total_cac", total.cast(SHARE_TYPE))


def _compute_monthly_totals(
    df: DataFrame, costs: DataFrame, on: str, rules: Sequence[AllocationRule]
) -> DataFrame:
    """Compute each rule's monthly divisor and pool (total cost, or per-row share if unweighted)."""
    weights = [r.if_eligible(col(r.weight) if r.weight else lit(1)) for r in rules]
    combined = union_all(
        [
            df.select(
                on, *(w.alias(r.divisor) for r, w in zip(rules, weights, strict=True))
            ),
            costs.select(
                on, *(col(r.amount).alias(_pool_column_name(r)) for r in rules)
            ),
        ]
    )
    agg_exprs = []
    for rule in rules:
        # Spark gives a precision-38 quotient a scale of exactly 6, which avoids double rounding.
        cost = F.sum(_pool_column_name(rule)).cast("decimal(38,2)")
        divisor = F.sum(rule.divisor)
        pool = cost if rule.weight else try_divide(cost, divisor)
        agg_exprs += [pool.alias(_pool_column_name(rule)), divisor.alias(rule.divisor)]
    return combined.groupBy(on).agg(*agg_exprs)


def _allocated_share(rule: AllocationRule) -> Column:
    pool = col(_pool_column_name(rule))
    share = try_divide(pool * col(rule.weight), rule.divisor) if rule.weight else pool
    return coalesce(rule.if_eligible(share), lit(0)).cast(SHARE_TYPE)


def _pool_column_name(rule: AllocationRule) -> str:
    return f"_{rule.out}_pool"

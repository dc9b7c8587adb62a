"""Funnel and return measures.

Reports aggregate in two stages: fact rows into *cells* of seven dimensions, then cells into report
rows. The stages cannot be merged, because return is computed per cell. A won cell whose lead values
are all null has a null return, so its cost counts in ``total_cac`` but not in ``total_return``.

Measures are defined as Spark SQL strings so the DataFrame operators and catalog views share them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from leadyield.functions.formatting import (
    COUNT_MASK,
    MONEY_MASK,
    RATE_MASK,
    WIDE_RATE_MASK,
    exact_percent_sql,
    format_number_sql,
)
from leadyield.functions.measures import COST_TOTAL_TYPE, VALUE_TOTAL_TYPE, percent
from leadyield.terms import CONVERTED, LOST, REPORT_PERIOD, WON, Period

# Dimensions that reports can be segmented by. With channel and stage they define the cell grain.
SEGMENT_DIMENSIONS = (
    "sourced_month",
    "location_count_segment",
    "how_did_you_hear_about_us_c",
    "marketplaces_count",
    "online_ordering_segment",
)
CELL_DIMENSIONS = ("sales_channel", "stage_name", *SEGMENT_DIMENSIONS)

# The SQL predicate for each funnel count.
FUNNEL_COUNTS = {
    "lead_total_count": "true",
    "lead_connected_count": "connected_with_decision_maker",
    "lead_converted_count": f"status = '{CONVERTED}'",
    "lost_count": f"stage_name = '{LOST}'",
    "won_count": f"stage_name = '{WON}'",
}
RETURN_TOTALS = ("location_count", "total_ltv", "total_cac", "total_return")

# The (numerator, denominator) of each rate. Rates are percentages.
FUNNEL_RATES = {
    "lead_connected_rate": ("lead_connected_count", "lead_total_count"),
    "lead_converted_rate": ("lead_converted_count", "lead_connected_count"),
    "won_rate": ("won_count", "lead_converted_count"),
    "lead_won_rate": ("won_count", "lead_total_count"),
}
RATES = FUNNEL_RATES | {"return_rate": ("total_return", "total_cac")}

# Every measure that a report can show, in column order, with its format mask.
MEASURE_MASKS = {
    "lead_total_count": COUNT_MASK,
    "lead_connected_count": COUNT_MASK,
    "lead_connected_rate": RATE_MASK,
    "lead_converted_count": COUNT_MASK,
    "lead_converted_rate": RATE_MASK,
    "lost_count": COUNT_MASK,
    "won_count": COUNT_MASK,
    "won_rate": RATE_MASK,
    "lead_won_rate": RATE_MASK,
    "location_count": COUNT_MASK,
    "total_ltv": MONEY_MASK,
    "total_cac": MONEY_MASK,
    "total_return": MONEY_MASK,
    "return_rate": WIDE_RATE_MASK,
}
# The measures of the standard reports, in column order.
STANDARD_MEASURES = (
    "lead_total_count",
    "lead_connected_rate",
    "lead_converted_rate",
    "won_count",
    "won_rate",
    "lead_won_rate",
    "total_cac",
    "total_return",
    "return_rate",
)


def build_funnel_cells(
    fact: DataFrame, period: Period = REPORT_PERIOD, missing_value_as_zero: bool = False
) -> DataFrame:
    """Aggregate the fact rows of a period to cells, with funnel counts, value, cost and return.

    With ``missing_value_as_zero``, a won lead's null value counts as 0, so return covers all costs.
    """
    return _aggregate_cells(
        fact, period, _count_sql() + _return_sql(missing_value_as_zero)
    )


def build_funnel_count_cells(
    outcomes: DataFrame, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate lead outcomes to cells with funnel counts only. No cost columns are required."""
    return _aggregate_cells(outcomes, period, _count_sql())


def compute_funnel_rates(
    cells: DataFrame, by: Sequence[str], channel: str | None = None
) -> DataFrame:
    """Roll up cells to the funnel counts and the four conversion rates."""
    return _with_rates(
        roll_up(cells, by, list(FUNNEL_COUNTS), channel), list(FUNNEL_RATES)
    )


def compute_segment_return(
    cells: DataFrame, by: Sequence[str], channel: str | None = None
) -> DataFrame:
    """Roll up cells to won locations, value, cost, return and the return rate."""
    return _with_rates(roll_up(cells, by, RETURN_TOTALS, channel), ["return_rate"])


def roll_up(
    cells: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    channel: str | None = None,
) -> DataFrame:
    """Sum cell measures grouped by the ``by`` columns, optionally filtered to one channel."""
    filtered = cells.where(col("sales_channel") == channel) if channel else cells
    return filtered.groupBy(*by).agg(*map(expr, _sum_sql(measures)))


def format_report(
    totals: DataFrame, masks: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Format measures as padded strings, sorted by the ``by`` dimensions with nulls last.

    ``masks`` maps each measure to its format mask. Rates are derived exactly from the totals.
    """
    return totals.selectExpr(*by, *_display_sql(masks)).orderBy(
        *map(asc_nulls_last, by)
    )


@dataclass(frozen=True)
class Report:
    """A funnel and return report grouped by channel and, optionally, one segment dimension."""

    segment: str | None = None
    channel: str | None = None
    measures: Sequence[str] = STANDARD_MEASURES
    period: Period = REPORT_PERIOD
    missing_value_as_zero: bool = False

    @property
    def dimensions(self) -> list[str]:
        """The grouping columns that identify a report row."""
        return ["sales_channel", self.segment] if self.segment else ["sales_channel"]

    def of(self, fact: DataFrame, formatted: bool = True) -> DataFrame:
        """Build the report from ``fact``, with padded strings if ``formatted``, else numbers."""
        by = self.dimensions
        cells = build_funnel_cells(fact, self.period, self.missing_value_as_zero)
        totals = roll_up(cells, by, [*FUNNEL_COUNTS, *RETURN_TOTALS], self.channel)
        if formatted:
            return format_report(totals, self._masks, by)
        numeric_report = _with_rates(totals, list(RATES)).select(*by, *self.measures)
        return numeric_report.orderBy(*map(asc_nulls_last, by))

    def sql(self, fact_table: str) -> str:
        """Return the SQL for the formatted report over ``fact_table``, for use in a view."""
        by = ", ".join(self.dimensions)
        cell_dimensions = ", ".join(CELL_DIMENSIONS)
        cell_measures = ", ".join(
            _count_sql() + _return_sql(self.missing_value_as_zero)
        )
        sums = ", ".join(_sum_sql([*FUNNEL_COUNTS, *RETURN_TOTALS]))
        channel_filter = f"AND sales_channel = '{self.channel}'" if self.channel else ""
        return f"""
            WITH cells AS (
                SELECT {cell_dimensions}, {cell_measures} FROM {fact_table}
                WHERE {self.period.condition} {channel_filter} GROUP BY {cell_dimensions}
            ),
            totals AS (SELECT {by}, {sums} FROM cells GROUP BY {by})
            SELECT {by}, {", ".join(_display_sql(self._masks))} FROM totals
            ORDER BY {", ".join(f"{name} NULLS LAST" for name in self.dimensions)}
        """

    @property
    def _masks(self) -> dict[str, str]:
        return {name: MEASURE_MASKS[name] for name in self.measures}


def _aggregate_cells(
    df: DataFrame, period: Period, measures: Sequence[str]
) -> DataFrame:
    return (
        df.where(period.condition).groupBy(*CELL_DIMENSIONS).agg(*map(expr, measures))
    )


def _with_rates(totals: DataFrame, rates: Sequence[str]) -> DataFrame:
    return totals.withColumns({name: percent(*RATES[name]) for name in rates})


def _count_sql() -> list[str]:
    return [
        f"count_if({condition}) AS {name}" for name, condition in FUNNEL_COUNTS.items()
    ]


def _return_sql(missing_value_as_zero: bool) -> list[str]:
    is_won = FUNNEL_COUNTS["won_count"]
    value = (
        "zeroifnull(annual_account_value)"
        if missing_value_as_zero
        else "annual_account_value"
    )
    won_value = f"sum(if({is_won}, {value}, 0))"
    cost = "sum(total_cac)"
    return [
        f"sum(if({is_won}, location_count, 0)) AS location_count",
        f"CAST({won_value} AS {VALUE_TOTAL_TYPE}) AS total_ltv",
        f"CAST({cost} AS {COST_TOTAL_TYPE}) AS total_cac",
        f"CAST({won_value} - {cost} AS {COST_TOTAL_TYPE}) AS total_return",
    ]


def _sum_sql(measures: Sequence[str]) -> list[str]:
    return [f"sum({name}) AS {name}" for name in measures]


def _display_sql(masks: Mapping[str, str]) -> list[str]:
    values = {
        name: exact_percent_sql(*RATES[name]) if name in RATES else name
        for name in masks
    }
    return [
        f"{format_number_sql(values[name], mask)} AS {name}"
        for name, mask in masks.items()
    ]

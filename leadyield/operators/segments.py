"""Lead segmentation and account valuation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from leadyield.functions.measures import account_value
from leadyield.terms import STANDARD_PRICING, Pricing


class Band(NamedTuple):
    """An inclusive integer range from ``low`` to ``high``, with its label."""

    low: int
    high: int
    label: str


# Size bands by number of locations. The labels overlap; the ranges do not.
LOCATION_BANDS = (
    Band(1, 1, "1"),
    Band(2, 5, "1-5"),
    Band(6, 20, "5-20"),
    Band(21, 100, "20-100"),
)
LARGEST_BAND = "100+"


def segment_by_count(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Label counts as ``1``, ``>1`` or ``None``. ``columns`` maps count columns to output columns."""
    return df.withColumns(
        {
            output_col: when(col(count_col) == 1, "1")
            .when(col(count_col) > 1, ">1")
            .otherwise("None")
            for count_col, output_col in columns.items()
        }
    )


def segment_by_range(
    df: DataFrame,
    input_col: str,
    output_col: str,
    bands: Sequence[Band] = LOCATION_BANDS,
    default: str = LARGEST_BAND,
    unknown_label: str | None = None,
) -> DataFrame:
    """Label each value with the first matching band, falling back to ``default``.

    Nulls and values below all bands get ``unknown_label`` if it is set, and ``default`` otherwise.
    """
    value = col(input_col)
    labels = [when(value.between(band.low, band.high), band.label) for band in bands]
    if unknown_label is not None:
        lower_bound = min(band.low for band in bands)
        labels.append(when(value.isNull() | (value < lower_bound), unknown_label))
    return df.withColumn(output_col, coalesce(*labels, lit(default)))


def add_account_value(
    df: DataFrame,
    sales_col: str = "predicted_sales_amount",
    pricing: Pricing = STANDARD_PRICING,
) -> DataFrame:
    """Add ``annual_account_value``: what the lead would pay if won; null if its sales are."""
    value = account_value(col(sales_col), pricing)
    return df.withColumn("annual_account_value", value.cast("decimal(25,4)"))

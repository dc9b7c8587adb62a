"""Lead attribution by channel and sourced month, and sales activity scoring."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, trunc, when

from leadyield.functions.calendar import day_of
from leadyield.terms import INBOUND, OUTBOUND

# Maps each touch type to the staging column that records its first occurrence.
TOUCH_TIME_COLUMNS = {
    "form": "form_submission_date",
    "call": "first_sales_call_ts",
    "text": "first_text_sent_ts",
    "meeting": "first_meeting_booked_ts",
}
# The touches that can source an outbound lead, and the counts that make up the activity score.
FIRST_TOUCH_COLUMNS = ("first_sales_call_ts", "first_text_sent_ts")
TOUCH_COUNT_COLUMNS = ("sales_call_count", "sales_text_count", "sales_email_count")


def attribute_channel(leads: DataFrame) -> DataFrame:
    """Add ``sales_channel``: inbound if the lead submitted the form, even after a sales call."""
    has_form = col("form_submission_date").isNotNull()
    return leads.withColumn(
        "sales_channel", when(has_form, INBOUND).otherwise(OUTBOUND)
    )


def add_first_touch(
    leads: DataFrame,
    columns: Sequence[str] = FIRST_TOUCH_COLUMNS,
    skip_nulls: bool = False,
) -> DataFrame:
    """Add ``outbound_activity_ts``, the earliest of two or more touch timestamps.

    By default the result is null if any input is null, so a lead that was called but never texted
    has no first touch. With ``skip_nulls`` it is the earliest non-null timestamp.
    """
    earliest = least(*columns)
    if not skip_nulls:
        earliest = when(
            reduce(and_, (col(name).isNotNull() for name in columns)), earliest
        )
    return leads.withColumn("outbound_activity_ts", earliest)


def assign_sourced_month(leads: DataFrame) -> DataFrame:
    """Add ``sourced_date`` and ``sourced_month`` from the form date, or the first touch if null."""
    day = coalesce("form_submission_date", day_of("outbound_activity_ts"))
    return leads.withColumns(
        {"sourced_date": day, "sourced_month": trunc(day, "month")}
    )


def score_activity(
    leads: DataFrame, columns: Sequence[str] = TOUCH_COUNT_COLUMNS
) -> DataFrame:
    """Add ``activity_score``, the number of sales touches, with null counts treated as 0."""
    score = reduce(add, (coalesce(name, lit(0)) for name in columns))
    return leads.withColumn("activity_score", score)

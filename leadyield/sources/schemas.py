"""Declared schemas of the raw tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEADS = _schema(
    lead_id=TEXT,
    converted_opportunity_id=TEXT,
    form_submission_date=TEXT,
    sales_call_count=INTEGER,
    sales_text_count=INTEGER,
    sales_email_count=INTEGER,
    first_sales_call_date=TIMESTAMP,
    first_text_sent_date=TIMESTAMP,
    first_meeting_booked_date=TIMESTAMP,
    last_sales_call_date=TIMESTAMP,
    last_sales_activity_date=TIMESTAMP,
    last_sales_email_date=TIMESTAMP,
    predicted_sales=TEXT,
    marketplaces_used=TEXT,
    online_ordering_used=TEXT,
    cuisine_types=TEXT,
    location_count=INTEGER,
    connected_with_decision_maker=BOOLEAN,
    status=TEXT,
)

OPPORTUNITIES = _schema(
    opportunity_id=TEXT,
    stage_name=TEXT,
    lost_reason_c=TEXT,
    closed_lost_notes_c=TEXT,
    business_issue_c=TEXT,
    how_did_you_hear_about_us_c=TEXT,
    account_id=TEXT,
    created_date=TIMESTAMP,
    demo_time=TIMESTAMP,
    last_sales_call_date_time=TIMESTAMP,
    demo_set_date=TEXT,
    close_date=TEXT,
)

# CDC metadata columns that precede the record's own columns in a change feed.
CHANGE_HEADER = _schema(
    change_id=INTEGER, change_type=TEXT, changed_at=TIMESTAMP, published_at=TIMESTAMP
)

SCHEMAS: dict[str, StructType] = {
    "leads": LEADS,
    "opportunities": OPPORTUNITIES,
    "expenses_advertising": _schema(month=TEXT, advertising=TEXT),
    "expenses_salary_and_commissions": _schema(
        month=TEXT, outbound_sales_team=TEXT, inbound_sales_team=TEXT
    ),
    "lead_changes": StructType(CHANGE_HEADER.fields + LEADS.fields),
    "opportunity_changes": StructType(CHANGE_HEADER.fields + OPPORTUNITIES.fields),
    "lead_export_lines": _schema(line_id=INTEGER, file_name=TEXT, line_text=TEXT),
    "expense_revisions": _schema(
        revision_id=INTEGER,
        revised_at=TIMESTAMP,
        month=TEXT,
        cost_line=TEXT,
        amount=TEXT,
    ),
    "exchange_rates": _schema(
        rate_id=INTEGER, month=TEXT, currency=TEXT, usd_micros=INTEGER
    ),
}

# The raw tables from which a full refresh builds the mart.
MART_SOURCES = (
    "leads",
    "opportunities",
    "expenses_advertising",
    "expenses_salary_and_commissions",
)

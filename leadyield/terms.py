"""Labels, table names and business settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

# Sales channels.
INBOUND = "Inbound"
OUTBOUND = "Outbound"

# CRM labels. Matching is exact and case-sensitive, so "closed won" is not a win.
CONVERTED = "Converted"
DISQUALIFIED = "Disqualified"
WON = "Closed Won"
LOST = "Closed Lost"
DELETE = "delete"

# Foreign key from a lead to the opportunity it was converted to.
OPPORTUNITY_JOIN_KEY = "converted_opportunity_id"

# A cohort is the set of leads sourced by one channel in one month.
COHORT_KEYS = ("sales_channel", "sourced_month")

# Data mart table names.
LEADS_TABLE = "leads_stg"
OPPORTUNITIES_TABLE = "opportunities_stg"
ADVERTISING_TABLE = "expenses_advertising_stg"
SALARIES_TABLE = "expenses_salary_commissions_stg"
FACT_TABLE = "f_lead_opportunity"

# The lead and opportunity snapshots were taken at the start of this day.
SNAPSHOT_DATE = date(2024, 10, 1)


@dataclass(frozen=True)
class Period:
    """A range of sourced months from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, not {self.start} to {self.end}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse an inclusive month range, such as ``2024-01:2024-06`` for January through June."""
        first_month, last_month = (
            date.fromisoformat(f"{month}-01") for month in text.split(":")
        )
        return cls(first_month, (last_month + timedelta(days=31)).replace(day=1))

    @property
    def condition(self) -> str:
        """The period as a SQL predicate, usable in ``DataFrame.where`` and in views."""
        return f"sourced_month >= DATE '{self.start}' AND sourced_month < DATE '{self.end}'"


@dataclass(frozen=True)
class Pricing:
    """Customer pricing: a share of sales plus a fixed fee, billed monthly for ``months`` months."""

    take_rate: Decimal
    monthly_fee: int
    months: int


# Defaults for the reporting period and the pricing used to value leads.
REPORT_PERIOD = Period(date(2024, 1, 1), date(2024, 7, 1))
STANDARD_PRICING = Pricing(take_rate=Decimal("0.05"), monthly_fee=500, months=12)

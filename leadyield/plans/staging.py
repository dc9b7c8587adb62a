"""The four staging tables: raw rows with trimmed IDs, parsed dates and numeric amounts.

Unparseable values become null, so one bad value never fails a refresh. The
``quarantine_bad_values`` job lists the values that were nulled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadyield.operators.cleaning import (
    clean_amounts,
    dedupe_rows,
    extract_currency,
    normalize_months,
    repair_dates,
    standardize_columns,
)
from leadyield.session import run_concurrently
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse, source_mart
from leadyield.terms import (
    ADVERTISING_TABLE,
    LEADS_TABLE,
    OPPORTUNITIES_TABLE,
    SALARIES_TABLE,
)

# Mappings from raw to staged column names.
LEAD_RENAMES = {
    "first_sales_call_date": "first_sales_call_ts",
    "first_text_sent_date": "first_text_sent_ts",
    "first_meeting_booked_date": "first_meeting_booked_ts",
    "last_sales_call_date": "last_sales_call_ts",
    "last_sales_activity_date": "last_sales_activity_ts",
    "last_sales_email_date": "last_sales_email_ts",
    "predicted_sales": "predicted_sales_amount",
    "marketplaces_used": "marketplaces_used_json",
    "online_ordering_used": "online_ordering_used_json",
    "cuisine_types": "cuisine_types_json",
}
OPPORTUNITY_RENAMES = {
    "created_date": "created_ts",
    "demo_time": "demo_ts",
    "last_sales_call_date_time": "last_sales_call_ts",
}
SALARY_RENAMES = {
    "outbound_sales_team": "outbound_amount",
    "inbound_sales_team": "inbound_amount",
}


def clean_leads(raw: DataFrame) -> DataFrame:
    """Clean raw lead columns. Other columns pass through, so this also works on the change feed."""
    id_cols = ["lead_id", "converted_opportunity_id"]
    list_cols = ["marketplaces_used", "online_ordering_used", "cuisine_types"]
    leads = clean_amounts(
        repair_dates(raw, ["form_submission_date"]), ["predicted_sales"]
    )
    return standardize_columns(leads, trim=id_cols + list_cols, rename=LEAD_RENAMES)


def clean_opportunities(raw: DataFrame) -> DataFrame:
    """Clean raw opportunity columns. Other columns pass through, as in :func:`clean_leads`."""
    opportunities = repair_dates(raw, ["demo_set_date", "close_date"])
    return standardize_columns(
        opportunities, trim=["opportunity_id"], rename=OPPORTUNITY_RENAMES
    )


def distinct_opportunities(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate opportunities, including rows that only match after cleaning."""
    return dedupe_rows(clean_opportunities(raw))


def clean_advertising(raw: DataFrame) -> DataFrame:
    """Parse advertising rows into month, currency and amount, without currency conversion."""
    spend = extract_currency(
        normalize_months(raw, ["month"]), {"advertising": "currency"}
    )
    spend = clean_amounts(spend, ["advertising"])
    return spend.selectExpr("month", "currency", "advertising AS advertising_amount")


def clean_salaries(raw: DataFrame) -> DataFrame:
    """Parse salary rows into a month plus a currency and amount for each team."""
    currency_cols = {
        "outbound_amount": "outbound_currency",
        "inbound_amount": "inbound_currency",
    }
    salaries = normalize_months(
        standardize_columns(raw, rename=SALARY_RENAMES), ["month"]
    )
    salaries = clean_amounts(
        extract_currency(salaries, currency_cols), list(currency_cols)
    )
    return salaries.select(
        "month",
        "outbound_currency",
        "outbound_amount",
        "inbound_currency",
        "inbound_amount",
    )


@dataclass(frozen=True)
class StagedTable:
    """A staging table built by cleaning one raw table."""

    name: str
    raw_name: str
    key: str
    clean: Callable[[DataFrame], DataFrame]

    def load(self, spark: SparkSession, source: str) -> DataFrame:
        """Load cleaned rows from a source without writing them."""
        if mart := source_mart(spark, source):
            return mart.read(self.name)
        return self.clean(read_source(spark, source, self.raw_name))

    def store(
        self, warehouse: Warehouse, df: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Overwrite the stored table with ``df`` and read it back."""
        return warehouse.replace(self.name, df, key=self.key, tag=tag)

    def rebuild(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Rebuild the stored table from the source and read it back."""
        return self.store(warehouse, self.load(warehouse.spark, source))

    def stored(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Read the stored table, building it from the source first if it does not exist."""
        if warehouse.version(self.name):
            return warehouse.read(self.name)
        return self.rebuild(warehouse, source)

    def current(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Read the stored table if it exists, otherwise load cleaned rows from the source."""
        if warehouse.version(self.name):
            return warehouse.read(self.name)
        return self.load(warehouse.spark, source)


LEADS = StagedTable(LEADS_TABLE, "leads", "lead_id", clean_leads)
OPPORTUNITIES = StagedTable(
    OPPORTUNITIES_TABLE, "opportunities", "opportunity_id", distinct_opportunities
)
ADVERTISING = StagedTable(
    ADVERTISING_TABLE, "expenses_advertising", "month", clean_advertising
)
SALARIES = StagedTable(
    SALARIES_TABLE, "expenses_salary_and_commissions", "month", clean_salaries
)
STAGED_TABLES = (LEADS, OPPORTUNITIES, ADVERTISING, SALARIES)


def load_lead_changes(spark: SparkSession, source: str) -> DataFrame:
    """Load the lead change feed, applying the same cleaning as staging."""
    return clean_leads(read_source(spark, source, "lead_changes"))


def load_opportunity_changes(spark: SparkSession, source: str) -> DataFrame:
    """Load the opportunity change feed, applying the same row-level cleaning as staging."""
    return clean_opportunities(read_source(spark, source, "opportunity_changes"))


def stage_tables(
    warehouse: Warehouse,
    source: str,
    tables: Sequence[StagedTable] = STAGED_TABLES,
    tag: str | None = None,
) -> None:
    """Overwrite staging tables concurrently. Nothing is written unless all schemas are valid."""
    spark = warehouse.spark
    loaded = run_concurrently(
        spark, (partial(table.load, spark, source) for table in tables)
    )
    staged = zip(tables, loaded, strict=True)
    run_concurrently(
        spark, (partial(table.store, warehouse, df, tag) for table, df in staged)
    )


def stage_leads(spark: SparkSession, source: str, target: Target = None) -> DataFrame:
    """Rebuild the staged leads: trim IDs and lists, repair dates and parse amounts.

    Overwrites and returns ``leads_stg``. All raw rows are kept, even with a null or duplicate ID.
    """
    return LEADS.rebuild(open_warehouse(spark, target), source)


def stage_opportunities(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the staged opportunities: trim IDs, repair dates and drop exact duplicates.

    Overwrites and returns ``opportunities_stg``. Conflicting rows with the same ID are all kept.
    """
    return OPPORTUNITIES.rebuild(open_warehouse(spark, target), source)


def stage_advertising(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the staged advertising spend, with a month, currency and amount per row.

    Overwrites and returns ``expenses_advertising_stg``.
    """
    return ADVERTISING.rebuild(open_warehouse(spark, target), source)


def stage_salaries(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Rebuild the staged salaries, with a currency and amount per month and sales team.

    Overwrites and returns ``expenses_salary_commissions_stg``.
    """
    return SALARIES.rebuild(open_warehouse(spark, target), source)

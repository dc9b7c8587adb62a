"""Schema and data quality checks on the raw tables, to run before a refresh."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadyield.functions.parsing import parse_date, parse_money, parse_month
from leadyield.operators.keys import count_by_key
from leadyield.operators.rows import explode_variants, union_all
from leadyield.session import run_concurrently
from leadyield.sources.schemas import MART_SOURCES
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import Target, open_warehouse

PARSERS = {"date": parse_date, "money": parse_money, "month": parse_month}

# The raw string columns that staging parses, mapped to the expected kind of value.
PARSED_COLUMNS = {
    "leads": {"form_submission_date": "date", "predicted_sales": "money"},
    "opportunities": {"demo_set_date": "date", "close_date": "date"},
    "expenses_advertising": {"month": "month", "advertising": "money"},
    "expenses_salary_and_commissions": {
        "month": "month",
        "outbound_sales_team": "money",
        "inbound_sales_team": "money",
    },
}


class UnparseableValueError(ValueError):
    """Raised when a raw table contains a value that staging would parse to null."""


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Count the null, blank and space-padded values of every column in a single pass."""

    def build_profile_expr(column: str, data_type: str) -> str:
        is_blank = is_padded = "false"
        if data_type == "string":
            is_blank = f"trim(`{column}`) = ''"
            is_padded = f"trim(`{column}`) NOT IN ('', `{column}`)"
        return f"""struct(
            '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
            count(*) AS row_count, count(*) - count(`{column}`) AS null_count,
            count_if({is_blank}) AS blank_count, count_if({is_padded}) AS padded_count
        )"""

    profiles = ", ".join(
        build_profile_expr(column, data_type) for column, data_type in df.dtypes
    )
    return df.selectExpr(f"inline(array({profiles}))")


def validate_sources(spark: SparkSession, source: str) -> DataFrame:
    """Validate the raw tables against their declared schemas and profile their columns.

    Raises on a missing or mistyped column. Otherwise returns one row per column, so that a spike
    in nulls or blanks reveals a broken export before it reaches the mart.
    """
    return union_all(
        profile_columns(read_source(spark, source, t), t) for t in MART_SOURCES
    )


def find_unparseable_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the raw rows that staging cannot parse, once per failing ``column_name``."""
    checks = (
        {
            "column_name": lit(column),
            "raw_value": when(PARSERS[kind](col(column)).isNull(), col(column)),
            "value_kind": lit(kind),
        }
        for column, kind in PARSED_COLUMNS[table].items()
    )
    return raw_df.select("*", explode_variants(checks)).where(
        col("raw_value").isNotNull()
    )


def quarantine_bad_values(
    spark: SparkSession, source: str, target: Target = None, strict: bool = False
) -> DataFrame:
    """Quarantine unparseable date, month and money values and return the count of each.

    The full source rows are written to ``<table>_quarantine``. If ``strict`` is set, the job
    fails after the write when any rows were quarantined.
    """
    warehouse = open_warehouse(spark, target)

    def quarantine_rows(table: str) -> DataFrame:
        invalid_df = find_unparseable_rows(read_source(spark, source, table), table)
        quarantined_df = warehouse.replace(f"{table}_quarantine", invalid_df)
        table_name = lit(table).alias("table_name")
        return quarantined_df.select(
            table_name, "column_name", "raw_value", "value_kind"
        )

    bad_values_df = union_all(
        run_concurrently(
            spark, (partial(quarantine_rows, name) for name in PARSED_COLUMNS)
        )
    )
    if strict and (bad_row := bad_values_df.first()):
        raise UnparseableValueError(
            f"{bad_row.table_name}.{bad_row.column_name} holds {bad_row.raw_value!r}, which is no "
            f"{bad_row.value_kind}; all such rows are in quarantine under {warehouse.root.location}"
        )
    return count_by_key(bad_values_df, *bad_values_df.columns)

"""Ingest lead export files into a raw lead table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadyield.operators.skew import exclude_existing_keys
from leadyield.sources.exports import (
    parse_accepted_leads,
    validate_lines,
    get_rejected_lines,
)
from leadyield.sources.tables import read_source
from leadyield.sources.warehouse import Target, Warehouse, open_warehouse

LOADED_LEADS_TABLE = "exported_leads"
REJECTED_LINES_TABLE = "exported_lines_set_aside"


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append export lines to the lead table or quarantine table, skipping those already loaded."""
    validated = validate_lines(lines)
    _add_new_lines(warehouse, LOADED_LEADS_TABLE, parse_accepted_leads(validated))
    _add_new_lines(warehouse, REJECTED_LINES_TABLE, get_rejected_lines(validated))


def load_lead_exports(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Load lead export files into typed rows and quarantine malformed lines.

    Valid lines are appended to ``exported_leads``, which is returned. Malformed lines go to
    ``exported_lines_set_aside`` with a rejection reason. Previously loaded lines are skipped.
    """
    warehouse = open_warehouse(spark, target)
    load_lines(warehouse, read_source(spark, source, "lead_export_lines"))
    return warehouse.read(LOADED_LEADS_TABLE)


def _add_new_lines(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    if warehouse.version(table):
        df = exclude_existing_keys(df, warehouse.read(table), "line_id")
    warehouse.append(table, df, key="line_id")

"""Helpers for building small raw tables. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadyield.sources.schemas import SCHEMAS


def parse_timestamp(timestamp: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(timestamp)


def make_lead(
    lead_id: str | None, form: str | None = None, deal: str | None = None, **fields
) -> dict:
    """Build a raw lead row with submission date string ``form`` and opportunity ID ``deal``."""
    return dict(
        lead_id=lead_id,
        form_submission_date=form,
        converted_opportunity_id=deal,
        **fields,
    )


def make_opportunity(
    opportunity_id: str | None, stage: str | None = None, **fields
) -> dict:
    """Build a raw opportunity row."""
    return dict(opportunity_id=opportunity_id, stage_name=stage, **fields)


def make_change(
    change_id: int,
    changed_at: str,
    record: dict,
    change_type: str = "upsert",
    published: str | None = None,
) -> dict:
    """Build a change feed row. The ``published`` timestamp defaults to ``changed_at``."""
    timestamps = {
        "changed_at": parse_timestamp(changed_at),
        "published_at": parse_timestamp(published or changed_at),
    }
    return {"change_id": change_id, "change_type": change_type, **timestamps, **record}


def write_parquet_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    unknown_columns = {name for row in rows for name in row} - set(SCHEMAS[table].names)
    if unknown_columns:
        raise ValueError(f"{table} has no columns {unknown_columns}")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_source(source_dir: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write a source dataset, distributing each table's rows round-robin across ``files`` files."""
    for table in SCHEMAS.keys() | tables.keys():
        for file_index in range(files):
            path = source_dir / f"{table}.parquet" / f"part-{file_index}.parquet"
            write_parquet_file(path, table, tables.get(table, [])[file_index::files])
    return str(source_dir)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid a Python task on every action."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Sequence[str | None],
) -> list:
    """Apply a column function to each input string and return the results."""
    df = create_df(spark, "text string", [(text,) for text in inputs])
    return [value for (value,) in df.select(function(col("text"))).collect()]

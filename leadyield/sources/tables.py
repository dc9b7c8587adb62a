"""Readers for the raw tables.

Every job takes a *source*, which is one of:

* a directory containing the raw tables as ``<table>.parquet`` files or directories;
* ``catalog:<database>``, a Spark catalog database containing the raw tables;
* ``mart:<folder>``, an existing mart. It has no raw tables, but jobs that start from the staged
  tables or the fact table read them from the mart instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from leadyield.functions.hashing import multiset_hash
from leadyield.session import estimated_bytes
from leadyield.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"
MART_PREFIX = "mart:"

# Tables below this range are not worth a shuffle; those above it already have enough row groups.
_LEAST_BYTES, _MOST_BYTES = 16 << 20, 4 << 30

# Repartition decisions, keyed by input files, size and core count. Affects performance only.
_needs_repartition_cache: dict[tuple[frozenset[str], int, int], bool] = {}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a raw table or has the wrong type."""


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a raw table, validate its schema and return the declared columns."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    else:
        df = spark.read.parquet(table_path(source, table))
    return repartition_if_needed(check_schema(df, table))


def repartition_if_needed(df: DataFrame, least_bytes: int = _LEAST_BYTES) -> DataFrame:
    """Repartition across all cores if one task would otherwise read over a quarter of the rows.

    A Parquet row group cannot be split, and export tools often write just one. Other tables are
    returned unchanged, without a shuffle. The skew check reads no columns, is cached per set of
    input files, and is skipped for tables with at least one file per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if (
        not least_bytes <= size_bytes < _MOST_BYTES
        or len(files := df.inputFiles()) >= num_cores
    ):
        return df
    cache_key = frozenset(files), size_bytes, num_cores
    if cache_key not in _needs_repartition_cache:
        row_counts = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        _needs_repartition_cache[cache_key] = len(row_counts) < num_cores and max(
            row_counts, default=0
        ) * 4 > sum(row_counts)
    return df.repartition(num_cores) if _needs_repartition_cache[cache_key] else df


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, or raise listing each missing or mistyped one."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    errors = [
        f"{table}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )


def source_fingerprint(spark: SparkSession, source: str, tables: Sequence[str]) -> str:
    """Return a fingerprint that changes whenever any of the given raw tables changes.

    For a directory source, this hashes each file's path, size and modification time without
    reading any data. Catalog tables may not be file-based, so their rows are hashed instead.
    """
    if source.startswith(CATALOG_PREFIX):
        dfs = [read_source(spark, source, table) for table in tables]
    else:
        paths = [table_path(source, table) for table in tables]
        files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
        dfs = [files_df.select("path", "length", "modificationTime")]
    return "/".join(str(df.agg(multiset_hash(df.columns)).first()[0]) for df in dfs)


def table_path(source: str, table: str) -> str:
    """Return the path of a raw table in a source directory."""
    if source.startswith(MART_PREFIX):
        raise ValueError(
            f"this job reads the raw table {table}, which a mart does not hold"
        )
    return f"{source.rstrip('/')}/{table}.parquet"

"""Shared Spark helpers for the corpus operators: row keys, materialization and text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leadyield.session import configured
from leadyield.sources.scratch import materialize

# NumPy processes about this much text at a time, which bounds the memory used by temporary arrays.
SLICE_BYTES = 1 << 20

# Each Arrow batch sent to Python is buffered several times off-heap, and again in the worker.
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a non-null composite key that distinguishes documents with duplicate or null ids."""
    # The fields are nullable to match a materialized key, which avoids an extra shuffle in joins.
    return struct("doc_id", xxhash64("text")).cast("struct<id: long, hash: long>")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def with_struct_fields(df: DataFrame, result: Column, base: str = "*") -> DataFrame:
    """Select ``base`` plus the fields of the ``result`` struct, overwriting same-named columns."""
    max_name_length = max(map(len, df.select(base).columns))
    temp_col = "result".ljust(max_name_length + 1, "_")
    combined = df.select(base, result.alias(temp_col))
    fields = {
        name: col(temp_col)[name] for name in combined.schema[temp_col].dataType.names
    }
    return combined.withColumns(fields).drop(temp_col)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory with shuffle file cleanup enabled."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about ``BATCH_BYTES``, without splitting rows.

    The setting is not restored, because Spark reads it only at execution time.
    """
    spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Group whole texts into slices of about ``SLICE_BYTES``. An oversized text ends its slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def arrow_type(data_type: str) -> pa.DataType:
    """Convert a Spark DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(data_type))


def make_text_udf(
    func: Callable[..., pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice. Its first column must be text."""

    def apply_by_slice(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[text_slice] for column in columns)) for text_slice in slices]
        )

    return arrow_udf(apply_by_slice, data_type)

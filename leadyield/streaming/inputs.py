"""Read directories of Parquet files as streaming sources of raw rows."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadyield.sources.files import Folder
from leadyield.sources.schemas import SCHEMAS
from leadyield.sources.tables import CATALOG_PREFIX, read_source, table_path

DEFAULT_FILES_PER_BATCH = 1000

# Micro-batches read whole files, so a table needs this many files to span multiple batches.
MIN_FILES = 3
_SMALL_FILE_ROWS = 50_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileInput:
    """A file source for a raw table, optionally restricted to files named ``only``.

    Set ``partitioned`` if the subdirectory names encode partition column values.
    """

    table: str
    folder: str
    files_per_batch: int = DEFAULT_FILES_PER_BATCH
    only: str | None = None
    partitioned: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[self.table]).options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=not self.partitioned,
        )
        if self.only:
            reader = reader.option(
                "pathGlobFilter", re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.only)
            )
        return reader.parquet(self.folder).select(*SCHEMAS[self.table].names)


def in_several_files(
    spark: SparkSession, source: str, table: str, copies: Folder
) -> tuple[FileInput, list[str]]:
    """Validate a raw table's schema and return it as a multi-file input, with its file names.

    Large tables, partitioned or not, already span multiple files and are streamed in place.
    Catalog tables and tables with too few files are split once and stored under ``copies``.
    """
    df = read_source(spark, source, table)
    if not copies.exists(table):
        file_names = sorted(
            unquote(file.rpartition("/")[2]) for file in df.inputFiles()
        )
        if len(file_names) >= MIN_FILES and not source.startswith(CATALOG_PREFIX):
            table_dir = Folder(spark, table_path(source, table))
            partitioned = any("=" in name for name in table_dir.names())
            return (
                FileInput(table, table_dir.location, partitioned=partitioned),
                file_names,
            )
        temp_dir = f"_{uuid4().hex}"
        df.write.option("maxRecordsPerFile", _rows_per_file(df)).parquet(
            copies.path(temp_dir)
        )
        copies.move(temp_dir, table)
    return FileInput(table, copies.path(table)), copies.names(table)


def _rows_per_file(df: DataFrame) -> int:
    """Return a row limit that yields ``MIN_FILES`` files, or that many per core for large data."""
    max_rows = math.ceil(df.count() / MIN_FILES)
    rows_per_core = math.ceil(
        max_rows / df.sparkSession.sparkContext.defaultParallelism
    )
    return max(rows_per_core, min(max_rows, _SMALL_FILE_ROWS))

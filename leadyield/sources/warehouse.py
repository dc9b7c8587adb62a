"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory. Once it succeeds, a small version file records which
directories make up the table, so readers see either the old snapshot or the new one, never a mix::

    <root>/<table>/write_id=<id>/[<month column>=<month>/]part-*.parquet
    <root>/<table>/_versions/<number>.json

Files are never overwritten or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
from collections.abc import Collection
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadyield.session import configured, run_concurrently, split_bytes
from leadyield.sources.catalog import WRITE_COLUMN, Database, month_partition_dir
from leadyield.sources.files import Folder
from leadyield.sources.scratch import scratch_path
from leadyield.sources.tables import MART_PREFIX

log = logging.getLogger(__name__)

Marks = dict[str, int] | None

# Spark's default codec, Snappy, cannot compress the hex keys that make up most of a bridge table.
_CODEC = "zstd"

# Keep one writer open per month in each task to avoid a sort and spill. Above this limit, Spark
# falls back to sorting. Each open writer buffers a row group, so row groups are kept small.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 48
_ROW_GROUP_BYTES = 16 << 20

# Coalesce tasks that write to every month up to this size, while keeping a few tasks per core.
_TASK_BYTES = 32 << 20
_TASKS_PER_CORE = 4


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """Metadata for one snapshot of a table.

    Attributes:
        number: The version number, starting at 1.
        schema_json: The table schema in Spark's JSON format.
        folders: The table's data directories, keyed by month partition or batch name.
        key: The declared key column. It is recorded, not enforced.
        month_column: The date column the table is partitioned by, if any.
        tag: An identifier for the input, set by the writer to detect already completed work.
        marks: The writer's progress markers, such as the versions of the tables it read.
    """

    number: int
    schema_json: str
    folders: dict[str, str]
    key: str | None = None
    month_column: str | None = None
    tag: str | None = None
    marks: dict[str, int] = dataclasses.field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(json.loads(self.schema_json))


class Warehouse:
    """A collection of versioned tables under one root directory.

    ``database`` is the catalog database in which :meth:`publish` registers them. It defaults to
    the name of the root directory.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        db_name = database or re.sub(
            r"[^A-Za-z0-9]", "_", self.root.location.rpartition("/")[2]
        )
        self.database = Database(spark, db_name, self.root.location)
        self._last_seen: dict[str, int] = {}

    def version(self, table: str) -> TableVersion | None:
        """Return the current version of a table, or None if nothing has been committed."""
        # Streams commit a version per micro-batch, so list the version files only once.
        if table not in self._last_seen:
            file_names = self.root.names(f"{table}/_versions")
            self._last_seen[table] = (
                int(file_names[-1].removesuffix(".json")) if file_names else 0
            )
        number = self._last_seen[table]
        while self.root.exists(_version_file(table, number + 1)):
            number += 1
        self._last_seen[table] = number
        if number == 0:
            return None
        return TableVersion(
            **json.loads(self.root.read_text(_version_file(table, number)))
        )

    def number(self, table: str) -> int:
        """Return a table's current version number, or 0 if it has none."""
        version = self.version(table)
        return version.number if version else 0

    def marks(self, table: str) -> dict[str, int]:
        """Return a table's current progress markers, or an empty dict if it has no version."""
        version = self.version(table)
        return version.marks if version else {}

    def tables(self) -> list[str]:
        """List the tables that have a committed version."""
        return [name for name in self.root.names() if self.version(name)]

    def has_tag(self, table: str, tag: str) -> bool:
        """Return whether the table exists and was last written with this tag."""
        version = self.version(table)
        return version is not None and version.tag == tag

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the result."""
        version = self._require(table)
        return self._scan(table, version.schema, version.folders.values())

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        key: str | None = None,
        month_column: str | None = None,
        gathered: bool = False,
        tag: str | None = None,
        marks: Marks = None,
    ) -> DataFrame:
        """Overwrite a table and return the new snapshot. ``df`` may read from the same table.

        Set ``gathered`` if ``df`` has already been through :func:`prepare_partitioned_write`.
        """
        number = self.number(table) + 1
        if month_column and not gathered:
            df = rebalance_by_month(df, month_column)
        folders = self.write_files(table, df, month_column)
        new_version = TableVersion(
            number, df.schema.json(), folders, key, month_column, tag, marks or {}
        )
        self._commit(table, new_version)
        return self._scan(table, df.schema, folders.values())

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        months: Collection[date | None],
        marks: Marks = None,
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Atomically overwrite the given month partitions with ``df`` and return the full table.

        Listed months with no rows in ``df`` are dropped. Other partitions keep their files.
        See :meth:`replace` for ``gathered``.
        """
        current = self._require(table)
        if current.month_column is None:
            raise ValueError(f"{table} is not stored by month")
        _check_columns(table, current, df)
        replaced = {
            month_partition_dir(current.month_column, month) for month in months
        }
        if not gathered:
            df = rebalance_by_month(df, current.month_column)
        written = self.write_files(table, df, current.month_column)
        if unexpected := sorted(written.keys() - replaced):
            raise ValueError(
                f"rows for {table} lie outside the months to replace: {unexpected}"
            )
        retained = {
            name: path for name, path in current.folders.items() if name not in replaced
        }
        new_version = dataclasses.replace(
            current,
            number=current.number + 1,
            folders=retained | written,
            tag=None,
            marks=marks or {},
        )
        self._commit(table, new_version)
        return self._scan(table, new_version.schema, new_version.folders.values())

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        batch: str | None = None,
        key: str | None = None,
        marks: Marks = None,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them read back from storage.

        Reusing a ``batch`` name replaces the rows previously written under that name, which makes
        batch replays idempotent.
        """
        current = self.version(table)
        if current:
            if current.month_column:
                raise ValueError(
                    f"{table} is stored by month; replace its months instead"
                )
            _check_columns(table, current, df)
        (folder,) = self.write_files(table, df, None).values()
        folders = (current.folders if current else {}) | {batch or folder: folder}
        new_version = TableVersion(
            _next_number(current), df.schema.json(), folders, key, marks=marks or {}
        )
        self._commit(table, new_version)
        return self._scan(table, df.schema, [folder])

    def compact(self, table: str) -> None:
        """Compact a table's small appended batches into one directory of evenly sized files.

        The latest batch is excluded because a stream may still replay it.
        """
        current = self._require(table)
        if current.month_column or len(current.folders) <= 2:
            return
        *older_batches, latest_batch = current.folders
        df = self._scan(
            table, current.schema, [current.folders[batch] for batch in older_batches]
        )
        folders = self.write_files(table, df.hint("rebalance"), None) | {
            latest_batch: current.folders[latest_batch]
        }
        self._commit(
            table,
            dataclasses.replace(current, number=current.number + 1, folders=folders),
        )

    def write_files(
        self, table: str, df: DataFrame, month_column: str | None
    ) -> dict[str, str]:
        """Write ``df`` to a new, uncommitted directory and return its partition paths by name."""
        folder = f"{WRITE_COLUMN}={uuid4().hex}"
        path = self.root.path(f"{table}/{folder}")
        if month_column is None:
            df.write.parquet(path, compression=_CODEC)
            return {folder: folder}
        writer = df.write.partitionBy(month_column).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        max_open_files = df.sparkSession.conf.get(OPEN_FILES_SETTING, str(_OPEN_FILES))
        with configured(df.sparkSession, {OPEN_FILES_SETTING: max_open_files}):
            writer.parquet(path, compression=_CODEC)
        return {
            month: f"{folder}/{month}" for month in self.root.names(f"{table}/{folder}")
        }

    def publish(self) -> None:
        """Register every table in the catalog. Later commits keep the entries up to date."""
        self.database.create()
        steps = (
            partial(self._register, table, self._require(table))
            for table in self.tables()
        )
        run_concurrently(self.spark, steps)

    def unused_folders(self, table: str) -> list[str]:
        """List directories of superseded or uncommitted writes, for a retention job to delete."""
        version = self.version(table)
        used = (
            {folder.split("/")[0] for folder in version.folders.values()}
            if version
            else set()
        )
        unused = [name for name in self.root.names(table) if name not in used]
        return [self.root.path(f"{table}/{name}") for name in unused]

    def _require(self, table: str) -> TableVersion:
        version = self.version(table)
        if version is None:
            raise LookupError(f"there is no table {table} in {self.root.location}")
        return version

    def _scan(
        self, table: str, schema: StructType, folders: Collection[str]
    ) -> DataFrame:
        read_schema = StructType(list(schema.fields)).add(WRITE_COLUMN, "string")
        reader = self.spark.read.schema(read_schema).option(
            "basePath", self.root.path(table)
        )
        df = reader.parquet(
            *(self.root.path(f"{table}/{folder}") for folder in folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _commit(self, table: str, version: TableVersion) -> None:
        version_json = json.dumps(dataclasses.asdict(version), indent=2)
        self.root.write_text(_version_file(table, version.number), version_json)
        log.info("stored version %d of %s", version.number, self.root.path(table))
        if self.database.exists():
            self._register(table, version)

    def _register(self, table: str, version: TableVersion) -> None:
        folders = version.folders.values()
        self.database.point_table(
            table, version.schema, folders, version.month_column, version.key
        )


Target = Warehouse | str | None


def open_warehouse(spark: SparkSession, target: Target) -> Warehouse:
    """Resolve a warehouse or path to a warehouse, defaulting to a new scratch directory."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(spark, target or scratch_path(spark, "mart"))


def source_mart(spark: SparkSession, source: str) -> Warehouse | None:
    """Return the warehouse for a ``mart:<folder>`` source, or None for a raw table source."""
    if source.startswith(MART_PREFIX):
        return Warehouse(spark, source.removeprefix(MART_PREFIX))
    return None


def rebalance_by_month(df: DataFrame, month_column: str) -> DataFrame:
    """Rebalance by month to avoid writing one file per task per month. Skewed months are split."""
    return df.hint("rebalance", month_column)


def prepare_partitioned_write(
    df: DataFrame, month_column: str, input_bytes: int
) -> DataFrame:
    """Rebalance or coalesce ``df`` for a month-partitioned write, based on its input file size.

    Input that fits in one task is rebalanced into one file per month. Larger input is only
    coalesced, and each task writes its share of every month, because a shuffle would move about
    three times the stored bytes.
    """
    spark = df.sparkSession
    if input_bytes <= split_bytes(spark):
        return rebalance_by_month(df, month_column)
    min_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    # Cap the partition count: Spark estimates a table of unknown size at the maximum value.
    return df.coalesce(min(max(input_bytes // _TASK_BYTES, min_partitions), 2**31 - 1))


def _version_file(table: str, number: int) -> str:
    return f"{table}/_versions/{number:010d}.json"


def _next_number(version: TableVersion | None) -> int:
    return version.number + 1 if version else 1


def _check_columns(table: str, version: TableVersion, df: DataFrame) -> None:
    expected_schema = version.schema.simpleString()
    actual_schema = df.schema.simpleString()
    if expected_schema != actual_schema:
        raise ValueError(f"{table} holds {expected_schema}, not {actual_schema}")

"""Register warehouse tables and report views in the Spark catalog for SQL access."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Partition column that identifies the write that produced a directory. Hidden from readers.
WRITE_COLUMN = "write_id"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition spec: maps each partition column to its string value.
Partition = dict[str, str | None]


def month_partition_dir(column: str, month: date | None) -> str:
    """Return Spark's partition directory name for a month."""
    return f"{column}={month or NULL_PARTITION}"


@dataclass(frozen=True)
class Database:
    """The catalog database that exposes the tables stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    def exists(self) -> bool:
        """Return whether the database exists in the catalog and belongs to this location."""
        catalog = self.spark.catalog
        return (
            catalog.databaseExists(f"`{self.name}`")
            and catalog.getDatabase(f"`{self.name}`").description == self._description
        )

    def create(self) -> None:
        """Create the database if it is missing; raise if its name is in use for other tables."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` COMMENT {_literal(self._description)} "
            f"LOCATION {_literal(self.location + '/_catalog')}"
        )
        if not self.exists():
            raise ValueError(
                f"database {self.name} is in use for other tables; pick another name"
            )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(name))

    def publish_view(self, name: str, query: str, key: str | None = None) -> None:
        """Create or replace a view. It is evaluated against the current tables on each read."""
        properties = f"TBLPROPERTIES ('declared_key' = {_literal(key)})" if key else ""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {properties} AS {query}"
        )

    def point_table(
        self,
        table: str,
        schema: StructType,
        folders: Collection[str],
        month_column: str | None,
        key: str | None,
    ) -> None:
        """Atomically point ``table`` at the given directories.

        The catalog cannot swap multiple partitions atomically, so partitions are only ever added
        to an external table, and ``table`` is a view that filters it to the current ones. There
        is one external table for each schema the stored table has had.
        """
        schema_ddl = schema.toNullable().toDDL()
        external_table = self.qualified(
            f"{table}__files_{crc32(schema_ddl.encode()):08x}"
        )
        partition_columns = ", ".join(filter(None, [WRITE_COLUMN, month_column]))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, {WRITE_COLUMN} STRING) "
            f"USING parquet PARTITIONED BY ({partition_columns}) "
            f"LOCATION {_literal(f'{self.location}/{table}')}"
        )
        predicate = "false"
        if partitions := [_partition_values(folder) for folder in folders]:
            partition_clauses = " ".join(map(_partition_clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_clauses}"
            )
            predicate = _partition_predicate(partitions, partition_columns)
        columns = ", ".join(f"`{name}`" for name in schema.names)
        self.publish_view(
            table, f"SELECT {columns} FROM {external_table} WHERE {predicate}", key
        )

    @property
    def _description(self) -> str:
        return f"Tables stored under {self.location}"


def _partition_values(folder: str) -> Partition:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return {
        column: None if value == NULL_PARTITION else value for column, value in pairs
    }


def _partition_clause(partition: Partition) -> str:
    specs = (
        f"{name} = {_literal(value) if value else 'NULL'}"
        for name, value in partition.items()
    )
    return f"PARTITION ({', '.join(specs)})"


def _partition_predicate(partitions: Collection[Partition], columns: str) -> str:
    """Build a predicate matching only these partitions.

    Its first condition allows partition pruning in the metastore.
    """
    write_ids = sorted({_literal(partition[WRITE_COLUMN]) for partition in partitions})
    paths = (
        _literal("/".join(filter(None, partition.values()))) for partition in partitions
    )
    return (
        f"{WRITE_COLUMN} IN ({', '.join(write_ids)}) "
        f"AND concat_ws('/', {columns}) IN ({', '.join(paths)})"
    )


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

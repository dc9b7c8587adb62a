"""Append-only stream history that supports key lookups without a full scan.

Each row is assigned a *bucket* by hashing its key, and appended data is sorted by bucket. Lookups
push a bucket filter down to the Parquet reader, which skips row groups that contain none of the
requested buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from leadyield.operators.skew import skew_join
from leadyield.sources.warehouse import Marks, Warehouse

# Also limits the number of bucket IDs that a lookup collects to the driver.
BUCKETS = 1 << 14


@dataclass(frozen=True)
class KeyedLog:
    """An append-only warehouse table that supports lookups on the ``key`` column."""

    warehouse: Warehouse
    table: str
    key: str

    def append(self, df: DataFrame, batch: str, marks: Marks = None) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        bucketed_df = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        sorted_df = bucketed_df.sortWithinPartitions("bucket")
        return self.warehouse.append(
            self.table, sorted_df, batch=batch, marks=marks
        ).drop("bucket")

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows whose key appears in ``keys_df``."""
        (buckets,) = keys_df.agg(collect_set(self._bucket)).first()
        bucket_filter = (
            f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
        )
        candidates_df = (
            self.warehouse.read(self.table).where(bucket_filter).drop("bucket")
        )
        return skew_join(candidates_df, keys_df.select(self.key), self.key, "left_semi")

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(BUCKETS)).cast("int")

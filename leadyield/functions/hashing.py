"""Row hashes used in place of wide rows in shuffles and streaming state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2, struct, to_json, unhex

_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def row_digest(columns: Sequence[str]) -> Column:
    """Return a collision-resistant, 32-byte SHA-256 digest of a row."""
    return unhex(sha2(to_json(struct(*columns), _FULL_PRECISION_OPTIONS), 256))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a row.

    Spark's hash skips nulls, so the null flags are hashed too. Otherwise, moving a value to an
    adjacent null column would not change the hash.
    """
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    return expr(f"xxhash64({hash_args})")


def sum_hashes(hashes: Column) -> Column:
    """Sum 64-bit hashes as decimals to avoid overflow."""
    return F.sum(hashes.cast("decimal(20,0)"))


def multiset_hash(columns: Sequence[str]) -> Column:
    """Aggregate a multiset of rows into an order-independent checksum."""
    return sum_hashes(row_hash(columns))

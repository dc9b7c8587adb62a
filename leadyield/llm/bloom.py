"""A size-bounded Bloom filter, built with Spark and probed in tasks."""

from __future__ import annotations

import dataclasses
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# 32 MiB. Having more keys than cells only raises the false positive rate.
MAX_CELLS = 1 << 22

# A key's low bits select a 64-bit cell; the six bits at each of these offsets select a bit in it.
_BIT_OFFSETS = (40, 46, 52, 58)


@dataclasses.dataclass(frozen=True)
class BloomFilter:
    """A set of well-mixed 64-bit hashes with no false negatives and few false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from a column. Scans ``df`` twice and collects only the cells."""
        cells = np.zeros(min(1 << (4 * df.count()).bit_length(), MAX_CELLS), np.int64)
        masks = (
            expr(f"shiftleft(1L, int(({column} >> {offset}) & 63))")
            for offset in _BIT_OFFSETS
        )
        nonzero_cells = (
            df.groupBy(col(column).bitwiseAND(len(cells) - 1).alias("cell"))
            .agg(bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("bits"))
            .toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the set."""
        cells = self.cells.take(hashes.view(np.int64) & (len(self.cells) - 1))
        matches = reduce(
            np.bitwise_and,
            (cells >> (hashes >> offset & 63) for offset in _BIT_OFFSETS),
        )
        return (matches & 1).astype(bool)

"""Array column expressions that Spark lacks, composed from its built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive scan of integers under an associative ``combine`` with identity 0.

    Appending to a Spark array copies it, so the array is scanned in blocks, followed by a second
    scan over the block totals.
    """

    def scan_from_zero(values: Column) -> Column:
        def append(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(values, array(lit(0)), append)

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: scan_from_zero(F.slice(values, start, _SCAN_BLOCK_SIZE)),
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return transform(
            F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = scan_from_zero(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(carries, 1, size(blocks)), apply_carry))

    return let(let(numbers, scan_blocks), merge_blocks)


def filter_duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose ``key`` occurs more than once."""

    def keep_duplicates(values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(values, index - 1)), key(get(values, index + 1))
            )

        return F.filter(values, is_duplicate)

    return let(sorted_array, keep_duplicates)

"""Substring deduplication using content-defined chunking.

Only (digest, id) pairs are shuffled to find the first document containing each chunk. Each text is
then joined with the digests it shares with other documents and re-chunked to remove duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct, when

from leadyield.llm.chunking import Chunks, split_into_chunks
from leadyield.llm.corpus import (
    arrow_type,
    store,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from leadyield.llm.words import RaggedArray, mix_bits
from leadyield.operators.skew import skew_join

_RANGES_SCHEMA = "array<struct<start: long, `end`: long>>"
_RESULT_SCHEMA = (
    f"text string, removed_chars long, removed {_RANGES_SCHEMA}, repeated_passages long"
)


def remove_repeated_passages(
    docs: DataFrame, radius: int = 3, min_words: int = 20
) -> DataFrame:
    """Remove passages that occur earlier in the same ``text`` or in a document with a smaller id.

    Chunks have about ``2 * radius + 1`` words. A run of duplicate chunks is removed if it has at
    least ``min_words`` words, so common phrases are kept, while a 50-word duplicate is almost always
    detected regardless of wrapping or indentation. Up to one chunk may remain at either end of a
    passage.

    Adds or replaces ``removed_chars``; ``removed``, the code point ranges in the original text, end
    exclusive; and ``repeated_passages``, which also counts runs that are kept because this document
    contains their first occurrence.

    Every row is returned, and null and empty texts are unchanged. Rows that share an id count as one
    document and are not deduplicated against each other. A row with a null id is compared only with
    itself.
    """
    rows = docs.select("doc_id", struct("*").alias("row"))
    shared_chunks = store(_find_shared_chunks(docs, radius))
    id_counts = docs.groupBy("doc_id").count()
    joined = skew_join(
        rows, shared_chunks, "doc_id", "left", unique_right=True, left_counts=id_counts
    )
    return with_struct_fields(joined, _deduplicate_text(radius, min_words), "row.*")


def _find_shared_chunks(docs: DataFrame, radius: int) -> DataFrame:
    """Return the digests of each document's shared chunks.

    A chunk's owner is the document with the smallest id that contains it. ``borrowed`` lists the
    digests owned by another document, and ``lent`` lists those owned by this one.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return split_into_chunks(texts, radius).digests.distinct().to_arrow()

    digests = make_text_udf(compute_digests, "array<long>")(text_or_empty()).alias(
        "digests"
    )
    chunks = store(docs.where(col("doc_id").isNotNull()).select("doc_id", digests))
    chunks = chunks.select("doc_id", explode("digests").alias("digest"))
    shared_chunks = store(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), count("*").alias("rows"))
        .where(col("rows") > 1)
    )
    owners = shared_chunks.drop("rows")
    digest_counts = shared_chunks.drop("owner")
    is_owner = col("doc_id") == col("owner")
    return (
        skew_join(
            chunks, owners, "digest", unique_right=True, left_counts=digest_counts
        )
        .groupBy("doc_id")
        .agg(
            collect_set(when(~is_owner, col("digest"))).alias("borrowed"),
            collect_set(when(is_owner, col("digest"))).alias("lent"),
        )
    )


def _deduplicate_text(radius: int, min_words: int) -> Column:
    result_type = arrow_type(_RESULT_SCHEMA)

    def deduplicate_batch(
        texts: pa.Array, seen_digests: pa.Array, owned_digests: pa.Array
    ) -> pa.Array:
        chunks = split_into_chunks(texts, radius)
        is_duplicate = (
            _is_in_row_list(chunks.digests, seen_digests) | chunks.digests.repeats()
        )
        removed_runs = _find_removable_runs(chunks, is_duplicate, min_words)
        repeated_runs = _find_removable_runs(
            chunks,
            is_duplicate | _is_in_row_list(chunks.digests, owned_digests),
            min_words,
        )
        results = []
        for row, text in enumerate(texts.to_pylist()):
            deduplicated, ranges = (
                _remove_ranges(text.encode(), removed_runs[row])
                if row in removed_runs
                else (text, [])
            )
            removed_chars = sum(end - start for start, end in ranges)
            results.append(
                (deduplicated, removed_chars, ranges, len(repeated_runs.get(row, ())))
            )
        return pa.array(results, result_type)

    return make_text_udf(deduplicate_batch, _RESULT_SCHEMA)(
        col("row.text").cast("string"), "borrowed", "lent"
    )


def _is_in_row_list(digests: RaggedArray, digest_lists: pa.Array) -> np.ndarray:
    """Return a boolean mask of the digests that appear in their own row's list."""
    lookup = RaggedArray.from_arrow(digest_lists)
    return np.isin(
        digests.values + mix_bits(digests.rows), lookup.values + mix_bits(lookup.rows)
    )


def _find_removable_runs(
    chunks: Chunks, is_duplicate: np.ndarray, min_words: int
) -> dict[int, list[slice]]:
    """Return, by row, the byte ranges of duplicate chunk runs with at least ``min_words`` words."""
    rows = chunks.digests.rows
    next_in_same_row = np.append(rows[1:] == rows[:-1], False)[: len(rows)]
    run_continues = is_duplicate & next_in_same_row & np.roll(is_duplicate, -1)
    run_starts = np.flatnonzero(is_duplicate & ~np.roll(run_continues, 1))
    run_ends = np.flatnonzero(is_duplicate & ~run_continues)
    word_offsets = np.append(0, np.cumsum(chunks.words))
    has_min_words = word_offsets[run_ends + 1] - word_offsets[run_starts] >= min_words
    runs: dict[int, list[slice]] = {}
    for first, last in zip(
        run_starts[has_min_words], run_ends[has_min_words], strict=True
    ):
        end = chunks.starts[last + 1] if next_in_same_row[last] else None
        runs.setdefault(rows[first], []).append(slice(chunks.starts[first], end))
    return runs


def _remove_ranges(
    text: bytes, byte_ranges: list[slice]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove byte ranges and return the remaining text and the removed ranges in code points."""
    segment_starts = [0, *(byte_range.stop or len(text) for byte_range in byte_ranges)]
    segment_ends = [*(byte_range.start for byte_range in byte_ranges), len(text)]
    kept_segments = [
        text[lo:hi].decode()
        for lo, hi in zip(segment_starts, segment_ends, strict=True)
    ]
    char_ranges, end = [], 0
    for segment, byte_range in zip(kept_segments, byte_ranges, strict=False):
        start = end + len(segment)
        end = start + len(text[byte_range].decode())
        char_ranges.append((start, end))
    return "".join(kept_segments), char_ranges

"""Helpers for span arrays (``kind``, ``start``, ``end``; zero-based code points, end exclusive)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    size,
    substr,
    transform,
    upper,
    when,
)

from leadyield.llm.arrays import let, prefix_scan

_PAGE_SIZE = 1024


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets, such as ``[EMAIL]``.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's placeholder.
    Spark locates a code point by scanning from the start of the string, so the text is first split
    into fixed-size pages to keep the cost linear in its length.
    """

    def build_masked_text(
        span_array: Column, max_ends: Column, pages: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            start = max_ends[index]
            length = span["start"] - max_ends[index]
            first_page = floor(start / _PAGE_SIZE) + 1
            n_pages = floor(length / _PAGE_SIZE) + 2
            page_text = array_join(
                F.slice(pages, first_page.cast("int"), n_pages.cast("int")), ""
            )
            gap = page_text.substr(start % _PAGE_SIZE + 1, length)
            return when(
                length >= 0, concat(gap, lit("["), upper(span["kind"]), lit("]"))
            )

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat(
            array_join(transform(span_array, build_segment), ""), trailing_text
        )

    def mask_if_nonempty(span_array: Column) -> Column:
        max_ends = array_prepend(prefix_scan(span_array["end"], greatest), 0)
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
        masked = let(
            max_ends,
            lambda ends: let(pages, lambda p: build_masked_text(span_array, ends, p)),
        )
        return when(size(span_array) > 0, masked).otherwise(text)

    return let(spans, mask_if_nonempty)

"""Text statistics computed with built-in Spark functions, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from leadyield.llm.arrays import let, filter_duplicate_elements

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_WINDOW_SIZE = 3
_POSITION_BITS = 31


def text_stats(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    * ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    * ``n_symbols``, ``n_capitals`` and ``n_signs`` (non-alphanumeric, non-whitespace characters);
    * ``n_sentences`` (words ending in a single full stop, question mark or exclamation mark);
    * ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    * ``n_repeat_words`` (words covered by a word trigram that occurs more than once).
    """

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_signs": count_matching_chars(r"[^a-z\s\p{L}\p{M}\p{N}]"),
            "n_sentences": count_matching_chars(r"[.?!](?<![.?!]{2})(?!\S)"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash to find candidate duplicates, so only candidates are sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_SIZE)]

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(
            F.hash(*get_ngram(start)).cast("long"), _POSITION_BITS
        ).bitwiseOR(start.cast("long"))

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_SIZE)
    hashed = sort_array(transform(starts, pack_hash_and_position))
    candidates = filter_duplicate_elements(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    candidate_ngrams = sort_array(transform(candidates, resolve_ngram))
    repeated = filter_duplicate_elements(candidate_ngrams, lambda ngram: ngram["words"])
    positions = transform(
        repeated,
        lambda ngram: array(*(ngram["at"] + offset for offset in range(_WINDOW_SIZE))),
    )
    return when(
        size(words) > _WINDOW_SIZE, size(array_distinct(flatten(positions)))
    ).otherwise(0)

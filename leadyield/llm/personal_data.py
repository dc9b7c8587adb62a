"""PII detection and masking using only built-in Spark functions, with no shuffle.

A regex finds candidate spans, a validator checks them, and nearby context words adjust their score.
*Base* kinds, which are unambiguous once validated, are kept regardless of score.
"""

from __future__ import annotations

import dataclasses
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from leadyield.llm import checksums
from leadyield.llm.arrays import let, prefix_scan
from leadyield.llm.corpus import text_or_empty
from leadyield.llm.spans import mask_spans

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.35

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = "order|invoice|serial|sku|isbn|version|build|tracking|part"


@dataclasses.dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        pattern: Java regex that must not match the empty string. Matches are leftmost and
            non-overlapping, and a match that fails ``confirm`` is not retried with a shorter span.
        score: Score of a validated match before context adjustment.
        context: Regex alternation of context words that raise the score.
        base: Whether validated matches are kept regardless of score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    base: bool = False


_CARD_CONTEXT_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

# Possessive quantifiers and lookbehinds keep Java regex matching linear and stack-safe on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.85,
        "mail|email|contact|courriel|correo",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        checksums.ip_address,
        0.6,
        "ip|address|host|client|login",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        checksums.card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.phone_number,
        0.7,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    # The base patterns also consume adjacent numbers, such as an expiry date, and fail validation.
    Recognizer(
        "adjoined_card",
        r"[2-6](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        checksums.luhn,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjoined_phone",
        r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?![.-]?[0-9])",
        checksums.phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        checksums.mod97,
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.social_security_number,
        0.55,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<!\w{2})[0-9]{8}\b",
        checksums.routing_checksum,
        0.3,
        "routing|aba|bank|wire",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.-].)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![ .-]?[0-9])",
        checksums.phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace ``spans``, an array of ``start``, ``end``, ``kind``, ``score`` and ``base``.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by
    recognizer. Base spans of different kinds may overlap; a non-base span is dropped if earlier
    spans cover it. Null and empty texts have no spans. Each text is processed independently and in
    full, so duplicate rows get identical results and ids are ignored.
    """
    return docs.withColumn(
        "spans", find_pii_spans(text_or_empty(), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders. Null texts and texts without PII are unchanged."""
    spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    return docs.withColumn("text", mask_spans(col("text"), spans))


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Return the PII spans of a non-null text column, as described in ``find_pii``."""

    def drop_covered_spans(spans: Column) -> Column:
        prev_max_ends = array_prepend(prefix_scan(spans["end"], greatest), 0)
        return let(
            prev_max_ends,
            lambda ends: F.filter(spans, lambda s, i: s["base"] | (s["end"] > ends[i])),
        )

    validated = concat(
        *(_find_recognizer_spans(text, r, rank) for rank, r in enumerate(recognizers))
    )
    accepted = F.filter(
        validated, lambda span: span["base"] | (span["score"] >= min_score)
    )
    return transform(
        let(sort_array(accepted), drop_covered_spans),
        lambda span: span.dropFields("rank"),
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark returns regex matches without their offsets. Splitting on the same pattern yields the gaps
    between matches, which provide the context. Offsets are the cumulative gap and match lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "start": end - length(matches[i]),
                "rank": lit(rank),
                "end": end,
                "kind": lit(recognizer.kind),
                "score": _score_with_context(recognizer, gaps[i], gaps[i + 1]),
                "base": lit(recognizer.base),
            }
            span = struct(*(value.alias(name) for name, value in fields.items()))
            return when(recognizer.confirm(matches[i]), span)

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return array_compact(transform(prefix_scan(lengths, operator.add), build_span))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))

    def contains_any(words: str) -> Column:
        return concat_ws(" ", *context).rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    adjustment = CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        greatest(least(recognizer.score + adjustment, lit(1.0)), lit(0.0)), 6
    )

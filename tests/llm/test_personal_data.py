"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import random
import re

from leadyield.llm.personal_data import find_pii, mask_pii
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    uses_python,
    with_colliding_columns,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn_check(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


PLAIN_FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn_check(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in PLAIN_FORMS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def spans_by_text(spark, texts):
    rows = find_pii(make_documents(spark, enumerate(texts))).collect()
    return {row.text: row.spans for row in rows}


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@@..  -+_(0129a😀\n",
        "a@b.c",
        "1.2.3",
        "255",
        "0007",
        "256",
        "+1 (555) 010",
    ]
    parts += ["4111111111111111", "4111 1111-1111 1111", "000000", "x.y"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    detected_kinds = set()
    for text, spans in spans_by_text(spark, texts).items():
        assert [(s.start, s.end, s.kind) for s in spans if s.base] == plain_spans(
            text
        ), text
        detected_kinds |= {span.kind for span in spans}
    assert detected_kinds >= PLAIN_FORMS.keys()


def test_validates_matches_by_checksum_and_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE88370400440532013000": [],
        "4111 1111 1111 1111": ["card"],
        "4111 1111 1111 1112": [],
        "4111111111111111 12/27": ["adjoined_card"],
        "+1 (212) 555-0142": ["phone"],
        "+1 (212) 555-0142 192.0.2.17": ["adjoined_phone", "ip"],
        "+1 (212) 555-0142 4111111111111111": ["adjoined_phone", "adjoined_card"],
        "+10000000000000000": [],
        "078-05-1120": ["ssn"],
        "order 078-05-1120": [],
        "SSN 666-05-1120": [],
        "Call me on (212) 555-0142": ["local_phone"],
        "212-555-0142 is my mobile": ["local_phone"],
        "212-555-0142": [],
        f"Call. {generate_prose(1, 20)} 212-555-0142": [],
        "routing 123456780": ["routing_number"],
        "routing 123456781": [],
        "123456780": [],
    }
    detected_spans = spans_by_text(spark, expected)
    assert {
        text: [span.kind for span in spans] for text, spans in detected_spans.items()
    } == expected


def test_context_adjusts_score_but_never_drops_base_span(spark):
    detected_spans = spans_by_text(
        spark, ["host 10.0.0.1", "10.0.0.1", "version 10.0.0.1"]
    )
    scores = {text: span.score for text, (span,) in detected_spans.items()}
    assert scores == {"host 10.0.0.1": 0.95, "10.0.0.1": 0.6, "version 10.0.0.1": 0.25}


def test_masking_replaces_spans_and_merges_overlaps(spark):
    filler = "é😀 " + generate_prose(1, 700)
    expected = {
        "a@example.com, 😀 10.0.0.1": "[EMAIL], 😀 [IP]",
        "see x@10.0.0.1.example.org!": "see [EMAIL]!",
        "+1 555 010 0000a@example.com.": "[PHONE].",
        "+44 20 7946 0958 2024-03-09": "[ADJOINED_PHONE] 2024-03-09",
        f"{filler} a@b.c " * 5: f"{filler} [EMAIL] " * 5,
        "10.0.0.1, " * 20_000: "[IP], " * 20_000,
    }
    masked = (
        mask_pii(make_documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.text for row in masked] == list(expected.values())


def test_long_repetitive_input_avoids_stack_overflow_and_excessive_backtracking(spark):
    texts = ["1" * 100_000, "1 " * 50_000, "1." * 50_000, "+1" + "(" * 100_000]
    texts.append("a@b" + ".c" * 50_000)
    span_counts = [len(spans) for spans in map(spans_by_text(spark, texts).get, texts)]
    assert span_counts == [0, 0, 12_500, 0, 1]


def test_masking_preserves_edge_case_rows_without_python_udf_or_shuffle(spark):
    docs_df = with_colliding_columns(make_documents(spark, edge_case_rows()))
    masked_df = mask_pii(docs_df)
    assert not uses_python(masked_df)
    assert get_executed_plan(masked_df).count("Exchange") == get_executed_plan(
        docs_df
    ).count("Exchange")
    assert sorted(masked_df.collect(), key=str) == sorted(docs_df.collect(), key=str)
    assert [row.spans for row in find_pii(docs_df).collect()] == [[]] * len(
        edge_case_rows()
    )
    assert find_pii(make_documents(spark, [])).collect() == []

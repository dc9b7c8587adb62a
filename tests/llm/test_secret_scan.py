"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string

import pytest

from leadyield.llm.secret_scan import (
    generate_training_samples,
    find_secrets,
    fit_character_models,
    mask_secrets,
)
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PLAIN_FORMS = {
    "assign": (ASSIGNMENT, 12),
    "access": ("()(AKIA[A-Z0-9]+)", 18),
    "hex": ("()([0-9a-f]+)", 16),
}


def plain_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, min_length) in PLAIN_FORMS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def random_key(seed, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=24))


@pytest.fixture(scope="module")
def models(spark):
    docs = make_documents(
        spark, [*((i, generate_prose(i, 200)) for i in range(100)), *edge_case_rows()]
    )
    return fit_character_models(generate_training_samples(with_colliding_columns(docs)))


def test_base_spans_match_reference_regexes(spark, models):
    rng = random.Random(0)
    fragments = [
        *"==: \"'😀\n",
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "to\u212aen",
        "AKIA",
        "akia",
    ]
    fragments += ["ABCDEFG", "0123456", "deadbeef", "x/y+z.", "apikey = '"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    detected_kinds = set()
    for row in find_secrets(make_documents(spark, enumerate(texts)), models).collect():
        assert [(s.start, s.end, s.kind) for s in row.spans if s.base] == plain_spans(
            row.text
        )
        detected_kinds |= {span.kind for span in row.spans}
    assert detected_kinds >= PLAIN_FORMS.keys()


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, models):
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase]
    keys = [random_key(i, alphabets[i % 2]) for i in range(100)]
    phrases = [generate_prose(i + 500, 4).strip(".") for i in range(50)]
    identifiers = [phrase.lower().replace(" ", "_") for phrase in phrases]
    identifiers += [phrase.title().replace(" ", "") for phrase in phrases]
    texts = [
        f"😀 use {token} here" for token in [*keys, *identifiers, "1-2-3-4-5-6-7-8-9-0"]
    ]
    result = (
        find_secrets(make_documents(spark, enumerate(texts)), models)
        .orderBy("doc_id")
        .collect()
    )
    spans = [[(s.start, s.end, s.kind) for s in row.spans] for row in result]
    assert spans == [[(6, 30, "random")]] * 100 + [[]] * 101


def test_models_learn_from_training_labels(spark):
    rows = [("abababab", True), ("aaaabbbb", False)] * 50
    rows += [(None, True), ("é", False), ("x", None)]
    fitted_models = fit_character_models(
        create_df(spark, "token string, secret boolean", rows)
    )
    assert (
        fitted_models.log_likelihood_ratio("ababab")
        > 0
        > fitted_models.log_likelihood_ratio("aaabbb")
    )


def test_training_samples_are_balanced_and_respect_max_samples(spark):
    docs = make_documents(spark, ((i, generate_prose(i, 200)) for i in range(100)))
    counts = dict(
        generate_training_samples(docs, max_samples=500)
        .groupBy("secret")
        .count()
        .collect()
    )
    assert 250 < counts[True] == counts[False] <= 500


def test_handles_edge_cases_and_finds_secret_at_end_of_long_text(spark, models):
    rows = [row for row in edge_case_rows() if row[0] != 9006]
    rows.append((1, f"{generate_prose(1, 30_000)} {random_key(1)}"))
    result = find_secrets(
        with_colliding_columns(make_documents(spark, rows)), models
    ).collect()
    assert len(result) == len(rows)
    assert [(row.doc_id, s.end) for row in result for s in row.spans] == [
        (1, len(rows[-1][1]))
    ]


def test_masking_replaces_only_secrets(spark, models):
    edge_cases = [row for row in edge_case_rows() if row[0] != 9006]
    text = f"😀 {random_key(1)} and token={'ab12' * 5}, done"
    docs = with_colliding_columns(make_documents(spark, [*edge_cases, (1, text)]))
    masked_df = mask_secrets(docs, models)
    assert masked_df.dtypes == docs.dtypes
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [*edge_cases, (1, "😀 [RANDOM] and [ASSIGN], done")],
    )
    assert mask_secrets(make_documents(spark, []), models).collect() == []


def test_models_fitted_on_empty_table_add_no_spans(spark):
    empty_df = make_documents(spark, [])
    untrained_models = fit_character_models(generate_training_samples(empty_df))
    assert find_secrets(empty_df, untrained_models).collect() == []
    docs = make_documents(spark, [(1, random_key(1)), (2, "z" * 100_000)])
    assert [row.spans for row in find_secrets(docs, untrained_models).collect()] == [
        [],
        [],
    ]

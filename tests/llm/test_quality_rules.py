import random
from collections import Counter

import numpy as np
import pytest

from leadyield.llm.quality_rules import (
    BAD,
    apply_labeling_rules,
    fit_label_model,
    classify_by_rules,
)
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    uses_python,
    with_colliding_columns,
    words_of,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    )
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x0b",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 300)))) for i in range(200)]
    rows += [
        *edge_case_rows(),
        (1001, "a a a"),
        (1002, "a a a a"),
        (1003, "go " * 50_000),
    ]
    docs_df = with_colliding_columns(make_documents(spark, rows))
    assert not uses_python(apply_labeling_rules(docs_df))
    classified_df = classify_by_rules(docs_df)
    assert_same_rows(
        classified_df.select("doc_id", *COUNT_COLUMNS),
        ((i, *reference_counts(t)) for i, t in rows),
    )
    assert classified_df.where("base_failed AND kept OR kept IS NULL").count() == 0


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    votes_df = create_df(spark, "votes array<int>", [(row,) for row in votes.tolist()])
    model = fit_label_model(votes_df, 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares[1] == pytest.approx(0.7, abs=0.02)


def test_rejects_junk_but_tolerates_single_rule_failure(spark):
    # Synthetic junk, plus a valid document that repeats a short line.
    junk_texts = [
        sep.join(generate_prose(i, 90).upper().split())
        for i in range(15)
        for sep in ("!! ", "$$ ")
    ]
    repeated_line_text = "\nYes.\n".join(generate_prose(i, 30) for i in range(8))
    texts = [
        *junk_texts,
        repeated_line_text,
        *(generate_prose(i, 90) for i in range(200)),
    ]
    classified = (
        classify_by_rules(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in classified] == [False] * 30 + [True] * 201
    assert not any(row.base_failed for row in classified)
    assert BAD in classified[30].votes


def test_keeps_all_documents_in_clean_corpus(spark):
    classified_df = classify_by_rules(
        make_documents(spark, ((i, generate_prose(i, 50 + i)) for i in range(100)))
    )
    assert classified_df.where("kept").count() == 100


def test_empty_input_returns_no_rows(spark):
    assert classify_by_rules(make_documents(spark, [])).collect() == []

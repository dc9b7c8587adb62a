"""Tests for chat templating and training example expansion. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from leadyield.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.llm.support import (
    get_executed_plan,
    generate_prose,
    uses_python,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = (TEMPLATE.start, TEMPLATE.separator, TEMPLATE.end, *TEMPLATE.reserved)


def make_conversations(spark, rows):
    return create_df(spark, "conv_id long, turn long, role string, text string", rows)


def expected_audit(rows):
    turns_by_conv = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def generate_adversarial_text(rng):
    parts = [
        *CONTROL_TOKENS,
        "\\",
        "\\\\",
        "<",
        "|>",
        "<|im_",
        "\n",
        "$1",
        "😀",
        "a",
        "[",
        " ",
    ]
    return "".join(rng.choices(parts, k=rng.randint(0, 8)))


def test_expands_each_reply_into_example_with_prior_turns(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [(1, turn, role, f"😀{turn}") for turn, role in enumerate(roles)]
    rendered = [
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for _, _, role, text in rows
    ]
    examples = (
        expand_replies(make_conversations(spark, rows[::-1]))
        .orderBy("n_turns")
        .collect()
    )
    assert [e.text for e in examples] == [
        "".join(rendered[:n_turns]) for n_turns in (3, 5, 6)
    ]
    assert [e.text[e.loss_start : e.loss_end] for e in examples] == ["😀2", "😀4", ""]
    assert [e.trainable for e in examples] == [True, True, False]
    assert (
        expand_replies(make_conversations(spark, rows), keep_unanswered=False).count()
        == 2
    )


def test_escaped_text_has_no_control_tokens_and_round_trips(spark):
    rng = random.Random(0)
    texts_df = create_df(
        spark, "text string", [(generate_adversarial_text(rng),) for _ in range(500)]
    )
    escaped_col = TEMPLATE.escape(col("text"))
    for text, escaped, unescaped in texts_df.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(token in escaped for token in CONTROL_TOKENS)


def test_adversarial_long_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>assistant", "Assistant"]
    rows = [
        (n % 40, n, rng.choice(roles), generate_adversarial_text(rng))
        for n in range(200)
    ]
    rows += [(50, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(201)]
    rows += [
        (51, 0, "user", generate_prose(1, 30_000)),
        (51, 1, "assistant", generate_prose(2, 30_000)),
    ]
    rows += [(52, 0, "assistant", "same")] * 2 + [
        (52, 0, "assistant", "also"),
        (52, None, "x", ""),
    ]
    rows += [
        (53, 0, "user", None),
        (54, None, None, None),
        (None, 0, "assistant", None),
    ]
    audit_df = audit_examples(
        expand_replies(with_colliding_columns(make_conversations(spark, rows)))
    )
    assert not uses_python(audit_df)
    assert_same_rows(audit_df.select(audit_df.columns[:5]), expected_audit(rows))


def test_only_long_conversations_are_reshuffled(spark):
    rows = [
        (1, 0, "assistant", "short"),
        *((2, n, "assistant", "long") for n in range(40)),
    ]
    examples_df = expand_replies(make_conversations(spark, rows))
    assert_same_rows(
        examples_df.select("conv_id", "dealt_out").distinct(), [(1, False), (2, True)]
    )
    above_union, _, branches = get_executed_plan(audit_examples(examples_df)).partition(
        "Union"
    )
    short_branch = [
        line for line in branches.splitlines() if line.lstrip().startswith(":")
    ]
    assert "Exchange" not in above_union
    assert sum("Exchange" in line for line in short_branch) == 1


def test_empty_input_returns_no_examples(spark):
    assert audit_examples(expand_replies(make_conversations(spark, []))).collect() == []


@pytest.mark.parametrize("marker", ["#", "a\\b", "##", "<|im_start|>x"])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError):
        ChatTemplate(end=marker)

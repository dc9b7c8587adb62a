import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadyield.llm.chunking import split_into_chunks, gear_hashes
from leadyield.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_colliding_columns,
)


def digests(*texts):
    chunk_digests = split_into_chunks(pa.array(texts, pa.string()), radius=3).digests
    return [chunk_digests[i].tolist() for i in range(len(texts))]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(generate_prose(1, 50).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for offset in range(len(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(data[offset : offset + 1])[0])
        ) % (1 << 16)
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@given(st.lists(st.none() | st.text("abcdé漢 \n", max_size=120), max_size=5))
@settings(max_examples=300)
def test_chunks_are_independent_of_other_texts_in_batch(texts):
    assert digests(*texts) == [digests(text)[0] for text in texts]


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(1, 2000)
    before, after = digests(
        text, f"New start. {text[:5000]}inserted words {text[5000:]}"
    )
    assert len(before) == pytest.approx(2000 / 7, rel=0.15)
    assert len(set(before) - set(after)) <= 5


@given(st.lists(st.text(" \t\r\n", min_size=1, max_size=20), min_size=81, max_size=81))
@settings(max_examples=30)
def test_chunks_are_independent_of_whitespace(gaps):
    text = generate_prose(1, 80)
    respaced = "".join(
        gap + word for gap, word in zip(gaps, [*text.split(), ""], strict=True)
    )
    assert digests(respaced) == digests(text)


def test_removes_rewrapped_and_reindented_passage(spark):
    passage = generate_prose(1, 60)
    prefix = f"\n é😀\t{generate_prose(2, 30)}\n\n"
    suffix = f"\n\n{generate_prose(3, 30)}\n"
    reformatted = textwrap.indent(textwrap.fill(passage, 40), "    ").replace(
        "\n", "\r\n"
    )
    rows = [
        (1, f"{generate_prose(4, 30)} {passage} {generate_prose(5, 30)}"),
        (2, prefix + reformatted + suffix),
    ]
    first, second = (
        remove_repeated_passages(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    ((start, end),), text = second.removed, rows[1][1]
    assert first.text == rows[0][1]
    assert second.text == text[:start] + text[end:]
    assert " ".join(text[start:end].split()) in passage
    assert len(text[start:end].split()) >= 40


@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_removes_only_later_occurrences_of_passage(request, session):
    rng = random.Random(0)
    passages = [generate_prose(-n - 1000, 51) for n in range(100)]
    texts = {
        i: f"{generate_prose(i, rng.randint(1, 60))} {passages[i % 100]} {generate_prose(i + 500, 30)}"
        for i in range(300)
    }
    texts |= {
        i: f"{generate_prose(5000, 9)} {generate_prose(i, 80)}" for i in range(300, 340)
    }
    texts |= dict.fromkeys(range(400, 420), generate_prose(7000, 70))
    docs = make_documents(request.getfixturevalue(session), texts.items())
    result = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    changed_ids = {i for i, row in result.items() if row.text != texts[i]}
    assert changed_ids == {*range(100, 300), *range(401, 420)}
    assert {i for i, row in result.items() if not row.repeated_passages} == set(
        range(300, 340)
    )
    assert result[419].text == ""
    for i in range(100, 300):
        ((start, end),) = result[i].removed
        assert texts[i][start:end].strip() in texts[i % 100] + texts[i - 100]
        assert result[i].text == texts[i][:start] + texts[i][end:]
        assert result[i].removed_chars == end - start


def test_removes_repeats_within_document_and_in_unspaced_scripts(spark):
    ideographs = "".join(
        map(chr, random.Random(0).choices(range(0x4E00, 0x9FFF), k=200))
    )
    rows = [
        (
            1,
            f"é😀 {generate_prose(1, 60)} {generate_prose(2, 30)} {generate_prose(1, 60)}",
        ),
        (2, ideographs),
    ]
    rows.append((3, "序" + ideographs[50:150]))
    result = (
        remove_repeated_passages(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.removed) for row in result] == [1, 0, 1]
    ((start, end),) = result[0].removed
    assert result[0].text == rows[0][1][:start] + rows[0][1][end:]
    assert result[0].text.startswith(
        f"é😀 {generate_prose(1, 60)} {generate_prose(2, 30)}"
    )
    assert result[2].removed_chars > 60


@pytest.mark.parametrize("phrase", ["Of", "buy now", "on and off"])
def test_removes_repeated_short_phrase_regardless_of_run_length(spark, phrase):
    # Synthetic spam: one phrase repeated to fill runs of 300 and 54 words.
    long_run, short_run = (
        " ".join((phrase.split() * size)[:size]) for size in (300, 54)
    )
    prefix = generate_prose(3, 30)
    suffix = generate_prose(4, 30)
    rows = [
        (1, f"{generate_prose(1, 30)} {long_run} {generate_prose(2, 30)}"),
        (2, f"{prefix} {short_run} {suffix}"),
    ]
    first, second = (
        remove_repeated_passages(make_documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert len(rows[1][1].split()) - len(second.text.split()) >= 40
    assert second.text.startswith(prefix) and second.text.endswith(suffix)
    assert first.text.startswith(
        f"{generate_prose(1, 30)} {phrase}"
    ) and first.text.endswith(generate_prose(2, 30))


def test_edge_case_rows_are_unchanged(large_data_spark):
    rows = [*edge_case_rows(), (None, generate_prose(9010, 60))]
    result = remove_repeated_passages(
        with_colliding_columns(make_documents(large_data_spark, rows))
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == sorted(
        rows, key=str
    )
    assert all(row.removed == [] and row.digests == {1: 2} for row in result)


def test_handles_empty_table_and_null_text(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
    assert (
        remove_repeated_passages(make_documents(spark, [(1, None)])).first().text
        is None
    )

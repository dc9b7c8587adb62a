import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadyield.llm.decontamination import (
    MatchSettings,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from leadyield.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support.tables import create_df

TOKENS = st.lists(st.integers(0, 2), max_size=25)


def reference_tiles(text, pattern, min_match):
    """Compute greedy string tiling by brute force, trying all offset pairs for each tile."""
    text = list(text)
    pattern = list(pattern)
    tiles = []
    while True:
        best = (0, 0, 0)
        for text_start in range(len(text)):
            for pattern_start in range(len(pattern)):
                pairs = zip(text[text_start:], pattern[pattern_start:], strict=False)
                length = [*(a is not None and a == b for a, b in pairs), False].index(
                    False
                )
                best = (text_start, pattern_start, length) if length > best[2] else best
        text_start, pattern_start, length = best
        if length < min_match:
            return tiles
        text[text_start : text_start + length] = pattern[
            pattern_start : pattern_start + length
        ] = [None] * length
        tiles.append(best)


def make_benchmark(spark, items):
    return create_df(spark, "item_id long, text string", list(items))


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(max_examples=500)
def test_greedy_string_tiling_matches_brute_force(text, pattern, min_match):
    assert greedy_string_tiling(text, pattern, min_match) == reference_tiles(
        text, pattern, min_match
    )


def test_flags_reordered_and_reformatted_quotes_but_not_short_quotes(spark):
    item_words = generate_prose(1, 40).split()
    reordered_chunks = [
        " ".join(item_words[start : start + 14]) for start in (28, 0, 14)
    ]
    rows = [
        (1, f"{generate_prose(2, 5000)} {' '.join(item_words)}"),
        (2, f" {generate_prose(3, 9)} ".join(reordered_chunks)),
        (3, "\n".join(item_words).upper().replace(".", " — ")),
        (4, " ".join(item_words[:20])),
        (5, " ".join(item_words[:19] * 3)),
        (6, " ".join(sorted(item_words))),
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, [(7, " ".join(item_words))])
    )
    rows_by_id = {row.doc_id: row for row in flagged_df.collect()}
    assert {i: row.coverage for i, row in rows_by_id.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 0.5,
        5: 0,
        6: 0,
    }
    assert list(map(tuple, rows_by_id[1].tiles)) == [(5000, 0, 40)]
    assert list(map(tuple, rows_by_id[2].tiles)) == [
        (21, 0, 14),
        (44, 14, 14),
        (0, 28, 12),
    ]
    assert (
        rows_by_id[4].contaminated,
        rows_by_id[4].item_id,
        rows_by_id[4].n_items,
    ) == (True, 7, 1)
    assert (
        rows_by_id[5].contaminated,
        rows_by_id[5].item_id,
        rows_by_id[5].n_items,
    ) == (False, None, 0)


def test_matches_contiguous_passage_of_long_item_but_not_fragments(spark):
    item_words = generate_prose(1, 400).split()
    fragments = (" ".join(item_words[start : start + 5]) for start in range(0, 400, 20))
    quotes = [
        " ".join(item_words[100:150]),
        " ".join(item_words[100:149]),
        " x ".join(fragments),
    ]
    quotes += [" ".join(item_words[100:120]), " ".join(item_words[100:119])]
    docs_df = make_documents(spark, enumerate(f"x {quote} x" for quote in quotes))
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark(spark, [(7, " ".join(item_words))])
    )
    assert sorted(matches_df.select("doc_id", "coverage", "tiles").collect()) == [
        (0, 0.125, [(1, 100, 50)]),
        (1, 0.1225, [(1, 100, 49)]),
        (3, 0.05, [(1, 100, 20)]),
    ]


def test_flags_and_drops_verbatim_quote_just_under_half_coverage(spark):
    item = generate_prose(1, 59)
    quote = " ".join(item.split()[10:39])
    docs_df = make_documents(
        spark,
        [
            (1, f"{generate_prose(2, 30)} {quote} {generate_prose(3, 30)}"),
            (2, generate_prose(4, 90)),
        ],
    )
    benchmark_df = make_benchmark(spark, [(7, item)])
    flagged_df = flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "coverage"
    )
    assert sorted(flagged_df.collect()) == [(1, True, 29 / 59), (2, False, 0)]
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [2]


@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_join_finds_all_matches_despite_boilerplate(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    boilerplate = "which of these is true"

    def generate_text(size):
        return " ".join(
            rng.choices(["a", "b", "c", boilerplate], weights=[6, 6, 6, 1], k=size)
        )

    items = [
        (i, f"{boilerplate} {generate_text(rng.randint(1, 12))}") for i in range(12)
    ]
    rows = [(i, generate_text(rng.randint(0, 20))) for i in range(30)]
    match_settings = MatchSettings(
        min_match=3, min_coverage=0.6, min_covered=5, template_items=2
    )
    expected = set()
    for doc_id, doc in rows:
        for item_id, item in items:
            pattern = re.findall(r"\w+", item)
            tiles = reference_tiles(re.findall(r"\w+", doc), pattern, 3)
            if sum(tile[2] for tile in tiles) >= max(
                math.ceil(len(pattern) * 3 / 5), 5
            ):
                expected.add((doc_id, item_id, tuple(tiles)))
    matches = find_benchmark_matches(
        make_documents(spark, rows), make_benchmark(spark, items), match_settings
    ).collect()
    assert len(matches) == len(expected) > 20
    assert {
        (r.doc_id, r.item_id, tuple(map(tuple, r.tiles))) for r in matches
    } == expected


def test_handles_edge_case_documents_and_benchmark_items(large_data_spark):
    duplicate_text = generate_prose(9008, 33)
    null_id_text = generate_prose(9011, 33)
    items = [
        (2, duplicate_text),
        (1, duplicate_text),
        (1, duplicate_text),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    items = with_colliding_columns(make_benchmark(large_data_spark, items))
    docs_df = with_colliding_columns(make_documents(large_data_spark, edge_case_rows()))
    flagged = flag_contaminated(docs_df, items).collect()
    assert len(flagged) == len(edge_case_rows())
    matches = [
        (row.doc_id, row.item_id, row.n_items) for row in flagged if row.contaminated
    ]
    assert sorted(matches, key=str) == [(9008, 1, 1), (9008, 1, 1), (None, None, 1)]
    clean_df = drop_contaminated(docs_df, items)
    assert (clean_df.dtypes, clean_df.count()) == (
        docs_df.dtypes,
        len(edge_case_rows()) - 3,
    )


def test_empty_inputs_flag_nothing(spark):
    rows = [(1, generate_prose(1, 30))]
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, rows), make_benchmark(spark, [])
        ).count()
        == 1
    )

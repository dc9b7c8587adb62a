import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadyield.llm.block_product import BlockProduct
from leadyield.llm.incidence import JaccardSimilarity, count_overlaps
from leadyield.llm.near_duplicates import drop_near_duplicates, jaccard_components
from leadyield.llm.words import RaggedArray, mix_bits
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_colliding_columns,
    words_of,
)
from tests.support.compare import assert_same_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = words_of((text or "").translate(LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def all_pairs_components(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    adjacency = [
        {j for j, b in enumerate(shingle_sets) if is_similar(a, b)} - {i}
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[j] for j in frontier)) - visited
        member_ids = {rows[j][0] for j in visited} - {None}
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            adjacency[i]
        )


def make_near_duplicate_clusters():
    """Build chain and star clusters of edited copies near the Jaccard thresholds, some sharing boilerplate."""
    rng, texts = random.Random(0), []
    for cluster_id, n_words in enumerate(
        [1, 2, 3, 6, 11, 18, 34, 35, 66, 70, 130, 260]
    ):
        members = [
            (
                generate_prose(0, 25 * (cluster_id % 2))
                + " "
                + generate_prose(cluster_id + 1, n_words)
            ).split()
        ]
        for _ in range(60 if n_words == 130 else 14):
            words = list(rng.choice(members))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 2)] = generate_prose(
                rng.random(), rng.randint(0, 2)
            ).split()
            members.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in members]
    texts += [texts[-1].upper(), "É é", "é é"]
    return list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))


def make_ragged(sets):
    rows = [np.sort(mix_bits(np.array(list(row), np.int64))) for row in sets]
    return RaggedArray.of(np.concatenate(rows), list(map(len, rows)))


@pytest.mark.parametrize("columns", [30, 20_000])
def test_counts_overlaps_for_dense_and_sparse_inputs(columns):
    rng = random.Random(0)
    sets = [set(rng.choices(range(columns), k=rng.randint(0, 200))) for _ in range(150)]
    overlaps = count_overlaps(make_ragged(sets[:90]), make_ragged(sets[70:]))
    assert overlaps.tolist() == [[len(a & b) for b in sets[70:]] for a in sets[:90]]


@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 80, 90, 100]),
    st.integers(0, 99),
)
@settings(max_examples=1500)
def test_sets_at_similarity_threshold_share_stripe_key(
    n_shared, split_ratio, percent, seed
):
    n_different = n_shared * 100 // percent - n_shared
    union = range(1000 * seed, 1000 * seed + n_shared + n_different)
    n_left_only = round(split_ratio * n_different)
    sets = make_ragged([union[: n_shared + n_left_only], union[n_left_only:]])
    keys = JaccardSimilarity(percent=percent).stripe_keys(sets, sets.values % 3 > 0)
    assert set(keys[0]) & set(keys[1])


@pytest.mark.parametrize(
    ("session", "similarity", "count_links", "tile_rows"),
    [
        ("spark", JaccardSimilarity(), True, 1024),
        ("spark", JaccardSimilarity(), False, 5),
        ("large_data_spark", JaccardSimilarity(3, 90), True, 6),
        ("large_data_spark", JaccardSimilarity(3, 90), False, 6),
    ],
)
def test_components_and_link_counts_match_all_pairs_reference(
    request, session, similarity, count_links, tile_rows
):
    rows = [
        *make_near_duplicate_clusters(),
        *edge_case_rows(),
        (None, generate_prose(9010, 60)),
        (9002, ""),
    ]
    docs_df = with_colliding_columns(
        make_documents(request.getfixturevalue(session), rows)
    )
    expected = list(all_pairs_components(rows, similarity))
    assert 40 < len({component for _, _, component, _ in expected}) < len(rows) - 80
    components_df = jaccard_components(docs_df, similarity, count_links, tile_rows)
    assert_same_rows(
        components_df, (row if count_links else row[:3] for row in expected)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def multiply_spy(product, tile_pairs):
        row_counts.append(tile_pairs.count())
        return original_multiply(product, tile_pairs)

    row_counts = []
    original_multiply = BlockProduct._multiply
    monkeypatch.setattr(BlockProduct, "_multiply", multiply_spy)
    words = generate_prose(1, 100).split()
    edited_texts = (
        " ".join([*words[: n % 100], f"edit{n}", *words[n % 100 + 1 :]])
        for n in range(3000)
    )
    docs_df = make_documents(spark, enumerate([*edited_texts, " ".join(words)]))
    components_df = jaccard_components(docs_df, JaccardSimilarity(3, 90), tile_rows=64)
    assert components_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(row_counts) < 5 * 3000


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose(1, 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (5, text.upper()),
    ]
    rows += [
        (8, None),
        (9, ""),
        (9, ""),
        (None, generate_prose(2, 50)),
        (10, generate_prose(3, 50)),
    ]
    docs_df = with_colliding_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], *rows[5:7], *rows[8:]]
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents(spark, [])).collect() == []

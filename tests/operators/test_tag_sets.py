"""Tests for frequent itemset mining against a brute-force enumeration of all subsets."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from leadyield.operators.itemsets import find_frequent_itemsets
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

SESSION_FIXTURES = ["spark", "large_data_spark"]


@pytest.mark.parametrize("session", SESSION_FIXTURES)
def test_frequent_itemsets_and_sums_match_brute_force(request, session):
    rng = Random(5)
    baskets = [
        (sorted(rng.sample("abcdef", n % 6)), 1 + n % 3, n % 2) for n in range(40)
    ]
    support, wins = Counter(), Counter()
    for tags, lead_count, win_count in baskets:
        for itemset in (
            c for size in range(len(tags)) for c in combinations(tags, size + 1)
        ):
            support[itemset] += lead_count
            wins[itemset] += win_count
    expected = [
        (",".join(items), len(items), n, wins[items])
        for items, n in support.items()
        if n >= 8
    ]
    schema = "tags array<string>, leads long, wins long"
    baskets_df = create_df(request.getfixturevalue(session), schema, baskets)
    assert max(size for _, size, *_ in expected) >= 4
    assert_same_rows(
        find_frequent_itemsets(baskets_df, "leads", 8, also_sum=["wins"]), expected
    )


def table(spark, tag_sets):
    return create_df(
        spark, "id int, tags array<string>", list(enumerate(map(sorted, tag_sets)))
    )

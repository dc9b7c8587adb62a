from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from leadyield.operators.ordered import OrderedGroups, lead, group_sum, lag, running_sum
from leadyield.operators.rows import last_per_group, repeat_rows, top_n_per_group
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df


def events(spark):
    rng = Random(3)
    keys = ["hot"] * 60 + [None] * 30 + ["small"] * 3 + ["single"]
    rng.shuffle(keys)
    rows = [(key, time, rng.randrange(-5, 9)) for time, key in enumerate(keys)]
    return create_df(spark, "key string, time int, value int", rows)


def apply_block_functions(groups):
    value = col("value")
    return groups.with_columns(
        before=lag(value),
        after=lead(value),
        so_far=running_sum(value),
        total=group_sum(value),
    )


def apply_native_windows(df):
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("time")
    window_columns = [
        function("value").over(ordered_window) for function in (F.lag, F.lead, F.sum)
    ]
    return df.select("*", *window_columns, F.sum("value").over(group_window))


@pytest.mark.parametrize(
    ("session", "has_cuts"), [("spark", False), ("large_data_spark", True)]
)
def test_block_functions_match_native_windows(request, session, has_cuts):
    df = events(request.getfixturevalue(session))
    groups = OrderedGroups.of(df, ["key"], ["time"])
    assert groups.has_cuts == has_cuts
    assert_same_rows(apply_block_functions(groups).rows, apply_native_windows(df))


def test_lag_and_lead_skip_blocks_emptied_by_filter(large_data_spark):
    df = events(large_data_spark).where("key = 'hot'")
    predicate = ~col("time").between(8, 85)
    groups = OrderedGroups.of(df, ["key"], ["time"]).where(predicate)
    assert_same_rows(
        apply_block_functions(groups).rows, apply_native_windows(df.where(predicate))
    )


def test_last_per_group_returns_entire_row_including_nulls(spark):
    rows = [("a", 2, None), ("a", 1, "old"), (None, 1, "only")]
    notes_df = create_df(spark, "key string, time int, note string", rows)
    assert_same_rows(
        last_per_group(notes_df, ["key"], ["time"]), [("a", 2, None), (None, 1, "only")]
    )


def test_top_n_per_group_assigns_ranks(spark):
    df = create_df(
        spark, "key string, value int", [("a", 1), ("a", 3), ("a", 2), ("b", 0)]
    )
    ranked_df = top_n_per_group(df, ["key"], [desc("value")], size=2, rank="place")
    assert_same_rows(ranked_df, [("a", 3, 1), ("a", 2, 2), ("b", 0, 1)])


def test_repeat_rows_numbers_copies_consecutively_across_chunks(spark):
    repeated_df = repeat_rows(
        create_df(spark, "copies long", [(0,), (1,), (20_001,)]), "copies"
    )
    aggregates = [
        count("*"),
        count_distinct("copy_no"),
        F.min("copy_no"),
        F.max("copy_no"),
    ]
    assert_same_rows(
        repeated_df.groupBy("copies").agg(*aggregates),
        [(n, n, n, 1, n) for n in (1, 20_001)],
    )

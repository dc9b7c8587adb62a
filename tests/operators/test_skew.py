import pytest
from pyspark.sql.functions import col, spark_partition_id

from leadyield.operators.skew import (
    ROWS_PER_SALT_BUCKET_SETTING,
    fits_broadcast,
    find_hot_keys,
    skew_join,
    exclude_existing_keys,
)
from tests.support.compare import assert_same_rows
from tests.support.sessions import LARGE_DATA_SETTINGS, create_isolated_session
from tests.support.tables import create_df

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]
# Row counts per join key, as (left, right).
KEY_COUNTS = {
    "hot left": (40, 1),
    "hot right": (2, 40),
    "hot twice": (20, 20),
    "hot alone": (20, 0),
    "plain": (2, 2),
    "left only": (1, 0),
    "right only": (0, 9),
    None: (20, 20),
}


def create_join_inputs(spark):
    def create_side(side_index, value_column):
        rows = [
            (key, n % 3)
            for key, counts in KEY_COUNTS.items()
            for n in range(counts[side_index])
        ]
        return create_df(spark, f"key string, {value_column} int", rows)

    return create_side(0, "left_value"), create_side(1, "right_value")


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_skew_join_matches_native_join(request, session, how):
    left_df, right_df = create_join_inputs(request.getfixturevalue(session))
    joined_df = skew_join(left_df, right_df, "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_with_unique_right_matches_native_join(large_data_spark, how):
    left_df, right_df = create_join_inputs(large_data_spark)
    lookup_df = right_df.groupBy("key").count()
    joined_df = skew_join(left_df, lookup_df, "key", how, unique_right=True)
    assert_same_rows(joined_df, left_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("session", ["spark", "large_data_spark"])
def test_exclude_existing_keys_matches_anti_join(request, session):
    batch_df, existing_df = create_join_inputs(request.getfixturevalue(session))
    assert_same_rows(
        exclude_existing_keys(batch_df, existing_df, "key"),
        batch_df.join(existing_df, "key", "left_anti"),
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_identical_hot_key_rows_are_distributed_across_partitions(spark, hot_side):
    salting_settings = {
        "spark.sql.shuffle.partitions": "16",
        ROWS_PER_SALT_BUCKET_SETTING: "100",
    }
    session = create_isolated_session(spark, LARGE_DATA_SETTINGS | salting_settings)
    input_dfs = [session.range(9000), session.range(9000)]
    input_dfs[hot_side] = session.range(9000, numPartitions=30).selectExpr(
        "id * sign(id % 3) AS id"
    )
    joined_df = skew_join(
        *(df.select(col("id").cast("long")) for df in input_dfs), "id"
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 9000
    assert max(row["count"] for row in partition_counts) < 1200


def test_salt_bucket_count_scales_with_hot_key_frequency(large_data_spark):
    left_df, _ = create_join_inputs(large_data_spark)
    bucket_counts = dict(find_hot_keys(left_df, ["key"]).collect())
    assert bucket_counts == {"hot left": 10, "hot twice": 5, "hot alone": 5, None: 5}


def test_only_small_tables_fit_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**12))


@pytest.mark.parametrize("key", ["0L", "CAST(NULL AS BIGINT)"])
def test_hot_key_in_single_input_partition_is_redistributed(spark, key):
    salting_settings = {
        "spark.sql.shuffle.partitions": "16",
        ROWS_PER_SALT_BUCKET_SETTING: "100",
    }
    session = create_isolated_session(spark, LARGE_DATA_SETTINGS | salting_settings)
    left_df = session.range(9000, numPartitions=1).selectExpr(
        f"if(id > 0, {key}, 1) AS key", "id"
    )
    joined_df = skew_join(
        left_df, session.range(50).selectExpr("id AS key", "id AS twin"), "key", "left"
    )
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1800

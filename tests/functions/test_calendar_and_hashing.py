from datetime import date

import pytest
from pyspark.sql.functions import col

from leadyield.functions.calendar import in_months, ceil_to_day, seconds_between
from leadyield.functions.hashing import multiset_hash, row_digest, row_hash
from leadyield.terms import Period
from tests.support.sessions import create_isolated_session
from tests.support.tables import parse_timestamp, create_df


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    timestamps = [
        (parse_timestamp("2024-03-09"),),
        (parse_timestamp("2024-03-09 00:00:00.000001"),),
    ]
    days = create_df(spark, "moment timestamp_ntz", timestamps).select(
        ceil_to_day("moment")
    )
    assert days.collect() == [(date(2024, 3, 9),), (date(2024, 3, 10),)]


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    new_york_spark = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    midnights = (parse_timestamp("2024-03-10"), parse_timestamp("2024-03-11"))
    df = create_df(new_york_spark, "a timestamp_ntz, b timestamp_ntz", [midnights])
    assert df.select(seconds_between(col("a"), col("b"))).first()[0] == 24 * 3600


@pytest.mark.parametrize(
    "chosen", [[], [None], [date(124, 1, 1)], [date(2024, 1, 1), None]]
)
def test_in_months_filter_is_null_safe(spark, chosen):
    df = create_df(
        spark, "month date", [(date(124, 1, 1),), (date(2024, 1, 1),), (None,)]
    )
    assert [
        row.month for row in df.where(in_months("month", chosen)).collect()
    ] == chosen


def test_period_parse_includes_last_month():
    assert Period.parse("2024-02:2024-12") == Period(date(2024, 2, 1), date(2025, 1, 1))
    with pytest.raises(ValueError, match="must end after it starts"):
        Period.parse("2024-06:2024-01")


@pytest.mark.parametrize("fingerprint", [row_hash, row_digest])
def test_near_duplicate_rows_have_distinct_hashes(spark, fingerprint):
    rows = [
        ("x", None, None),
        (None, "x", None),
        ("x", "", None),
        ("x", None, parse_timestamp("2024-01-01")),
        ("x", None, parse_timestamp("2024-01-01 00:00:00.000001")),
    ]
    df = create_df(spark, "a string, b string, c timestamp_ntz", rows * 2)
    assert df.select(fingerprint(df.columns)).distinct().count() == len(rows)


def test_multiset_hash_ignores_order_but_not_duplicates(spark):
    def compute_hash(letters):
        return (
            create_df(spark, "a string", list(letters))
            .agg(multiset_hash(["a"]))
            .first()[0]
        )

    assert compute_hash("xy") == compute_hash("yx") != compute_hash("xyyy")

"""Tests for row-level cleaning, list, attribution and segment operators. All data is synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException

from leadyield.operators import attribution, cleaning, lists, segments
from leadyield.terms import Pricing
from tests.support.tables import parse_timestamp, create_df


def collect_column(df, column):
    return [row[column] for row in df.collect()]


def test_trims_only_spaces_and_only_in_specified_columns(spark):
    raw_df = create_df(spark, "id string, status string", [(" \tL1\u00a0 ", " New ")])
    cleaned_df = cleaning.standardize_columns(
        raw_df, trim=["id"], rename={"id": "lead_id"}
    )
    assert cleaned_df.first().asDict() == {"lead_id": "\tL1\u00a0", "status": " New "}


@pytest.mark.parametrize(
    "clean", [cleaning.repair_dates, cleaning.clean_amounts, cleaning.normalize_months]
)
def test_strict_cleaning_rejects_unparseable_text_but_allows_null(spark, clean):
    raw_df = create_df(spark, "value string", [(None,), ("soon",)])
    assert collect_column(clean(raw_df, ["value"]), "value") == [None, None]
    assert collect_column(clean(raw_df.limit(1), ["value"], strict=True), "value") == [
        None
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable value in value: soon"):
        clean(raw_df, ["value"], strict=True).collect()


def test_explode_list_splits_on_every_comma(spark):
    rows = [("null", None), ("empty", "[]"), ("two", "['Fish, Chips']")]
    items_df = lists.explode_list(
        create_df(spark, "id string, list string", rows), "id", "list", "item"
    )
    assert items_df.drop("piece").collect() == [
        ("empty", None),
        ("two", "Fish"),
        ("two", "Chips"),
    ]


def test_surrogate_key_hashes_id_and_raw_list_item(spark):
    raw_items_df = create_df(
        spark, "id string, piece string", [("L1", " 'Café']"), (None, "'A'")]
    )
    keys = collect_column(
        lists.add_surrogate_key(raw_items_df, "id", "piece", "key"), "key"
    )
    assert keys == [sha256("L1'Café']".encode()).hexdigest(), None]


@pytest.mark.parametrize(
    ("clean_items", "counts"), [(False, [None, 1, 2]), (True, [None, 0, 1])]
)
def test_list_counts_respect_clean_items_option(spark, clean_items, counts):
    df = create_df(spark, "list string", [(None,), ("[]",), ("['A', 'A']",)])
    assert (
        collect_column(lists.count_list_items(df, {"list": "n"}, clean_items), "n")
        == counts
    )


@pytest.mark.parametrize(
    ("skip_nulls", "call_only"), [(False, None), (True, date(2024, 2, 1))]
)
def test_attribution_uses_form_submission_and_falls_back_to_first_touch(
    spark, skip_nulls, call_only
):
    call_ts = parse_timestamp("2024-02-02 09:00")
    text_ts = parse_timestamp("2024-01-31 23:59")
    leads_df = create_df(
        spark,
        "form_submission_date date, first_sales_call_ts timestamp_ntz, "
        "first_text_sent_ts timestamp_ntz",
        [
            (date(2024, 3, 9), call_ts, text_ts),
            (None, call_ts, text_ts),
            (None, call_ts, None),
        ],
    )
    first_touch_df = attribution.add_first_touch(
        attribution.attribute_channel(leads_df), skip_nulls=skip_nulls
    )
    attributed_df = attribution.assign_sourced_month(first_touch_df)
    assert attributed_df.select("sales_channel", "sourced_month").collect() == [
        ("Inbound", date(2024, 3, 1)),
        ("Outbound", date(2024, 1, 1)),
        ("Outbound", call_only),
    ]


def test_activity_score_treats_null_counts_as_zero(spark):
    leads_df = create_df(
        spark, "calls long, texts long", [(2, 3), (2, None), (None, None)]
    )
    scored_df = attribution.score_activity(leads_df, ["calls", "texts"])
    assert collect_column(scored_df, "activity_score") == [5, 2, 0]


@pytest.mark.parametrize(
    ("unknown_label", "unknown"), [(None, "100+"), ("Unknown", "Unknown")]
)
def test_location_bands_have_inclusive_upper_bounds(spark, unknown_label, unknown):
    expected = {
        1: "1",
        2: "1-5",
        5: "1-5",
        6: "5-20",
        20: "5-20",
        21: "20-100",
        100: "20-100",
    }
    expected |= {101: "100+", 0: unknown, -3: unknown, None: unknown}
    df = create_df(spark, "n long", [(n,) for n in expected])
    segmented_df = segments.segment_by_range(
        df, "n", "band", unknown_label=unknown_label
    )
    assert dict(segmented_df.collect()) == expected


def test_counts_map_to_three_segments(spark):
    df = create_df(spark, "n int", [(None,), (0,), (1,), (2,)])
    segmented_df = segments.segment_by_count(df, {"n": "segment"})
    assert collect_column(segmented_df, "segment") == ["None", "None", "1", ">1"]


def test_account_value_is_exact_with_default_and_custom_pricing(spark):
    leads_df = create_df(
        spark, "predicted_sales_amount decimal(18,2)", [(Decimal("0.01"),), (None,)]
    )
    custom_pricing = Pricing(take_rate=Decimal("0.1"), monthly_fee=0, months=36)
    value_column = "annual_account_value"
    assert collect_column(segments.add_account_value(leads_df), value_column) == [
        Decimal("6000.006"),
        None,
    ]
    assert collect_column(
        segments.add_account_value(leads_df, pricing=custom_pricing), value_column
    ) == [Decimal("0.036"), None]

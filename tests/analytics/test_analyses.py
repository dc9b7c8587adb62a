"""Test the analyses and audits against invariants and hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from leadyield.analytics import (
    accounts,
    cohorts,
    comparisons,
    durations,
    sketches,
    touches,
    trends,
)
from leadyield.analytics.backtest import backtest_deal_forecast
from leadyield.analytics.forecast import open_deal_forecast
from leadyield.quality.feeds import feed_freshness, snapshot_feed_drift
from leadyield.quality.values import UnparseableValueError, quarantine_bad_values
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    parse_timestamp,
    make_change,
    make_lead,
    make_opportunity,
    write_source,
)


def test_account_rollup_counts_shared_deal_once(spark, tmp_path):
    leads = [
        make_lead("L1", "2024-01-05", "O1", predicted_sales="1000"),
        make_lead("L2", None, "O1", predicted_sales="5000"),
    ]
    deals = [make_opportunity("O1", "Closed Won", account_id="A1")]
    source = write_source(tmp_path, leads=leads, opportunities=deals)
    (account,) = accounts.account_rollup(spark, source).collect()
    assert account[:6] == ("A1", 2, 2, 1, 1, 9000)
    assert account.channel_mix == "Both"


def test_won_deal_accrues_revenue_for_twelve_months_after_close(spark, tmp_path):
    source = write_source(
        tmp_path,
        leads=[make_lead("L1", "2024-01-05", "O1", predicted_sales="10 000")],
        opportunities=[make_opportunity("O1", "Closed Won", close_date="2024-03-31")],
        expenses_advertising=[{"month": "Jan-24", "advertising": "3 000"}],
    )
    curve = sorted(cohorts.cohort_payback(spark, source).collect())
    assert [row.revenue_to_date / 1000 for row in curve] == [
        0,
        0,
        *range(13),
        *[12] * 9,
    ]
    assert [row.paid_back for row in curve].index(True) == 5


def test_survival_curve_censors_deals_open_at_cutoff(spark, tmp_path):
    deals = [
        make_opportunity(
            "O1",
            "Closed Won",
            created_date=parse_timestamp("2024-01-01"),
            close_date="2024-01-02",
        ),
        make_opportunity("O2", "Proposal", created_date=parse_timestamp("2024-01-08")),
        make_opportunity(
            "O3",
            "Closed Lost",
            created_date=parse_timestamp("2024-01-01"),
            close_date="2024-01-04",
        ),
        make_opportunity(
            "O4",
            "Closed Won",
            created_date=parse_timestamp("2024-01-01"),
            close_date="2024-02-01",
        ),
    ]
    source = write_source(tmp_path, opportunities=deals)
    curve = durations.time_to_close_survival(spark, source, as_of=date(2024, 1, 10))
    assert_same_rows(
        curve.select("duration_days", "at_risk", "still_open"),
        [(1, 4, 0.75), (2, 3, 0.75), (3, 2, 0.375), (9, 1, 0.375)],
    )


def test_breakdown_effects_sum_to_return_change(spark, sample_source):
    months = trends.return_change_breakdown(spark, sample_source).collect()
    assert len(months) > 12
    assert [sum(month[-4:]) for month in months] == approx(
        [float(m.return_change) for m in months]
    )


def test_each_attribution_model_allocates_full_won_value(spark, example_source):
    assert_same_rows(
        touches.touch_attribution(spark, example_source),
        [
            ("Inbound", "form", 2, 12000, 12000, 12000.0),
            ("Outbound", "text", 1, 7200, 0, 3600.0),
            ("Outbound", "call", 1, 0, 7200, 3600.0),
        ],
    )


def test_last_touch_attribution_credits_last_call_before_close(spark, tmp_path):
    def make_won_lead(deal_id, last_call, meeting=None):
        calls = {
            "first_sales_call_date": parse_timestamp("2024-01-06"),
            "last_sales_call_date": parse_timestamp(last_call),
        }
        other_touches = {
            "first_text_sent_date": parse_timestamp("2024-01-07"),
            "first_meeting_booked_date": meeting,
        }
        return make_lead(
            deal_id,
            "2024-01-05",
            deal_id,
            predicted_sales="0",
            **calls,
            **other_touches,
        )

    leads = [
        make_won_lead("on the day", "2024-01-20 18:00"),
        make_won_lead("too late", "2024-01-21", meeting=parse_timestamp("2024-01-22")),
        make_won_lead("before all", "2024-01-08"),
    ]
    close_dates = {
        "on the day": "2024-01-20",
        "too late": "2024-01-20",
        "before all": "2024-01-01",
    }
    deals = [
        make_opportunity(deal_id, "Closed Won", close_date=day)
        for deal_id, day in close_dates.items()
    ]
    source = write_source(tmp_path, leads=leads, opportunities=deals)
    assert_same_rows(
        touches.touch_attribution(spark, source).drop("sales_channel"),
        [
            ("form", 2, 12000, 0, 4000.0),
            ("call", 2, 0, 6000, 4000.0),
            ("text", 2, 0, 6000, 4000.0),
            ("none", 1, 6000, 6000, 6000.0),
        ],
    )


def test_forecast_counts_open_deal_shared_by_many_leads_once(spark, tmp_path):
    leads = [
        make_lead(f"L{n}", f"2024-0{1 + n % 2}-05", "O1", predicted_sales="0")
        for n in range(1000)
    ]
    leads[0]["predicted_sales"] = "10 000"
    stages = [
        ("A", "Proposal"),
        ("A", "Closed Won"),
        ("B", "Proposal"),
        ("B", "Closed Lost"),
    ]
    feed = [
        make_change(n, "2024-01-01", make_opportunity(*stage))
        for n, stage in enumerate(stages)
    ]
    deals = [make_opportunity("O1", "Proposal")]
    source = write_source(
        tmp_path, leads=leads, opportunities=deals, opportunity_changes=feed
    )
    forecast = open_deal_forecast(spark, source).orderBy("sourced_month")
    assert forecast["open_count", "expected_wins", "expected_ltv"].collect() == [
        (1, 0.5, 6000),
        (0, 0, 0),
    ]


def test_backtest_forecast_uses_only_changes_published_before_cutoff(spark, tmp_path):
    feed = [
        *(
            make_change(n, "2024-01-02", make_opportunity(deal_id, "Proposal"))
            for n, deal_id in enumerate("ABC")
        ),
        make_change(3, "2024-01-09", make_opportunity("A", "Closed Won")),
        make_change(
            4,
            "2024-01-09",
            make_opportunity("B", "Closed Lost"),
            published="2024-02-01",
        ),
        make_change(5, "2024-04-09", make_opportunity("C"), "delete"),
    ]
    assert_same_rows(
        backtest_deal_forecast(
            spark, write_source(tmp_path, opportunity_changes=feed * 2)
        ),
        [
            (date(2024, 2, 1), "Proposal", 2, 1.0, 2.0, 0, 1, 1, 0),
            (date(2024, 4, 1), "Proposal", 1, 0.5, 0.5, 0, 0, 1, 0),
        ],
    )


def test_call_time_confidence_bound_penalizes_small_samples(spark, tmp_path):
    def make_called_lead(called_at, connected):
        return make_lead(
            "L",
            first_sales_call_date=parse_timestamp(called_at),
            connected_with_decision_maker=connected,
        )

    busy_hour_leads = [make_called_lead("2024-01-01 09:30", n < 50) for n in range(100)]
    source = write_source(
        tmp_path, leads=[*busy_hour_leads, make_called_lead("2024-01-07 23:59", True)]
    )
    monday, sunday = sorted(
        touches.best_call_times(spark, source).drop("sales_channel").collect()
    )
    assert monday == approx((1, 9, 100, 50, 50, 40.38), abs=0.01)
    assert sunday == approx((7, 23, 1, 1, 100, 20.65), abs=0.01)


def test_feed_freshness_counts_duplicate_late_change_once(spark, tmp_path):
    on_time = make_change(
        1, "2024-10-02 08:00", make_lead("L1"), published="2024-10-02 09:00"
    )
    late = make_change(
        2, "2024-10-01 23:00", make_lead("L1"), "delete", published="2024-10-02 02:00"
    )
    freshness = feed_freshness(
        spark, write_source(tmp_path, lead_changes=[on_time, late, late])
    )
    assert freshness.collect() == [
        ("lead_changes", date(2024, 10, 2), 2, 3, 1, 1, 120, 180)
    ]


def test_segment_mix_drift_detects_month_skewed_to_small_leads(spark, tmp_path):
    sizes = {"2024-01-05": [1, 1], "2024-02-05": [1, 1, 3, 3, 3, 3]}
    leads = [
        make_lead("L", day, location_count=size) for day in sizes for size in sizes[day]
    ]
    drift = trends.segment_mix_drift(spark, write_source(tmp_path, leads=leads))
    size_drift = drift.where("dimension = 'location_count_segment'")
    expected = [(2, 0.5, "1", 0.5), (6, 1 / 6, "1-5", 1 / 6)]
    assert_same_rows(size_drift.select(size_drift.columns[-4:]), expected)


def test_bootstrap_resamples_duplicates_independently_of_each_other_and_partitioning(
    spark,
):
    def compute_interval(num_partitions):
        fact = spark.range(40_000, numPartitions=num_partitions).selectExpr(
            "'Inbound' AS sales_channel",
            "if(id % 2 = 0, 'Closed Won', NULL) AS stage_name",
            "2.0 AS annual_account_value",
            "1.0 AS total_cac",
        )
        return comparisons.bootstrap_return_rates(fact, ["sales_channel"]).first()[-2:]

    assert compute_interval(2) == compute_interval(7) == approx((-0.98, 0.98), abs=0.1)


def test_sketch_estimates_stay_within_tolerance_at_capacity(spark):
    leads = spark.range(300_000).selectExpr(
        "string(id % 150000) AS lead_id",
        "string(id % 90000) AS account_id",
        "'Inbound' AS sales_channel",
        "make_date(2024, 1 + int(id >= 60000), 1) AS sourced_month",
        "if(id % 150000 < 100000, 'M', NULL) AS marketplaces_used_json",
        "if(id % 150000 >= 70000, 'T', NULL) AS online_ordering_used_json",
        "CAST(id AS DECIMAL(24, 6)) AS total_cac",
    )
    reach = sorted(
        sketches.estimate_reach(sketches.build_reach_sketches(leads)).collect()
    )
    assert reach[0][2:] == approx((60_000, 60_000, 60_000, 60_000), rel=0.03)
    assert reach[1][2:] == approx((240_000, 150_000, 90_000, 90_000), rel=0.03)
    overlap = sketches.estimate_overlap(leads).first()
    assert overlap[2:] == approx((100_000, 80_000, 30_000), rel=0.04)
    february = max(sketches.estimate_quantiles(leads, ["total_cac"]).collect())
    assert february[3:] == approx(
        (240_000, 120_000, 180_000, 240_000, 288_000), abs=480
    )


def test_quantiles_preserve_values_beyond_double_precision(spark, tmp_path):
    source = write_source(
        tmp_path, leads=[make_lead("L1", predicted_sales="1234567890123456,78")]
    )
    quantiles = sketches.approx_cost_value_quantiles(spark, source)
    row = quantiles.where("measure = 'annual_account_value'").first()
    assert set(row[-4:]) == {Decimal("740740734080074.068")}


def test_snapshot_feed_drift_classifies_each_mismatch_type(spark, tmp_path):
    snapshot = [
        make_opportunity(deal_id, "Proposal")
        for deal_id in ("same", "moved", "deleted", "unsent")
    ]
    feed = [
        make_change(1, "2024-09-01", make_opportunity("same", "Proposal")),
        make_change(2, "2024-10-01", make_opportunity("same", "Closed Won")),
        make_change(
            3, "2024-09-01", make_opportunity("moved", "On Hold", account_id="A1")
        ),
        make_change(4, "2024-09-01", make_opportunity("deleted"), "delete"),
        make_change(5, "2024-09-01", make_opportunity("new", "Discovery")),
        make_change(6, "2024-09-01", make_opportunity("gone from both"), "delete"),
    ]
    source = write_source(tmp_path, opportunities=snapshot, opportunity_changes=feed)
    assert sorted(
        snapshot_feed_drift(spark, source).drop("last_changed_at").collect()
    ) == [
        ("deleted", "deleted_in_feed", None),
        ("moved", "differs", "stage_name,account_id"),
        ("new", "missing_from_snapshot", None),
        ("unsent", "missing_from_feed", None),
    ]


def test_strict_mode_quarantines_full_rows_before_raising(spark, warehouse, tmp_path):
    # The unparseable values are synthetic.
    leads = [
        make_lead("L1", "next week", predicted_sales="n/a", status="New"),
        make_lead("L2", "2024-01-05"),
    ]
    with pytest.raises(
        UnparseableValueError, match="leads.form_submission_date holds 'next week'"
    ):
        quarantine_bad_values(
            spark, write_source(tmp_path / "raw", leads=leads), warehouse, True
        )
    quarantined = warehouse.read("leads_quarantine").select(
        "lead_id", "status", "column_name"
    )
    invalid_columns = ("form_submission_date", "predicted_sales")
    assert_same_rows(quarantined, [("L1", "New", column) for column in invalid_columns])


def test_strict_mode_accepts_valid_tables(spark, example_source):
    assert quarantine_bad_values(spark, example_source, strict=True).isEmpty()

"""Tests for mart updates: merges, partition rebuilds, spend restatement and conflict resolution.

All rows, including the unparseable revision, are synthetic test data.
"""

from datetime import date

import pytest

from leadyield.analytics.trends import monthly_cac_trend
from leadyield.plans.bridges import BRIDGES
from leadyield.plans.conflicts import (
    deduplicated_channel_return,
    resolve_lead_conflicts,
    resolve_opportunity_conflicts,
)
from leadyield.plans.costs import allocate_advertising
from leadyield.plans.diffs import fact_refresh_diff
from leadyield.plans.fact import lead_opportunity_fact, get_or_build_fact
from leadyield.plans.incremental import (
    admit_exported_leads,
    refresh_changed_deals,
    refresh_changed_months,
    sync_lead_bridges,
)
from leadyield.plans.merges import merge_lead_changes, merge_opportunity_changes
from leadyield.plans.restatement import REJECTED_REVISIONS_TABLE, restate_expenses
from leadyield.plans.staging import LEADS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.example import build_example_tables
from tests.support.tables import (
    parse_timestamp,
    make_change,
    make_lead,
    make_opportunity,
    write_source,
)

# L2 moves from January to March with new marketplaces, July loses its only lead, and February is unchanged.
LEAD_CHANGES = [
    make_change(
        1, "2024-10-02", make_lead(" L2", "2024-03-05", marketplaces_used="['C']")
    ),
    make_change(2, "2024-10-03", make_lead("L7"), "delete"),
]


def make_revision(revision_id, revised_at, month, amount, cost_line="advertising"):
    metadata = {"revision_id": revision_id, "revised_at": parse_timestamp(revised_at)}
    return metadata | {"month": month, "cost_line": cost_line, "amount": amount}


def get_cac_by_lead(fact_df):
    return dict(fact_df.select("lead_id", "total_cac").collect())


@pytest.fixture
def source(tmp_path):
    revisions = [
        make_revision(1, "2024-10-05", "Jan-24", "3 000"),
        make_revision(2, "2024-10-06", "?", "1"),
    ]
    feeds = {"lead_changes": LEAD_CHANGES, "expense_revisions": revisions}
    return write_source(tmp_path / "raw", **build_example_tables(), **feeds)


def test_late_arriving_lead_change_does_not_overwrite_newer(
    spark, warehouse, source, tmp_path
):
    merged_df = merge_lead_changes(spark, source, warehouse)
    late_changes = [
        make_change(3, "2024-10-01", make_lead("L2")),
        make_change(4, "2024-10-01", make_lead("L7")),
    ]
    next_day_source = write_source(tmp_path / "next_day", lead_changes=late_changes)
    assert_same_rows(merge_lead_changes(spark, next_day_source, warehouse), merged_df)
    assert_same_rows(merge_lead_changes(spark, source, warehouse), merged_df)


@pytest.mark.parametrize("cut", [date(2020, 1, 1), date(2024, 10, 1), date(2030, 1, 1)])
def test_opportunity_merge_is_independent_of_batch_cutoff(
    spark, warehouse, tmp_path, cut
):
    feed = [
        make_change(1, "2024-09-02", make_opportunity("O1", "Proposal")),
        make_change(
            2, "2024-09-01", make_opportunity("O1", "Discovery"), published="2024-10-15"
        ),
        make_change(4, "2024-09-02", make_opportunity("O2"), "delete"),
        make_change(
            3, "2024-09-02", make_opportunity("O2", "Discovery"), published="2024-10-15"
        ),
    ]
    opportunities = [
        make_opportunity(opportunity_id, "On Hold")
        for opportunity_id in ("O1", "O2", "O3")
    ]
    source = write_source(
        tmp_path / "raw", opportunities=opportunities, opportunity_changes=feed
    )
    for _ in range(2):
        merged_df = merge_opportunity_changes(spark, source, warehouse, cut)
        actual_df = merged_df.select("opportunity_id", "stage_name", "last_change_id")
        assert_same_rows(actual_df, [("O1", "Proposal", 1), ("O3", "On Hold", None)])


def test_month_refresh_rewrites_only_affected_partitions(spark, warehouse, source):
    before_df = get_or_build_fact(warehouse, source)
    after_df = refresh_changed_months(spark, source, warehouse)
    unchanged_partitions = {
        file.split("/")[-2]
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    }
    assert unchanged_partitions == {
        "sourced_month=2024-02-01",
        "sourced_month=__HIVE_DEFAULT_PARTITION__",
    }
    assert_matches_sql(after_df, source, "refresh_changed_months")
    assert_same_rows(refresh_changed_months(spark, source, warehouse), after_df)


def test_month_refresh_interrupted_after_merge_can_be_retried(spark, warehouse, source):
    get_or_build_fact(warehouse, source)
    merge_lead_changes(spark, source, warehouse)
    fact_df = refresh_changed_months(spark, source, warehouse)
    assert_matches_sql(fact_df, source, "refresh_changed_months")


def test_opportunity_change_rewrites_only_linked_lead_partition(
    spark, warehouse, tmp_path
):
    feed = [make_change(1, "2024-10-02", make_opportunity("O9", "Closed Won"))]
    source = write_source(
        tmp_path / "raw", **build_example_tables(), opportunity_changes=feed
    )
    old_files = set(get_or_build_fact(warehouse, source).inputFiles())
    changed_df = refresh_changed_deals(spark, source, warehouse).where(
        "wins_after != wins_before"
    )
    assert changed_df.collect() == [("Inbound", date(2024, 7, 1), 0, 1, 0, 0)]
    (new_file,) = set(get_or_build_fact(warehouse, source).inputFiles()) - old_files
    assert "sourced_month=2024-07-01" in new_file


def test_export_load_is_insert_only_and_idempotent(spark, warehouse, source, tmp_path):
    refresh_changed_months(spark, source, warehouse)
    exported_leads = [
        ("L1", "02"),
        ("L7", "02"),
        (" ", "02"),
        ("L8", "05"),
        ("L8 ", "02"),
    ]
    lines = [
        {
            "line_id": line_id,
            "file_name": "a.csv",
            "line_text": f"{lead_id},,2024-{month}-20" + "," * 16,
        }
        for line_id, (lead_id, month) in enumerate(exported_leads)
    ]
    next_day_source = write_source(
        tmp_path / "next_day", **build_example_tables(), lead_export_lines=lines
    )
    for expected_changes in ([("Inbound", date(2024, 2, 1), 1, 2)], []):
        monthly_counts_df = admit_exported_leads(spark, next_day_source, warehouse)
        assert (
            monthly_counts_df.where("rows_after != rows_before").collect()
            == expected_changes
        )
    cac_by_lead = get_cac_by_lead(get_or_build_fact(warehouse, source))
    assert cac_by_lead["L3"] == cac_by_lead["L8"] == 300


def test_bridge_sync_matches_full_rebuild(spark, warehouse, source):
    deltas_df = sync_lead_bridges(spark, source, warehouse).select(
        "lead_id", "item", "row_delta"
    )
    assert_same_rows(deltas_df, [("L2", None, -1), ("L2", "C", 1)])
    assert sync_lead_bridges(spark, source, warehouse).isEmpty()
    for bridge in BRIDGES:
        assert_same_rows(
            warehouse.read(bridge.name), bridge.build(warehouse.read(LEADS.name))
        )


def test_diff_distinguishes_edits_from_cost_reallocations(spark, source):
    change_kinds = dict(
        fact_refresh_diff(spark, source).select("lead_id", "change_kind").collect()
    )
    assert change_kinds == {"L1": "recosted", "L2": "edited", "L7": "removed"}


def test_restated_spend_persists_until_expenses_are_restaged(spark, warehouse, source):
    changed_df = restate_expenses(spark, source, warehouse).where("cac_change != 0")
    assert changed_df.collect() == [("Inbound", date(2024, 1, 1), 2, 1400, 3400, 2000)]
    assert warehouse.read(REJECTED_REVISIONS_TABLE).first().reason == "unreadable_month"
    assert (
        get_cac_by_lead(refresh_changed_months(spark, source, warehouse))["L1"] == 3400
    )
    assert get_cac_by_lead(lead_opportunity_fact(spark, source, warehouse))["L1"] == 800


def test_late_arriving_older_revision_is_ignored(spark, warehouse, source, tmp_path):
    restate_expenses(spark, source, warehouse)
    stale_revisions = [make_revision(9, "2024-10-04", "Jan-24", "5")]
    next_day_source = write_source(
        tmp_path / "next_day",
        **build_example_tables(),
        expense_revisions=stale_revisions,
    )
    assert (
        restate_expenses(spark, next_day_source, warehouse)
        .where("cac_change != 0")
        .isEmpty()
    )


def test_mart_source_reflects_changes_and_revisions(spark, warehouse, source):
    lead_opportunity_fact(spark, source, warehouse)
    restate_expenses(spark, source, warehouse)
    refresh_changed_months(spark, source, warehouse)
    mart_source = f"mart:{warehouse.root.location}"
    trend_df = monthly_cac_trend(spark, mart_source)
    assert all("/f_lead_opportunity/" in file for file in trend_df.inputFiles())
    assert min(trend_df.collect())[:5] == ("Inbound", date(2024, 1, 1), 1, 1, 3400)
    assert min(allocate_advertising(spark, mart_source).collect()) == (
        "L1",
        date(2024, 1, 1),
        1,
        3000,
    )


def test_outdated_opportunity_versions_are_quarantined_intact(
    spark, warehouse, tmp_path
):
    opportunities = [
        make_opportunity(
            "O1", "Discovery", last_sales_call_date_time=parse_timestamp("2024-02-01")
        ),
        make_opportunity("O1", "Proposal", account_id="A1", close_date="2024-05-01"),
        make_opportunity(None, "On Hold"),
    ]
    source = write_source(tmp_path / "raw", opportunities=opportunities * 2)
    (resolved_row,) = resolve_opportunity_conflicts(spark, source, warehouse).collect()
    assert (
        resolved_row.stage_name,
        resolved_row.account_id,
        resolved_row.version_count,
    ) == ("Discovery", None, 2)
    quarantined_df = warehouse.read("opportunities_set_aside").select(
        "stage_name", "account_id", "reason"
    )
    assert_same_rows(
        quarantined_df, [("Proposal", "A1", "outdated"), ("On Hold", None, "no_id")]
    )


def test_exact_duplicate_leads_are_counted_but_not_quarantined(
    spark, warehouse, tmp_path
):
    latest_lead = make_lead(
        "L1", status="Converted", last_sales_activity_date=parse_timestamp("2024-02-01")
    )
    source = write_source(
        tmp_path / "raw",
        leads=[latest_lead, make_lead("L1", status="New"), latest_lead],
    )
    (resolved_row,) = resolve_lead_conflicts(spark, source, warehouse).collect()
    assert (resolved_row.status, resolved_row.version_count) == ("Converted", 3)
    assert warehouse.read("leads_set_aside")["status", "reason"].collect() == [
        ("New", "outdated")
    ]


def test_leads_with_blank_ids_are_not_deduplicated(spark, warehouse, tmp_path):
    leads = [make_lead(lead_id, "2024-01-05") for lead_id in ("", " ", None)]
    source = write_source(
        tmp_path / "raw",
        leads=leads + [make_lead("L1", "2024-01-05", "O1", predicted_sales="0")] * 2,
        opportunities=[
            make_opportunity("O1", "Closed Won", close_date="2024-02-01"),
            make_opportunity("O1"),
        ],
        expenses_advertising=[{"month": "Jan-24", "advertising": "1 000"}],
    )
    report_df = deduplicated_channel_return(spark, source)
    metrics_df = report_df.select(
        "lead_total_count", "won_count", "total_cac", "total_return"
    )
    assert metrics_df.collect() == [(4, 1, 1000, 5000)]
    assert resolve_lead_conflicts(spark, source, warehouse).count() == 1
    assert (
        warehouse.read("leads_set_aside").select("reason").collect() == [("no_id",)] * 3
    )

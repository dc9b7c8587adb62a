"""Sequential jobs on a shared mart: each must leave it consistent or fail before writing."""

from datetime import date
from pathlib import Path

import pytest

from leadyield.plans import incremental, merges
from leadyield.plans.bridges import BRIDGES
from leadyield.plans.conflicts import resolve_opportunity_conflicts
from leadyield.plans.fact import build_current_fact
from leadyield.plans.loading import LOADED_LEADS_TABLE
from leadyield.plans.refresh import MART_TABLES, build_mart
from leadyield.plans.reports import channel_return
from leadyield.plans.restatement import restate_expenses
from leadyield.plans.staging import LEADS, OPPORTUNITIES, stage_leads
from leadyield.plans.update import apply_feeds, update_mart
from leadyield.sources.warehouse import Warehouse
from leadyield.streaming import ingest
from leadyield.terms import FACT_TABLE
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.example import build_example_tables
from tests.support.tables import (
    parse_timestamp,
    make_change,
    make_lead,
    make_opportunity,
    write_source,
)

FEEDS = {
    "lead_changes": [
        make_change(
            1, "2024-10-02", make_lead("L2", "2024-03-05", marketplaces_used="['C']")
        ),
        make_change(
            2, "2024-10-20", make_lead("L2", "2024-04-05", cuisine_types="['Deli']")
        ),
        make_change(3, "2024-10-21", make_lead("L7"), "delete"),
    ],
    "opportunity_changes": [
        make_change(1, "2024-10-02", make_opportunity("O5", "Closed Won"))
    ],
    "expense_revisions": [
        {
            "revision_id": 1,
            "revised_at": parse_timestamp("2024-10-05"),
            "month": "Jan-24",
        }
        | {"cost_line": "advertising", "amount": "3 000"}
    ],
    "lead_export_lines": [
        {
            "line_id": 1,
            "file_name": "a.csv",
            "line_text": "L8,,2024-02-20" + "," * 13 + "['X'],,,",
        }
    ],
}


@pytest.fixture
def source(tmp_path):
    return write_source(tmp_path / "raw", **build_example_tables(), **FEEDS)


def list_data_files(warehouse):
    return set(Path(warehouse.root.location.removeprefix("file:")).rglob("*.parquet"))


def assert_tables_consistent(warehouse, source):
    assert_same_rows(warehouse.read(FACT_TABLE), build_current_fact(warehouse, source))
    for bridge in BRIDGES:
        assert_same_rows(
            warehouse.read(bridge.name), bridge.build(warehouse.read(LEADS.name))
        )


def test_mart_stays_consistent_across_batch_and_streaming_jobs(
    spark, warehouse, source, tmp_path
):
    build_mart(warehouse, source)
    dtypes_by_table = {table: warehouse.read(table).dtypes for table in MART_TABLES}
    for merge_job in (merges.merge_lead_changes, merges.merge_opportunity_changes):
        assert_matches_sql(
            merge_job(spark, source, warehouse), source, merge_job.__name__
        )
    resolved_df = resolve_opportunity_conflicts(spark, source, warehouse)
    assert resolved_df.dtypes[:-1] == dtypes_by_table[OPPORTUNITIES.name]
    assert_matches_sql(apply_feeds(spark, source, warehouse), source, "apply_feeds")

    build_mart(warehouse, source)
    earlier_feeds = {"lead_changes": FEEDS["lead_changes"][:1]}
    earlier_source = write_source(
        tmp_path / "earlier", **build_example_tables(), **earlier_feeds
    )
    merged_df = merges.merge_lead_changes(spark, earlier_source, warehouse)
    assert_matches_sql(merged_df, earlier_source, "merge_lead_changes")

    incremental.admit_exported_leads(spark, source, warehouse)
    assert warehouse.read("lead_cuisines_stg").where("lead_id = 'L8'").count() == 1
    ingest.stream_lead_exports(spark, source, warehouse)
    assert_matches_sql(warehouse.read(LOADED_LEADS_TABLE), source, "load_lead_exports")
    files_before = list_data_files(warehouse)
    for stream_job in (ingest.stream_stage_leads, ingest.stream_stage_opportunities):
        with pytest.raises(ValueError, match="written by another job"):
            stream_job(spark, source, warehouse)
    assert list_data_files(warehouse) == files_before
    assert_tables_consistent(warehouse, source)
    assert {
        table: warehouse.read(table).dtypes for table in MART_TABLES
    } == dtypes_by_table


def test_replay_is_noop_and_new_change_rewrites_one_partition(
    spark, warehouse, source, tmp_path
):
    apply_feeds(spark, source, warehouse)
    files_before = list_data_files(warehouse)
    for job in (
        apply_feeds,
        merges.merge_lead_changes,
        merges.merge_opportunity_changes,
        incremental.refresh_changed_months,
        incremental.refresh_changed_deals,
        incremental.sync_lead_bridges,
        restate_expenses,
    ):
        job(spark, source, warehouse)
    assert list_data_files(warehouse) == files_before

    extended_feed = [
        *FEEDS["lead_changes"],
        make_change(4, "2024-10-22", make_lead("L3", "2024-02-11")),
    ]
    next_day_source = write_source(tmp_path / "next_day", lead_changes=extended_feed)
    old_files = set(warehouse.read(FACT_TABLE).inputFiles())
    (new_file,) = (
        set(
            incremental.refresh_changed_months(
                spark, next_day_source, warehouse
            ).inputFiles()
        )
        - old_files
    )
    assert "sourced_month=2024-02-01" in new_file
    assert warehouse.read("leads_stg_applied").count() == 3


@pytest.mark.parametrize("fatal_table", [LEADS.name, FACT_TABLE, BRIDGES[0].name])
def test_retry_completes_failed_update(spark, warehouse, source, fatal_table):
    class FailingWarehouse(Warehouse):
        def write_files(self, table, df, month_column):
            if table == fatal_table:
                raise OSError("power cut")
            return super().write_files(table, df, month_column)

    build_mart(warehouse, source)
    with pytest.raises(OSError, match="power cut"):
        apply_feeds(spark, source, FailingWarehouse(spark, warehouse.root.location))
    assert_matches_sql(apply_feeds(spark, source, warehouse), source, "apply_feeds")


def test_fact_reflects_restaged_leads(spark, warehouse, source, example_source):
    runs_df = update_mart(spark, source, warehouse, cut=date(2024, 10, 3))
    assert_matches_sql(
        runs_df.where("run_no = 2").drop("run_no"), source, "apply_feeds"
    )
    stage_leads(spark, example_source, warehouse)
    apply_feeds(spark, example_source, warehouse)
    assert_tables_consistent(warehouse, source)


def test_temp_view_over_mart_reflects_later_writes(spark, warehouse, source):
    build_mart(warehouse, source)
    rows_before = channel_return(spark, f"mart:{warehouse.root.location}").collect()
    incremental.admit_exported_leads(spark, source, warehouse)
    rows_after = spark.table("channel_return_v").collect()
    assert (
        rows_before
        != rows_after
        == warehouse.database.read("channel_return_v").collect()
    )

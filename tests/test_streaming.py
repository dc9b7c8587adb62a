"""Tests for streaming jobs: incremental file ingestion, restarts and batch replay."""

import dataclasses
import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from leadyield.plans.loading import LOADED_LEADS_TABLE
from leadyield.sources.warehouse import Warehouse
from leadyield.streaming import ingest, live_funnel, stalled, totals
from leadyield.streaming.keyed_log import KeyedLog
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.odd_source import generate_edge_case_tables
from tests.support.sessions import create_isolated_session
from tests.support.tables import (
    parse_timestamp,
    make_change,
    make_lead,
    make_opportunity,
    write_parquet_file,
    write_source,
)

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)

# Each streaming job's output tables, mapped to the SQL queries their final contents must match.
OUTPUT_TABLES_BY_JOB = {
    ingest.lead_staging_job: {
        "leads_stg": "stage_leads",
        "lead_cuisines_stg": "lead_cuisines",
        "lead_marketplaces_stg": "lead_marketplaces",
        "lead_online_ordering_stg": "lead_online_ordering",
    },
    ingest.opportunity_staging_job: {"opportunities_stg": "stage_opportunities"},
    ingest.lead_outcomes_job: {ingest.OUTCOMES_TABLE: "stream_lead_outcomes"},
    ingest.export_loading_job: {
        LOADED_LEADS_TABLE: "load_lead_exports",
        ingest.LOAD_LOG_TABLE: "stream_lead_exports",
    },
    totals.weekly_touches_job: {totals.WEEKLY_TOUCHES_TABLE: "stream_weekly_touches"},
}
OUTPUT_TABLES_BY_JOB_WITH_SOURCE = {
    totals.unit_costs_job: {totals.UNIT_COSTS_TABLE: "stream_monthly_unit_costs"},
    live_funnel.live_funnel_job: {live_funnel.FUNNEL_TABLE: "stream_live_funnel"},
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that lands one file per input table and runs the job to completion."""
    file_ids = count()

    def run(job, modified_at=None, **tables):
        for table in job.tables:
            path = tmp_path / "landing" / table / f"{next(file_ids)}.parquet"
            write_parquet_file(path, table, tables.get(table, []))
            os.utime(path, modified_at and (modified_at.timestamp(),) * 2)
        job.start(str(tmp_path / "landing")).awaitTermination()

    return run


def run_job_with_replay(deliver, job):
    """Ingest the edge-case tables in two batches, fail after writing the second, then replay it."""

    def store_then_fail(*args):
        job.store(*args)
        raise OSError("power cut")

    first_batch, second_batch = (
        {name: rows[n::2] for name, rows in generate_edge_case_tables().items()}
        for n in (0, 1)
    )
    deliver(job, **first_batch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(dataclasses.replace(job, store=store_then_fail), **second_batch)
    deliver(job)


@pytest.mark.parametrize("make_job", OUTPUT_TABLES_BY_JOB)
def test_batch_replay_is_idempotent(warehouse, deliver, odd_source, make_job):
    run_job_with_replay(deliver, make_job(warehouse))
    for table, query_name in OUTPUT_TABLES_BY_JOB[make_job].items():
        assert_matches_sql(warehouse.read(table), odd_source, query_name)


@pytest.mark.parametrize("make_job", OUTPUT_TABLES_BY_JOB_WITH_SOURCE)
def test_batch_replay_is_idempotent_for_aggregates(
    warehouse, deliver, odd_source, make_job
):
    run_job_with_replay(deliver, make_job(warehouse, odd_source))
    for table, query_name in OUTPUT_TABLES_BY_JOB_WITH_SOURCE[make_job].items():
        assert_matches_sql(warehouse.read(table), odd_source, query_name)


def test_batch_replay_is_idempotent_for_stalled_deals(warehouse, deliver, odd_source):
    run_job_with_replay(deliver, stalled.stalled_deals_job(warehouse))
    assert_matches_sql(
        stalled.stalled_deals(warehouse), odd_source, "stream_stalled_deals"
    )


def test_backfill_is_idempotent_and_stream_resumes(spark, warehouse, deliver, tmp_path):
    opportunities = [make_opportunity(opportunity_id) for opportunity_id in "abcd"]
    source = write_source(
        tmp_path / "raw", opportunities=opportunities, leads=[make_lead("L1", deal="a")]
    )
    for _ in range(2):
        assert ingest.stream_lead_outcomes(spark, source, warehouse).count() == 1
    deliver(
        ingest.lead_outcomes_job(warehouse),
        leads=[make_lead("L2", deal="d")],
        opportunities=opportunities,
    )
    outcomes_df = warehouse.read(ingest.OUTCOMES_TABLE).select(
        "lead_id", "opportunity_id"
    )
    assert_same_rows(outcomes_df, [("L1", "a"), ("L2", "d")])


@pytest.mark.parametrize(
    ("source", "copied"), [("example_source", ["leads"]), ("odd_source", [])]
)
def test_backfill_runs_multiple_batches_and_copies_only_single_file_tables(
    request, spark, warehouse, source, copied
):
    ingest.stream_stage_leads(spark, request.getfixturevalue(source), warehouse)
    assert list(warehouse.version("leads_stg").folders) == [
        f"lead_staging-{n}" for n in range(3)
    ]
    assert warehouse.root.names("_inputs/lead_staging") == copied


@pytest.mark.parametrize("fatal_batch", ["lead_staging-0", "lead_staging-1"])
def test_interrupted_backfill_resumes_without_data_loss(
    warehouse, odd_source, fatal_batch
):
    job = ingest.lead_staging_job(warehouse)

    def store_or_fail(target, batch_df, batch_id):
        if batch_id == fatal_batch:
            raise OSError("power cut")
        job.store(target, batch_df, batch_id)

    with pytest.raises(StreamingQueryException, match="power cut"):
        dataclasses.replace(job, store=store_or_fail).backfill(odd_source)
    job.backfill(odd_source)
    assert_matches_sql(warehouse.read("leads_stg"), odd_source, "stage_leads")


def test_partitioned_table_is_streamed_in_place(
    spark, warehouse, example_source, tmp_path
):
    leads_df = spark.read.parquet(f"{example_source}/leads.parquet").repartition(3)
    leads_df.write.partitionBy("converted_opportunity_id").parquet(
        f"{tmp_path}/raw/leads.parquet"
    )
    staged_df = ingest.stream_stage_leads(spark, f"{tmp_path}/raw", warehouse)
    assert_matches_sql(staged_df, example_source, "stage_leads")
    assert warehouse.root.names("_inputs/lead_staging") == []


def test_keyed_log_lookup_scans_only_matching_key_ranges(spark, tmp_path):
    writer = create_isolated_session(
        spark, {"spark.sql.files.maxRecordsPerFile": "1000"}
    )
    KeyedLog(Warehouse(writer, str(tmp_path)), "history", "id").append(
        writer.range(30_000), "all"
    )
    reader = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    matched_df = KeyedLog(Warehouse(reader, str(tmp_path)), "history", "id").rows_of(
        reader.range(2)
    )
    assert sorted(matched_df.collect()) == [(0,), (1,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_batch_writes_only_changed_and_newly_stalled_deals(warehouse, deliver):
    job = stalled.stalled_deals_job(warehouse)
    change_dates = {
        "due": "2024-01-01",
        "waiting": "2024-01-10",
        "changed": "2024-01-10",
    }
    initial_changes = [
        make_change(n, change_dates[deal_id], make_opportunity(deal_id, "Proposal"))
        for n, deal_id in enumerate(change_dates)
    ]
    deliver(job, opportunity_changes=initial_changes)
    deliver(
        job,
        opportunity_changes=[
            make_change(9, "2024-01-20", make_opportunity("changed", "On Hold"))
        ],
    )
    written_df = warehouse.read(stalled.BURSTS_TABLE).where("edition = 2")
    assert_same_rows(
        written_df["opportunity_id", "stalled"], [("due", True), ("changed", False)]
    )


def test_ingests_files_regardless_of_modification_time(warehouse, deliver):
    job = ingest.lead_staging_job(warehouse)
    deliver(job, leads=[make_lead("fresh")])
    deliver(job, modified_at=parse_timestamp("2001-01-01"), leads=[make_lead("old")])
    assert_same_rows(
        warehouse.read("leads_stg").select("lead_id"), [("fresh",), ("old",)]
    )


def test_stream_join_emits_match_when_both_sides_have_arrived(warehouse, deliver):
    def get_matched_lead_ids():
        return sorted(
            row.lead_id for row in warehouse.read(ingest.OUTCOMES_TABLE).collect()
        )

    job = ingest.lead_outcomes_job(warehouse)
    deliver(
        job,
        leads=[make_lead("early", deal="O1")],
        opportunities=[make_opportunity("O2")],
    )
    assert get_matched_lead_ids() == []
    opportunities = [make_opportunity("O1"), make_opportunity(" O2 ")]
    deliver(job, leads=[make_lead("late", deal="O2")] * 2, opportunities=opportunities)
    assert get_matched_lead_ids() == ["early", "late", "late"]


def test_lead_change_retracts_previous_funnel_counts(warehouse, deliver, tmp_path):
    def get_lead_counts_by_month():
        funnel_df = warehouse.read(live_funnel.FUNNEL_TABLE)
        return dict(funnel_df.select("sourced_month", "lead_count").collect())

    leads = [
        make_lead("L1", "2024-01-05"),
        make_lead("L1"),
        make_lead("L2", "2024-01-06"),
    ]
    job = live_funnel.live_funnel_job(
        warehouse, write_source(tmp_path / "raw", leads=leads)
    )
    assert get_lead_counts_by_month() == {JANUARY: 2, None: 1}
    march_update = make_change(2, "2024-10-02", make_lead("L1", "2024-03-05"))
    for change in (
        march_update,
        march_update,
        make_change(1, "2024-10-01", make_lead("L1", "2024-02-05")),
    ):
        deliver(job, lead_changes=[change])
        assert get_lead_counts_by_month() == {JANUARY: 1, MARCH: 1}
    deliver(job, lead_changes=[make_change(3, "2024-10-03", make_lead("L1"), "delete")])
    assert get_lead_counts_by_month() == {JANUARY: 1}


def test_stalled_flags_are_added_updated_and_retracted(warehouse, deliver):
    job = stalled.stalled_deals_job(warehouse)
    change_ids = count()

    def apply_change_and_get_flags(deal_id, changed_at):
        change = make_change(
            next(change_ids), changed_at, make_opportunity(deal_id, "Proposal")
        )
        deliver(job, opportunity_changes=[change])
        stalled_df = stalled.stalled_deals(warehouse)
        return stalled_df.select(
            "opportunity_id", "quiet_since", "resumed_at"
        ).collect()

    assert apply_change_and_get_flags("O1", "2024-01-25") == []
    assert apply_change_and_get_flags("O2", "2024-02-08") == []
    assert apply_change_and_get_flags("O2", "2024-02-08 00:00:01") == [
        ("O1", parse_timestamp("2024-01-25"), None)
    ]
    assert apply_change_and_get_flags("O1", "2024-02-12") == [
        ("O1", parse_timestamp("2024-01-25"), parse_timestamp("2024-02-12"))
    ]
    assert apply_change_and_get_flags("O1", "2024-02-01") == []

"""Tests for shuffle, broadcast and write volumes when tables exceed the broadcast threshold."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from leadyield.plans import incremental, merges
from leadyield.plans.bridges import CUISINES
from leadyield.plans.diffs import fact_refresh_diff
from leadyield.plans.fact import get_or_build_fact
from leadyield.plans.refresh import build_mart
from leadyield.plans.staging import LEADS
from leadyield.plans.update import mart_totals
from leadyield.sources.warehouse import (
    OPEN_FILES_SETTING,
    Warehouse,
    prepare_partitioned_write,
    open_warehouse,
)
from leadyield.terms import OPPORTUNITY_JOIN_KEY, FACT_TABLE
from tests.support.compare import assert_matches_sql
from tests.support.exchanges import get_broadcast_row_counts, get_shuffle_row_counts
from tests.support.sessions import LARGE_DATA_SETTINGS, create_isolated_session
from tests.support.tables import make_change, make_lead, make_opportunity, write_source

LEAD_COUNT, CHANGE_COUNT = 8000, 1000

# Use small input splits so that reading the leads takes more than one task.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8k"}


class RecordingWarehouse(Warehouse):
    """Warehouse that records the DataFrames of its latest write and latest staged leads write."""

    def write_files(self, table, df, month_column):
        self.written = df
        if table == LEADS.name:
            self.merged = df
        return super().write_files(table, df, month_column)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a source where one in ten leads has an opportunity and one in eight has a change."""
    leads = [
        make_lead(
            f"L{n}",
            f"2024-0{n % 3 + 1}-05",
            None if n % 10 else f"O{n}",
            cuisine_types="['A']",
        )
        for n in range(LEAD_COUNT)
    ]
    changes = [
        make_change(
            n, "2024-10-02", make_lead(f"L{3 * n}", "2024-01-06", cuisine_types="['B']")
        )
        for n in range(CHANGE_COUNT)
    ]
    opportunities = [
        make_opportunity(f"O{n}", "Closed Won") for n in range(0, LEAD_COUNT, 10)
    ]
    directory = tmp_path_factory.mktemp("many")
    return write_source(
        directory, leads=leads, opportunities=opportunities, lead_changes=changes
    )


@pytest.fixture(scope="module")
def mart(spark, source):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    warehouse = open_warehouse(session, None)
    build_mart(warehouse, source)
    return warehouse


def test_changed_ids_are_not_broadcast_when_small_only_on_disk(spark, source):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    )
    delta_df = incremental.sync_lead_bridges(session, source)
    assert max(get_broadcast_row_counts(delta_df)) < CHANGE_COUNT / 10
    assert max(get_shuffle_row_counts(delta_df)) < LEAD_COUNT / 2
    assert_matches_sql(delta_df, source, "sync_lead_bridges")


def test_mart_totals_shuffle_each_lead_at_most_three_times(mart):
    assert sum(get_shuffle_row_counts(mart_totals(mart))) < 3.1 * LEAD_COUNT


def test_diff_shuffles_all_leads_only_for_comparison(mart, source):
    diff_df = fact_refresh_diff(mart.spark, source)
    assert (
        sum(row_count > LEAD_COUNT / 2 for row_count in get_shuffle_row_counts(diff_df))
        == 1
    )
    assert_matches_sql(diff_df, source, "fact_refresh_diff")


def test_fact_write_shuffles_leads_once_without_cost_columns(
    mart, source, tmp_path, capsys
):
    warehouse = RecordingWarehouse(mart.spark, str(tmp_path))
    assert_matches_sql(
        get_or_build_fact(warehouse, source), source, "lead_opportunity_fact"
    )
    warehouse.written.explain("formatted")
    exchange_inputs = "".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "lead_id" in exchange_inputs and not re.search(
        "total_cac|_segment", exchange_inputs
    )
    assert sum(get_shuffle_row_counts(warehouse.written)) < 1.5 * LEAD_COUNT


def test_bridge_row_on_disk_is_smaller_than_its_key_string(mart):
    files = (
        Path(urlparse(file).path) for file in mart.read(CUISINES.name).inputFiles()
    )
    assert sum(file.stat().st_size for file in files) < 48 * LEAD_COUNT


def test_inserting_few_leads_does_not_shuffle_all_existing_ids(
    mart, source, tmp_path, monkeypatch
):
    warehouse = Warehouse(mart.spark, str(tmp_path))
    intermediate_dfs = []
    monkeypatch.setattr(
        merges, "materialize", lambda df: intermediate_dfs.append(df) or df
    )
    export_df = (
        mart.read(LEADS.name).where("lead_id IN ('L1', 'L2')").replace("L2", "new")
    )
    merges.add_unknown_leads(
        warehouse, source, export_df.selectExpr("*", "1 AS line_id")
    )
    assert max(get_shuffle_row_counts(*intermediate_dfs)) < LEAD_COUNT / 10
    assert warehouse.read(LEADS.name).count() == LEAD_COUNT + 1


def test_finds_months_of_changed_opportunities_without_shuffling_fact(
    mart, monkeypatch
):
    fact_df, collected_dfs = mart.read(FACT_TABLE), []
    changed_keys_df = mart.spark.range(20).selectExpr(
        f"concat('O', 30 * id) AS {OPPORTUNITY_JOIN_KEY}"
    )
    original_collect = type(fact_df).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(fact_df),
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        assert incremental.find_months_with_keys(
            fact_df, changed_keys_df, OPPORTUNITY_JOIN_KEY
        ) == [date(2024, 1, 1)]
    assert max(get_shuffle_row_counts(collected_dfs[-1])) < LEAD_COUNT / 20


def test_rebuilding_changed_month_shuffles_its_leads_once(mart, source, tmp_path):
    warehouse = RecordingWarehouse(mart.spark, str(tmp_path))
    fact_df = incremental.refresh_changed_months(mart.spark, source, warehouse)
    assert_matches_sql(fact_df, source, "refresh_changed_months")
    january_count = fact_df.where("sourced_month = '2024-01-01'").count()
    assert (
        sum(
            row_count >= january_count
            for row_count in get_shuffle_row_counts(warehouse.written)
        )
        == 1
    )
    assert max(get_shuffle_row_counts(warehouse.merged)) < LEAD_COUNT / 2


def test_large_fact_refresh_does_not_shuffle_leads_without_opportunities(
    spark, source, tmp_path
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **SMALL_SPLIT_SETTINGS}
    )
    warehouse = RecordingWarehouse(session, str(tmp_path))
    get_or_build_fact(warehouse, source)
    assert max(get_shuffle_row_counts(warehouse.written)) <= LEAD_COUNT / 10
    fact_df = incremental.refresh_changed_months(session, source, warehouse)
    assert max(get_shuffle_row_counts(warehouse.written)) <= LEAD_COUNT / 10
    assert_matches_sql(fact_df, source, "refresh_changed_months")


def test_fact_write_without_repartitioning_handles_edge_cases_and_hot_keys(
    spark, odd_source
):
    session = create_isolated_session(spark, LARGE_DATA_SETTINGS | SMALL_SPLIT_SETTINGS)
    fact_df = incremental.refresh_changed_months(session, odd_source)
    files = fact_df.inputFiles()
    assert len(files) > len({file.split("/")[-2] for file in files})
    assert_matches_sql(fact_df, odd_source, "refresh_changed_months")


@pytest.mark.parametrize(("size", "tasks"), [(4 << 30, 128), (2**63 - 1, 500)])
def test_small_partitions_are_coalesced_before_partitioned_write(spark, size, tasks):
    df = spark.range(0, 500, 1, 500).selectExpr("id", "DATE'2024-01-01' AS month")
    assert prepare_partitioned_write(df, "month", size).rdd.getNumPartitions() == tasks


@pytest.mark.parametrize(("own", "used"), [(None, "48"), ("2", "2")])
def test_partitioned_write_limits_concurrent_file_writers(
    spark, tmp_path, monkeypatch, own, used
):
    session = create_isolated_session(spark, {OPEN_FILES_SETTING: own} if own else {})
    original_parquet = DataFrameWriter.parquet
    observed_limits = []

    def parquet_spy(writer, path, **options):
        observed_limits.append(session.conf.get(OPEN_FILES_SETTING))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    month_expr = "add_months(DATE'2020-01-01', int(id % 60)) AS month"
    df = session.range(0, 120, 1, 1).selectExpr("id", month_expr)
    stored_df = Warehouse(session, str(tmp_path)).replace("t", df, month_column="month")
    assert sorted(stored_df.collect()) == df.collect()
    assert observed_limits == [used]
    assert session.conf.get(OPEN_FILES_SETTING, None) == own

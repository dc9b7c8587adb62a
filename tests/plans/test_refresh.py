from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadyield.plans.fact import DUPLICATE_LEADS_TABLE, lead_opportunity_fact
from leadyield.plans.refresh import MART_TABLES, build_mart
from leadyield.plans.rehearsals import SimulatedCrashError, FaultInjectingWarehouse
from leadyield.plans.staging import STAGED_TABLES
from leadyield.sources.tables import SchemaError
from leadyield.terms import FACT_TABLE
from tests.support.compare import assert_matches_sql
from tests.support.example import build_example_tables
from tests.support.tables import make_lead, write_source

# (table name, reference SQL statement, declared key) for each stored table.
TABLE_CHECKS = [
    ("leads_stg", "stage_leads", "lead_id"),
    ("opportunities_stg", "stage_opportunities", "opportunity_id"),
    ("expenses_advertising_stg", "stage_advertising", "month"),
    ("expenses_salary_commissions_stg", "stage_salaries", "month"),
    ("lead_cuisines_stg", "lead_cuisines", "lead_cuisine_id"),
    ("lead_marketplaces_stg", "lead_marketplaces", "lead_marketplace_id"),
    ("lead_online_ordering_stg", "lead_online_ordering", "lead_online_ordering_id"),
    ("f_lead_opportunity", "lead_opportunity_fact", None),
    ("repeated_leads", "fact_duplicate_leads", "lead_id"),
]
STAGED_NAMES = [table.name for table in STAGED_TABLES]


def simulate_fact_write_failure(warehouse, source):
    with pytest.raises(SimulatedCrashError):
        build_mart(
            FaultInjectingWarehouse(warehouse.spark, warehouse.root.location), source
        )


def test_full_refresh_overwrites_previous_data(
    warehouse, example_source, sample_source
):
    build_mart(warehouse, example_source)
    build_mart(warehouse, sample_source)
    for table, statement_name, key in TABLE_CHECKS:
        assert_matches_sql(
            warehouse.database.read(table), sample_source, statement_name
        )
        assert warehouse.version(table).key == key
    assert_matches_sql(
        warehouse.database.read("channel_return_v"), sample_source, "channel_return"
    )


def test_invalid_raw_schema_fails_before_any_write(warehouse, tmp_path):
    source = write_source(tmp_path / "raw", **build_example_tables())
    salaries_path = Path(
        source, "expenses_salary_and_commissions.parquet", "part-0.parquet"
    )
    pq.write_table(pa.table({"month": ["Jan-24"]}), salaries_path)
    with pytest.raises(
        SchemaError, match="expenses_salary_and_commissions.inbound_sales_team"
    ):
        build_mart(warehouse, source)
    assert warehouse.root.names() == []


def test_resume_builds_only_missing_tables(warehouse, example_source):
    simulate_fact_write_failure(warehouse, example_source)
    assert warehouse.tables() == sorted(STAGED_NAMES)
    assert build_mart(warehouse, example_source, resume=True) == STAGED_NAMES
    assert {warehouse.version(table).number for table in MART_TABLES} == {1}
    assert_matches_sql(
        warehouse.database.read(FACT_TABLE), example_source, "lead_opportunity_fact"
    )


def test_resume_rebuilds_all_tables_if_source_changed(warehouse, tmp_path):
    source = write_source(tmp_path / "raw", **build_example_tables())
    simulate_fact_write_failure(warehouse, source)
    write_source(tmp_path / "raw", leads=[make_lead("L8")])
    assert build_mart(warehouse, source, resume=True) == []
    assert warehouse.read(FACT_TABLE).select("lead_id").collect() == [("L8",)]


def test_duplicate_leads_are_reported_without_failing(
    spark, warehouse, tmp_path, caplog
):
    source = write_source(
        tmp_path / "raw", leads=[make_lead("L1"), make_lead(" L1"), make_lead("L2")]
    )
    assert lead_opportunity_fact(spark, source, warehouse).count() == 3
    assert warehouse.read(DUPLICATE_LEADS_TABLE).collect() == [("L1", 2)]
    assert "1 lead ids repeat" in caplog.text

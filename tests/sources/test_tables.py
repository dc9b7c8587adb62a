from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from leadyield.plans.reports import channel_return
from leadyield.session import configured, run_concurrently
from leadyield.sources.schemas import LEADS, MART_SOURCES
from leadyield.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_path
from leadyield.sources.tables import (
    SchemaError,
    check_schema,
    read_source,
    source_fingerprint,
    repartition_if_needed,
)
from tests.support.compare import assert_matches_sql
from tests.support.sessions import create_isolated_session
from tests.support.tables import make_lead, write_source


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, empty_source):
    leads_df = read_source(spark, empty_source, "leads")
    invalid_df = leads_df.drop("status").withColumn("location_count", lit("3"))
    with pytest.raises(SchemaError) as exc_info:
        check_schema(invalid_df, "leads")
    assert str(exc_info.value).split("; ") == [
        "leads.location_count should be bigint but is string",
        "leads.status should be string but is missing",
    ]


def test_schema_check_accepts_extra_and_reordered_columns(spark, empty_source):
    leads_df = read_source(spark, empty_source, "leads")
    assert (
        check_schema(leads_df.select(lit(1), *LEADS.names[::-1]), "leads").columns
        == LEADS.names
    )


@pytest.mark.parametrize(("row_groups", "is_shuffled"), [(1, True), (30, False)])
def test_repartitions_only_unsplittable_files(spark, tmp_path, row_groups, is_shuffled):
    random_table = pa.table({"value": np.random.default_rng(0).random(2_400_000)})
    pq.write_table(
        random_table, tmp_path / "noise", row_group_size=len(random_table) // row_groups
    )
    df = spark.read.parquet(str(tmp_path / "noise"))
    result_df = repartition_if_needed(df)
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (result_df is not df) == is_shuffled
    assert sum(partition_sizes) == len(random_table) > 3 * max(partition_sizes)


def test_repartition_check_is_cached_for_same_files(spark, tmp_path):
    pq.write_table(pa.table({"value": range(100)}), tmp_path / "values")
    job_ids = [set(spark.sparkContext.statusTracker().getJobIdsForGroup())]
    for _ in range(2):
        df = spark.read.schema("value long").parquet(str(tmp_path / "values"))
        assert repartition_if_needed(df, least_bytes=0) is not df
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids.append(set(spark.sparkContext.statusTracker().getJobIdsForGroup()))
    assert job_ids[1] - job_ids[0] and not job_ids[2] - job_ids[1]


def test_supports_catalog_database_as_source(spark, sample_source):
    database = f"raw_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    for table in MART_SOURCES:
        read_source(spark, sample_source, table).write.saveAsTable(
            f"{database}.{table}"
        )
    source = f"catalog:{database}"
    assert_matches_sql(channel_return(spark, source), sample_source, "channel_return")

    fingerprint_before = source_fingerprint(spark, source, ["expenses_advertising"])
    spark.sql(f"INSERT INTO {database}.expenses_advertising VALUES ('Jan-30', '1,00')")
    assert (
        source_fingerprint(spark, source, ["expenses_advertising"])
        != fingerprint_before
    )


def test_reading_raw_table_from_mart_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="raw table lead_changes"):
        read_source(spark, f"mart:{tmp_path}", "lead_changes")


def test_directory_fingerprint_changes_only_when_files_change(spark, tmp_path):
    source = write_source(tmp_path, leads=[make_lead("L1")])
    fingerprint_before = source_fingerprint(spark, source, MART_SOURCES)
    assert source_fingerprint(spark, source, MART_SOURCES) == fingerprint_before
    write_source(tmp_path, leads=[make_lead("L1"), make_lead("L2")])
    assert source_fingerprint(spark, source, MART_SOURCES) != fingerprint_before


def test_materialize_writes_to_session_checkpoint_directory(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    session = create_isolated_session(
        spark, allow_core_settings | {CHECKPOINT_SETTING: str(tmp_path)}
    )
    materialized_df = materialize(session.range(3))
    assert materialized_df.count() == 3
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )
    assert scratch_path(session, "step") != scratch_path(session, "step")


def test_spark_conf_is_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "99", "spark.leadyield.unset": "set"}
    original_values = [spark.conf.get(name, None) for name in settings]
    with pytest.raises(KeyError), configured(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == original_values


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]

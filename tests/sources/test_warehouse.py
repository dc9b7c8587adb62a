from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from leadyield.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def ids(df):
    return sorted(row.id for row in df.collect())


def create_monthly_df(spark, *rows):
    return create_df(spark, "month date, id long", rows)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(2), key="id")
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"), key="id")
    reopened = Warehouse(spark, warehouse.root.location)
    assert ids(snapshot_df) == [0, 1]
    assert ids(reopened.read("numbers")) == [10, 11]
    assert reopened.version("numbers").key == "id"


def test_external_writes_are_visible(spark, warehouse):
    assert warehouse.version("numbers") is None
    for row_count in (1, 2):
        Warehouse(spark, warehouse.root.location).replace(
            "numbers", spark.range(row_count)
        )
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        warehouse.replace("numbers", failing_df)
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_uncommitted_files_are_not_visible(spark, warehouse):
    warehouse.write_files("numbers", spark.range(2), None)
    assert warehouse.tables() == []
    assert len(warehouse.unused_folders("numbers")) == 1
    with pytest.raises(LookupError, match="no table numbers"):
        warehouse.read("numbers")


def test_batch_replay_is_idempotent(spark, warehouse):
    for start, batch_id in ((0, "first"), (5, "second"), (5, "second")):
        warehouse.append("numbers", spark.range(start, start + 2), batch=batch_id)
    assert ids(warehouse.read("numbers")) == [0, 1, 5, 6]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="numbers holds"):
        warehouse.append("numbers", spark.range(1).toDF("other"))


def test_compaction_preserves_rows_and_allows_last_batch_replay(spark, warehouse):
    for i in range(4):
        warehouse.append("numbers", spark.range(i, i + 1), batch=f"batch-{i}")
    warehouse.compact("numbers")
    assert len(warehouse.version("numbers").folders) == 2
    assert len(warehouse.unused_folders("numbers")) == 3
    warehouse.append("numbers", spark.range(3, 4), batch="batch-3")
    assert ids(warehouse.read("numbers")) == [0, 1, 2, 3]


def test_replace_months_overwrites_only_target_partitions(spark, warehouse):
    initial_df = create_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3))
    before_df = warehouse.replace("monthly", initial_df, month_column="month")
    replacement_df = create_monthly_df(spark, (MARCH, 4), (None, 5))
    after_df = warehouse.replace_months(
        "monthly", replacement_df, [FEBRUARY, MARCH, None]
    )
    assert_same_rows(after_df, [(JANUARY, 1), (MARCH, 4), (None, 5)])
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "month=2024-01-01" in unchanged_file


def test_replace_months_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.replace(
        "monthly", create_monthly_df(spark, (JANUARY, 1)), month_column="month"
    )
    with pytest.raises(ValueError, match="outside the months"):
        warehouse.replace_months(
            "monthly", create_monthly_df(spark, (JANUARY, 2)), [MARCH]
        )
    assert ids(warehouse.read("monthly")) == [1]


def test_published_table_reflects_later_writes(spark, warehouse):
    warehouse.replace(
        "monthly", create_monthly_df(spark), key="id", month_column="month"
    )
    warehouse.publish()
    qualified_name = warehouse.database.qualified("monthly")
    assert spark.table(qualified_name).isEmpty()
    for row_id, month in enumerate([JANUARY, None, JANUARY]):
        warehouse.replace_months(
            "monthly", create_monthly_df(spark, (month, row_id)), [month]
        )
    assert_same_rows(spark.table(qualified_name), [(None, 1), (JANUARY, 2)])
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())[
            "declared_key"
        ]
        == "id"
    )


def test_published_table_reflects_schema_changes(spark, warehouse):
    warehouse.publish()
    for columns in (["id"], ["id", "'new' AS note"], ["id + 1 AS id"]):
        stored_df = warehouse.replace("numbers", spark.range(2).selectExpr(*columns))
        assert_same_rows(warehouse.database.read("numbers"), stored_df)


def test_published_table_does_not_read_replaced_files(spark, warehouse):
    warehouse.publish()
    initial_df = create_monthly_df(spark, (JANUARY, 1), (None, 2))
    before_df = warehouse.replace("monthly", initial_df, month_column="month")
    after_df = warehouse.replace_months(
        "monthly", create_monthly_df(spark, (JANUARY, 3)), [JANUARY]
    )
    (replaced_file,) = set(before_df.inputFiles()) - set(after_df.inputFiles())
    Path(urlparse(replaced_file).path).write_text(
        "made-up damage that would fail any read"
    )
    assert_same_rows(warehouse.database.read("monthly"), [(JANUARY, 3), (None, 2)])


def test_publish_rejects_database_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.publish()
    with pytest.raises(ValueError, match="in use for other tables"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database.name).publish()


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "sales team's mart"))
    warehouse.replace("numbers", spark.range(2))
    warehouse.publish()
    assert ids(spark.table("sales_team_s_mart.numbers")) == [0, 1]

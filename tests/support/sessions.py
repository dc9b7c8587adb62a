"""Spark sessions for the tests."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from leadyield.operators.skew import ROWS_PER_SALT_BUCKET_SETTING
from leadyield.session import create_session
from leadyield.sources.scratch import CHECKPOINT_SETTING

# Force small inputs through the large-table code paths: no broadcast joins and many hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_BUCKET_SETTING: "4",
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session tuned for many small queries, storing its files in ``base_dir``."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = create_session("local[8]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(CHECKPOINT_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return spark


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session in the same application with its own settings and temporary views."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session

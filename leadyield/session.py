"""Spark session creation, configuration and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles more classes than the default cache holds, and later steps reuse them.
    "spark.sql.codegen.cache.maxEntries": "3000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs need no special settings and run in any session."""
    builder = SparkSession.builder.appName("leadyield")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def split_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``: the most that one task reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job.

    The estimate is based on file sizes and ignores the rows added by an ``explode``, so
    materialize exploded results first.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so small Spark jobs use cores left idle by large ones.

    All steps finish before the first failure is raised. They inherit the caller's job group
    and tags.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

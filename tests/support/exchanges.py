"""Read shuffle and broadcast row counts from a query's executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the row count of each shuffle."""
    return _collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")


def get_broadcast_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the row count of each broadcast."""
    return _collect_plan_metrics(df, "BroadcastExchange", "numOutputRows")


def _collect_plan_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    df.collect()
    nodes = _steps(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def _steps(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _steps(plan.plan())
    for index in range(plan.children().size()):
        yield from _steps(plan.children().apply(index))

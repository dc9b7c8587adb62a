"""Connected components by iterative randomized contraction.

Each iteration assigns the nodes new random ranks. Tasks process their edges one Arrow batch at a
time, and each node is contracted into its leader: the lowest-ranked node it is connected to in any
batch. Even single-edge batches shrink the graph by a constant factor on average, regardless of
topology, so a chain of n nodes takes about log n iterations at worst. See Boegeholz, Brand
and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from leadyield.operators.skew import skew_join
from leadyield.session import estimated_bytes
from leadyield.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SINGLE_TASK_MAX_BYTES = 4 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``, given undirected edges between strings ``a`` and ``b``.

    A component's ID is one of its node IDs. Nodes with only self-loops are excluded.
    Each iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    edges = _materialize(_normalize_edges(edges))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = _materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _materialize(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )
    if not leader_mappings:
        return edges.toDF("node", "component")
    # Resolve leaders in reverse order, so each mapping joins to the smaller one that followed it.
    resolved = leader_mappings.pop()
    while leader_mappings:
        resolved = _materialize(
            _replace_with_leaders(leader_mappings.pop(), "leader", resolved)
        )
    return resolved.select("node", col("leader").alias("component"))


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each 0-based node index to the smallest index reachable through task-local edges."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df``, coalescing small results to one partition to avoid further shuffles."""
    stored = materialize(df)
    return (
        stored.coalesce(1)
        if estimated_bytes(stored) <= _SINGLE_TASK_MAX_BYTES
        else stored
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(*sorted_endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the lowest-ranked node it is connected to in any batch."""

    def find_candidate_leaders(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = {
                "node": np.r_[batch.a, batch.b],
                "rank": np.r_[batch.rank_a, batch.rank_b],
            }
            nodes = (
                pd.DataFrame(endpoints)
                .drop_duplicates()
                .sort_values("rank", ignore_index=True)
            )
            a, b = (
                pd.Index(nodes["node"]).get_indexer(ids) for ids in (batch.a, batch.b)
            )
            leaders = nodes.iloc[find_local_roots(len(nodes), a, b)].reset_index(
                drop=True
            )
            yield nodes.assign(rank=leaders["rank"], leader=leaders["node"])

    return (
        edges.withColumns(
            {f"rank_{name}": xxhash64(lit(seed), name) for name in ("a", "b")}
        )
        .mapInPandas(find_candidate_leaders, "node string, rank long, leader string")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = skew_join(df, lookup, column, "left", unique_right=True)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")

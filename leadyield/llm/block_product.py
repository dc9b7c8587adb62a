"""Distributed multiplication of arbitrarily large incidence matrix blocks.

Each block is partitioned into *tiles* of bounded size, and each tile pair is multiplied in one
task. Tasks emit only local connected components, so there is never a row per linked pair.

Nodes already known to be connected need no comparison. Each tile is therefore first multiplied
only with itself and a few central nodes of its block, which connects a cluster of near-duplicates
in linear time. A second pass multiplies only tiles from different components. The cost remains
quadratic for large groups of texts that share stripes but are not similar enough to be linked.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from leadyield.llm.corpus import store
from leadyield.llm.incidence import JaccardSimilarity, count_overlaps
from leadyield.llm.words import RaggedArray
from leadyield.operators.components import connected_components, find_local_roots
from leadyield.operators.rows import top_n_per_group
from leadyield.operators.skew import skew_join

_TILE_BYTES = 2 << 20
_ROWS_PER_ANCHOR = 32


@dataclasses.dataclass(frozen=True)
class BlockProduct:
    """Links similar texts per block, in tiles capped at about ``tile_rows`` texts and 2 MiB."""

    similarity: JaccardSimilarity
    tile_rows: int
    count_links: bool = False

    def components(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node``, its ``component`` and, if counted, its ``links`` to rows.

        ``members`` is a materialized table with one row per node: its ``text``, the text size in
        ``bytes``, its ``copies``, its ``blocks`` and its ``centrality``.
        """
        entries = members.withColumn("block", explode("blocks"))
        size_aggs = count("*").alias("rows"), ceil(self._load).alias("tiles")
        large_blocks = store(
            entries.groupBy("block").agg(*size_aggs).where(col("tiles") > 1)
        )
        entries = _join_key_counts(entries, large_blocks, "block").fillna({"tiles": 1})
        if self.count_links:
            products = self._multiply(
                _replicate_to_tile_pairs(entries, lit(0), col("tiles"), lit(0))
            )
            link_counts = products.groupBy("node").agg(F.sum("links").alias("links"))
            return _find_components(products).join(link_counts, "node")
        components = _find_components(self._multiply(self._anchored_tiles(entries)))
        if not large_blocks.isEmpty():
            new_edges = self._multiply(
                self._unsettled_pairs(entries.where("tiles > 1"), components)
            )
            components = _find_components(components.union(new_edges.drop("links")))
        return components.withColumn("links", lit(None).cast("long"))

    @property
    def _load(self) -> Column:
        """Aggregate expression for group size in tiles. An oversized text counts as one tile."""
        size = greatest(col("bytes").cast("long"), lit(_TILE_BYTES // self.tile_rows))
        return F.sum(least(size, lit(_TILE_BYTES))) / _TILE_BYTES

    def _anchored_tiles(self, entries: DataFrame) -> DataFrame:
        """Replicate a block's most central nodes to its tiles and pair each tile with itself."""
        max_anchors = self.tile_rows // _ROWS_PER_ANCHOR + 1
        order = [desc("centrality"), col("node")]
        anchors = top_n_per_group(
            entries.where("tiles > 1"), ["block"], order, max_anchors, "rank"
        )
        anchors = anchors.where(
            (col("rank") - 1).cast("long") * col("bytes") < _TILE_BYTES
        )
        replicated = anchors.drop("rank").withColumn(
            "tile", _explode_range(col("tiles"))
        )
        tiled = entries.withColumn("tile", _assign_tile(col("tiles"))).unionByName(
            replicated
        )
        return tiled.withColumns({"low": col("tile"), "high": col("tile")})

    def _unsettled_pairs(self, entries: DataFrame, components: DataFrame) -> DataFrame:
        """Build the tile pairs for the second pass.

        A component that fills a tile gets dedicated tiles, which are not paired with each other.
        """
        part_key = struct("block", "component").alias("part")
        entries = store(
            entries.join(components, "node", "left").select("*", part_key).drop("tiles")
        )
        parts = entries.groupBy("part").agg(
            count("*").alias("rows"), self._load.alias("load")
        )
        large_component = when(col("load") >= 1, col("part.component")).alias("settled")
        parts = store(parts.withColumn("group", struct("part.block", large_component)))
        # A block has at most one group per tile, so the window partitions stay small.
        block_window = Window.partitionBy("group.block")
        group_tiles = col("own")
        tile_ranges = (
            parts.groupBy("group")
            .agg(ceil(F.sum("load")).alias("own"))
            .withColumn(
                "first",
                F.sum(group_tiles).over(block_window.orderBy("group.settled"))
                - group_tiles,
            )
            .withColumn("tiles", F.sum(group_tiles).over(block_window))
        )
        part_ranges = store(skew_join(parts, tile_ranges, "group", unique_right=True))
        skipped_tiles = when(col("group.settled").isNull(), 0).otherwise(group_tiles)
        return _replicate_to_tile_pairs(
            _join_key_counts(entries, part_ranges, "part"),
            col("first"),
            group_tiles,
            skipped_tiles,
        )

    def _multiply(self, tile_pairs: DataFrame) -> DataFrame:
        """Return each linked ``node`` with its local ``root`` and ``links`` count per tile pair."""
        similarity = self.similarity
        count_links = self.count_links

        def multiply_tiles(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            block, low, high = (field.as_py() for field in key)
            left_rows, right_rows = (
                np.flatnonzero(table["tile"].to_numpy() == tile) for tile in (low, high)
            )
            shingles = similarity.shingles(table["text"].combine_chunks())
            adjacency = similarity.links(
                shingles.take(left_rows), shingles.take(right_rows)
            )
            if low == high:
                adjacency = np.triu(adjacency, 1)
            if count_links and adjacency.any():
                # A pair that shares several blocks is counted only in the one with the lowest id.
                blocks = RaggedArray.from_arrow(table["blocks"].combine_chunks())
                lower_blocks = blocks.where(blocks.values.view(np.int64) < block)
                adjacency &= (
                    count_overlaps(
                        lower_blocks.take(left_rows), lower_blocks.take(right_rows)
                    )
                    == 0
                )
            left_idx, right_idx = np.nonzero(adjacency)
            endpoints = (left_rows[left_idx], right_rows[right_idx])
            copies = table["copies"].to_numpy()
            link_counts = np.zeros(len(shingles), np.int64)
            np.add.at(
                link_counts,
                np.concatenate(endpoints),
                copies[np.concatenate(endpoints[::-1])],
            )
            nodes = table["node"]
            roots = nodes.take(find_local_roots(len(shingles), *endpoints))
            return pa.table(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

        group_keys = ("block", "low", "high")
        grouped = tile_pairs.select(
            *group_keys, "tile", "node", "copies", "blocks", "text"
        ).groupBy(*group_keys)
        return store(
            grouped.applyInArrow(multiply_tiles, "node string, root string, links long")
        )


def _replicate_to_tile_pairs(
    entries: DataFrame, first_tile: Column, group_tiles: Column, skipped_tiles: Column
) -> DataFrame:
    """Assign each entry to a tile and replicate it to that tile's (``low``, ``high``) pairs.

    The tile is one of ``group_tiles`` tiles starting at ``first_tile``. It is paired with all
    ``tiles`` of the block, except for ``skipped_tiles`` tiles starting at ``first_tile``.
    """
    total_tiles = col("tiles")
    other_tile = (first_tile + skipped_tiles + col("step")) % total_tiles
    return (
        entries.where(total_tiles > skipped_tiles)
        .withColumn("tile", first_tile + _assign_tile(group_tiles))
        .withColumn("step", _explode_range(total_tiles - skipped_tiles))
        .withColumns(
            {"low": least("tile", other_tile), "high": greatest("tile", other_tile)}
        )
    )


def _assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("block", "node"), num_tiles)


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))


def _join_key_counts(df: DataFrame, key_stats: DataFrame, key: str) -> DataFrame:
    """Left-join ``key_stats``, which has one row per key with that key's row count in ``rows``."""
    counts = key_stats.select(key, "rows")
    return skew_join(
        df, key_stats.drop("rows"), key, "left", unique_right=True, left_counts=counts
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select(edges.columns[:2]).toDF("a", "b"))

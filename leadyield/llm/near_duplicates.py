"""Exact Jaccard self-join, computed as a blocked product of the sparse document-by-n-gram matrix.

1. Collapse documents with identical shingle sets into a single matrix row, called a *node*.
2. Group the nodes into *blocks* using bounds derived from the set sizes. Nodes that share no block
   cannot meet the similarity threshold (see ``JaccardSimilarity.stripe_keys``).
3. Multiply the blocks tile by tile and discard pairs whose overlap is below the threshold for their
   set sizes (see ``block_product``).
4. Label each connected component with its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from leadyield.llm.block_product import BlockProduct
from leadyield.llm.bloom import BloomFilter
from leadyield.llm.corpus import (
    wrap_with_row_key,
    row_key,
    store,
    make_text_udf,
    iter_text_slices,
    text_or_empty,
)
from leadyield.llm.incidence import JaccardSimilarity, hash_sets
from leadyield.operators.skew import skew_join

TILE_ROWS = 1024

_MAX_COMMON_SHINGLES = 1 << 20
_COMMON_SHINGLE_THRESHOLD = 3


def jaccard_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    count_links: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    ``count_links`` adds ``n_links``, the number of other rows it matches directly. This requires
    comparing all pairs in a large cluster, most of which can otherwise be skipped.

    Null texts and texts without words never match. Duplicate rows match each other like any other
    copies. Rows with a null id are matched normally but never supply a component's id. Other
    columns are ignored, and empty input produces empty output.
    """
    components = _assign_components(
        docs, BlockProduct(similarity, tile_rows, count_links)
    )
    output_exprs = ("key.id AS doc_id", "n_shingles", "first.key.id AS component_id")
    return components.selectExpr(*output_exprs, *["n_links"] * count_links)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the row with the smallest id in each connected component, unchanged.

    Null ids sort last. Rows with the same id and text are deduplicated, even if the text is empty.
    """
    components = _assign_components(docs, BlockProduct(similarity, tile_rows))
    canonical_keys = store(
        components.where(col("key") == col("first.key")).select("key").distinct()
    )
    return (
        wrap_with_row_key(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
        .select("row.*")
    )


def _assign_components(docs: DataFrame, product: BlockProduct) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and its component's ``first`` row."""
    signatures = store(_compute_signatures(docs, product.similarity))
    sort_key = struct(isnull("key.id").alias("nameless"), "key")
    nodes = store(
        signatures.where(col("node").isNotNull())
        .groupBy("node")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )
    linked = _label_components(
        product.components(_get_block_members(docs, nodes, _assign_blocks(signatures))),
        nodes,
    )
    duplicates = nodes.where(col("copies") > 1).withColumnRenamed("first", "twin")
    matched = store(duplicates.join(linked, "node", "full"))
    counts = duplicates.drop("twin")
    signatures = signatures.select("node", "key", "n_shingles")
    joined = skew_join(
        signatures, matched, "node", "left", unique_right=True, left_counts=counts
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    canonical = coalesce("first", "twin", sort_key)
    return joined.select(
        "key", "n_shingles", n_links.alias("n_links"), canonical.alias("first")
    )


def _build_common_shingle_filter(
    docs: DataFrame, similarity: JaccardSimilarity
) -> BloomFilter:
    """Build a Bloom filter of the shingles most frequent within corpus slices, such as boilerplate.

    The filter is only used to rank stripes, so it affects performance but never the result.
    """

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch[0]):
                shingles = similarity.shingles(batch[0][text_slice]).values.view(
                    np.int64
                )
                hashes, counts = np.unique(shingles, return_counts=True)
                is_common = counts >= _COMMON_SHINGLE_THRESHOLD
                yield pa.record_batch(
                    {"shingle": hashes[is_common], "texts": counts[is_common]}
                )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_frequent_shingles, "shingle long, texts long"
    )
    counts = store(partial_counts.groupBy("shingle").agg(F.sum("texts").alias("texts")))
    total = counts.agg(F.sum("texts")).first()[0] or 0
    return BloomFilter.of(
        counts.where(col("texts") >= total / _MAX_COMMON_SHINGLES), "shingle"
    )


def _compute_signatures(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each row's ``key``, ``n_shingles``, ``stripes`` and ``node`` (null if no shingles)."""
    common_filter = _build_common_shingle_filter(docs, similarity)

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = similarity.shingles(texts)
        stripes = similarity.stripe_keys(sets, ~common_filter.may_contain(sets.values))
        columns = [hash_sets(sets), pa.array(sets.lengths), stripes.to_arrow()]
        return pa.StructArray.from_arrays(columns, ["node", "n_shingles", "stripes"])

    signature_udf = make_text_udf(
        compute_batch_signatures, "node binary, n_shingles long, stripes array<long>"
    )
    return (
        docs.select(row_key().alias("key"), signature_udf(text_or_empty()).alias("set"))
        .select("key", "set.*")
        .withColumn("node", when(col("n_shingles") > 0, F.hex("node")))
    )


def _assign_blocks(signatures: DataFrame) -> DataFrame:
    """Assign ``blocks`` to each ``member`` so that nodes with a common stripe share a block.

    A member is a short hash of a node; a collision only makes a block larger. Each stripe is
    assigned to the block of its smallest member, which is then merged into the smallest block that
    this member belongs to. Near-duplicates therefore end up in one or two blocks instead of one per
    stripe. A member's ``centrality`` increases with the number of rows that share its stripes.
    """
    entries = signatures.select(xxhash64("node").alias("member"), "stripes")
    entries = entries.select("member", explode("stripes").alias("stripe"))
    min_max_aggs = F.min("member").alias("leader"), F.max("member").alias("last")
    shared = store(
        entries.groupBy("stripe")
        .agg(*min_max_aggs, count("*").alias("rows"))
        .where(col("leader") != col("last"))
        .drop("last")
    )
    edges = skew_join(
        entries, shared, "stripe", unique_right=True, left_counts=shared.drop("leader")
    )
    edges = store(
        edges.groupBy("member", "leader").agg(F.sum(log("rows")).alias("centrality"))
    )
    leader_blocks = edges.groupBy("member").agg(F.min("leader")).toDF("leader", "block")
    return (
        skew_join(edges, leader_blocks, "leader", unique_right=True)
        .groupBy("member")
        .agg(
            collect_set("block").alias("blocks"),
            F.sum("centrality").alias("centrality"),
        )
    )


def _get_block_members(
    docs: DataFrame, nodes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the nodes assigned to at least one block, each with a representative text."""
    members = nodes.select(
        xxhash64("node").alias("member"), "node", "copies", "first.key"
    )
    assigned = store(members.join(blocks, "member").drop("member"))
    texts = docs.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).dropDuplicates(["key"])
    return store(
        texts.join(assigned, "key")
        .withColumn("bytes", octet_length("text"))
        .drop("key")
    )


def _label_components(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``links`` and the ``first`` row of its component."""
    members = store(components.join(nodes.select("node", "first"), "node"))
    canonical_rows = members.groupBy("component").agg(F.min("first").alias("first"))
    labelled = skew_join(
        members.drop("first"), canonical_rows, "component", unique_right=True
    )
    return labelled.drop("component")

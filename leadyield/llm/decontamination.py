"""Benchmark decontamination: detect documents that contain benchmark items, even if reordered.

A *seed* is an n-gram of ``min_match`` tokens. Documents and items are joined on their seeds, and
pairs that share enough seeds are verified with greedy string tiling. Full document texts are never
shuffled for matching: a Bloom filter of the benchmark's seeds first reduces each document to the
few tokens that could be part of a *tile*, a contiguous run of matching tokens.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    unhex,
    when,
)

from leadyield.llm.bloom import BloomFilter
from leadyield.llm.corpus import (
    arrow_type,
    wrap_with_row_key,
    row_key,
    store,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from leadyield.llm.tiling import greedy_string_tiling
from leadyield.llm.words import RaggedArray, Words, concat_aranges, ngram_hashes
from leadyield.operators.skew import skew_join

_TILES_SCHEMA = "array<struct<doc_start: long, item_start: long, length: long>>"


@dataclasses.dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a document to an item. Tokens are words without case or punctuation.

    Attributes:
        min_match: Minimum tile length, in tokens. Shorter items never match.
        min_coverage: Minimum fraction of an item's tokens that the tiles must cover.
        min_covered: Minimum number of tokens the tiles must also cover, capped at the item length.
        long_tile: A single tile of at least this many tokens is a match, regardless of coverage.
        template_items: Seeds that occur in more items than this, such as boilerplate questions, are
            excluded from the join when no match can be lost. Affects performance only.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_covered: int = 10
    long_tile: int = 20
    template_items: int = 8


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output has the document's ``key`` and ``doc_id``, the ``item_id``, its ``coverage`` and the
    ``tiles``, longest first with zero-based token offsets. Duplicate rows count once, and items are
    deduplicated by text, keeping the smallest id. Null and empty texts never match.
    """
    items = store(_prepare_benchmark_items(benchmark, settings))
    seeds = items.select("item", "needed", posexplode("seeds").alias("place", "seed"))
    excerpts = store(
        _extract_excerpts(docs, BloomFilter.of(seeds, "seed"), settings.min_match)
    )
    pairs = store(
        _find_candidate_pairs(excerpts, store(_select_join_seeds(seeds, settings)))
    )
    pairs = skew_join(pairs, excerpts.drop("seeds"), "key", unique_right=True)
    pairs = skew_join(pairs, items.drop("seeds"), "item", unique_right=True)
    n_covered = aggregate("tiles.length", lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        pairs.withColumn("tiles", _match_tiles(settings.min_match))
        .where(
            (n_covered >= col("enough"))
            | (array_max("tiles.length") >= settings.long_tile)
        )
        .withColumns({"doc_id": col("key.id"), "coverage": n_covered / size("pattern")})
        .select("key", "doc_id", "item_id", "coverage", "tiles")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match's ``item_id``, ``coverage``, ``tiles``.

    The best match has the highest coverage, with ties broken by smallest item id. Clean documents
    get a coverage of 0 and a null item and tiles. All rows are preserved, including duplicates and
    rows with a null id or text. An empty benchmark flags nothing. Existing columns with the same
    names are overwritten.
    """
    match_order = struct((-col("coverage")).alias("negated"), "item_id", "tiles")
    best_matches = store(
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(count("*").alias("n_items"), F.min(match_order).alias("best"))
    )
    result = struct(
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        col("best.item_id"),
        coalesce(-col("best.negated"), lit(0.0)).alias("coverage"),
        col("best.tiles"),
    )
    joined = skew_join(
        wrap_with_row_key(docs), best_matches, "key", "left", unique_right=True
    )
    return with_struct_fields(joined, result, "row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    matched_keys = store(
        find_benchmark_matches(docs, benchmark, settings).select("key").distinct()
    )
    return skew_join(
        wrap_with_row_key(docs), matched_keys, "key", "left_anti", unique_right=True
    ).select("row.*")


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Deduplicate items by text and compute their tokens, seeds and match thresholds.

    Covering at least ``enough`` tokens always matches; covering fewer than ``needed`` never does.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = Words.normalized(texts).hashes()
        columns = [
            tokens.to_arrow(),
            ngram_hashes(tokens, settings.min_match).to_arrow(),
        ]
        return pa.StructArray.from_arrays(columns, ["pattern", "seeds"])

    parsed = make_text_udf(tokenize, "pattern array<long>, seeds array<long>")(
        text_or_empty()
    )
    n_tokens = size("pattern")
    min_tokens = ceil(n_tokens * lit(settings.min_coverage).cast("decimal(10,9)"))
    return (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select(unhex(md5("text")).alias("item"), "item_id", parsed.alias("parsed"))
        .select("item", "item_id", "parsed.*")
        .withColumn(
            "enough", greatest(min_tokens, least(n_tokens, lit(settings.min_covered)))
        )
        .withColumn("needed", least("enough", lit(settings.long_tile)))
    )


def _extract_excerpts(
    docs: DataFrame, seed_filter: BloomFilter, seed_length: int
) -> DataFrame:
    """Return each document's ``seeds`` that pass the filter, with their tokens and positions."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        tokens = Words.normalized(texts).hashes()
        seeds = ngram_hashes(tokens, seed_length)
        seed_mask = seed_filter.may_contain(seeds.values)
        hits = RaggedArray(np.arange(len(seed_mask)), seeds.offsets).where(seed_mask)
        starts = hits.values + (tokens.offsets - seeds.offsets)[hits.rows]
        token_mask = np.zeros(len(tokens.values), bool)
        token_mask[starts[:, None] + np.arange(seed_length)] = True
        positions = RaggedArray(concat_aranges(tokens.lengths), tokens.offsets)
        columns = [
            seeds.where(seed_mask),
            tokens.where(token_mask),
            positions.where(token_mask),
        ]
        rows = pa.StructArray.from_arrays(
            [column.to_arrow() for column in columns], ["seeds", "tokens", "places"]
        )
        has_hits = hits.lengths > 0
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(has_hits)], rows.filter(has_hits)
        )

    excerpt_schema = (
        "array<struct<seeds: array<long>, tokens: array<long>, places: array<long>>>"
    )
    excerpts = inline(make_text_udf(extract_batch, excerpt_schema)(text_or_empty()))
    return docs.select(row_key().alias("key"), excerpts).dropDuplicates(["key"])


def _select_join_seeds(seeds: DataFrame, settings: MatchSettings) -> DataFrame:
    """Select each item's join seeds, with the tokens they can ``cover`` and the total ``needed``.

    If an item's template seeds cover too few tokens to match on their own, they are dropped and
    their coverage is subtracted from ``needed``. This avoids joining every document that contains
    a boilerplate phrase to every item that contains it.
    """
    templates = store(
        seeds.groupBy("seed")
        .agg((count_distinct("item") > settings.template_items).alias("template"))
        .where("template")
    )
    span = sequence("place", col("place") + (settings.min_match - 1))
    spans = collect_list(when(col("template"), span)).over(Window.partitionBy("item"))
    assumed_covered = when(col("stock") < col("needed"), col("stock")).otherwise(0)
    return (
        skew_join(seeds, templates, "seed", "left", unique_right=True)
        .withColumn("stock", size(array_distinct(flatten(spans))))
        .where(col("template").isNull() | (assumed_covered == 0))
        .groupBy("seed", "item", (col("needed") - assumed_covered).alias("needed"))
        .agg((count("*") * settings.min_match).alias("cover"))
    )


def _find_candidate_pairs(excerpts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return the document-item pairs whose shared seeds could cover enough tokens to match."""
    doc_seeds = excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
    return (
        skew_join(doc_seeds, item_seeds, "seed")
        .groupBy("key", "item", "needed")
        .agg(F.sum("cover").alias("cover"))
        .where(col("cover") >= col("needed"))
        .select("key", "item")
    )


def _match_tiles(min_match: int) -> Column:
    """Run greedy string tiling on an excerpt's ``tokens`` and an item's ``pattern``."""
    tile_type = arrow_type(_TILES_SCHEMA)

    def tile_pair(
        tokens: np.ndarray, positions: np.ndarray, pattern: np.ndarray
    ) -> list[tuple]:
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text, positions = np.insert(tokens.astype(object), gaps, None), np.insert(
            positions, gaps, 0
        )
        tiles = greedy_string_tiling(text, pattern.tolist(), min_match)
        return [
            (int(positions[i]), item_start, length) for i, item_start, length in tiles
        ]

    def tile_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(tile_pair, *map(RaggedArray.from_arrow, columns))), tile_type
        )

    # Mark the UDF nondeterministic so Spark doesn't run it for both the filter and the projection.
    return arrow_udf(tile_batch, _TILES_SCHEMA).asNondeterministic()(
        "tokens", "places", "pattern"
    )

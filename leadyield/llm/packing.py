"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

A document of 4,109 tokens is split into sequences of 4,096, 8, 4 and 1. Sequences are bucketed by
length, and batches with a fixed token count are drawn from each bucket. See Pouransari et al.,
"Dataset decomposition: faster LLM training with variable sequence length curriculum" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from leadyield.llm.corpus import text_or_empty
from leadyield.llm.token_ids import TokenEncoder
from leadyield.llm.words import RaggedArray
from leadyield.operators.skew import find_hot_keys
from leadyield.session import shuffle_partitions

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_BUCKETS = 32


def decompose_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into power-of-two pieces, longest first.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the token ids encoded as
    little-endian uint32. Every token belongs to exactly one piece. A null or empty text produces
    only the EOS token, duplicate rows produce duplicate pieces, and a null ``doc_id`` is passed
    through. Other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_config)
            doc_ids = batch["doc_id"]
            for token_ids in encoder.encode(batch["text"]):
                ids_with_eos = RaggedArray.of(
                    np.insert(token_ids.values, token_ids.offsets[1:], eos_id),
                    token_ids.lengths + 1,
                )
                yield _build_piece_batch(
                    doc_ids[: len(token_ids)], ids_with_eos, max_length
                )
                doc_ids = doc_ids[len(token_ids) :]
            # Spark reuses Python workers, so Arrow would otherwise hold freed memory until they exit.
            pa.default_memory_pool().release_unused()

    columns = col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    return docs.select(*columns).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def bucket_pieces(
    pieces: DataFrame,
    hot_ids: DataFrame,
    batch_tokens: int = 4096,
    n_shards: int | None = None,
) -> DataFrame:
    """Treat each piece as a sequence and group sequences of equal length into batches.

    Adds or replaces ``bucket`` (log2 of the length), ``shard``, a unique ``sequence_id`` and a
    ``batch_id``. Each batch has ``batch_tokens`` tokens, except the last one per bucket and shard.
    Pieces are sharded and ordered by a content hash. This interleaves documents, distributes every
    bucket across all tasks, and makes the ids deterministic for a given ``n_shards``, which
    defaults to the number of shuffle partitions.

    Rows with the same id and text hash to the same shards. To avoid skew, pieces of ``hot_ids``,
    the bounded output of ``find_hot_keys`` for ``doc_id``, are salted with their input partition id.
    """
    n_shards = n_shards or shuffle_partitions(pieces.sparkSession)
    hot_keys = broadcast(hot_ids.select(struct("doc_id").alias("_hot")))
    content_hash = xxhash64("doc_id", "start", "ids")
    salt = when(isnull("_hot"), 0).otherwise(spark_partition_id())
    bucket_window = Window.partitionBy("shard", "bucket").orderBy(
        content_hash, "doc_id", "start"
    )
    rank = col("sequence_id")
    batch_size = greatest(floor(batch_tokens / col("length")), lit(1))
    # Use strided ids with one offset per (bucket, shard), so no task needs another's row count.
    id_offset = col("bucket") * n_shards + col("shard")
    id_stride = _MAX_BUCKETS * n_shards
    return (
        pieces.join(hot_keys, col("doc_id").eqNullSafe(col("_hot.doc_id")), "left")
        .withColumn("bucket", bit_count(col("length") - 1))
        .withColumn("shard", (pmod(content_hash, lit(n_shards)) + salt) % n_shards)
        .drop("_hot")
        .withColumn("sequence_id", row_number().over(bucket_window).cast("long") - 1)
        .withColumn("batch_id", floor(rank / batch_size) * id_stride + id_offset)
        .withColumn("sequence_id", rank * id_stride + id_offset)
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Group the pieces from ``decompose_documents`` into batches of ``max_length`` tokens.

    Partition the result by ``bucket`` when writing it.
    """
    pieces = decompose_documents(docs, tokenizer_file, eos_id, max_length)
    return bucket_pieces(pieces, find_hot_keys(docs, ["doc_id"]), max_length)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: RaggedArray, max_length: int
) -> pa.RecordBatch:
    """Build a record batch of pieces, computing only offsets since the tokens are contiguous."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = token_ids.lengths[:, None] // sizes
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(sizes, len(token_ids)), counts.ravel())
    doc_indices = np.repeat(np.arange(len(token_ids)), counts.sum(axis=1))
    offsets = np.append(0, np.cumsum(lengths))
    buffers = map(
        pa.py_buffer, [(4 * offsets).astype(np.int32), token_ids.values.astype("<u4")]
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": offsets[:-1] - token_ids.offsets[doc_indices],
        "length": lengths,
        "doc_tokens": token_ids.lengths[doc_indices],
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers]),
    }
    return pa.record_batch(columns)

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from leadyield.llm.packing import pack_documents
from leadyield.llm.queries import default_tokenizer_path
from leadyield.llm.token_ids import TokenEncoder
from leadyield.session import shuffle_partitions
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_colliding_columns,
)

PARTS = [
    *" \n\t.,!'#<|İΣςé\u0301\u00a0\x1c\x85漢😀1",
    "it's",
    "'LL",
    "Word",
    "<|endoftext|>",
]
PARTS += ["<|ENDOFTEXT|>", "\u1100\u1161", "\u0958", "\u212b", "ǅ"]
PIECES = st.lists(st.sampled_from(PARTS) | st.characters(codec="utf-8"), max_size=25)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [batch[row].tolist() for batch in batches for row in range(len(batch))]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.none() | PIECES.map("".join), max_size=6))
@example(["İ:", "\u0958."])
@settings(max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.works_by_word
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    byte_bpe_encoder = TokenEncoder(path.read_text(encoding="utf-8"))
    texts = ["Two  Words,\n", None]
    assert not byte_bpe_encoder.works_by_word
    assert encode_texts(byte_bpe_encoder, texts) == [
        reference_token_ids(Tokenizer.from_file(str(path)), t) for t in texts
    ]


def test_splits_document_into_power_of_two_chunks(spark):
    chunks_df = pack_documents(
        make_documents(spark, [(1, "a " * 8204)]), default_tokenizer_path(), 2
    )
    chunks = chunks_df.orderBy("start").select("start", "length", "bucket").collect()
    assert chunks == [
        (0, 4096, 12),
        (4096, 4096, 12),
        (8192, 8, 3),
        (8200, 4, 2),
        (8204, 1, 0),
    ]


def test_chunks_contain_every_token_exactly_once(spark, tokenizer):
    rows = [*edge_case_rows(), *((i, generate_prose(i, 7 * i)) for i in range(300))]
    docs_df = with_colliding_columns(make_documents(spark, rows))
    chunks = pack_documents(docs_df, default_tokenizer_path(), 2, 64).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(tokenizer, text), 2]
        start = 0
        while start < len(token_ids):
            length = min(64, 1 << (len(token_ids) - start).bit_length() - 1)
            expected[
                doc_id,
                start,
                len(token_ids),
                np.uint32(token_ids[start : start + length]).tobytes(),
            ] += 1
            start += length
    assert (
        Counter((c.doc_id, c.start, c.doc_tokens, bytes(c.ids)) for c in chunks)
        == expected
    )
    assert all(4 * c.length == len(c.ids) for c in chunks)
    assert len({c.sequence_id for c in chunks}) == len(chunks)


def test_batches_are_filled_with_equal_length_chunks_regardless_of_partitioning(spark):
    rng = random.Random(0)
    docs_df = make_documents(
        spark, ((i, generate_prose(i, rng.randint(0, 30))) for i in range(500))
    )
    chunks = pack_documents(docs_df, default_tokenizer_path(), 2, 16).collect()
    batches = defaultdict(list)
    for chunk in chunks:
        batches[chunk.batch_id].append((chunk.shard, chunk.length))
    assert all(len(set(batch)) == 1 for batch in batches.values())
    assert all(len(batch) * batch[0][1] <= 16 for batch in batches.values())
    partial_batch_counts = Counter(
        batch[0] for batch in batches.values() if len(batch) * batch[0][1] < 16
    )
    assert set(partial_batch_counts.values()) == {1}
    repartitioned_chunks = pack_documents(
        docs_df.repartition(11), default_tokenizer_path(), 2, 16
    ).collect()
    assert sorted(repartitioned_chunks) == sorted(chunks)


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_evenly_across_shards(large_data_spark, doc_id):
    n_shards = shuffle_partitions(large_data_spark)
    literal_columns = {"doc_id": lit(doc_id).cast("long"), "text": lit("a b c")}
    docs_df = large_data_spark.range(0, 100 * n_shards, 1, n_shards).withColumns(
        literal_columns
    )
    chunks = pack_documents(docs_df, default_tokenizer_path(), 2).collect()
    assert Counter(chunk.shard for chunk in chunks) == dict.fromkeys(
        range(n_shards), 100
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks) > 100


def test_accepts_empty_input_and_rejects_non_power_of_two_length(spark):
    assert (
        pack_documents(make_documents(spark, []), default_tokenizer_path(), 2).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents(spark, []), default_tokenizer_path(), 2, 1000)

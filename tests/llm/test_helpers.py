import operator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest

from leadyield.llm.arrays import prefix_scan
from leadyield.llm.bloom import BloomFilter
from leadyield.llm.corpus import SLICE_BYTES, iter_text_slices
from leadyield.llm.words import Words, mix_bits, ngram_hashes
from tests.llm.support import words_of
from tests.support.tables import create_df

TEXTS = st.lists(st.none() | st.text("ab é\n\x00", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 3))
@settings(max_examples=300)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    hashes = ngram_hashes(Words.of(pa.array(texts, pa.string())).hashes(), width)
    pairs = set()
    for row, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        pairs |= set(zip(ngrams, hashes[row].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_normalized_words_ignore_unicode_case_and_punctuation():
    hashes = Words.normalized(
        pa.array(["“Élan”—VITAL,\u00a0x2", "élan vital x2"])
    ).hashes()
    assert hashes[0].tolist() == hashes[1].tolist()


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * (SLICE_BYTES // 2), None, "b" * (3 * SLICE_BYTES), "", "c"])
    assert [
        (text_slice.start, text_slice.stop) for text_slice in iter_text_slices(texts)
    ] == [(0, 3), (3, 5)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.split(mix_bits(np.arange(40_000)), [2000])
    keys_df = create_df(
        spark, "key long", [(key,) for key in members.view(np.int64).tolist()]
    )
    bloom = BloomFilter.of(keys_df, "key")
    assert bloom.may_contain(members).all()
    assert bloom.may_contain(non_members).mean() < 0.001


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [
        [(7 * n) % 11 for n in range(size)] for size in (0, 1, 255, 256, 257, 1000)
    ]
    df = create_df(spark, "numbers array<int>", [(numbers,) for numbers in arrays])
    numbers_col = col("numbers")
    scanned_df = df.select(
        numbers_col,
        prefix_scan(numbers_col, operator.add),
        prefix_scan(numbers_col, greatest),
    )
    for values, running_sums, running_maxima in scanned_df.collect():
        assert running_sums == list(accumulate(values))
        assert running_maxima == list(accumulate(values, max))

"""Batch tokenization that encodes each distinct word only once when this gives identical ids."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leadyield.llm.corpus import iter_text_slices
from leadyield.llm.words import RaggedArray

_WORDS_PER_CALL = 256

# Letter runs that are safe to split from trailing punctuation. The last letter must be Latin-1,
# since others can normalize to a letter plus a combining mark, which then joins the punctuation.
_PLAIN_LETTERS_PATTERN = r"^\pL*[A-Za-zÀ-ÖØ-öø-ÿ]$"
_TRAILING_PUNCTUATION = "!#$%&)*,.:;?"
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(128, 256))

# Used to detect whether case, whitespace or trailing punctuation affects how a word is tokenized.
_PROBE_TEXT = (
    "The  Quick,\tbrown\nFOX's (den): 12,5!? Été... a#b c$% d&* e); f.\r\n ünï;"
)


class TokenEncoder:
    """Batch encoder that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer spends most of its time on repeated words. If its vocabulary has an end-of-word
    suffix and it tokenizes a probe text word by word and case-insensitively, the words in each
    batch are deduplicated before encoding. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]
        ] = True
        per_word_ids = next(self._by_word(pa.array([_PROBE_TEXT])))
        full_text_ids = self._whole([_PROBE_TEXT])
        self.works_by_word = bool(suffix) and np.array_equal(
            per_word_ids.values, full_text_ids.values
        )

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield each text's token ids, batched by ``iter_text_slices``. Null texts have no tokens."""
        texts = texts.fill_null("")
        if self.works_by_word:
            return self._by_word(texts)
        return (
            self._whole(texts[text_slice].to_pylist())
            for text_slice in iter_text_slices(texts)
        )

    def _whole(self, texts: list[str]) -> RaggedArray:
        ids = [
            encoding.ids
            for batch in batched(texts, _WORDS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return RaggedArray.of(
            np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> Iterator[RaggedArray]:
        word_indices, distinct_words = _dictionary_encode_words(texts)
        ids_by_word = self._words(distinct_words)
        for text_slice in iter_text_slices(texts):
            offsets = word_indices.offsets[text_slice.start : text_slice.stop + 1]
            slice_ids = ids_by_word.take(word_indices.values[offsets[0] : offsets[-1]])
            yield RaggedArray(slice_ids.values, slice_ids.offsets[offsets - offsets[0]])

    def _words(self, words: pa.Array) -> RaggedArray:
        """Encode each word, tokenizing its letters and trailing punctuation separately where safe."""
        letters = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        punctuation = pc.ascii_ltrim(words, _LETTER_BYTES)
        is_splittable = pc.match_substring_regex(letters, _PLAIN_LETTERS_PATTERN)
        prefixes = pc.if_else(
            is_splittable, pc.ascii_lower(letters), ""
        ).dictionary_encode()
        suffixes = pc.if_else(is_splittable, punctuation, words).dictionary_encode()
        encoded_parts = [
            *self._letter_runs(prefixes.dictionary),
            self._whole(suffixes.dictionary.to_pylist()),
        ]
        index_pairs = np.c_[
            prefixes.indices.to_numpy(),
            suffixes.indices.to_numpy() + len(prefixes.dictionary),
        ]
        part_ids = RaggedArray.stack(encoded_parts).take(index_pairs.ravel())
        return RaggedArray(part_ids.values, part_ids.offsets[::2])

    def _letter_runs(self, runs: pa.Array) -> Iterator[RaggedArray]:
        """Encode each batch of letter runs as one string and split the ids at end-of-word tokens.

        Falls back to encoding runs separately unless there is one end-of-word token per run.
        """
        for start in range(0, len(runs), _WORDS_PER_CALL):
            batch = (
                runs[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = self._whole([" ".join(batch)]).values
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(word_ends) == len(batch) and all(batch)
            yield (
                RaggedArray(ids, np.append(0, word_ends))
                if is_aligned
                else self._whole(batch)
            )


def _dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's words as dictionary indices, along with the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    return (
        RaggedArray.of(
            encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        ),
        encoded.dictionary,
    )

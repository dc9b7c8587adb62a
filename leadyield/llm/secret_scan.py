"""Secret detection using regexes for known formats and a randomness score for unknown ones.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the first.
"""

from __future__ import annotations

import dataclasses
import re
import string
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    left,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    xxhash64,
)

from leadyield.llm.corpus import (
    arrow_type,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from leadyield.llm.spans import mask_spans

# Maps each base kind to (regex, capture group, minimum length of that group for a valid match).
BASE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"

# The space used as start-of-token padding, followed by the valid token characters.
ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_BYTE_TO_CODE = np.array([max(ALPHABET.find(chr(byte)), 0) for byte in range(256)])

_SPANS_SCHEMA = (
    "array<struct<start: int, `end`: int, kind: string, score: double, base: boolean>>"
)
_BACKOFF_WEIGHT = 20.0
_RANDOM_LENGTH = 32
_SAMPLING_BUCKETS = 1 << 40


@dataclasses.dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratios (random vs. identifier) of each character given its context, in nats."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: str) -> float:
        """Score a token: positive if it looks random, negative if it looks like an identifier."""
        ngram_size = self.log_ratios.ndim
        codes = _encode(" " * (ngram_size - 1) + token)
        return float(
            self.log_ratios[
                *(codes[i : i + len(token)] for i in range(ngram_size))
            ].sum()
        )


def fit_character_models(samples: DataFrame, order: int = 2) -> CharacterModels:
    """Fit both models on the character n-grams of all ``samples`` (``token``, boolean ``secret``).

    Rows with a null are skipped, and duplicate rows count each time. Only the n-gram counts are
    collected, so the alphabet bounds the result size. Rare contexts back off to shorter ones. With
    no samples, the two models are identical and detect nothing.
    """
    if order not in (1, 2):
        raise ValueError("order must be 1 or 2")
    padded = concat(lit(" " * order), "token")
    ngrams = regexp_extract_all(
        padded, lit(f"(?=([ {_TOKEN_CHAR_PATTERN[1:]}{{{order + 1}}}))"), 1
    )
    exploded = samples.dropna(subset="secret").select(
        "secret", explode(ngrams).alias("gram")
    )
    table = exploded.groupBy("secret", "gram").count().toArrow()
    counts = np.zeros((2, *[len(ALPHABET)] * (order + 1)))
    codes = _encode("".join(table["gram"].to_pylist())).reshape(-1, order + 1)
    counts[table["secret"].to_numpy().astype(int), *codes.T] = table["count"].to_numpy()
    return CharacterModels(
        np.log(
            _smoothed_probabilities(counts[1]) / _smoothed_probabilities(counts[0])
        ).astype(np.float32)
    )


def generate_training_samples(docs: DataFrame, max_samples: int = 50_000) -> DataFrame:
    """Generate labelled samples from about ``max_samples`` word pairs of an unlabelled corpus.

    Adjacent word pairs are sampled by hash from all documents. Each pair is formatted as an
    identifier in a common naming style, and its digest as a secret in a common encoding.
    """
    pairs = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z]{2,}+ [A-Za-z]{2,}+(?!\S)"), 0
    )
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    max_pairs = (docs.agg(F.sum(n_spaces + 1)).first()[0] or 0) / 2
    hash_fraction = (
        pmod(xxhash64("pair", "at"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    sampled_pairs = (
        docs.select(posexplode(pairs).alias("at", "pair"))
        .where(hash_fraction * max_pairs < max_samples)
        .distinct()
        .select("pair", sha2(concat_ws(" ", "pair", "at"), 256).alias("digest"))
    )
    tokens = array(
        _synthetic_identifier(col("pair"), col("digest")),
        _synthetic_secret(col("digest")),
    )
    labelled = sampled_pairs.select(posexplode(tokens).alias("label", "token"))
    return labelled.select("token", (col("label") == 1).alias("secret"))


def find_secrets(
    docs: DataFrame,
    models: CharacterModels,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add or replace ``spans``, an array of ``start``, ``end``, ``kind``, ``score`` and ``base``.

    Base spans are full matches of ``BASE_PATTERNS``, leftmost and non-overlapping within each kind.
    A token outside them is reported as ``random`` if it has at least ``min_length`` characters,
    contains a letter, and has a log-likelihood ratio of at least ``min_log_ratio``. Every span's
    score is its log-likelihood ratio.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by kind in
    declaration order. Null and empty texts have no spans. Each row is scanned independently and in
    full, so duplicate rows get identical results and ids are ignored. No shuffle is required.
    """
    patterns = BASE_PATTERNS | {
        RANDOM_KIND: (f"{_TOKEN_CHAR_PATTERN}{{{min_length},}}", 0, min_length)
    }
    spans_type = arrow_type(_SPANS_SCHEMA)

    def find_spans(text: str, kinds: list[str]) -> list[tuple]:
        spans, base_span_mask = [], bytearray(len(text))
        for kind in kinds:
            pattern, group, min_group_length = patterns[kind]
            for match in re.finditer(pattern, text, re.ASCII):
                value, (start, end) = match[group], match.span()
                score = models.log_likelihood_ratio(value)
                if kind != RANDOM_KIND and len(value) >= min_group_length:
                    spans.append((start, end, kind, score, True))
                    base_span_mask[start:end] = b"\1" * (end - start)
                elif (
                    kind == RANDOM_KIND
                    and score >= min_log_ratio
                    and _is_candidate_token(match, base_span_mask)
                ):
                    spans.append((start, end, kind, score, False))
        return sorted(spans, key=lambda span: span[0])

    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow: it returns no offsets, but quickly rules out most kinds for most texts.
        has_match = [
            pc.match_substring_regex(texts, p[0]).to_pylist() for p in patterns.values()
        ]
        kinds = (
            list(compress(patterns, flags)) for flags in zip(*has_match, strict=True)
        )
        return pa.array(list(map(find_spans, texts.to_pylist(), kinds)), spans_type)

    return docs.withColumn(
        "spans", make_text_udf(scan_batch, _SPANS_SCHEMA)(text_or_empty())
    )


def mask_secrets(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` in each ``text`` with placeholders.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """
    doc_spans = find_secrets(docs.select("text", struct("*").alias("row")), models)
    masked = mask_spans(col("text"), col("spans")).alias("text")
    return with_struct_fields(doc_spans, struct(masked), "row.*")


def _is_candidate_token(match: re.Match, base_span_mask: bytearray) -> bool:
    """Return whether a token contains a letter and overlaps no base span."""
    return any(map(str.isalpha, match[0])) and base_span_mask.find(1, *match.span()) < 0


def _encode(text: str) -> np.ndarray:
    return _BYTE_TO_CODE[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(last character | context), recursively backing off to a uniform distribution."""
    lower_order = (
        _smoothed_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(ALPHABET)
    )
    return (counts + _BACKOFF_WEIGHT * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + _BACKOFF_WEIGHT
    )


def _synthetic_identifier(pair: Column, digest: Column) -> Column:
    """Format a word pair in snake, kebab, path, camel or constant case, or with a numeric suffix."""
    space, lower = lit(" "), F.lower(pair)
    suffix = pmod(F.hash(pair), pmod(xxhash64(pair), lit(2030)) + 1).cast("string")
    snake = replace(lower, space, lit("_"))
    camel = replace(initcap(pair), space)
    styles = [
        replace(lower, space, lit(separator)) for separator in ("", "_", "-", "/")
    ]
    styles += [
        camel,
        upper(snake),
        concat_ws("_", snake, suffix),
        concat(camel, suffix),
    ]
    return _choose_by_hash(styles, digest)


def _synthetic_secret(digest: Column) -> Column:
    """Encode a digest as hex, standard or URL-safe Base64, or single-case alphanumerics."""
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    encodings = [digest, upper(digest), base64, translate(base64, "+/", "-_")]
    return left(
        _choose_by_hash(
            [*encodings, upper(alphanumeric), F.lower(alphanumeric)], digest
        ),
        lit(_RANDOM_LENGTH),
    )


def _choose_by_hash(choices: list[Column], digest: Column) -> Column:
    return get(array(*choices), pmod(F.hash(digest), lit(len(choices))))

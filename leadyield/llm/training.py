"""Label joins and size-limited sampling for classifier training."""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from leadyield.llm.corpus import store, text_or_empty
from leadyield.operators.rows import create_local_df
from leadyield.operators.skew import skew_join

_SAMPLING_BUCKETS = 1 << 40


@dataclasses.dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample, split evenly between the two labels."""

    rows: int = 8_000
    text_bytes: int = 24 << 20


@dataclasses.dataclass(frozen=True)
class Sample:
    """A training sample of untruncated texts and their labels.

    Attributes:
        log_odds_shift: Correction to add to log odds fitted on the sample, because each label is
            sampled at a different rate.
    """

    texts: pa.Array
    labels: np.ndarray
    log_odds_shift: float


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``docs`` with their binary ``label`` (0 or 1) on ``doc_id``.

    Null ids, other label values and ids with conflicting labels are treated as unlabelled.
    Duplicate labels count once.
    """
    consistent_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
    )
    return skew_join(
        docs, consistent_labels.drop("highest"), "doc_id", unique_right=True
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Sample distinct labelled texts by hash, independently of partitioning and row order.

    Sampling uses only hashes and sizes, and only the selected texts are collected to the driver.
    """
    digest = xxhash64(text_or_empty()).alias("digest")
    text_metadata = docs.select(
        "doc_id", digest, octet_length(text_or_empty()).alias("size")
    )
    population = store(join_labels(text_metadata, labels).drop("doc_id").distinct())
    sampled_keys: dict[str, list[int]] = {"digest": [], "label": []}
    sampling_rates = [1.0, 1.0]
    for label, count in population.groupBy("label").count().collect():
        digests = _sample_digests(
            population.where(col("label") == label), count, limits
        )
        sampled_keys["digest"] += digests
        sampled_keys["label"] += [label] * len(digests)
        sampling_rates[label] = max(len(digests), 1) / count
    keys_df = broadcast(
        create_local_df(docs.sparkSession, sampled_keys, "digest long, label int")
    )
    texts = (
        docs.select(digest, text_or_empty().alias("text"))
        .join(keys_df, "digest")
        .distinct()
    )
    table = texts.toArrow().sort_by([("digest", "ascending"), ("label", "ascending")])
    log_odds_shift = math.log(sampling_rates[0] / sampling_rates[1])
    return Sample(
        table["text"].combine_chunks(), table["label"].to_numpy(), log_odds_shift
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def _sample_digests(
    population: DataFrame, population_size: int, limits: SampleLimits
) -> list[int]:
    """Select digests in deterministic pseudorandom order, up to half of the row and byte limits."""
    max_rows = limits.rows // 2
    remaining_bytes = limits.text_bytes // 2
    bucket = pmod("digest", lit(_SAMPLING_BUCKETS))
    candidates = population.where(
        bucket < _SAMPLING_BUCKETS * (2 * max_rows + 50) / population_size
    )
    digests = []
    for row in candidates.orderBy(bucket, "digest").limit(max_rows).collect():
        if row.size <= remaining_bytes:
            remaining_bytes -= row.size
            digests.append(row.digest)
    return digests

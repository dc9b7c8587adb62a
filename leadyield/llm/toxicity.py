"""Toxicity scoring with a convolutional network, and per-language threshold calibration."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
)

from leadyield.llm.convnet import ConvNet, NetworkSettings
from leadyield.llm.corpus import store, make_text_udf, text_or_empty, with_struct_fields
from leadyield.llm.training import SampleLimits, sample_labelled_texts, join_labels
from leadyield.operators.skew import skew_join

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _THRESHOLD_GRID_SIZE.
_THRESHOLD_GRID_SIZE = 200


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> ConvNet:
    """Train on a sample of the documents in ``labels`` (``doc_id``, ``label``), capped by ``limits``.

    Null and conflicting labels are ignored, and duplicate texts count once. With no labels, every
    score is below 0.5.
    """
    return ConvNet.fit(sample_labelled_texts(docs, labels, limits), settings)


def score_toxicity(docs: DataFrame, network: ConvNet) -> DataFrame:
    """Add or replace ``score``, the probability that a text is toxic. No shuffle is required.

    The score depends only on the full text, so duplicate rows get the same score. A null text is
    scored as an empty string, whose windows contain only padding.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(network.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximizes ``f1`` over all its labelled rows.

    Ties are broken by distance from 0.5, then by the lower threshold. Null languages and languages
    with fewer than ``min_examples`` of either label are omitted. Rows are first aggregated into a
    histogram, so the cost of the search does not depend on a language's row count.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_GRID_SIZE), lit(_THRESHOLD_GRID_SIZE - 1)
    )
    histogram = (
        join_labels(scored.select("doc_id", "lang", "score"), labels)
        .where(col("lang").isNotNull())
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum("label").alias("toxic"), count("*").alias("rows"))
    )
    flagged = (col("step") >= col("cut")).cast("long")
    n_toxic, n_rows = col("toxic"), col("rows")
    f1 = try_divide(2 * F.sum(flagged * n_toxic), F.sum(flagged * n_rows + n_toxic))
    distance_from_default = F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_GRID_SIZE)
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), distance_from_default, "cut"
    )
    return (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_GRID_SIZE - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            f1.alias("f1"),
            least(F.sum(n_toxic), F.sum(n_rows - n_toxic)).alias("examples"),
        )
        .where(col("examples") >= min_examples)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") == 1)
        .select("lang", (col("cut") / _THRESHOLD_GRID_SIZE).alias("threshold"), "f1")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace the per-language ``threshold`` and ``flagged`` (``score >= threshold``).

    Rows whose language is null or has no threshold fall back to ``DEFAULT_THRESHOLD``.
    """
    rows = scored.select("lang", "doc_id", struct("*").alias("row"))
    lang_thresholds = store(thresholds.select("lang", "threshold"))
    joined = skew_join(
        rows, lang_thresholds, "lang", "left", unique_right=True, spread_by=["doc_id"]
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    flagged = col("row.score") >= threshold
    result = struct(threshold.alias("threshold"), flagged.alias("flagged"))
    return with_struct_fields(joined, result, "row.*")

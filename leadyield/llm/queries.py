"""Queries that apply each corpus operator to the tables in a source directory.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, sha2, size

from leadyield.llm import personal_data, secret_scan, toxicity
from leadyield.llm.corpus import store
from leadyield.llm.decontamination import flag_contaminated
from leadyield.llm.incidence import JaccardSimilarity
from leadyield.llm.near_duplicates import jaccard_components
from leadyield.llm.packing import pack_documents
from leadyield.llm.quality_classifier import fit_quality_model, score_quality
from leadyield.llm.quality_rules import classify_by_rules
from leadyield.llm.repeated_passages import remove_repeated_passages
from leadyield.llm.spans import format_spans
from leadyield.sources.tables import repartition_if_needed, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Text costs far more to process per byte than other data, so a few megabytes overload one task.
_MIN_REPARTITION_BYTES = 4 << 20

# Maps each label column to (number of folds, index of the held-out fold).
_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table, repartitioning it across all cores if it is a single row group."""
    return repartition_if_needed(
        spark.read.parquet(table_path(source, table)), _MIN_REPARTITION_BYTES
    )


def read_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read the ``toxic`` or ``quality`` labels, excluding the held-out fold."""
    labels = read_table(spark, source, "labels").where(~_is_held_out(label_col))
    return labels.select("doc_id", col(label_col).alias("label"))


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file used for packing, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that quote a benchmark item, and report the matching item and tiles."""
    benchmark = read_table(spark, source, "benchmark")
    return flag_contaminated(_read_documents(spark, source), benchmark).drop("text")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    docs = read_table(spark, source, "documents")
    labels = read_training_labels(spark, source, "toxic")
    network = toxicity.fit_toxicity_model(docs, labels)
    scored = store(
        toxicity.score_toxicity(docs, network).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    return flagged.select(*_prediction_columns("toxic"), "lang", "threshold", "flagged")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule-based quality filter."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified = classify_by_rules(_read_documents(spark, source))
    return classified.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_probability"
    )


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(_read_documents(spark, source))


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's connected component and degree at 90% trigram Jaccard similarity."""
    similarity = JaccardSimilarity(width=3, percent=90)
    return jaccard_components(
        _read_documents(spark, source), similarity, count_links=True
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality classifier and return each document's probability of being good."""
    docs = _read_documents(spark, source)
    model = fit_quality_model(docs, read_training_labels(spark, source, "quality"))
    return score_quality(docs, model).select(*_prediction_columns("quality"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Find and summarize the PII spans in each document."""
    base_kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.base
    ]
    return _summarize_spans(
        personal_data.find_pii(_read_documents(spark, source)), base_kinds
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token id checksum."""
    tokenizer_file = tokenizer_file or default_tokenizer_path()
    return pack_documents(
        _read_documents(spark, source), tokenizer_file, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "bucket",
        "batch_id",
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Find and summarize the spans of keys, passwords and other random strings in each document."""
    docs = _read_documents(spark, source)
    models = secret_scan.fit_character_models(
        secret_scan.generate_training_samples(docs)
    )
    return _summarize_spans(
        secret_scan.find_secrets(docs, models), secret_scan.BASE_PATTERNS
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_held_out(label_col: str) -> Column:
    n_folds, held_out_fold = _FOLDS[label_col]
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def _prediction_columns(label_col: str) -> list[Column]:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return [
        col("doc_id"),
        _is_held_out(label_col).alias("held_out"),
        col("score"),
        predicted,
    ]


def _summarize_spans(doc_spans: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Return span counts per base kind, a SHA-256 of the base spans, and all spans as a string."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span["base"])
    return doc_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )

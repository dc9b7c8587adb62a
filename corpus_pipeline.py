"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the source directory containing
the labels and the benchmark. All stages except the last preserve the document schema. Stages that
pass text to Python limit the session's Arrow batch size; ``run`` restores the original setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leadyield.llm.corpus import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    store,
)
from leadyield.llm.decontamination import drop_contaminated
from leadyield.llm.near_duplicates import drop_near_duplicates
from leadyield.llm.packing import pack_documents
from leadyield.llm.personal_data import mask_pii
from leadyield.llm.quality_classifier import drop_low_quality, fit_quality_model
from leadyield.llm.queries import (
    END_OF_DOCUMENT_ID,
    default_tokenizer_path,
    read_table,
    read_training_labels,
)
from leadyield.session import configured


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop low-quality documents."""
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match half of a benchmark item in any order, or 20 consecutive words."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, default_tokenizer_path(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing each stage's output as Parquet.

    See each operator for how it handles null, empty and very long text, duplicate rows and extra
    columns. If a stage drops every document, the result is empty.
    """
    docs = read_table(spark, sf_dir, "documents")
    with configured(spark, {BATCH_BYTES_SETTING: str(BATCH_BYTES)}):
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
    return docs

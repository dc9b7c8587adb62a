"""Tests for the queries and pipeline, using the sample source and small edge-case sources."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from leadyield.crosscheck import build_statement
from leadyield.llm import queries
from leadyield.llm.corpus import store
from leadyield.llm.incidence import JaccardSimilarity
from tests.llm import (
    test_near_duplicates,
    test_personal_data,
    test_quality_rules,
    test_secret_scan,
)
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df


def column_by_id(source, table, column):
    columns = pq.read_table(f"{source}/{table}.parquet").to_pydict()
    return dict(zip(next(iter(columns.values())), columns[column], strict=True))


def write_corpus(spark, directory, rows, labels, benchmark_items):
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": with_colliding_columns(
            docs.withColumn("lang", lit(None).cast("string"))
        ),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_predicts_held_out_labels(spark, larger_source, query, label, folds, fold):
    true_labels = column_by_id(larger_source, "labels", label)
    rows = query(spark, larger_source).collect()
    assert len(rows) == len(column_by_id(larger_source, "documents", "text"))
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % folds == fold) for r in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, larger_source, label).collect()
    }
    assert training_ids == true_labels.keys() - {row.doc_id for row in held_out_rows}


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.personal_data_spans, test_personal_data),
        (queries.secret_spans, test_secret_scan),
    ],
)
def test_span_reports_count_and_hash_base_spans(spark, larger_source, query, plain):
    texts = column_by_id(larger_source, "documents", "text")
    for row in query(spark, larger_source).collect():
        spans = plain.plain_spans(texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{k}"] == sum(span[2] == k for span in spans)
            for k in plain.PLAIN_FORMS
        )
    assert not texts


def test_sample_counts_and_components_match_reference(spark, sample_source):
    rows = list(column_by_id(sample_source, "documents", "text").items())
    verdicts_df = queries.quality_verdicts(spark, sample_source).drop(
        "kept", "quality_probability"
    )
    assert_same_rows(
        verdicts_df,
        ((i, *test_quality_rules.reference_counts(text)) for i, text in rows),
    )
    expected = test_near_duplicates.all_pairs_components(rows, JaccardSimilarity(3, 90))
    components_df = queries.near_duplicate_components(spark, sample_source)
    assert_same_rows(components_df, expected)


def test_components_include_link_counts(spark, tmp_path):
    text = generate_prose(1, 90)
    rows = [
        (1, text),
        (2, text),
        (3, f"{text} More."),
        (4, generate_prose(2, 90)),
        (5, None),
    ]
    components_df = queries.near_duplicate_components(
        spark, write_corpus(spark, tmp_path, rows, [], [])
    )
    expected = [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0), (5, 5, 0)]
    assert_same_rows(
        components_df.select("doc_id", "component_id", "n_links"), expected
    )


def test_larger_sample_components_match_reference_sql(spark, larger_source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_source}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(
            build_statement("near_duplicate_components")
        ).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id, _ in expected)
    assert_same_rows(queries.near_duplicate_components(spark, larger_source), expected)


def test_detects_verbatim_contamination_and_exact_duplicates_in_sample(
    spark, larger_source
):
    texts = column_by_id(larger_source, "documents", "text")
    benchmark_items = column_by_id(larger_source, "benchmark", "text").values()
    contaminated_ids = {
        i for i, text in texts.items() if any(item in text for item in benchmark_items)
    }
    flagged_rows = (
        queries.benchmark_contamination(spark, larger_source)
        .where("contaminated")
        .collect()
    )
    assert contaminated_ids and contaminated_ids <= {row.doc_id for row in flagged_rows}
    first_id_by_text = {text: i for i, text in sorted(texts.items(), reverse=True)}
    duplicate_ids = {
        i
        for i, text in texts.items()
        if first_id_by_text[text] != i and len(text.split()) >= 20
    }
    empty_rows = (
        queries.deduplicated_passages(spark, larger_source).where("text = ''").collect()
    )
    assert duplicate_ids and duplicate_ids <= {row.doc_id for row in empty_rows}


def test_packed_piece_checksums_match_token_ids(spark, sample_source):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    texts = column_by_id(sample_source, "documents", "text")
    token_ids = {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for i, t in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_source).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_token_ids, "<u4").tobytes())


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    # Synthetic data: low-quality text, a near duplicate, a benchmark quote and an email address.
    high_quality = [(i, generate_prose(i, 90)) for i in range(100)]
    low_quality = [
        (i, "!! ".join(generate_prose(i, 90).upper().split())) for i in range(100, 140)
    ]
    benchmark_item = generate_prose(-800, 40)
    pii_template = generate_prose(202, 88) + " Write to {} now."
    injected_rows = [
        (200, high_quality[0][1] + " More."),
        (201, f"{generate_prose(201, 88)} {benchmark_item}"),
    ]
    rows = [
        *high_quality,
        *low_quality,
        *injected_rows,
        (202, pii_template.format("a@example.com")),
        *edge_case_rows(),
    ]
    labels = [(i, int(i < 100)) for i in range(140)]
    source = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    docs = queries.read_table(spark, source, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, source))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").subtract(output_df.select("doc_id"))
        dropped_ids.append(
            {
                row.doc_id
                for row in dropped_df.where("doc_id BETWEEN 0 AND 999").collect()
            }
        )
        docs = output_df
    assert dropped_ids == [set(range(100, 140)), {200}, {201}, set()]
    masked_row = docs.where("doc_id = 202").first()
    assert (masked_row.text, masked_row.n_chars) == (
        pii_template.format("[EMAIL]"),
        len(masked_row.text),
    )
    assert_same_rows(
        corpus_pipeline.run(spark, source), corpus_pipeline.pack(spark, docs, source)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )

import dataclasses
import random

import numpy as np
import pyarrow as pa
import pytest

from leadyield.llm import convnet
from leadyield.llm.convnet import ConvNet, NetworkSettings
from leadyield.llm.quality_classifier import (
    FtrlSettings,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from leadyield.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from leadyield.llm.training import Sample, SampleLimits, sample_labelled_texts
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    with_colliding_columns,
)
from tests.support.tables import create_df

SMALL_NETWORK = NetworkSettings(table_rows=1 << 16, steps=200)

# Synthetic placeholders for insults.
INSULTS = ["zorgle", "blaggy", "wumpus"]

# Synthetic corruptions that produce low-quality text.
JUNK_TRANSFORMS = [
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " | ".join(text.split()),
    lambda text: "\n".join([text[:60]] * 12),
]


def labels(spark, rows):
    return create_df(spark, "doc_id long, label int", list(rows))


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split()
    words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def toxic_rows(ids):
    return [
        (i, generate_toxic_text(i, 80) if i % 4 == 0 else generate_prose(i, 80))
        for i in ids
    ]


def junk_rows(ids):
    return [
        (
            i,
            (
                JUNK_TRANSFORMS[i % 3](generate_prose(i, 80))
                if i % 4 == 0
                else generate_prose(i, 80)
            ),
        )
        for i in ids
    ]


@pytest.fixture(scope="module")
def network(spark):
    labels_df = labels(spark, ((i, int(i % 4 == 0)) for i in range(300)))
    return fit_toxicity_model(
        make_documents(spark, toxic_rows(range(300))), labels_df, settings=SMALL_NETWORK
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    labels_df = labels(spark, ((i, int(i % 4 != 0)) for i in range(300)))
    return fit_quality_model(make_documents(spark, junk_rows(range(300))), labels_df)


def test_toxicity_model_detects_insults_in_unseen_texts(spark, network):
    scored = score_toxicity(
        make_documents(spark, toxic_rows(range(1000, 1200))), network
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored]) >= 0.98
    )


def test_toxicity_score_uses_full_text_and_is_independent_of_batch(network):
    long_text = generate_prose(5, 30_000)
    texts = [long_text, f"{long_text} Zorgle!", "", "wumpus", None]
    batch_scores = network.probabilities(pa.array(texts))
    assert (batch_scores >= 0.5).tolist() == [False, True, False, True, False]
    individual_scores = [
        network.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, rel=1e-4)


def test_wide_filters_learn_word_order():
    phrases = ("blaggy zorgle", "zorgle blaggy")
    texts = [
        f"{generate_prose(i, 4)} {phrases[i % 2]} {generate_prose(-i - 900, 4)}"
        for i in range(700)
    ]
    targets = np.arange(700) % 2
    settings = dataclasses.replace(SMALL_NETWORK, steps=600)
    model = ConvNet.fit(Sample(pa.array(texts[:600]), targets[:600], 0.0), settings)
    assert (
        np.mean((model.probabilities(pa.array(texts[600:])) >= 0.5) == targets[600:])
        >= 0.95
    )


def test_gradients_match_finite_differences():
    texts = pa.array([generate_prose(i, 6) for i in range(4)])
    targets = np.array([0, 1, 1, 0])
    model = ConvNet.fit(
        Sample(texts, targets, 0.0), NetworkSettings(table_rows=512, steps=0)
    )
    model.filter_bias[:] = 1
    embedding_rows, grads = model.gradients(
        list(convnet._encode(texts, 512, model.width)), targets
    )
    embedding_grad = np.zeros_like(model.embeddings)
    np.add.at(embedding_grad, embedding_rows, grads[0])
    embedding_grad[0] = 0

    def compute_perturbed_loss(weights, idx, delta):
        weights.flat[idx] += delta
        probs = model.probabilities(texts)
        weights.flat[idx] -= delta
        return -np.log(np.where(targets, probs, 1 - probs)).mean()

    for weights, grad in zip(
        vars(model).values(), (embedding_grad, *grads[1:]), strict=True
    ):
        idx = np.abs(grad).argmax()
        numeric_grad = (
            compute_perturbed_loss(weights, idx, 1e-3)
            - compute_perturbed_loss(weights, idx, -1e-3)
        ) / 2e-3
        assert np.ravel(grad)[idx] == pytest.approx(numeric_grad, rel=0.05)


def test_calibrates_threshold_per_language(large_data_spark):
    spark = large_data_spark
    scores = {"en": (0.1, 0.9), "de": (0.1, 0.3), "fr": (0.702, 1.0), None: (0.1, 0.2)}
    rows = [(lang, pair[i % 2]) for lang, pair in scores.items() for i in range(10)]
    rows = [(i, *row) for i, row in enumerate([*rows, ("rare", 0.1), ("rare", 0.2)])]
    scored_df = create_df(spark, "doc_id long, lang string, score double", rows)
    scored_df = scored_df.selectExpr("*", "1 AS row", "'x' AS threshold", "2 AS label")
    thresholds_df = calibrate_thresholds(
        scored_df, labels(spark, ((i, i % 2) for i in range(42)))
    )
    flagged = flag_toxic(scored_df, thresholds_df).collect()
    expected = {"en": 0.5, "de": 0.3, "fr": 0.705, None: 0.5, "rare": 0.5}
    assert {row.lang: row.threshold for row in flagged} == expected
    assert sorted(row.doc_id for row in flagged if row.flagged) == list(range(1, 30, 2))


def test_quality_model_drops_unseen_junk_without_shuffle(spark, quality_model):
    docs_df = make_documents(spark, junk_rows(range(1000, 1200)))
    filtered_df = drop_low_quality(with_colliding_columns(docs_df), quality_model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(1000, 1200) if i % 4
    ]
    assert get_executed_plan(filtered_df).count("Exchange") == get_executed_plan(
        docs_df
    ).count("Exchange")


def test_quality_model_detects_junk_after_clean_prefix(quality_model):
    text = f"{generate_prose(1, 3000)} {JUNK_TRANSFORMS[0](generate_prose(2, 20_000))}"
    assert quality_model.probabilities(pa.array([text]))[0] < 0.5


def test_l1_penalty_produces_sparse_weights(spark, quality_model):
    labels_df = labels(spark, ((i, int(i % 4 != 0)) for i in range(300)))
    no_l1_model = fit_quality_model(
        make_documents(spark, junk_rows(range(300))),
        labels_df,
        settings=FtrlSettings(l1=0),
    )
    assert (
        np.count_nonzero(quality_model.weights)
        < np.count_nonzero(no_l1_model.weights) / 5
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = make_documents(spark, ((i, generate_prose(i, 50)) for i in range(200)))
    labels_df = labels(spark, ((i, int(i < 10)) for i in range(200)))
    sample = sample_labelled_texts(docs_df, labels_df, SampleLimits(rows=40))
    assert np.bincount(sample.labels).tolist() == [20, 10]
    assert sample.log_odds_shift == pytest.approx(np.log(20 / 190))
    assert (
        sample_labelled_texts(
            docs_df.repartition(7), labels_df, SampleLimits(rows=40)
        ).texts
        == sample.texts
    )
    byte_limited_sample = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(text_bytes=2000)
    )
    assert 0 < sum(map(len, byte_limited_sample.texts.to_pylist())) <= 2000


def test_sample_handles_null_duplicate_and_conflicting_labels(spark):
    docs_df = make_documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (5, 1)]
    )
    sample = sample_labelled_texts(
        with_colliding_columns(docs_df), labels_df, SampleLimits()
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels, strict=True)) == [
        ("", 0),
        ("a", 1),
    ]


@pytest.mark.parametrize(
    ("score", "fitted"), [(score_toxicity, "network"), (score_quality, "quality_model")]
)
def test_scores_all_edge_case_rows(request, spark, score, fitted):
    model = request.getfixturevalue(fitted)
    scored = score(
        with_colliding_columns(make_documents(spark, edge_case_rows())), model
    ).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        len({round(row.score, 6) for row in scored if not (row.text or "").strip()})
        == 1
    )
    assert score(make_documents(spark, []), model).collect() == []


def test_models_trained_without_labels_accept_all_documents(spark):
    docs_df = make_documents(spark, edge_case_rows())
    empty_labels_df = labels(spark, [])
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity_model(
            make_documents(spark, []), empty_labels_df, settings=SMALL_NETWORK
        ),
    )
    assert all(row.score < 0.5 for row in scored_df.collect())
    assert (
        calibrate_thresholds(
            scored_df.selectExpr("*", "'en' AS lang"), empty_labels_df
        ).count()
        == 0
    )
    assert drop_low_quality(
        docs_df, fit_quality_model(docs_df, empty_labels_df)
    ).count() == len(edge_case_rows())


@pytest.mark.parametrize("label", [0, 1])
def test_models_trained_on_single_class_predict_that_class(spark, label):
    docs_df = make_documents(spark, ((i, generate_prose(i, 30)) for i in range(20)))
    labels_df = labels(spark, ((i, label) for i in range(20)))
    unseen_texts = pa.array([generate_prose(99, 30)])
    for model in (
        fit_quality_model(docs_df, labels_df),
        fit_toxicity_model(docs_df, labels_df, settings=SMALL_NETWORK),
    ):
        assert round(model.probabilities(unseen_texts)[0]) == label

"""Tests that the quality model learns from pairwise preferences and classifies held-out documents."""

import numpy as np
import pytest

from hangarlake.llm import jobs
from hangarlake.llm.quality import classify_quality, fit_bradley_terry
from hangarlake.llm.quality_features import N_FEATURES
from tests.lakes import create_df, rows_of
from tests.llm.corpora import make_edge_case_docs, generate_prose, read_rows, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = generate_prose(seed, 40 + seed % 200).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:6] * 20)),
    ][seed % 3]


MIXED_QUALITY_DOCS = [
    (
        doc_id,
        (
            generate_prose(doc_id, 40 + doc_id % 200)
            if doc_id % 4
            else generate_corrupted_text(doc_id)
        ),
    )
    for doc_id in range(1000, 1400)
]
PARTIAL_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(1000, 1200)]


def test_weights_are_recovered_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, N_FEATURES))
    weights = rng.normal(size=N_FEATURES) / 5
    pairs = rng.integers(500, size=(20_000, 2))
    first_wins = (
        rng.logistic(size=len(pairs))
        < (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    preferences_df = create_df(
        spark,
        np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist(),
        "better bigint, worse bigint",
    )
    features_df = create_df(
        spark, enumerate(features.tolist()), "doc_id bigint, features array<float>"
    )
    assert fit_bradley_terry(features_df, preferences_df, 20_000) == pytest.approx(
        weights, abs=0.05
    )


def test_unlabelled_and_edge_case_docs_get_valid_predictions(spark):
    labels_df = table(
        spark,
        [
            *PARTIAL_LABELS,
            (1000, 1),
            (1001, None),
            (None, 0),
            (9999, 0),
            (0, 1),
            (1, 1),
        ],
        LABELS_SCHEMA,
    )
    predictions = rows_of(
        classify_quality(
            table(spark, MIXED_QUALITY_DOCS + make_edge_case_docs()), labels_df
        ),
        "doc_id",
        "score",
        "predicted",
    )
    scores = {doc_id: score for doc_id, score, _ in predictions}
    assert len(predictions) == len(MIXED_QUALITY_DOCS + make_edge_case_docs())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in predictions
    )
    assert [scores[doc_id] >= 0.3 for doc_id, _ in MIXED_QUALITY_DOCS] == [
        doc_id % 4 > 0 for doc_id, _ in MIXED_QUALITY_DOCS
    ]
    assert [scores[doc_id] for doc_id in range(4)] == [0] * 4
    assert scores[101] == scores[-(2**63)]


def test_rejects_configured_fraction_of_documents(spark):
    predictions_df = classify_quality(
        table(spark, MIXED_QUALITY_DOCS),
        table(spark, PARTIAL_LABELS, LABELS_SCHEMA),
        100,
        reject_share=0.6,
    )
    assert predictions_df.filter("predicted = 0").count() == pytest.approx(
        0.6 * len(MIXED_QUALITY_DOCS), abs=6
    )


@pytest.mark.parametrize("labels", [[], [(1001, 1)], [(1000, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, labels):
    predictions_df = classify_quality(
        table(spark, MIXED_QUALITY_DOCS[:8]), table(spark, labels, LABELS_SCHEMA)
    )
    assert rows_of(predictions_df, "predicted") == [(1,)] * 8


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            table(spark, []), table(spark, PARTIAL_LABELS, LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_lake):
    labels = dict(read_rows(sample_lake, "labels", "doc_id", "quality"))
    predictions = rows_of(jobs.quality_scores(spark, sample_lake))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in predictions
        if is_held_out and doc_id in labels
    }
    assert held_out.keys().isdisjoint(
        doc_id
        for doc_id, in rows_of(jobs.read_training_labels(spark, sample_lake), "doc_id")
    )
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        >= 0.97
    )

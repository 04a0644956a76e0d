"""Tests for the quality classifier. Low-quality examples are deliberately corrupted texts."""

import numpy as np
import pytest

from skyledger.llm import quality, queries
from skyledger.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    compute_document_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    words = prose(seed).split()
    return ["!! ".join(words).upper(), "$$$ ".join(words), f"{words[0]} " * 90][
        seed % 3
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        prose(n, 20 + 9 * n) if n % 2 else make_low_quality_text(n) for n in range(120)
    ]
    edge_cases = [(None, 0), (1, None), (1, 1), (3, 7), (999, 0)]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(120)] + edge_cases, LABELS_SCHEMA
    )
    stats_df = compute_document_statistics(
        with_conflicting_columns(make_documents(spark, texts), "statistics", "label")
    )
    return stats_df, with_conflicting_columns(labels_df, "statistics", "label")


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def scores(spark, model, texts):
    scored_df = compute_document_statistics(make_documents(spark, texts)).withColumn(
        "x", model.score("statistics")
    )
    return [row.x for row in scored_df.orderBy("doc_id").collect()]


def test_filter_drops_unseen_low_quality_text_and_keeps_prose(spark, model):
    texts = [
        prose(500),
        prose(501, 50_000),
        prose(500),
        make_low_quality_text(600),
        make_low_quality_text(601),
        make_low_quality_text(602),
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "statistics"
    )
    assert (
        quality.filter_by_quality(docs_df, model).collect()
        == docs_df.filter("doc_id < 3").collect()
    )


def test_edge_case_texts_have_valid_scores(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert actual[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in actual)
    assert scores(spark, model, []) == []


def test_aggregated_normal_equations_match_direct_ridge_fit(training, model):
    rows = training[0].orderBy("doc_id").collect()
    features = model.features(np.array([row.statistics for row in rows]))
    residuals = features @ model.weights + model.mean_label - np.arange(120) % 2
    assert np.allclose(features.T @ residuals + 0.1 * model.weights, 0, atol=1e-8)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, labels, score):
    stats_df = compute_document_statistics(make_documents(spark, [prose(0), prose(0)]))
    model = fit_quality_model(stats_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert scores(spark, model, [prose(1), make_low_quality_text(1)]) == [score, score]


def test_fourier_features_approximate_gaussian_kernel():
    samples = np.random.default_rng(0).normal(size=(30, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), 20_000, bandwidth=2, seed=0
    )(samples)
    kernel = np.exp(-((samples[:, None] - samples) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_curve_matches_max_min_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0, 1, 25))

    def compute_positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(
            min(compute_positive_rate(a, b) for b in range(n, 25)) for a in range(n + 1)
        )
        for n in range(25)
    ]
    assert quality.isotonic_curve(np.arange(25), positives, counts)[1] == pytest.approx(
        expected
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    predictions_df = queries.quality_scores(spark, sample_dir)
    rows = predictions_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )

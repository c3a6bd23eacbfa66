"""Tests for the quality classifier, evaluated on held-out documents. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from termsight.llm import jobs
from termsight.llm.labelled import labelled_sample
from termsight.llm.quality_ranker import (
    RIDGE,
    fit_quality_model,
    fit_weights,
    filter_high_quality,
    score_quality,
)
from termsight.llm.text_features import extract_text_features
from termsight.runtime import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_by_key

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id: int) -> str:
    text = generate_text(30 + doc_id, doc_id)
    repetitive_text = " ".join(word for word in text.split() for _ in range(3))
    return {0: text.upper(), 1: text.replace(" ", " $% "), 2: repetitive_text}.get(
        doc_id % 10, text
    )


@pytest.fixture(scope="module")
def corpus(spark):
    labels = create_small_dataframe(
        spark, [(doc_id, int(doc_id % 10 > 2)) for doc_id in range(100)], LABELS_SCHEMA
    )
    return (
        documents(
            spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(300)]
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(*corpus)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scored = jobs.quality_scores(spark, medium_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9


def test_fitted_reject_share_matches_low_quality_fraction(corpus, model):
    assert model.reject_share == pytest.approx(0.3)
    assert {row.doc_id for row in filter_high_quality(corpus[0], model).collect()} == {
        n for n in range(300) if n % 10 > 2
    }


def test_explicit_reject_share_sets_rejection_rate(corpus):
    model = fit_quality_model(*corpus, reject_share=0.6)
    assert (
        filter_high_quality(corpus[0], model).count()
        == round(300 * (1 - model.reject_share))
        == pytest.approx(120, abs=3)
    )


def test_recovers_ranking_from_pairwise_preferences(spark):
    texts = [f"{generate_text(100, noise)} {'#' * 10 * noise}" for noise in range(40)]
    preferences = [(n, n + step) for n in range(37) for step in (1, 3)]
    pairs = create_small_dataframe(
        spark, preferences, "winner_id bigint, loser_id bigint"
    )
    scores = extract_text_features(pa.array(texts)) @ fit_weights(
        documents(spark, enumerate(texts)), pairs
    )
    assert np.corrcoef(np.argsort(-scores), np.arange(40))[0, 1] > 0.99


def test_weights_and_threshold_match_reference_fit(spark, corpus):
    features = extract_text_features(
        pa.array([make_document_text(doc_id) for doc_id in range(300)])
    )
    preferences = sorted(
        set(map(tuple, np.random.default_rng(0).integers(300, size=(400, 2)).tolist()))
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in preferences], float
    )
    scaled = differences / (np.sqrt(np.mean(differences**2, axis=0)) + 0.01)
    # The reference fit uses gradient descent with momentum, whereas fit_weights uses Newton's method.
    weights, velocity = np.zeros((2, scaled.shape[1]))
    for _ in range(20_000):
        gradient = RIDGE * weights - scaled.T @ (
            1 / (1 + np.exp(scaled @ weights))
        ) / len(scaled)
        weights = weights + (velocity := 0.98 * velocity - 0.3 * gradient)
    fitted = fit_weights(
        corpus[0],
        create_small_dataframe(spark, preferences, "winner_id bigint, loser_id bigint"),
    )
    np.testing.assert_allclose(differences @ fitted, scaled @ weights, atol=1e-3)

    model = fit_quality_model(*corpus, reject_share=0.2)
    assert (
        np.quantile(features @ model.weights, 0.19)
        <= model.threshold
        <= np.quantile(features @ model.weights, 0.21)
    )


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, LONG_TEXT),
        (21, generate_text(500, 1) + " ##" * 50_000),
        (None, "one"),
        (3, "one"),
    ]
    scored = score_quality(
        add_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    ).cache()
    actual = scored.select("doc_id", "score", "predicted").toPandas()
    assert (
        len(actual) == len(rows)
        and actual.score.between(0, 1).all()
        and preserves_input_columns(scored)
    )
    assert (
        actual.score[actual.doc_id.isin([0, 1])].nunique()
        == actual.score[actual.doc_id.fillna(3) == 3].nunique()
        == 1
    )
    assert actual.set_index("doc_id").predicted.loc[[20, 21]].tolist() == [1, 0]
    scored.unpersist()


def test_single_class_model_keeps_all_documents(corpus):
    docs, labels = corpus
    assert (
        filter_high_quality(
            docs, fit_quality_model(docs, labels.where("quality = 0"))
        ).count()
        == 300
    )


def test_sample_is_capped_per_class_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [*((n, "text") for n in range(20)), (1, "other"), (None, "no id")]
    )
    labels = [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 0),
        (99, 0),
        *((n, 1) for n in range(5, 20)),
    ]
    examples = labelled_sample(
        docs,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        "quality",
        per_class=3,
    )
    sample = collect_by_key(examples, "doc_id", "label")
    assert sorted(sample.values()) == [0, 1, 1, 1] and sample[1] == 0

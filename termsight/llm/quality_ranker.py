"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's strength is a linear function of its features, and document A is preferred to B with probability
``sigmoid(strength_a - strength_b)``. The weights minimise the logistic loss on the feature differences between
winners and losers. Strengths only define a ranking, so the decision threshold is chosen afterwards as a quantile of
the strengths over the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from termsight.llm.columns import text_or_empty
from termsight.llm.labelled import EXAMPLES_PER_CLASS, labelled_sample
from termsight.llm.tasks import map_slices
from termsight.llm.text_features import FEATURES, extract_text_features
from termsight.operators.ordering import with_preceding_weight
from termsight.runtime import stage

PAIRS_PER_EXAMPLE = 8
MAX_PAIRS = 200_000
RIDGE = 1e-4
SCORE_THRESHOLD = 0.7
# Strengths are quantized to this step and clipped to +/-MAX_STRENGTH to bound the size of their histogram.
STRENGTH_STEP = 2**-8
MAX_STRENGTH = 256

_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``threshold`` is the strength at the ``reject_share`` quantile of the corpus it was fitted on."""

    weights: tuple[float, ...]
    threshold: float
    reject_share: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    per_class: int = EXAMPLES_PER_CLASS,
) -> QualityModel:
    """Fit a ranking model on ``labels`` (``doc_id``, ``quality``) and set its threshold at a quantile of ``docs``.

    The weights are trained on at most ``per_class`` documents per class; the quantile is computed over all of ``docs``.
    If ``reject_share`` is omitted, the quantile with the fewest errors on the labelled examples is used. If either
    class has no examples, the model accepts every document.
    """
    examples = stage(labelled_sample(docs, labels, "quality", per_class))
    weights = fit_weights(examples, preferences_from_labels(examples))
    if not any(weights):
        return QualityModel(weights, -1.0, 0.0)
    reject_shares, thresholds, gaps = _quantiles(docs, weights)
    if reject_share is None:
        strengths = examples.select(
            "label", strength(weights).alias("strength")
        ).toArrow()
        errors = _count_errors(
            strengths["strength"].to_numpy(),
            strengths["label"].to_numpy() == 1,
            thresholds,
        )
    else:
        errors = np.abs(reject_shares - reject_share)
    # Break ties by the widest gap between adjacent strengths.
    best_index = np.lexsort((-gaps, errors))[0]
    return QualityModel(
        weights, float(thresholds[best_index]), float(reject_shares[best_index])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, with 0.7 at the model's threshold) and ``predicted`` (1 if ``score >= 0.7``, else 0).

    The score depends only on the full text. Null text is scored as an empty string, duplicate and tied rows get the
    same prediction, and empty input returns no rows. Existing columns with either name are replaced.
    """
    log_odds = (
        strength(model.weights)
        - model.threshold
        + math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
    )
    scored = docs.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def filter_high_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, with their columns unchanged."""
    return docs.filter(strength(model.weights) >= model.threshold)


def strength(weights: tuple[float, ...]) -> Column:
    def compute_strengths(texts: pa.Array) -> pa.Array:
        raw_strengths = (extract_text_features(texts) * weights).sum(axis=1)
        return pa.array(
            np.rint(raw_strengths.clip(-MAX_STRENGTH, MAX_STRENGTH) / STRENGTH_STEP)
            * STRENGTH_STEP
        )

    return map_slices(text_or_empty(), compute_strengths, "double")


def preferences_from_labels(
    examples: DataFrame, per_example: int = PAIRS_PER_EXAMPLE
) -> DataFrame:
    """Sample ``per_example`` (``winner_id``, ``loser_id``) pairs per document, each against the opposite ``label``."""
    class_counts = dict(examples.groupBy("label").count().collect())
    indexed = with_preceding_weight(
        examples.select("doc_id", "label"), ["label"], ["doc_id"], lit(1)
    )
    indexed = indexed.selectExpr("doc_id", "label", "weight_before AS place")
    opposite_class_count = when(col("label") == 1, class_counts.get(0, 1)).otherwise(
        class_counts.get(1, 1)
    )
    samples = indexed.withColumn(
        "bout", explode(sequence(lit(1), lit(per_example)))
    ).select(
        col("doc_id").alias("challenger"),
        (1 - col("label")).alias("label"),
        pmod(xxhash64("doc_id", "bout"), opposite_class_count).alias("place"),
    )
    return samples.join(indexed, ["label", "place"]).selectExpr(
        "if(label = 1, doc_id, challenger) AS winner_id",
        "if(label = 1, challenger, doc_id) AS loser_id",
    )


def fit_weights(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> tuple[float, ...]:
    """Fit a weight for each of ``FEATURES`` from (``winner_id``, ``loser_id``) pairs of documents in ``docs``.

    Trains on at most ``max_pairs`` distinct pairs, sampled by hash. All weights are 0 if there are no pairs.
    """
    id_cols = ["winner_id", "loser_id"]
    pairs = stage(
        preferences.select(id_cols)
        .dropna()
        .distinct()
        .orderBy(xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    training_docs = docs.join(
        pairs.select(explode(array(*id_cols)).alias("doc_id")), "doc_id", "left_semi"
    )
    feature_vector = map_slices(
        text_or_empty(),
        lambda texts: pa.array(list(extract_text_features(texts))),
        "array<double>",
    )
    doc_features = (
        training_docs.select("doc_id", feature_vector.alias("row"))
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
    )
    doc_ids, feature_rows = doc_features.toArrow().sort_by("doc_id").columns
    features = (
        feature_rows.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    pair_ids = np.array(
        pairs.toArrow().sort_by([(name, "ascending") for name in id_cols]).columns
    )
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if not len(winners):
        return (0.0,) * len(FEATURES)
    return tuple(_minimise_logistic_loss(features[winners] - features[losers]).tolist())


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised logistic loss on RMS-scaled features, using Newton's method with step halving."""
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 0.01
    scaled = differences / scale
    weights = np.zeros(differences.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ candidate).mean()
            + RIDGE / 2 * candidate @ candidate
        )

    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = RIDGE * weights - error_prob @ scaled / len(scaled)
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / len(
            scaled
        ) + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights / scale
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    raise RuntimeError(
        f"the preference weights did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def _quantiles(
    docs: DataFrame, weights: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each exact strength quantile, the fraction below it, a mid-gap threshold, and the gap's width."""
    strengths = docs.select(strength(weights).alias("strength"))
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    edges = np.concatenate(
        [values[:1] - STRENGTH_STEP, values, values[-1:] + STRENGTH_STEP]
    )
    return (
        np.concatenate([[0], np.cumsum(counts)]) / counts.sum(),
        (edges[1:] + edges[:-1]) / 2,
        np.diff(edges),
    )


def _count_errors(
    strengths: np.ndarray, is_positive: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    positives = np.sort(strengths[is_positive])
    negatives = np.sort(strengths[~is_positive])
    return (
        np.searchsorted(positives, thresholds)
        + len(negatives)
        - np.searchsorted(negatives, thresholds)
    )

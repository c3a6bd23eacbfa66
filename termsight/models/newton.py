"""L2-regularised logistic regression using Newton's method, fitting several models in shared passes over the data.

Each pass aggregates one gradient and one Hessian per model over all examples to compute the Newton step. This
converges in about six passes, whereas a quasi-Newton method needs dozens for each model.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.runtime import register_pickle_by_value

# A fit has converged when a step would lower the mean loss by less than roughly this amount.
TOLERANCE = 1e-9
MAX_PASSES = 100

register_pickle_by_value(sys.modules[__name__])


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging. Partial results are never returned."""


@dataclass(frozen=True)
class ModelSpec:
    """A model to train on the first ``n_inputs`` inputs of the examples whose ``period`` is less than ``before``."""

    n_inputs: int
    before: float = float("inf")


@dataclass
class FitResult:
    """Fitted parameters. ``weights[0]`` is the intercept, and ``means`` holds the training mean of each input."""

    weights: np.ndarray
    means: np.ndarray
    n_rows: int
    label_varies: bool


def fit_logistic(
    examples: DataFrame,
    specs: Sequence[ModelSpec],
    penalty: float,
    standardize: bool = True,
) -> list[FitResult]:
    """Minimise the mean log loss plus ``penalty / 2`` times the squared weights, excluding the intercept.

    ``examples`` must be staged and contain ``period``, a ``label`` of 0 or 1, and finite ``inputs``. If ``standardize``
    is set, the penalty applies to the weights of inputs scaled to unit variance. If the label is constant, the model
    predicts the smoothed positive rate.
    """
    fits, solvers = {}, {}
    for spec, sums in _aggregate_loss_and_derivatives(
        examples, {spec: np.zeros(spec.n_inputs + 1) for spec in specs}
    ).items():
        # With all weights at zero, the Hessian is a quarter of the inputs' second moments.
        _, gradient, hessian = sums
        n_rows = round(4 * hessian[0, 0])
        n_positive = round(n_rows / 2 - gradient[0])
        means, mean_squares = (
            4 * moments[1:] / max(n_rows, 1)
            for moments in (hessian[0], hessian.diagonal())
        )
        initial_weights = np.append(
            np.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)),
            np.zeros(spec.n_inputs),
        )
        fits[spec] = FitResult(initial_weights, means, n_rows, 0 < n_positive < n_rows)
        if fits[spec].label_varies:
            variances = mean_squares - means**2
            scales = np.where(
                standardize & (variances > 1e-10 * mean_squares), variances, 1
            )
            solvers[spec] = _NewtonSolver(fits[spec], np.append(0, penalty * scales))

    for _ in range(MAX_PASSES):
        if not solvers:
            break
        sums = _aggregate_loss_and_derivatives(
            examples, {spec: fits[spec].weights for spec in solvers}
        )
        solvers = {
            spec: solver
            for spec, solver in solvers.items()
            if not solver.step(*sums[spec])
        }
    if solvers:
        raise ConvergenceError(
            f"a logistic model did not reach its minimum in {MAX_PASSES} passes"
        )
    return [fits[spec] for spec in specs]


class _NewtonSolver:
    def __init__(self, fit: FitResult, penalties: np.ndarray):
        self._fit, self._penalties = fit, penalties
        self._best_loss = np.inf
        self._best_weights = fit.weights

    def step(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> bool:
        """Take a Newton step, or backtrack halfway if the loss increased. Return True on convergence."""
        fit = self._fit
        loss = loss / fit.n_rows + self._penalties @ fit.weights**2 / 2
        if loss > self._best_loss:
            fit.weights = (fit.weights + self._best_weights) / 2
            return False
        gradient = gradient / fit.n_rows + self._penalties * fit.weights
        step = np.linalg.solve(
            hessian / fit.n_rows + np.diag(self._penalties), gradient
        )
        self._best_loss, self._best_weights, fit.weights = (
            loss,
            fit.weights,
            fit.weights - step,
        )
        return gradient @ step < TOLERANCE


def _aggregate_loss_and_derivatives(
    examples: DataFrame, weights_by_spec: dict[ModelSpec, np.ndarray]
) -> dict[ModelSpec, tuple[float, np.ndarray, np.ndarray]]:
    """Sum each model's log loss, gradient and Hessian over its examples, aggregating them as one flat vector."""
    sizes = [
        1 + len(weights) + len(weights) ** 2 for weights in weights_by_spec.values()
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(size) for size in sizes]
        for batch in batches:
            inputs = np.insert(
                batch["inputs"].flatten().to_numpy().reshape(len(batch), -1),
                0,
                1,
                axis=1,
            )
            for total, (spec, weights) in zip(totals, weights_by_spec.items()):
                train_mask = batch["period"].to_numpy() < spec.before
                features = inputs[train_mask, : len(weights)]
                labels = batch["label"].to_numpy()[train_mask]
                logits = features @ weights
                probabilities = np.exp(-np.logaddexp(0, -logits))
                hessian = (
                    features.T * (probabilities * (1 - probabilities))
                ) @ features
                loss = np.sum(np.logaddexp(0, logits) - labels * logits)
                total += np.concatenate(
                    [[loss], (probabilities - labels) @ features, hessian.ravel()]
                )
        yield pa.record_batch(
            {"cell": np.arange(sum(sizes)), "value": np.concatenate([[], *totals])}
        )

    partial_sums = examples.select("period", "label", "inputs").mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    flat_sums = np.zeros(sum(sizes))
    flat_sums[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return {
        spec: (
            segment[0],
            segment[1 : len(weights) + 1],
            segment[len(weights) + 1 :].reshape(len(weights), -1),
        )
        for (spec, weights), segment in zip(
            weights_by_spec.items(), np.split(flat_sums, np.cumsum(sizes, dtype=int))
        )
    }

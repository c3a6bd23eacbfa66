"""Linear and logistic models stored as plain weights.

This lets a model be saved as a small JSON file, score rows with a column expression, and decompose
each score exactly into per-feature contributions.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from termsight.models.newton import ModelSpec, fit_logistic
from termsight.runtime import stage
from termsight.sources.schemas import conform_to_schema
from termsight.sources.store import TableStore

EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class Term:
    """A model input with its column name, SQL encoding, encoded training mean and weight."""

    column: str
    encoding: str
    mean: float
    weight: float

    def contribution_sql(self) -> str:
        """Return SQL for this input's contribution to the score, relative to its training mean."""
        return f"{self.weight!r}D * (({self.encoding}) - {self.mean!r}D)"


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``baseline`` is the score at the training means. Logistic scores are in log odds."""

    logistic: bool
    baseline: float
    terms: list[Term]
    n_rows: int
    label_varies: bool

    @property
    def inputs(self) -> list[str]:
        return [term.column for term in self.terms]

    @property
    def intercept(self) -> float:
        return self.baseline - sum(term.weight * term.mean for term in self.terms)

    def prediction(self, df: DataFrame) -> Column:
        """Return the prediction column for ``df``. Fails fast if an input column is missing or has the wrong type."""
        conform_to_schema(df, dict.fromkeys(self.inputs, "double"), "rows to score")
        score_sql = " + ".join(
            [f"{self.baseline!r}D", *(term.contribution_sql() for term in self.terms)]
        )
        return expr(probability_sql(score_sql) if self.logistic else score_sql)

    def save(self, store: TableStore, name: str) -> None:
        with store.new_folder(name) as folder:
            store.files.create_text(
                f"{folder}/model.json", json.dumps(asdict(self), indent=2)
            )

    @classmethod
    def load(cls, store: TableStore, name: str) -> "LinearModel":
        saved = json.loads(store.files.read_text(f"{store.folder(name)}/model.json"))
        return cls(**{**saved, "terms": [Term(**term) for term in saved["terms"]]})


def probability_sql(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def input_array(encodings: Mapping[str, str]) -> Column:
    return expr(f"array({', '.join(f'double({sql})' for sql in encodings.values())})")


def coalesce_small_partitions(staged_df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce small partitions. Training runs one job per pass, so scheduling overhead would dominate tiny tasks."""
    return staged_df.coalesce(n_rows // EXAMPLES_PER_TASK + 1)


def fit_logistic_model(
    examples: DataFrame,
    label: str,
    encodings: Mapping[str, str],
    penalty: float,
    standardize: bool = True,
) -> LinearModel:
    """Fit a logistic regression of ``label`` on the encoded inputs to convergence, ignoring unlabelled rows."""
    encoded = _encode_examples(examples, label, encodings)
    train_df = coalesce_small_partitions(encoded, encoded.count()).withColumn(
        "period", lit(0)
    )
    [fit] = fit_logistic(train_df, [ModelSpec(len(encodings))], penalty, standardize)
    baseline = float(fit.weights[0] + fit.weights[1:] @ fit.means)
    return LinearModel(
        True,
        baseline,
        _build_terms(encodings, fit.means, fit.weights[1:]),
        fit.n_rows,
        fit.label_varies,
    )


def fit_ridge(
    examples: DataFrame, label: str, encodings: Mapping[str, str], penalty: float
) -> LinearModel:
    """Fit a ridge regression of ``label`` using the normal equations. A constant label gives a constant model."""
    vectors = _encode_examples(examples, label, encodings).select(
        "label", array_to_vector("inputs").alias("features")
    )
    n_rows, baseline, label_varies = vectors.selectExpr(
        "count(*)",
        "coalesce(avg(label), 0D)",
        "coalesce(min(label) < max(label), false)",
    ).first()
    means = weights = np.zeros(len(encodings))
    if label_varies:
        model = LinearRegression(solver="normal", regParam=penalty).fit(
            coalesce_small_partitions(vectors, n_rows)
        )
        means = vectors.select(Summarizer.mean(col("features"))).first()[0].toArray()
        weights = model.coefficients.toArray()
    return LinearModel(
        False, baseline, _build_terms(encodings, means, weights), n_rows, label_varies
    )


def _encode_examples(
    examples: DataFrame, label: str, encodings: Mapping[str, str]
) -> DataFrame:
    labelled = examples.filter(isnotnull(label))
    return stage(
        labelled.select(
            col(label).cast("double").alias("label"),
            input_array(encodings).alias("inputs"),
        )
    )


def _build_terms(
    encodings: Mapping[str, str], means: np.ndarray, weights: np.ndarray
) -> list[Term]:
    return [
        Term(*fields)
        for fields in zip(
            encodings, encodings.values(), means.tolist(), weights.tolist()
        )
    ]

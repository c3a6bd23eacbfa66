"""Forecast end-of-term assignment scores. No join to student records is required."""

from pyspark.sql import DataFrame

from termsight.functions.numbers import clamp
from termsight.functions.weeks import feature_columns
from termsight.keys import ENROLLMENT_KEY
from termsight.models.encoding import encode
from termsight.models.linear import LinearModel, fit_ridge

L2_PENALTY = 0.001


def fit_forecast(examples: DataFrame) -> LinearModel:
    """Fit a ridge regression of ``fin_pct`` on all weekly features using the normal equations."""
    return fit_ridge(
        examples, "fin_pct", encode(feature_columns(examples.columns)), L2_PENALTY
    )


def forecast_scores(model: LinearModel, features: DataFrame) -> DataFrame:
    return features.select(
        *ENROLLMENT_KEY,
        "fin_pct",
        clamp(model.prediction(features), 0.0, 1.0).alias("forecast")
    )

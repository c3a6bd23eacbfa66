"""Predict adverse outcomes from early-week features. Models are always tested on terms after their training terms."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

from termsight.functions.weeks import (
    EARLY_WEEKS,
    feature_column,
    feature_columns,
    split_feature_column,
    weeks_through,
)
from termsight.keys import CASE, STUDENT_TERM_KEY
from termsight.models.encoding import encode, log_count, unit_score
from termsight.models.linear import (
    LinearModel,
    fit_logistic_model,
    coalesce_small_partitions,
    input_array,
    probability_sql,
)
from termsight.models.newton import ModelSpec, fit_logistic
from termsight.operators.ordering import with_preceding_weight
from termsight.runtime import create_small_dataframe, stage

# Weekly and cumulative values of a measure are nearly collinear, so the weights need an L2 penalty.
PENALTY = 0.01

# Ordinal course attributes that are known at the start of a term.
KNOWN_ATTRIBUTES = ["course_credits", "honor_course", "repeat_course", "writing"]

# Features and encoders for the small model used to report odds ratios.
INTERPRETABLE_FEATURES = {
    "csum_pct_score": unit_score,
    "csum_miss": log_count,
    "csum_late": log_count,
    "csum_pgvw": log_count,
    "crs_avg_pgvw": log_count,
}


def fit_risk(train_df: DataFrame, feature_cols: list[str]) -> LinearModel:
    """Fit a logistic regression of ``y`` on the given feature columns."""
    return fit_logistic_model(train_df, "y", encode(feature_cols), PENALTY)


def risk_coefficients(train_df: DataFrame, week: int = EARLY_WEEKS) -> DataFrame:
    """Return odds ratios for the unstandardized ``INTERPRETABLE_FEATURES``; null unless both classes are present."""
    encoders = {
        feature_column(measure, week): encoder
        for measure, encoder in INTERPRETABLE_FEATURES.items()
    }
    encodings = {column: encoder(column) for column, encoder in encoders.items()}
    model = fit_logistic_model(train_df, "y", encodings, PENALTY, standardize=False)
    weights = {term.column: term.weight for term in model.terms} | {
        "intercept": model.intercept
    }
    rows = [
        (name, math.exp(weight) if model.label_varies else None, model.n_rows)
        for name, weight in weights.items()
    ]
    return create_small_dataframe(
        train_df.sparkSession, rows, "feature string, odds_ratio double, n_rows bigint"
    )


def backtest(cases: DataFrame, last_week: int = EARLY_WEEKS) -> DataFrame:
    """Score each term's labelled ``cases`` at each weekly horizon, using models trained only on earlier terms."""
    # Sort features by week so they can be encoded once, with each horizon using a prefix of the same array.
    feature_cols = sorted(
        feature_columns(cases.columns, last_week),
        key=lambda name: split_feature_column(name)[1],
    )
    cases = stage(
        cases.filter("y IS NOT NULL").select(
            *CASE, "y", input_array(encode(feature_cols)).alias("inputs")
        )
    )
    term_sizes = dict(cases.groupBy("yrq").count().collect())

    horizons = list(product(sorted(term_sizes)[1:], weeks_through(last_week)))
    specs = [
        ModelSpec(len(feature_columns(feature_cols, through_week=week)), before=term)
        for term, week in horizons
    ]
    train_df = coalesce_small_partitions(cases, sum(term_sizes.values())).selectExpr(
        "yrq AS period", "y AS label", "inputs"
    )
    models = [
        (
            *horizon,
            fit.weights.item(0),
            fit.weights[1:].tolist() + [0.0] * (len(feature_cols) - spec.n_inputs),
        )
        for horizon, spec, fit in zip(
            horizons, specs, fit_logistic(train_df, specs, PENALTY)
        )
    ]
    schema = "yrq int, horizon_week int, intercept double, weights array<double>"
    models = create_small_dataframe(cases.sparkSession, models, schema)
    logit_sql = " + ".join(
        [
            "intercept",
            *(f"weights[{i}] * inputs[{i}]" for i in range(len(feature_cols))),
        ]
    )
    # Safe to broadcast: there is one row per term and horizon, regardless of the number of cases.
    scored = cases.join(broadcast(models), "yrq")
    return scored.selectExpr(
        *CASE, "horizon_week", "y", f"{probability_sql(logit_sql)} AS risk"
    )


def rank_risks(model: LinearModel, features: DataFrame) -> DataFrame:
    """Score each case and rank the courses within each student and term by descending risk."""
    scores = features.select(*CASE, model.prediction(features).alias("risk"))
    ranked = with_preceding_weight(
        scores,
        STUDENT_TERM_KEY,
        [desc("risk"), "course_id", "course", "user_id"],
        lit(1),
    )
    return ranked.selectExpr(*CASE, "risk", "int(weight_before + 1) AS risk_rank")

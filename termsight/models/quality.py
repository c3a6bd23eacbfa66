"""Evaluation metrics for predicted risk scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termsight.operators.ordering import with_preceding_weight


def evaluate_risk_scores(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the adverse count and rate, mean risk, Brier score and exact ROC AUC for each group of labelled rows."""
    counts_by_risk = (
        scored.filter("y IS NOT NULL")
        .groupBy(*group_cols, "risk")
        .agg(F.sum("y").alias("adverse"), expr("sum(1 - y) AS other"))
    )
    n_cases = expr("sum(adverse + other)")
    return (
        with_preceding_weight(counts_by_risk, group_cols, ["risk"], col("other"))
        .groupBy(group_cols)
        .agg(
            n_cases.alias("n_cases"),
            F.sum("adverse").alias("n_adverse"),
            (F.sum("adverse") / n_cases).alias("adverse_rate"),
            (expr("sum(risk * (adverse + other))") / n_cases).alias("mean_risk"),
            (
                expr("sum(adverse * pow(1 - risk, 2) + other * pow(risk, 2))") / n_cases
            ).alias("brier_score"),
            expr(
                "try_divide(sum(adverse * (weight_before + other / 2)), double(sum(adverse)) * sum(other)) AS roc_auc"
            ),
        )
    )

"""Build the training set and report on its inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull, zeroifnull

from termsight.functions.numbers import finite_or_null
from termsight.functions.weeks import feature_columns
from termsight.keys import ATTEMPT_KEY, CASE, ENROLLMENT_KEY
from termsight.operators.features import unpivot_weeks
from termsight.operators.joins import union_all
from termsight.operators.outcomes import COURSE_ATTRIBUTES
from termsight.operators.statistics import correlation, fill_missing_groups

CURVE_MEASURES = ["views", "curr_pct_score", "missing"]


def linked_outcomes(crosswalk: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each enrollment to all transcript rows for its student and course. Done first, while rows are narrow."""
    return (
        crosswalk.select(CASE)
        .join(labels, ATTEMPT_KEY)
        .select(*CASE, "y", *COURSE_ATTRIBUTES)
    )


def with_features(features: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Inner join ``features`` to ``linked_df`` on the enrollment key, with the feature columns first."""
    return features.join(linked_df, ENROLLMENT_KEY)


def enrollment_outcomes(linked_df: DataFrame) -> DataFrame:
    """Return one label per enrollment with a known outcome: adverse if any of its ``linked_outcomes`` is adverse."""
    return (
        linked_df.filter("y IS NOT NULL")
        .groupBy(ENROLLMENT_KEY)
        .agg(F.max("y").alias("y"))
    )


def training_set_attrition(
    feature_enrollments: DataFrame,
    parsed_enrollments: DataFrame,
    crosswalk: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Count, per term, the ``feature_enrollments`` remaining after each step of building the labelled training set."""
    attempt_labels = labels.groupBy(ATTEMPT_KEY).agg(
        count("*").alias("n_rows"), F.max("y").alias("y")
    )
    step_flags = union_all(
        [
            feature_enrollments.selectExpr(*ENROLLMENT_KEY, "true AS featured"),
            parsed_enrollments.selectExpr(*ENROLLMENT_KEY, "true AS parsed"),
            crosswalk.join(attempt_labels, ATTEMPT_KEY, "left").selectExpr(
                *ENROLLMENT_KEY, "true AS linked", "n_rows", "y"
            ),
        ]
    )
    flag_aggs = [
        F.max(name).alias(name) for name in ["featured", "parsed", "linked", "y"]
    ]
    return (
        step_flags.groupBy(ENROLLMENT_KEY)
        .agg(*flag_aggs, F.sum("n_rows").alias("n_rows"))
        .filter("featured")
        .groupBy("yrq")
        .agg(
            count("*").alias("n_enrollments"),
            count("parsed").alias("n_parsed"),
            count("linked").alias("n_linked"),
            count("n_rows").alias("n_on_transcript"),
            count("y").alias("n_labelled"),
            zeroifnull(F.sum("n_rows")).alias("n_training_rows"),
        )
    )


def feature_label_correlations(training_df: DataFrame) -> DataFrame:
    """Compute each weekly feature's mean by outcome and its correlation with the label."""
    feature_cols = feature_columns(training_df.columns)
    feature_values = (
        training_df.filter("y IS NOT NULL")
        .unpivot("y", feature_cols, "feature", "value")
        .filter(isnotnull(finite_or_null("value")))
    )
    stats = feature_values.groupBy("feature").agg(
        count("*").alias("n_rows"),
        expr("avg(if(y = 1, value, null)) AS mean_adverse"),
        expr("avg(if(y = 0, value, null)) AS mean_other"),
        correlation("value", "y").alias("correlation"),
    )
    return fill_missing_groups(stats, "feature", feature_cols, count="n_rows")


def outcome_week_curves(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate activity by term, outcome and week. ``features`` holds unimputed ``CURVE_MEASURES`` for all weeks."""
    return (
        unpivot_weeks(features.join(outcomes, ENROLLMENT_KEY))
        .groupBy("yrq", "y", "week")
        .agg(
            count("*").alias("n_enrollments"),
            avg(finite_or_null("views")).alias("mean_views"),
            avg(finite_or_null("curr_pct_score")).alias("mean_score"),
            avg(finite_or_null("missing")).alias("mean_missing"),
            expr("avg(int(views = 0)) AS silent_share"),
        )
    )

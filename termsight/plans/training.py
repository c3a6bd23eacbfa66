"""Jobs that build, export and analyze the training set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termsight.functions.grades import ADVERSE_CODES, GRADE_CUTOFF, GradingPolicy
from termsight.functions.weeks import EARLY_WEEKS, TERM_WEEKS
from termsight.operators import training
from termsight.plans.bucketed_feeds import BucketedFeeds
from termsight.plans.campus import TRAINING_TABLES, Campus
from termsight.plans.registry import job
from termsight.sources.export import export_csv
from termsight.sources.store import TableStore


@job
def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    early_weeks: int = EARLY_WEEKS,
    cutoff: float = GRADE_CUTOFF,
    adverse_codes: tuple[str, ...] = ADVERSE_CODES,
    buckets_dir: str | None = None,
) -> DataFrame:
    """Build each enrollment's early features from the raw tables and label them with the course outcome.

    If ``buckets_dir`` is set to the output directory of ``bucketed_weekly_features``, features use its bucketed feeds.
    """
    campus = Campus.open(
        spark, data_dir, *TRAINING_TABLES, policy=GradingPolicy(cutoff, adverse_codes)
    )
    if buckets_dir:
        campus = replace(
            campus, bucketed=BucketedFeeds.open(TableStore(spark, buckets_dir))
        )
    return TableStore(spark, output_dir).publish(
        "training_set", campus.training_set(last_week=early_weeks)
    )


@job
def training_set_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training set as validated CSV, with lists of its categorical and numeric columns."""
    training_df = Campus.open(spark, data_dir, *TRAINING_TABLES).training_set()
    return export_csv(TableStore(spark, output_dir), "training_set_csv", training_df)


@job
def training_set_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrollments remaining per term after each step from activity features to labelled training rows."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    enrollments = replace(campus.feeds, assignments=campus.graded_pulls).enrollments()
    return training.training_set_attrition(
        enrollments, campus.enrolled_courses, campus.crosswalk, campus.all_labels
    )


@job
def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each early feature correlates with the adverse-outcome label."""
    return training.feature_label_correlations(
        Campus.open(spark, data_dir, *TRAINING_TABLES).training_set()
    )


@job
def outcome_week_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly activity for enrollments with and without an adverse outcome, to show when they diverge."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    features = campus.features(*training.CURVE_MEASURES, last_week=TERM_WEEKS)
    return training.outcome_week_curves(
        features, training.enrollment_outcomes(campus.linked_outcomes)
    )

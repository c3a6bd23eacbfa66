"""Jobs that build features from the weekly activity feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from termsight.functions.weeks import TERM_WEEKS, weeks_through
from termsight.operators import assignments
from termsight.operators.features import (
    assignment_block,
    build_feature_table,
    unpivot_weeks,
    page_view_block,
    url_block,
)
from termsight.operators.partitioning import estimate_task_count
from termsight.plans.bucketed_feeds import BucketedFeeds
from termsight.plans.campus import FEED_TABLES, Campus
from termsight.plans.registry import job
from termsight.sources.store import TableStore
from termsight.sources.tables import fingerprint_inputs, read_table


def _load_graded_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignments.current_pulls(
        assignments.graded_pulls(read_table(spark, data_dir, "weekly_assignments"))
    )


@job
def assignment_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current record for each enrollment and week, and quarantine rows with an incomplete key."""
    feed = read_table(spark, data_dir, "weekly_assignments")
    published_tables = TableStore(spark, output_dir).publish_all(
        {
            "assignment_panel": assignments.assignment_panel(feed),
            "assignment_rejects": assignments.pulls_with_missing_keys(feed),
        }
    )
    return published_tables["assignment_panel"]


@job
def zero_point_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the course sites excluded from the assignment features because they award no points."""
    return assignments.zero_point_courses(
        read_table(spark, data_dir, "weekly_assignments")
    )


@job
def assignment_running_totals(
    spark: SparkSession, data_dir: str, skip_nulls: bool = False
) -> DataFrame:
    """Compute running points, scores and status counts per enrollment and week."""
    return assignments.running_totals(_load_graded_panel(spark, data_dir), skip_nulls)


@job
def student_week_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's weekly workload, late and missing work and mean score across its courses."""
    return assignments.student_week_load(_load_graded_panel(spark, data_dir))


@job
def course_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrollment's end-of-term totals, final score and missing, on-time and late rates."""
    return assignments.course_summary(_load_graded_panel(spark, data_dir))


@job
def week_grid(spark: SparkSession, data_dir: str, weeks: int = TERM_WEEKS) -> DataFrame:
    """Densify the assignment feed to one row per enrollment and term week, filling missing weeks with 0."""
    return assignments.build_week_grid(
        read_table(spark, data_dir, "weekly_assignments"), weeks_through(weeks)
    )


@job
def assignment_features(
    spark: SparkSession, data_dir: str, weeks: int = TERM_WEEKS
) -> DataFrame:
    """Build one row per enrollment with ten assignment measures per week and the final score."""
    feed = read_table(spark, data_dir, "weekly_assignments")
    # Build the wide rows in the size-bounded tasks that aggregate the feed, so no join has to shuffle and sort them.
    n_tasks = estimate_task_count(spark, feed.count())
    return build_feature_table(
        assignment_block(assignments.graded_pulls(feed), weeks, n_tasks=n_tasks),
        n_tasks=n_tasks,
    )


@job
def page_view_features(
    spark: SparkSession, data_dir: str, weeks: int = TERM_WEEKS
) -> DataFrame:
    """Build one row per enrollment with weekly and cumulative page views, plus course and account averages."""
    return build_feature_table(
        page_view_block(read_table(spark, data_dir, "weekly_page_views"), weeks)
    )


@job
def page_view_weeks(
    spark: SparkSession, data_dir: str, weeks: int = TERM_WEEKS
) -> DataFrame:
    """Unpivot the page-view features to one row per enrollment and week, for plots and time-series models."""
    return unpivot_weeks(page_view_features(spark, data_dir, weeks))


@job
def url_features(
    spark: SparkSession, data_dir: str, weeks: int = TERM_WEEKS
) -> DataFrame:
    """Build one row per enrollment with weekly visits per URL category."""
    return build_feature_table(
        url_block(read_table(spark, data_dir, "weekly_url_counts"), weeks)
    )


@job
def weekly_features(
    spark: SparkSession, data_dir: str, weeks: int = TERM_WEEKS
) -> DataFrame:
    """Combine the features of all three feeds for every enrollment in any of them. Missing values stay null."""
    return Campus.open(spark, data_dir, *FEED_TABLES).features(
        last_week=weeks, with_final_score=True
    )


@job
def bucketed_weekly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = TERM_WEEKS,
    n_buckets: int | None = None,
) -> DataFrame:
    """Build the weekly features from co-bucketed feeds, which merge without a shuffle.

    The bucketed tables are rewritten only if the inputs have changed. ``training_set`` can reuse the output directory.
    """
    campus = Campus.open(spark, data_dir, *FEED_TABLES)
    input_fingerprint = (
        f"{n_buckets};{fingerprint_inputs(spark, data_dir, FEED_TABLES)}"
    )
    bucketed = BucketedFeeds.land(
        TableStore(spark, output_dir), campus.feeds, input_fingerprint, n_buckets
    )
    return replace(campus, bucketed=bucketed).features(
        last_week=weeks, with_final_score=True
    )

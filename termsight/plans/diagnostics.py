"""Jobs that check feed quality and summarize scores and engagement without reading student records."""

from pyspark.sql import DataFrame, SparkSession

from termsight.functions.weeks import EARLY_WEEKS
from termsight.operators import engagement, feed_checks, score_reports
from termsight.operators.density import N_POINTS
from termsight.operators.features import (
    assignment_block,
    build_feature_table,
    page_view_block,
)
from termsight.plans import features
from termsight.plans.campus import FEED_TABLES, Campus
from termsight.plans.registry import job
from termsight.sources.tables import read_table


@job
def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrollments covered by each combination of the three feeds, per term."""
    return feed_checks.feed_coverage(Campus.open(spark, data_dir, *FEED_TABLES).feeds)


@job
def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing keys, exact duplicates and conflicting versions of a key, per feed and term."""
    return feed_checks.feed_quality(Campus.open(spark, data_dir, *FEED_TABLES).feeds)


@job
def late_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival latency and restatement frequency of assignment data, per term and week."""
    campus = Campus.open(spark, data_dir, "weekly_assignments", "calendar_days")
    return feed_checks.late_pulls(campus["weekly_assignments"], campus["calendar_days"])


@job
def early_scores_as_known(
    spark: SparkSession, data_dir: str, week: int = EARLY_WEEKS
) -> DataFrame:
    """Compare each early running score as of one week later with its final value, to detect look-ahead bias."""
    campus = Campus.open(spark, data_dir, "weekly_assignments", "calendar_days")
    return feed_checks.early_scores_as_known(
        campus.graded_pulls, campus["calendar_days"], week
    )


@job
def score_status_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the final score with the rates of missing, on-time and late work."""
    return score_reports.score_status_correlations(
        features.course_summary(spark, data_dir)
    )


@job
def term_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the final score and status rates per term."""
    return score_reports.term_score_quantiles(features.course_summary(spark, data_dir))


@job
def approx_term_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the final score and status rates, per term and overall, without a sort."""
    return score_reports.approx_term_score_quantiles(
        features.course_summary(spark, data_dir)
    )


@job
def term_score_histogram(
    spark: SparkSession, data_dir: str, bins: int = 16
) -> DataFrame:
    """Compute normalized histograms of the final score and status rates per term, for violin plots."""
    return score_reports.term_score_histogram(
        features.course_summary(spark, data_dir), bins
    )


@job
def term_score_density(
    spark: SparkSession, data_dir: str, n_points: int = N_POINTS
) -> DataFrame:
    """Estimate smoothed densities of the final score and status rates per term, for violin plots."""
    return score_reports.term_score_density(
        features.course_summary(spark, data_dir), n_points
    )


@job
def course_peer_ranks(
    spark: SparkSession, data_dir: str, week: int = EARLY_WEEKS
) -> DataFrame:
    """Rank each enrollment within its course by early page views and running score."""
    campus = Campus.open(spark, data_dir, "weekly_assignments", "weekly_page_views")
    blocks = [
        assignment_block(campus.graded_pulls, week, with_final_score=False),
        page_view_block(campus["weekly_page_views"], week),
    ]
    ranking_features = build_feature_table(
        *[block.only(*engagement.RANKED_MEASURES.values()) for block in blocks]
    )
    return engagement.course_peer_ranks(ranking_features, week)


@job
def engagement_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which an enrollment's page views drop sharply relative to both its own history and its class."""
    return engagement.engagement_drops(read_table(spark, data_dir, "weekly_page_views"))


@job
def inactivity_streaks(
    spark: SparkSession, data_dir: str, min_weeks: int = 2
) -> DataFrame:
    """Find streaks of consecutive weeks without page views and flag whether activity resumed."""
    return engagement.inactivity_streaks(
        read_table(spark, data_dir, "weekly_page_views"), min_weeks
    )


@job
def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active accounts and course sites per week, per term and overall."""
    campus = Campus.open(spark, data_dir, "weekly_page_views", "weekly_url_counts")
    return engagement.approx_active_users(
        campus["weekly_page_views"], campus["weekly_url_counts"]
    )

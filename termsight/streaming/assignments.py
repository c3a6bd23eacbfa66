"""Incremental aggregations of the assignment stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, when

from termsight.functions.numbers import total
from termsight.functions.terms import utc_date
from termsight.functions.weeks import EARLY_WEEKS, weeks_through
from termsight.keys import ENROLLMENT_KEY, ENROLLMENT_WEEK_KEY, has_key
from termsight.operators.assignments import latest_pulls, clean_pulls
from termsight.streaming.running_table import IncrementalTable
from termsight.streaming.running_totals import StateTable, RunningTotals

# Number of missing assignments in a course's early weeks that triggers an alert.
ALERT_THRESHOLD = 3


def scored_pulls(assignments: DataFrame) -> DataFrame:
    """Clean assignment pulls and select the input columns for ``COURSE_TOTALS``."""
    return clean_pulls(assignments).select(
        *ENROLLMENT_WEEK_KEY, "pts_possible", "score", "statusmissing", "pulled_at"
    )


def _course_totals(weeks: DataFrame) -> DataFrame:
    total_points = total("pts_possible")
    total_score = total("score")
    return weeks.groupBy(ENROLLMENT_KEY).agg(
        count("*").alias("n_weeks"),
        total_points.alias("total_pts"),
        total_score.alias("total_score"),
        total("statusmissing").alias("total_missing"),
        when(total_points > 0, least(total_score / total_points, lit(1.0))).alias(
            "pct_score"
        ),
        F.max("pulled_at").alias("last_pulled_at"),
    )


COURSE_TOTALS = IncrementalTable(
    "stream_course_totals", latest_pulls, _course_totals, ENROLLMENT_KEY
)


def early_missing_pulls(
    assignments: DataFrame, last_week: int = EARLY_WEEKS
) -> DataFrame:
    """Select missing-assignment counts through ``last_week`` as the input for ``missing_work_alerts``."""
    early_pulls = clean_pulls(assignments).filter(col("week").between(1, last_week))
    return early_pulls.select(*ENROLLMENT_WEEK_KEY, "statusmissing", "pulled_at")


def _alerts(
    weeks: DataFrame, identities: DataFrame, threshold: int, last_week: int
) -> DataFrame:
    alert_week_candidates = [
        expr(
            f"if(sum(if(week <= {week}, statusmissing, 0D)) >= {threshold}, {week}, null)"
        )
        for week in weeks_through(last_week)
    ]
    return (
        weeks.groupBy(ENROLLMENT_KEY)
        .agg(
            coalesce(*alert_week_candidates).alias("alert_week"),
            F.sum("statusmissing").alias("n_missing"),
        )
        .filter(col("n_missing") >= threshold)
        .join(identities, "user_id")
        .select(*ENROLLMENT_KEY, "student_key", "alert_week", "n_missing")
    )


def missing_work_alerts(
    identities: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    last_week: int = EARLY_WEEKS,
) -> IncrementalTable:
    """Build the alert table for students in ``identities`` with at least ``threshold`` missing assignments in a course.

    An alert is retracted if a regrade brings the count below the threshold.
    """
    summarize = partial(
        _alerts, identities=identities, threshold=threshold, last_week=last_week
    )
    return IncrementalTable(
        "stream_missing_work_alerts", latest_pulls, summarize, ENROLLMENT_KEY
    )


def pull_events(assignments: DataFrame) -> DataFrame:
    """Build the input for ``PULL_VOLUME``: one event per assignment row, with its UTC pull date."""
    return assignments.select(
        utc_date("pulled_at").alias("pull_date"),
        *ENROLLMENT_WEEK_KEY,
        "pulled_at",
        lit(1).cast("bigint").alias("n_copies"),
    )


def _row_counts(pulls: DataFrame) -> DataFrame:
    return pulls.withColumn("keyed", has_key(ENROLLMENT_WEEK_KEY)).selectExpr(
        "pull_date",
        "n_copies AS n_rows",
        "if(keyed, 0, n_copies) AS n_keyless",
        "if(keyed, n_copies - 1, 0) AS n_repeats",
    )


_PULL_KEY = ["pull_date", *ENROLLMENT_WEEK_KEY, "pulled_at"]
_SITE_DAY_KEY = ["pull_date", "course_id"]

PULL_COUNTS = StateTable(
    "stream_pull_volume_pulls",
    _PULL_KEY,
    lambda events: events.groupBy(_PULL_KEY).agg(F.sum("n_copies").alias("n_copies")),
    _row_counts,
)
# Each course site contributes 1 per day however often it appears, which turns the distinct count into a sum.
DAILY_SITES = StateTable(
    "stream_pull_volume_sites",
    _SITE_DAY_KEY,
    lambda events: events.filter("course_id IS NOT NULL")
    .select(_SITE_DAY_KEY)
    .distinct(),
    lambda sites: sites.selectExpr("pull_date", "1L AS n_courses"),
)
PULL_VOLUME = RunningTotals(
    "stream_pull_volume", [PULL_COUNTS, DAILY_SITES], ["pull_date"]
)

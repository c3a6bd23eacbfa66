"""Incremental aggregations of the page-view and URL streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termsight.functions.numbers import finite_sql
from termsight.functions.weeks import (
    EARLY_WEEKS,
    TERM_WEEKS,
    count_categories,
    count_column,
    weeks_through,
)
from termsight.keys import COURSE_TERM_KEY, ENROLLMENT_KEY, has_key
from termsight.operators.features import merged_counts
from termsight.operators.joins import union_all
from termsight.streaming.running_table import IncrementalTable
from termsight.streaming.running_totals import StateTable, RunningTotals

_ALL_WEEKS = weeks_through(TERM_WEEKS)
_EARLY_WEEKS = weeks_through(EARLY_WEEKS)
_COURSE_WEEK_KEY = ["yrq", "course_id", "week"]

# Flag columns that identify each row's source stream.
_SOURCE_FLAGS = ["in_page_views", "in_url_counts"]


def _weekly_views(enrollments: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{week}, coalesce({count_column('views', week)}, 0D)" for week in _ALL_WEEKS
    )
    return enrollments.selectExpr(
        *COURSE_TERM_KEY, f"stack({TERM_WEEKS}, {stack_args}) AS (week, views)"
    ).selectExpr(
        *_COURSE_WEEK_KEY,
        "1L AS n_enrollments",
        "bigint(views > 0) AS n_active",
        "views AS total_views",
    )


ENROLLMENT_VIEWS = StateTable(
    "stream_course_week_views_enrollments",
    ENROLLMENT_KEY,
    partial(merged_counts, categories=["views"], weeks=_ALL_WEEKS),
    _weekly_views,
)
COURSE_WEEK_VIEWS = RunningTotals(
    "stream_course_week_views",
    [ENROLLMENT_VIEWS],
    _COURSE_WEEK_KEY,
    lambda totals: totals.selectExpr(
        "*", "total_views / n_enrollments AS crs_avg_pgvw"
    ),
)


def early_activity(page_views: DataFrame, url_counts: DataFrame) -> DataFrame:
    """Build the input for ``ACTIVITY_MERGE``. A union lets matching rows merge however far apart they arrive."""

    def select_early_counts(
        stream: DataFrame, source_flag: str, **aliases: str
    ) -> DataFrame:
        count_exprs = [
            f"{finite_sql(count_column(category, week))} AS {count_column(aliases.get(category, category), week)}"
            for category in count_categories(stream.columns)
            for week in _EARLY_WEEKS
        ]
        return stream.filter(has_key(ENROLLMENT_KEY)).selectExpr(
            *ENROLLMENT_KEY, f"true AS {source_flag}", *count_exprs
        )

    return union_all(
        [
            select_early_counts(page_views, "in_page_views"),
            select_early_counts(url_counts, "in_url_counts", views="url_views"),
        ]
    )


def _merge_max_values(rows: DataFrame) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in ENROLLMENT_KEY]
    return rows.groupBy(ENROLLMENT_KEY).agg(
        *[expr(f"max({name}) AS {name}") for name in value_cols]
    )


def _early_totals(enrollments: DataFrame) -> DataFrame:
    def early_total_sql(category: str) -> str:
        return " + ".join(
            f"coalesce({count_column(category, week)}, 0D)" for week in _EARLY_WEEKS
        )

    url_categories = [
        name for name in count_categories(enrollments.columns) if name != "views"
    ]
    flag_exprs = [f"{flag} IS NOT NULL AS {flag}" for flag in _SOURCE_FLAGS]
    total_exprs = [
        f"if({flag}, {early_total_sql(category)}, null) AS early_{category}"
        for flag, categories in zip(_SOURCE_FLAGS, [["views"], url_categories])
        for category in categories
    ]
    return enrollments.selectExpr(*ENROLLMENT_KEY, *flag_exprs, *total_exprs)


ACTIVITY_MERGE = IncrementalTable(
    "stream_activity_merge", _merge_max_values, _early_totals, ENROLLMENT_KEY
)

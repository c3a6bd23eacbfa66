"""Tests for weekly features, using hand-computed expected values."""

from datetime import timedelta
from math import inf, nan

import pytest

from termsight.operators import assignments
from termsight.operators.features import (
    assignment_block,
    build_feature_table,
    unpivot_weeks,
    page_view_block,
    url_block,
)
from tests.rows import PULLED_AT, collect_by_key, table

NEXT_PULLED_AT = PULLED_AT + timedelta(days=7)


@pytest.fixture(scope="module")
def pulls(spark):
    rows = [
        (1, 10, 1, 10, 8, 2, 1, 0, 1),
        (1, 10, 2, 0, 0, 1, 0, 0, 1),
        (1, 10, 3, 10, None, 1, 0, 1, 0),
        (1, 10, 4, 20, 10, 1, 0, 0, 1),
        (1, 11, 1, 10, 12, 1, 0, 0, 1),
        (1, 11, 3, 0, 5, 1, 1, 0, 0),
        (2, 10, 1, 0, 0, 1, 0, 0, 1),
        (2, 12, 1, None, None, 1, 0, 1, 0),
    ]
    columns = "user_id course_id week pts_possible score n_assgn statuslate statusmissing statuson_time"
    return assignments.graded_pulls(table(spark, "weekly_assignments", columns, rows))


def test_scores_handle_zero_points_and_nulls(pulls):
    weekly_df = unpivot_weeks(
        build_feature_table(assignment_block(pulls, last_week=4))
    ).filter("curr_pct_score IS NOT NULL")
    measures = "curr_pct_score csum_pct_score all_mean_curr_score all_assignments"
    assert collect_by_key(weekly_df, "user_id course_id week", measures) == {
        (1, 10, 1): (0.8, 0.8, 1.0, 3),
        (1, 10, 2): (1.0, 0.8, 1.0, 1),
        (1, 10, 3): (1.0, 1.0, inf, 2),
        (1, 10, 4): (0.5, 1.0, 0.5, 1),
        (1, 11, 1): (1.2, 1.2, 1.0, 3),
        (1, 11, 3): (inf, 1.7, inf, 2),
        (2, 10, 1): (1.0, 1.0, 1.0, 1),
    }


def test_final_score_is_capped_and_null_without_possible_points(pulls):
    summary_df = assignments.course_summary(assignments.latest_pulls(pulls))
    assert collect_by_key(
        summary_df, "user_id course_id", "fin_pct fin_miss fin_ontime fin_late"
    ) == {
        (1, 10): (0.45, 0.2, 0.6, 0.2),
        (1, 11): (1.0, 0.0, 0.5, 0.5),
        (2, 10): (None, 0.0, 1.0, 0.0),
    }


@pytest.mark.parametrize(
    ("skip_nulls", "expected"), [(False, [8, 8, None, None]), (True, [8, 8, 8, 18])]
)
def test_running_total_after_null_score(pulls, skip_nulls, expected):
    totals_df = assignments.running_totals(assignments.latest_pulls(pulls), skip_nulls)
    assert collect_by_key(
        totals_df.filter("user_id = 1 AND course_id = 10"), "week", "csum_score"
    ) == dict(enumerate(expected, 1))


def test_zero_point_courses_use_only_latest_records(spark):
    rows = [
        *[(1, 10, 1, 5, PULLED_AT), (1, 10, 1, None, NEXT_PULLED_AT)],
        *[(1, 11, 1, 0, PULLED_AT), (1, 11, 1, 5, NEXT_PULLED_AT)],
        *[(1, 12, 1, 5, PULLED_AT), (2, 12, 9, -5, PULLED_AT)],
        *[(1, 13, 1, 5, PULLED_AT), (2, 13, 1, 0, NEXT_PULLED_AT)],
        *[(1, 14, 1, inf, PULLED_AT), (None, 14, 1, 5, PULLED_AT)],
    ]
    feed_df = table(
        spark,
        "weekly_assignments",
        "user_id course_id week pts_possible pulled_at",
        rows,
    )
    assert collect_by_key(
        assignments.zero_point_courses(feed_df), "course_id", "n_rows"
    ) == {10: 1, 12: 2, 14: 1}


def test_early_features_keep_late_starters_and_count_work_before_week_one(spark):
    rows = [
        (1, 10, 9, 10, 5),
        (2, 10, -1, 10, 0),
        (2, 10, 0, 10, 0),
        (2, 10, 1, 20, 20),
    ]
    feed_df = table(
        spark, "weekly_assignments", "user_id course_id week pts_possible score", rows
    )
    features_df = build_feature_table(
        assignment_block(assignments.graded_pulls(feed_df), 1, with_final_score=False),
        fill=0,
    )
    assert "fin_pct" not in features_df.columns
    assert collect_by_key(
        features_df, "user_id", "curr_pct_score_wk01 csum_pct_score_wk01"
    ) == {1: (0, 0), 2: (1, 0.5)}


def test_missing_page_views_count_as_zero_in_totals_and_means(spark):
    rows = [
        (1, 10, 4, None),
        (1, 10, 1, nan),
        (1, 11, 2, 6),
        (2, 10, None, 3),
        (None, 10, 50, 50),
    ]
    feed_df = table(
        spark, "weekly_page_views", "user_id course_id views_week_1 views_week_2", rows
    )
    weekly_df = unpivot_weeks(
        build_feature_table(page_view_block(feed_df, last_week=2))
    )
    assert collect_by_key(
        weekly_df, "user_id course_id week", "views csum_pgvw crs_avg_pgvw usr_avg_pgvw"
    ) == {
        (1, 10, 1): (4, 4, 2.0, 3.0),
        (1, 10, 2): (0, 4, 1.5, 3.0),
        (1, 11, 1): (2, 2, 2.0, 3.0),
        (1, 11, 2): (6, 8, 6.0, 3.0),
        (2, 10, 1): (0, 0, 2.0, 0.0),
        (2, 10, 2): (3, 3, 1.5, 3.0),
    }


def test_url_weeks_come_from_column_names_not_positions(spark):
    schema = "wiki_week_2 double, course_id bigint, wiki_week_1 double, user_id bigint, yrq int"
    feed_df = spark.createDataFrame([(7.0, 10, None, 1, 20241)], schema)
    features_df = build_feature_table(url_block(feed_df, last_week=2))
    assert collect_by_key(features_df, "user_id", "wiki_wk01 wiki_wk02") == {
        1: (None, 7)
    }


def test_week_grid_accepts_unsorted_and_duplicate_weeks(spark):
    feed_df = table(
        spark,
        "weekly_assignments",
        "user_id course_id week score",
        [(1, 10, 5, 3), (2, 11, None, 9)],
    )
    grid_df = assignments.build_week_grid(feed_df, weeks=[5, 2, 5], fill=-1.0)
    assert collect_by_key(grid_df, "user_id course_id week", "observed score") == {
        (1, 10, 2): (False, -1),
        (1, 10, 5): (True, 3),
        (2, 11, 2): (False, -1),
        (2, 11, 5): (False, -1),
    }

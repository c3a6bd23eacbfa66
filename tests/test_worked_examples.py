"""Tests of job output on the tiny campus dataset against results hand-computed from each job's intended behavior."""

from collections import Counter
from math import sqrt

import pytest

from termsight.cli import get_registered_jobs
from tests.tiny_campus import SPRING, SUMMER, WINTER, noon_on_day


def make_example(
    job: str, columns: str, *expected_rows: tuple, where: str = "true", **options
):
    return pytest.param(job, options, where, columns.split(), expected_rows, id=job)


EXTRACT_EXAMPLES = [
    # Break days collapse into one row; a week spanning two fiscal years produces two rows.
    make_example(
        "term_calendar",
        "yrq fiscal_yr week",
        *[(WINTER, 2024, week) for week in (1, 3, 4, None)],
        (SPRING, 2024, 1),
        (SPRING, 2025, 1),
    ),
    # Two programs fan out to two rows, the latest flag is used even if null, and n_unmet defaults to null, not 0.
    make_example(
        "census_snapshot",
        "student_key qtr major_abbr stem_flag n_unmet",
        (1, 1, "MATH", "Y", 2),
        (1, 2, None, None, None),
        (2, 1, "ART ", None, None),
        (2, 1, "BIO", None, None),
    ),
    make_example(
        "student_profile",
        "student_key login s1_high_act conditional",
        (1, "ann ", 0, True),
        (3, None, None, None),
    ),
    make_example(
        "current_registration", "student_key qtr class_level", *[(1, 3, 2)] * 2
    ),
    make_example(
        "current_courses",
        "student_key crs_curric_abbr request_status",
        (1, "BIO ", None),
        (1, "ART", "A"),
        (2, "BIO", "D "),
    ),
    # A duplicated single major fans out to four rows, and n_majors is the maximum ordinal.
    make_example(
        "term_transcript",
        "student_key qtr major_abbr major_abbr2 n_majors",
        *[(1, 1, "MATH", "ART", 4)] * 2,
        *[(2, 1, "ART ", None, 1)] * 4,
        (2, 2, "BIO", None, 1),
        (3, 1, None, None, None),
    ),
    make_example(
        "course_transcript",
        "student_key dept_abbrev grade",
        (1, "MATH ", "A"),
        (1, "ART", "CR"),
        *[(2, "MATH", grade) for grade in ("20", "30", "A")],
        (2, "ART", "W "),
    ),
    make_example(
        "program_enrollment",
        "student_key qtr_key census_day_ind cum_gpa",
        *[(1, 1, "Y", None)] * 2,
        (1, 2, "Y", 4),
        (2, 2, "Y", 3),
        (2, 1, "N", None),
    ),
    make_example(
        "cohort_extract_run",
        "extract_name n_rows n_students",
        ("term_calendar", 6, None),
        ("census_snapshot", 4, 2),
        ("student_profile", 2, 2),
        ("current_registration", 2, 1),
        ("current_courses", 3, 2),
        ("term_transcript", 8, 3),
        ("course_transcript", 6, 2),
        ("program_enrollment", 5, 2),
    ),
]

RECORD_REPORT_EXAMPLES = [
    make_example(
        "census_day_majors",
        "qtr_key n_students n_full_time total_credits mean_gpa",
        (1, 1, 1, 15, None),
        (2, 2, 1, 21, 3.5),
    ),
    make_example(
        "gpa_reconciliation",
        "student_key yrq warehouse_gpa transcript_gpa verdict",
        (1, WINTER, None, None, "no_gpa"),
        (1, SPRING, 4, 4, "agree"),
        (2, SPRING, 3, 2.5, "differ"),
    ),
    make_example(
        "census_changes",
        "student_key qtr first_credits census_credits census_major change_type",
        (1, 1, 12, 15, "MATH", "credits_changed"),
        (1, 2, None, 9, None, "joined"),
        (2, 1, None, 10, "ART ", "joined"),
        (2, 2, 5, None, None, "left"),
    ),
    make_example(
        "major_transitions",
        "from_major to_major n_moves n_students n_after_adverse",
        ("ART", "BIO", 1, 1, 1),
    ),
    make_example(
        "outcomes_by_background",
        "class_level in_stem had_unmet conditional n_rows n_students adverse_rate",
        (1, True, True, True, 1, 1, 0),
        (2, False, False, None, 3, 1, 2 / 3),
    ),
]

LINKING_EXAMPLES = [
    make_example(
        "activity_scope",
        "member_type member_id",
        *[("user", user_id) for user_id in (10, 11, 20, 30, 31, 99)],
        *[("course", course_id) for course_id in (6, 7, 8, 9)],
        ("first_term", WINTER),
        ("last_term", SPRING),
    ),
    make_example(
        "enrollment_crosswalk",
        "yrq course_id user_id student_key login course",
        (WINTER, 7, 10, 1, "ann", "MATH_101"),
        (WINTER, 9, 10, 1, "ann", "ART_100"),
        (WINTER, 7, 20, 2, "bo", "MATH_101"),
        (WINTER, 7, 20, 3, None, "MATH_101"),
        (SPRING, 8, 20, 2, "bo", "MATH_101"),
        (SPRING, 8, 20, 3, None, "MATH_101"),
    ),
    make_example(
        "student_rosters",
        "course_id n_students n_sections active_share",
        (7, 4, 2, 0.75),
        (8, 1, 1, 1),
        (9, 1, 1, 1),
    ),
    make_example(
        "unlinked_accounts",
        "user_id reason n_enrollments",
        (11, "outranked", 1),
        (30, "no_match", 1),
        (31, "ineligible", 0),
        (99, "unknown_account", 0),
    ),
    make_example(
        "identity_conflicts",
        "student_key n_students n_by_login verdict",
        (2, 2, 1, "owner"),
        (3, 2, 1, "namesake"),
    ),
]

FEATURE_EXAMPLES = [
    make_example(
        "assignment_panel",
        "user_id course_id week score",
        (10, 7, 1, 10),
        (10, 7, 3, 6),
        (20, 7, 1, 4),
        (20, 7, 3, 0),
        (20, 8, 5, 10),
        (10, 9, 1, 2),
    ),
    make_example(
        "student_week_load",
        "user_id week n_courses all_late all_miss all_mean_curr_score",
        (10, 1, 1, 0, 0, 1),
        (10, 3, 1, 2, 0, 0.6),
        (20, 1, 1, 0, 1, 0.4),
        (20, 3, 1, 0, 2, 0),
        (20, 5, 1, 0, 0, 1),
    ),
    # An enrollment present in any feed gets a row, and missing values remain null.
    make_example(
        "weekly_features",
        "user_id course_id csum_pct_score_wk02 csum_pct_score_wk03 fin_pct csum_pgvw_wk12 usr_avg_pgvw_wk01 files_wk01",
        (10, 7, None, 0.8, 0.8, 71, 10, 3),
        (20, 7, None, 0.2, 0.2, 22, 10, None),
        (20, 8, None, None, 1, 4, 0, None),
        (10, 9, None, None, None, 0, 10, None),
        (11, 7, None, None, None, None, None, 1),
        (30, 6, None, None, None, None, None, 2),
    ),
    make_example(
        "page_view_weeks",
        "user_id course_id views csum_pgvw crs_avg_pgvw usr_avg_pgvw",
        (10, 7, 30, 70, 16, 15),
        (20, 7, 2, 22, 16, 2),
        (10, 9, 0, 0, 0, 15),
        (20, 8, 4, 4, 4, 4),
        where="week = 3",
    ),
]

OUTCOME_EXAMPLES = [
    make_example(
        "outcome_labels",
        "student_key course y",
        (1, "MATH_101", 0),
        (1, "ART_100", None),
        (2, "ART_100", 1),
        *[(2, "MATH_101", y) for y in (1, 0, 0)],
    ),
    make_example(
        "grade_code_audit",
        "raw_grade numeric_grade n_adverse n_not_adverse n_unknown n_students",
        ("A", 4, 0, 2, 0, 2),
        ("CR", None, 0, 0, 1, 1),
        ("W ", None, 1, 0, 0, 1),
        ("20", 2, 1, 0, 0, 1),
        ("30", 3, 0, 1, 0, 1),
    ),
    make_example(
        "label_conflicts",
        "student_key yrq course n_rows contradictory",
        (2, WINTER, "MATH_101", 2, True),
    ),
    make_example(
        "prior_outcomes",
        "student_key yrq n_terms n_courses n_adverse last_adverse_yrq prior_gpa",
        *[(student_key, WINTER, 0, 0, 0, None, None) for student_key in (1, 2)],
        (2, SPRING, 1, 3, 2, WINTER, 2.5),
    ),
    make_example(
        "adverse_rate_rollup",
        "grain yrq dept_abbrev n_rows n_students adverse_rate",
        *[(grain, WINTER, "MATH", 3, 2, 1 / 3) for grain in ("course", "department")],
        *[(grain, WINTER, "ART", 2, 2, 1) for grain in ("course", "department")],
        *[(grain, SPRING, "MATH", 1, 1, 0) for grain in ("course", "department")],
        ("term", WINTER, None, 5, 2, 0.5),
        ("term", SPRING, None, 1, 1, 0),
        ("all", None, None, 6, 2, 0.4),
    ),
    make_example(
        "high_risk_courses",
        "yrq risk_rank course n_attempts adverse_rate",
        (WINTER, 1, "ART_100", 1, 1),
        (WINTER, 2, "MATH_101", 2, 0.5),
        (SPRING, 1, "MATH_101", 1, 0),
        min_attempts=1,
    ),
    make_example(
        "term_retention",
        "yrq n_adverse_courses n_students retention_rate",
        (WINTER, 0, 1, 0),
        (WINTER, 2, 1, 1),
    ),
    make_example(
        "course_retakes",
        "course n_adverse n_retaken n_recovered mean_gap_quarters",
        ("MATH_101", 1, 1, 1, 1),
        ("ART_100", 1, 0, 0, None),
    ),
    make_example(
        "course_pair_risk",
        "course_a course_b n_pairs both_rate",
        ("ART_100", "MATH_101", 1, 1),
        min_pairs=1,
    ),
]

TRAINING_EXAMPLES = [
    # A duplicated course produces two rows, null labels are preserved, and missing features are filled with 0.
    make_example(
        "training_set",
        "course_id student_key y csum_pct_score_wk03 csum_miss_wk02 csum_miss_wk03 quiz_wk02",
        (7, 1, 0, 0.8, 0, 0, 1),
        (9, 1, None, 0, 0, 0, 0),
        *[(7, 2, y, 0.2, 0, 3, 0) for y in (1, 0)],
        (8, 2, 0, 0, 0, 0, 0),
    ),
    make_example(
        "training_set_export",
        "column_name var_type n_rows n_null",
        ("course", "categorical", 5, 0),
        ("y", "numeric", 5, 1),
        where="var_type = 'categorical' OR column_name = 'y'",
    ),
    make_example(
        "training_set_attrition",
        "yrq n_enrollments n_parsed n_linked n_on_transcript n_labelled n_training_rows",
        (20234, 1, 0, 0, 0, 0, 0),
        (WINTER, 4, 4, 3, 3, 2, 4),
        (SPRING, 1, 1, 1, 1, 1, 1),
    ),
    make_example(
        "feature_label_correlations",
        "feature n_rows mean_adverse mean_other correlation",
        ("csum_miss_wk02", 4, 0, 0, None),
        ("csum_miss_wk03", 4, 3, 1, 1 / sqrt(3)),
        where="feature IN ('csum_miss_wk02', 'csum_miss_wk03')",
    ),
    make_example(
        "outcome_week_curves",
        "yrq y n_enrollments mean_views mean_score mean_missing silent_share",
        (WINTER, 0, 1, 20, 1, 0, 0),
        (WINTER, 1, 1, 10, 0.4, 1, 0),
        (SPRING, 0, 1, 0, None, None, 1),
        where="week = 1",
    ),
]

NEW_TERM_EXAMPLES = [
    make_example(
        "feed_manifest",
        "feed n_bytes",
        ("assignments", 134),
        ("page_views", 61),
        (None, 2),
    ),
    make_example(
        "ingest_term_feeds",
        "feed n_loaded n_rejected",
        ("assignments", 3, 1),
        ("page_views", 2, 0),
    ),
    make_example(
        "enrollment_keys",
        "yrq user_id sort_position",
        (WINTER, 20, 1),
        (SUMMER, 5, 2),
        (SUMMER, 40, 3),
    ),
    # A newer pull overwrites the score even with null; a pull with the same timestamp is ignored.
    make_example(
        "assignment_upsert",
        "course_id week score merge_action",
        (7, 1, None, "updated"),
        (7, 3, 0, "kept"),
        (8, 5, 10, "kept"),
        (12, 1, 0, "inserted"),
        where="user_id <> 10",
    ),
    make_example(
        "new_term_features",
        "user_id student_key course csum_miss_wk01 csum_pgvw_wk03 crs_avg_pgvw_wk01 files_wk01",
        (5, 1, "BIO_200", 0, 6, 3, 0),
        (40, 4, "BIO_200", 2, 0, 3, 0),
    ),
    make_example(
        "registered_without_activity",
        "student_key course gap n_active_courses",
        (1, "ART_100", "no_feed_row", 1),
    ),
]

DIAGNOSTIC_EXAMPLES = [
    # The course site with no points still counts as present in the assignment feed.
    make_example(
        "feed_coverage",
        "yrq in_assignments in_page_views in_url_counts share",
        (WINTER, True, True, True, 0.25),
        (WINTER, True, True, False, 0.5),
        (WINTER, False, False, True, 0.25),
        (SPRING, True, True, False, 1),
        (20234, False, False, True, 1),
    ),
    make_example(
        "feed_quality",
        "table_name yrq n_rows n_null_key n_keys n_exact_repeats n_conflicting_keys",
        ("weekly_assignments", WINTER, 8, 1, 5, 1, 1),
        ("weekly_assignments", SPRING, 1, 0, 1, 0, 0),
        ("weekly_page_views", WINTER, 4, 0, 3, 0, 1),
        ("weekly_page_views", SPRING, 1, 0, 1, 0, 0),
        ("weekly_page_views", None, 1, 1, 0, 0, 0),
        ("weekly_url_counts", WINTER, 2, 0, 2, 0, 0),
        ("weekly_url_counts", 20234, 1, 0, 1, 0, 0),
    ),
    make_example(
        "late_pulls",
        "week n_keys n_late n_restated mean_delay_days max_delay_days",
        (1, 3, 1, 0, 13 / 3, 11),
        (3, 2, 0, 1, 1, 1),
    ),
    make_example(
        "early_scores_as_known",
        "user_id known_score final_score revised",
        (10, 0.5, 0.8, True),
        (20, 0.2, 0.2, False),
    ),
    # The final scores are 0.8, 0.2 and 1.
    make_example(
        "score_status_correlations",
        "rate_name n_pairs correlation",
        ("fin_miss", 3, -7 / sqrt(52)),
        ("fin_ontime", 3, 17 / sqrt(364)),
        ("fin_late", 3, 2 / sqrt(52)),
    ),
    make_example(
        "term_score_quantiles",
        "yrq n_values min_value p05 p50 p75 mean_value",
        (WINTER, 2, 0.2, 0.23, 0.5, 0.65, 0.5),
        (SPRING, 1, 1, 1, 1, 1, 1),
        where="measure_name = 'fin_pct'",
    ),
    make_example(
        "term_score_histogram",
        "yrq bin share",
        (WINTER, 3, 0.5),
        (WINTER, 12, 0.5),
        (WINTER, 15, 0),
        (SPRING, 15, 1),
        where="measure_name = 'fin_pct' AND (n_values > 0 OR bin = 15)",
    ),
    make_example(
        "course_peer_ranks",
        "user_id course_id n_peers views_standing score_standing",
        (10, 7, 2, 0.75, 0.75),
        (20, 7, 2, 0.25, 0.25),
        (20, 8, 1, 0.5, None),
        (10, 9, 1, 0.5, None),
    ),
    make_example(
        "engagement_drops",
        "user_id week drop_no week_views prior_mean course_mean",
        (20, 3, 1, 2, 10, 16),
    ),
    make_example(
        "inactivity_streaks",
        "user_id course_id first_week last_week streak_type",
        (10, 7, 4, 11, "returned"),
        (20, 7, 4, 12, "vanished"),
        (10, 9, 1, 12, "never_active"),
        (20, 8, 1, 2, "late_start"),
        (20, 8, 4, 12, "vanished"),
    ),
]

STREAMING_EXAMPLES = [
    make_example(
        "stream_course_totals",
        "user_id course_id n_weeks total_score total_missing pct_score last_pulled_at",
        (10, 7, 2, 16, 0, 0.8, noon_on_day(31)),
        (20, 7, 2, 4, 3, 0.2, noon_on_day(22)),
        (20, 8, 1, 10, 0, 1, noon_on_day(120)),
        (10, 9, 1, 2, 1, None, noon_on_day(8)),
    ),
    make_example(
        "stream_missing_work_alerts",
        "user_id student_key alert_week n_missing",
        (20, 2, 3, 3),
        (20, 3, 3, 3),
    ),
    make_example(
        "stream_pull_volume",
        "pull_date n_rows n_keyless n_repeats n_courses",
        (noon_on_day(8).date(), 4, 1, 1, 2),
        (noon_on_day(22).date(), 2, 0, 0, 1),
        *[(noon_on_day(day).date(), 1, 0, 0, 1) for day in (18, 31, 120)],
    ),
    make_example(
        "stream_course_week_views",
        "course_id n_enrollments n_active total_views crs_avg_pgvw",
        (7, 2, 2, 30, 15),
        (8, 1, 0, 0, 0),
        (9, 1, 0, 0, 0),
        where="week = 2",
    ),
    make_example(
        "stream_activity_merge",
        "user_id course_id in_page_views in_url_counts early_views early_files early_quiz",
        (10, 7, True, True, 70, 3, 1),
        (11, 7, False, True, None, 1, 0),
        (30, 6, False, True, None, 2, 0),
        *[
            (*key, True, False, views, None, None)
            for *key, views in [(20, 7, 22), (20, 8, 4), (10, 9, 0)]
        ],
    ),
    make_example(
        "stream_feed_files",
        "user_id n_weeks total_score total_missing total_views total_url_hits last_modified",
        (20, 2, 9, 0, 0, 0, noon_on_day(22)),
        (5, 0, 0, 0, 6, 0, noon_on_day(200)),
        (40, 1, 0, 2, 0, 0, noon_on_day(200)),
    ),
]

LOADING_AND_MATCHING_EXAMPLES = [
    make_example(
        "infer_feed_tables",
        "feed column_name column_type n_files n_rows n_null n_distinct max_value",
        ("assignments", "score", "bigint", 1, 3, 1, 2, 9),
        ("assignments", "user_id", "bigint", 1, 3, 0, 2, 40),
        ("page_views", "user_id", "bigint", 1, 2, 0, 2, 40),
        ("page_views", "views_week_1", "bigint", 1, 2, 0, 2, 6),
        where="column_name IN ('score', 'user_id', 'views_week_1')",
    ),
    make_example(
        "resync_students",
        "student_key change_type changed_columns login warehouse_key",
        (
            2,
            "updated",
            "last_yr_enrolled,s1_high_act,student_name,student_no",
            "bo",
            202,
        ),
        (3, "updated", "last_yr_enrolled,student_name,student_no", None, None),
        (4, "deleted", None, None, None),
        where="student_key > 1",
    ),
    make_example(
        "site_course_matches",
        "yrq course_id course n_site n_class n_shared overlap code_status",
        (WINTER, 7, "ART_100", 3, 2, 2, 2 / 3, "differs"),
        (WINTER, 9, "ART_100", 1, 2, 1, 0.5, "agrees"),
        (SPRING, 8, "MATH_101", 2, 1, 1, 0.5, "agrees"),
    ),
]


def count_rounded_rows(rows) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.mark.parametrize(
    ("job", "options", "where", "columns", "expected"),
    EXTRACT_EXAMPLES
    + RECORD_REPORT_EXAMPLES
    + LINKING_EXAMPLES
    + FEATURE_EXAMPLES
    + OUTCOME_EXAMPLES
    + TRAINING_EXAMPLES
    + NEW_TERM_EXAMPLES
    + DIAGNOSTIC_EXAMPLES
    + STREAMING_EXAMPLES
    + LOADING_AND_MATCHING_EXAMPLES,
)
def test_job_output_matches_worked_example(
    spark, tiny_dir, job, options, where, columns, expected
):
    actual = (
        get_registered_jobs()[job](spark, tiny_dir, **options)
        .filter(where)
        .toArrow()
        .select(columns)
    )
    assert count_rounded_rows(
        row.values() for row in actual.to_pylist()
    ) == count_rounded_rows(expected)

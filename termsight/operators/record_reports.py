"""Reports that join the student-record extracts with each other and with course outcomes.

Window functions run after aggregating to one row per student and term, so each window spans a few dozen rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    lit,
    when,
)

from termsight.functions.numbers import finite_or_null, total
from termsight.functions.terms import term_code
from termsight.functions.text import course_name, trim_whitespace
from termsight.keys import ATTEMPT_KEY, STUDENT_QUARTER_KEY, STUDENT_TERM_KEY
from termsight.operators.extracts import (
    CENSUS_DAY,
    FIRST_DAY,
    census_with_programs,
    program_enrollment,
    filter_by_record_type,
)
from termsight.operators.joins import union_all, with_group_totals
from termsight.operators.key_set import KeySet
from termsight.runtime import stage

# The warehouse stores GPAs to two decimal places, so allow for a rounding error of 0.005.
GPA_TOLERANCE = 0.0051


def census_day_majors(census_facts: DataFrame) -> DataFrame:
    """Compute headcount, full-time count, credits and mean GPA per term and major from census-day ``cohort_facts``."""
    return (
        program_enrollment(census_facts)
        .distinct()
        .groupBy("qtr_key", "major_key")
        .agg(
            count_distinct("student_key").alias("n_students"),
            expr(
                "count(DISTINCT student_key) FILTER (WHERE full_time_ind = 'Y') AS n_full_time"
            ),
            total(finite_or_null("curr_qtr_credits")).alias("total_credits"),
            avg(finite_or_null("cum_gpa")).alias("mean_gpa"),
        )
    )


def gpa_reconciliation(census_facts: DataFrame, term_records: DataFrame) -> DataFrame:
    """Compare the warehouse's census-day GPA with the GPA recomputed from prior terms' transcripts.

    Facts and transcripts are unioned into one timeline per student to avoid joining each fact to all prior terms.
    """
    facts = census_facts.select(
        *STUDENT_TERM_KEY,
        finite_or_null("cum_gpa").alias("gpa"),
        lit(True).alias("in_warehouse"),
    )
    transcripts = (
        filter_by_record_type(term_records.distinct(), "transcript")
        .filter("add_to_cum")
        .select(
            "student_key",
            term_code("yr", "qtr").alias("yrq"),
            finite_or_null("qtr_grade_points").alias("points"),
            finite_or_null("qtr_graded_attmp").alias("credits"),
        )
    )
    timeline = (
        union_all([facts, transcripts])
        .filter("yrq IS NOT NULL")
        .groupBy(STUDENT_TERM_KEY)
        .agg(
            F.max("gpa").alias("warehouse_gpa"),
            F.max("in_warehouse").alias("in_warehouse"),
            total("points").alias("points"),
            total("credits").alias("credits"),
        )
    )
    history_window = (
        Window.partitionBy("student_key")
        .orderBy("yrq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_points = F.sum("points").over(history_window)
    prior_credits = F.sum("credits").over(history_window)
    verdict_expr = f"""CASE WHEN warehouse_gpa IS NULL AND transcript_gpa IS NULL THEN 'no_gpa'
                       WHEN warehouse_gpa IS NULL OR transcript_gpa IS NULL THEN 'one_missing'
                       WHEN abs(warehouse_gpa - transcript_gpa) < {GPA_TOLERANCE}D THEN 'agree'
                       ELSE 'differ' END AS verdict"""
    return (
        timeline.withColumn(
            "transcript_gpa", when(prior_credits > 0, prior_points / prior_credits)
        )
        .filter("in_warehouse")
        .selectExpr(*STUDENT_TERM_KEY, "warehouse_gpa", "transcript_gpa", verdict_expr)
    )


def census_changes(
    term_records: DataFrame, cohort: KeySet, page_views: DataFrame
) -> DataFrame:
    """Find students who left, joined, or changed major or credits between the first day and census day."""
    is_first_day = col("proc_ind") == FIRST_DAY
    is_census_day = col("proc_ind") == CENSUS_DAY
    snapshots = (
        census_with_programs(term_records, cohort, page_views, FIRST_DAY, CENSUS_DAY)
        .groupBy(STUDENT_QUARTER_KEY)
        .agg(
            F.max(when(is_first_day, finite_or_null("current_credits"))).alias(
                "first_credits"
            ),
            F.max(when(is_census_day, finite_or_null("current_credits"))).alias(
                "census_credits"
            ),
            F.min(when(is_first_day, col("major_abbr"))).alias("first_major"),
            F.min(when(is_census_day, col("major_abbr"))).alias("census_major"),
            bool_or(is_first_day).alias("on_first_day"),
            bool_or(is_census_day).alias("on_census_day"),
        )
    )
    change_type_expr = """CASE WHEN NOT on_census_day THEN 'left'
                     WHEN NOT on_first_day THEN 'joined'
                     WHEN first_major IS DISTINCT FROM census_major THEN 'major_changed'
                     WHEN first_credits IS DISTINCT FROM census_credits THEN 'credits_changed' END AS change_type"""
    return (
        snapshots.selectExpr("*", change_type_expr)
        .filter("change_type IS NOT NULL")
        .drop("on_first_day", "on_census_day")
    )


def major_transitions(
    term_records: DataFrame, cohort: KeySet, labels: DataFrame
) -> DataFrame:
    """Count changes of primary major between consecutive transcript terms, and how many follow an adverse outcome."""
    majors = (
        cohort.keep(filter_by_record_type(term_records, "major").filter("index1 = 1"))
        .select(*STUDENT_QUARTER_KEY, trim_whitespace("major_abbr").alias("major"))
        .filter("major <> ''")
        .groupBy(STUDENT_QUARTER_KEY)
        .agg(F.min("major").alias("from_major"))
    )
    completed_terms = (
        filter_by_record_type(term_records, "transcript")
        .select(STUDENT_QUARTER_KEY)
        .distinct()
    )
    adverse_terms = labels.filter("y = 1").select(*STUDENT_TERM_KEY, "y").distinct()
    return (
        majors.join(completed_terms, STUDENT_QUARTER_KEY)
        .withColumn(
            "to_major",
            lead("from_major").over(
                Window.partitionBy("student_key").orderBy("yr", "qtr")
            ),
        )
        .filter("from_major <> to_major")
        .withColumn("yrq", term_code("yr", "qtr"))
        .join(adverse_terms, STUDENT_TERM_KEY, "left")
        .groupBy("from_major", "to_major")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("student_key").alias("n_students"),
            count("y").alias("n_after_adverse"),
        )
    )


def outcomes_by_background(
    labels: DataFrame, census: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute adverse-outcome rates by class level, STEM program, unmet course requests and conditional admission."""
    outcomes = (
        labels.filter("y IS NOT NULL")
        .groupBy(STUDENT_TERM_KEY)
        .agg(count("*").alias("n_rows"), F.sum("y").alias("n_adverse"))
    )
    backgrounds = (
        census.withColumn("yrq", term_code("yr", "qtr"))
        .groupBy(STUDENT_TERM_KEY)
        .agg(
            F.max("class_level").alias("class_level"),
            expr("bool_or(stem_flag <=> 'Y') AS in_stem"),
            expr("bool_or(n_unmet IS NOT NULL) AS had_unmet"),
        )
    )
    return (
        outcomes.join(backgrounds, STUDENT_TERM_KEY)
        .join(profiles.select("student_key", "conditional"), "student_key", "left")
        .groupBy("class_level", "in_stem", "had_unmet", "conditional")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("student_key").alias("n_students"),
            F.sum("n_adverse").alias("n_adverse"),
        )
        .withColumn("adverse_rate", col("n_adverse") / col("n_rows"))
    )


def registered_without_activity(
    registered_courses: DataFrame, linked_features: DataFrame, views_col: str
) -> DataFrame:
    """Find course registrations with no page views. ``views_col`` names the page view count feature."""
    registrations = registered_courses.filter(
        ~trim_whitespace("request_status").eqNullSafe("D")
    ).select(
        "student_key",
        term_code("yr", "qtr").alias("yrq"),
        course_name(trim_whitespace("crs_curric_abbr"), "crs_number").alias("course"),
    )
    activity = linked_features.groupBy(ATTEMPT_KEY).agg(
        bool_or(col(views_col) > 0).alias("viewed")
    )
    registration_activity = stage(
        registrations.filter("course IS NOT NULL")
        .distinct()
        .join(activity, ATTEMPT_KEY, "left")
    )
    return (
        with_group_totals(
            registration_activity,
            STUDENT_TERM_KEY,
            count_if("viewed").alias("n_active_courses"),
        )
        .filter("viewed IS NOT TRUE")
        .selectExpr(
            *ATTEMPT_KEY,
            "if(viewed IS NULL, 'no_feed_row', 'no_views') AS gap",
            "n_active_courses",
        )
    )

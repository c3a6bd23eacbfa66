"""Match course sites to transcript courses by student overlap when section codes are unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from termsight.keys import ACCOUNT_TERM_KEY, ATTEMPT_KEY
from termsight.operators.joins import lookup_join

_SITE_KEY = ["yrq", "course_id"]
_CLASS_KEY = ["yrq", "course"]


def match_sites_to_courses(
    enrollments: DataFrame, identities: DataFrame, labels: DataFrame
) -> DataFrame:
    """Match each site to the course in the same term whose student set has the highest Jaccard similarity.

    Each student has one account, so student counts are pre-aggregated by account. The join then pairs only one
    account's sites and courses within a term, so its fan-out is independent of site and class size. Ties go to the
    course that sorts first, and sites with no shared students are omitted. ``identities`` is read twice.
    """
    attempts = (
        labels.filter("course IS NOT NULL")
        .select(ATTEMPT_KEY)
        .distinct()
        .join(identities, "student_key")
    )
    attempt_counts = attempts.groupBy(*ACCOUNT_TERM_KEY, "course").agg(
        count("*").alias("n_students")
    )
    students_per_account = identities.groupBy("user_id").agg(
        count("*").alias("n_students")
    )
    site_sizes = (
        lookup_join(enrollments, students_per_account, ["user_id"])
        .groupBy(_SITE_KEY)
        .agg(F.sum("n_students").alias("n_site"))
    )
    class_sizes = attempt_counts.groupBy(_CLASS_KEY).agg(
        F.sum("n_students").alias("n_class")
    )
    shared_counts = (
        enrollments.join(attempt_counts, ACCOUNT_TERM_KEY)
        .groupBy(*_SITE_KEY, "course")
        .agg(F.sum("n_students").alias("n_shared"))
    )
    best_match = F.min(
        struct(-col("overlap"), "course", "n_site", "n_class", "n_shared", "overlap")
    ).alias("best")
    return (
        lookup_join(
            lookup_join(shared_counts, class_sizes, _CLASS_KEY), site_sizes, _SITE_KEY
        )
        .withColumn("overlap", expr("n_shared / (n_site + n_class - n_shared)"))
        .groupBy(_SITE_KEY)
        .agg(best_match)
        .select(
            *_SITE_KEY,
            "best.course",
            "best.n_site",
            "best.n_class",
            "best.n_shared",
            "best.overlap"
        )
    )


def with_code_status(matches: DataFrame, enrolled_courses: DataFrame) -> DataFrame:
    """Add ``code_status``, comparing parsed section codes with the matched course: 'agrees', 'differs' or 'unparsed'."""
    parsed_courses = enrolled_courses.selectExpr(
        *_SITE_KEY, "course AS coded"
    ).distinct()
    status_expr = "CASE WHEN count(coded) = 0 THEN 'unparsed' WHEN bool_or(coded = course) THEN 'agrees' ELSE 'differs' END"
    return (
        matches.join(parsed_courses, _SITE_KEY, "left")
        .groupBy(matches.columns)
        .agg(expr(status_expr).alias("code_status"))
    )

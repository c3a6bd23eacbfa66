"""Parse section codes in the LMS enrollment export and map enrollments to transcript courses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    get,
    isnull,
    lit,
    replace,
    split,
    when,
)

from termsight.functions.terms import quarter_of_season, term_code
from termsight.functions.text import evaluate_once, course_name
from termsight.keys import ENROLLMENT_KEY, has_key
from termsight.operators.joins import lookup_join
from termsight.operators.scope import Feeds

# Codes have the format year-season-department-number-section. Legacy codes use these separators instead of hyphens.
LEGACY_SEPARATORS = ",./"

# Section code prefix for sites that do not belong to a scheduled course.
PLACEHOLDER_PREFIX = "course"

_REQUIRED_COLUMNS = [
    "course_id",
    "user_id",
    "section_id",
    "course_code",
    "section_code",
]
_PARSED_COLUMNS = [
    "course_id",
    "user_id",
    "yrq",
    "term_id",
    "course",
    "dept_abbrev",
    "course_no",
    "section_1",
    "section2",
]


def _split_code(code_col: str) -> Column:
    hyphenated = reduce(
        lambda acc, sep: replace(acc, lit(sep), lit("-")),
        LEGACY_SEPARATORS,
        col(code_col),
    )
    return split(hyphenated, "-")


def _pad_tokens(parts: Column | str) -> list[Column]:
    """Return the first five tokens, padding short codes with empty strings."""
    return [coalesce(get(parts, position), lit("")) for position in range(5)]


def _parse_section_codes(lms_enrollments: DataFrame) -> DataFrame:
    year, season, department, number, section = _pad_tokens("parts")
    yrq = when(
        year.rlike(r"^[0-9]{4}\z"),
        term_code(year.try_cast("int"), quarter_of_season(season)),
    )
    tokenized = lms_enrollments.withColumn(
        "parts", evaluate_once(_split_code("section_code"))
    )
    return tokenized.withColumn("yrq", evaluate_once(yrq)).withColumns(
        {
            "term_id": concat(year, lit("-"), season),
            "course": course_name(department, number),
            "dept_abbrev": department,
            "course_no": number,
            "section_1": _pad_tokens(_split_code("course_code"))[-1],
            "section2": section,
        }
    )


def _is_placeholder() -> Column:
    return col("section_code").startswith(PLACEHOLDER_PREFIX)


def _filter_parseable_enrollments(
    lms_enrollments: DataFrame, feeds: Feeds, role: str | None = None
) -> DataFrame:
    """Return parsed rows that have all required values and a section code for an in-scope term."""
    if role is not None:
        lms_enrollments = lms_enrollments.filter(col("role") == role)
    valid_df = lms_enrollments.filter(has_key(_REQUIRED_COLUMNS) & ~_is_placeholder())
    return _parse_section_codes(valid_df).filter(feeds.covers_term(col("yrq")))


def _filter_active_sites(df: DataFrame, feeds: Feeds) -> DataFrame:
    return lookup_join(df, feeds.courses(), ["course_id"], "left_semi")


def parse_enrollments(
    lms_enrollments: DataFrame, feeds: Feeds, role: str | None = None
) -> DataFrame:
    """Parse the term, course and section of each valid, in-scope row, optionally filtering by ``role``."""
    return _filter_active_sites(
        _filter_parseable_enrollments(lms_enrollments, feeds, role), feeds
    ).select(_PARSED_COLUMNS)


def distinct_course_enrollments(lms_enrollments: DataFrame, feeds: Feeds) -> DataFrame:
    """Return valid enrollments for in-scope terms, dropping section columns and deduplicating before any join."""
    return (
        _filter_parseable_enrollments(lms_enrollments, feeds)
        .select(*ENROLLMENT_KEY, "course", "dept_abbrev", "course_no")
        .distinct()
    )


def enrolled_courses(lms_enrollments: DataFrame, feeds: Feeds) -> DataFrame:
    """Return ``distinct_course_enrollments`` filtered to sites with activity."""
    return _filter_active_sites(
        distinct_course_enrollments(lms_enrollments, feeds), feeds
    )


def enrollment_rejects(lms_enrollments: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the original rows dropped by ``parse_enrollments``, each with the first matching rejection reason."""
    reason = (
        when(~has_key(_REQUIRED_COLUMNS), "missing_value")
        .when(isnull("active_site"), "course_not_in_scope")
        .when(_is_placeholder(), "placeholder_code")
        .when(isnull("yrq"), "unreadable_term")
        .when(feeds.covers_term(col("yrq")), None)
        .otherwise("term_not_in_scope")
    )
    flagged = lookup_join(
        lms_enrollments,
        feeds.courses().withColumn("active_site", lit(True)),
        ["course_id"],
        "left",
    )
    return (
        _parse_section_codes(flagged)
        .select(*lms_enrollments.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def enrollment_crosswalk(enrollments: DataFrame, identities: DataFrame) -> DataFrame:
    """Join each ``enrolled_courses`` row to every student linked to its account."""
    return enrollments.join(identities, "user_id").select(
        "course_id",
        "user_id",
        "student_key",
        "login",
        "yrq",
        "course",
        "dept_abbrev",
        "course_no",
    )


def student_rosters(lms_enrollments: DataFrame, feeds: Feeds) -> DataFrame:
    """Count the students enrolled in each course site and how many of them appear in any feed."""
    site_cols = ["yrq", "course_id", "course"]
    enrollments = (
        _filter_parseable_enrollments(lms_enrollments, feeds, "student")
        .select(*site_cols, "user_id", "section_id")
        .distinct()
    )
    active = feeds.enrollments().withColumn("active", lit(True))
    rosters = (
        lookup_join(enrollments, active, ENROLLMENT_KEY, "left")
        .groupBy(site_cols)
        .agg(
            count_distinct("user_id").alias("n_students"),
            count_distinct("section_id").alias("n_sections"),
            expr("count(DISTINCT user_id) FILTER (WHERE active) AS n_active"),
        )
    )
    return _filter_active_sites(rosters, feeds).selectExpr(
        *site_cols,
        "n_students",
        "n_sections",
        "n_active",
        "n_active / n_students AS active_share"
    )

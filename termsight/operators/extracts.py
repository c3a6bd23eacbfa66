"""Student record extracts for the cohort (students linked to an LMS account)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    max_by,
)

from termsight.functions.terms import term_code
from termsight.keys import STUDENT_QUARTER_KEY
from termsight.operators.joins import lookup_join
from termsight.operators.key_set import KeySet
from termsight.operators.scope import first_year
from termsight.sources.schemas import (
    PROGRAM_COLUMNS,
    RECORD_TYPES,
    SCHEMAS,
    TEST_SCORES,
)

# Codes for the snapshots that the records office takes each term.
FIRST_DAY, CENSUS_DAY, LATE_SNAPSHOT = 1, 2, 3

DAY_COLUMNS = [
    "qtr_key",
    "fiscal_yr",
    "qtr",
    "census_day_ind",
    "begin_ind",
    "last_instruction_ind",
]
FACT_COLUMNS = [
    name
    for name in SCHEMAS["program_facts"]
    if name not in ("warehouse_key", "date_key")
]


def filter_by_record_type(term_records: DataFrame, record_type: str) -> DataFrame:
    """Select the rows and columns of one record type from the combined ``term_records`` landing table."""
    return term_records.filter(col("record_type") == record_type).selectExpr(
        *RECORD_TYPES[record_type]
    )


def term_calendar(calendar_days: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return the distinct calendar weeks from the first through the last term with page views."""
    first_term, last_term = (
        page_views.agg(agg_fn("yrq")).scalar() for agg_fn in (F.min, F.max)
    )
    in_range = calendar_days.filter(col("yrq").between(first_term, last_term))
    return in_range.select("yrq", "yrq_desc", "fiscal_yr", "qtr", "week").distinct()


def _filter_snapshots(
    term_records: DataFrame, page_views: DataFrame, snapshots: tuple[int, ...]
) -> DataFrame:
    if not set(snapshots) <= {FIRST_DAY, CENSUS_DAY, LATE_SNAPSHOT}:
        raise ValueError(
            f"a snapshot is {FIRST_DAY}, {CENSUS_DAY} or {LATE_SNAPSHOT}, got {snapshots}"
        )
    return term_records.filter(
        col("proc_ind").isin(*snapshots) & (col("yr") >= first_year(page_views))
    )


def get_cohort_census(
    term_records: DataFrame, cohort: KeySet, page_views: DataFrame, *snapshots: int
) -> DataFrame:
    """Return the cohort's census rows for the given snapshots, from the first in-scope year onward."""
    return cohort.keep(
        filter_by_record_type(
            _filter_snapshots(term_records, page_views, snapshots), "census"
        )
    )


def census_with_programs(
    term_records: DataFrame, cohort: KeySet, page_views: DataFrame, *snapshots: int
) -> DataFrame:
    """Left-join each ``get_cohort_census`` row to its first degree programs."""
    census = get_cohort_census(term_records, cohort, page_views, *snapshots)
    programs = filter_by_record_type(
        _filter_snapshots(term_records, page_views, snapshots), "census_program"
    ).filter("index1 <= 1")
    return census.join(programs, ["student_no", "yr", "qtr", "proc_ind"], "left")


def census_snapshot(
    term_records: DataFrame,
    program_codes: DataFrame,
    cohort: KeySet,
    page_views: DataFrame,
    snapshot: int = CENSUS_DAY,
) -> DataFrame:
    """Return a cohort snapshot with degree program, the program's latest STEM flag and unmet course request count."""
    stem_flags = program_codes.groupBy("cip_code").agg(
        max_by("stem_flag", "academic_year").alias("stem_flag")
    )
    requests = cohort.keep(filter_by_record_type(term_records, "unmet_request"))
    unmet_counts = requests.groupBy(STUDENT_QUARTER_KEY).agg(
        count("*").alias("n_unmet")
    )
    census = census_with_programs(term_records, cohort, page_views, snapshot)
    census = lookup_join(census, stem_flags, ["cip_code"], "left")
    census = lookup_join(census, unmet_counts, STUDENT_QUARTER_KEY, "left")
    return census.select(
        *RECORD_TYPES["census"], *PROGRAM_COLUMNS, "stem_flag", "n_unmet"
    ).drop("proc_ind")


def student_profile(
    students: DataFrame, cohort: KeySet, page_views: DataFrame
) -> DataFrame:
    """Return test scores and entry records for cohort members enrolled in or after the first in-scope year."""
    recent = students.filter(
        isnotnull("entry") & (col("last_yr_enrolled") >= first_year(page_views))
    )
    return cohort.keep(recent).select(
        "student_key", "student_no", "login", *TEST_SCORES, "entry.*"
    )


def _filter_current_term(records: DataFrame, calendar_days: DataFrame) -> DataFrame:
    # Safe to collect: the calendar has one row per day, so this yields a handful of terms at most.
    terms = (
        calendar_days.filter("current_term_ind = 'Y'")
        .coalesce(1)
        .agg(collect_set("yrq"))
        .first()[0]
    )
    # Redundant with the term code filter, but uses plain columns to enable predicate pushdown.
    pushdown_filter = col("yr").isin([yrq // 10 for yrq in terms]) & col("qtr").isin(
        [yrq % 10 for yrq in terms]
    )
    return records.filter(
        (pushdown_filter | ~col("qtr").between(0, 9))
        & term_code("yr", "qtr").isin(terms)
    )


def current_registration(
    term_records: DataFrame, calendar_days: DataFrame, cohort: KeySet
) -> DataFrame:
    """Return the cohort's class standing and credits for the term that the calendar marks as current."""
    registrations = _filter_current_term(
        filter_by_record_type(term_records, "registration"), calendar_days
    )
    return cohort.keep(registrations)


def current_courses(
    term_records: DataFrame, calendar_days: DataFrame, cohort: KeySet
) -> DataFrame:
    """Return the cohort's course registrations for the current term, including dropped courses."""
    registrations = _filter_current_term(
        filter_by_record_type(term_records, "registration_course"), calendar_days
    )
    return cohort.keep(registrations)


def term_transcript(term_records: DataFrame, cohort: KeySet) -> DataFrame:
    """Return the cohort's term totals with first and second major. ``n_majors`` is the highest recorded ordinal.

    Source duplicates are preserved: a major that is recorded twice fans out the rows for its term.
    """

    def filter_majors_sql(ordinal: str) -> str:
        return f"filter(majors, major -> major.index1 = {ordinal})"

    max_ordinal_count_sql = f"aggregate({filter_majors_sql('n_majors')}, 0L, (n, major) -> n + major.n_rows)"
    major_pairs = (
        cohort.keep(
            filter_by_record_type(term_records, "major").filter("index1 IS NOT NULL")
        )
        .groupBy(RECORD_TYPES["major"])
        .agg(count("*").alias("n_rows"))
        .groupBy(STUDENT_QUARTER_KEY)
        .agg(
            expr("collect_list(struct(index1, major_abbr, n_rows)) AS majors"),
            F.max("index1").alias("n_majors"),
        )
        .withColumn("first", explode_outer(expr(filter_majors_sql("1"))))
        .withColumn("second", explode_outer(expr(filter_majors_sql("2"))))
        .selectExpr(
            *STUDENT_QUARTER_KEY,
            "first.major_abbr",
            "second.major_abbr AS major_abbr2",
            "n_majors",
            f"nvl(first.n_rows, 1) * nvl(second.n_rows, 1) * {max_ordinal_count_sql} AS n_copies",
        )
    )
    return (
        lookup_join(
            cohort.keep(filter_by_record_type(term_records, "transcript")),
            major_pairs,
            STUDENT_QUARTER_KEY,
            "left",
        )
        .withColumn("copy", explode(expr("sequence(1, nvl(n_copies, 1))")))
        .drop("n_copies", "copy")
    )


def course_transcript(transcript_courses: DataFrame, cohort: KeySet) -> DataFrame:
    """Return the cohort's transcript courses across all terms."""
    return cohort.keep(transcript_courses)


def cohort_facts(
    program_facts: DataFrame,
    students: DataFrame,
    calendar_days: DataFrame,
    cohort: KeySet,
    census_day_only: bool = False,
) -> DataFrame:
    """Return the cohort's warehouse facts, enriched with ``student_key`` and all date dimension attributes."""
    days = (
        calendar_days.filter("census_day_ind = 'Y'")
        if census_day_only
        else calendar_days
    )
    members = cohort.keep(students).select("warehouse_key", "student_key")
    return program_facts.join(days, "date_key").join(members, "warehouse_key")


def program_enrollment(facts: DataFrame) -> DataFrame:
    """Select the program enrollment extract columns from ``cohort_facts``.

    The warehouse only records students enrolled on three fixed days of each term.
    """
    return facts.select(*DAY_COLUMNS, "warehouse_key", "student_key", *FACT_COLUMNS)

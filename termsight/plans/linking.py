"""Jobs that link LMS accounts and course sites to student records, and audit those links."""

from pyspark.sql import DataFrame, SparkSession

from termsight.operators import enrollments, identity_audit, scope, site_matching
from termsight.operators.identity import EARLIEST_LINKED_YEAR
from termsight.plans.campus import FEED_TABLES, IDENTITY_TABLES, TRAINING_TABLES, Campus
from termsight.plans.registry import job
from termsight.runtime import stage
from termsight.sources.store import TableStore


@job
def activity_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts, course sites and term range covered by the feeds."""
    return scope.activity_scope(
        Campus.open(spark, data_dir, *FEED_TABLES).feeds.with_staged_scope()
    )


@job
def resolve_identities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enrolled_since: int = EARLIEST_LINKED_YEAR,
) -> DataFrame:
    """Link each student to one account by login, falling back to name, and publish the result as the cohort."""
    campus = Campus.open(
        spark, data_dir, *IDENTITY_TABLES, enrolled_since=enrolled_since
    )
    return TableStore(spark, output_dir).publish("cohort", campus.identities)


@job
def parse_enrollments(
    spark: SparkSession, data_dir: str, role: str | None = None
) -> DataFrame:
    """Parse term, department, course number and section from the codes in the enrollment export."""
    campus = Campus.open(spark, data_dir, *FEED_TABLES, "lms_enrollments")
    return enrollments.parse_enrollments(campus["lms_enrollments"], campus.feeds, role)


@job
def enrollment_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows from the enrollment export, each with its rejection reason."""
    campus = Campus.open(spark, data_dir, *FEED_TABLES, "lms_enrollments")
    rejected_df = enrollments.enrollment_rejects(
        campus["lms_enrollments"], campus.feeds
    )
    return TableStore(spark, output_dir).publish("enrollment_rejects", rejected_df)


@job
def enrollment_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each LMS enrollment to its student and transcript course."""
    return Campus.open(spark, data_dir, *IDENTITY_TABLES, "lms_enrollments").crosswalk


@job
def student_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count, section count and share of students with any activity for each course site."""
    campus = Campus.open(spark, data_dir, *FEED_TABLES, "lms_enrollments")
    return enrollments.student_rosters(campus["lms_enrollments"], campus.feeds)


@job
def unlinked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active accounts with no linked student, with the reason and the number of enrollments dropped."""
    campus = Campus.open(spark, data_dir, *IDENTITY_TABLES)
    return identity_audit.unlinked_accounts(
        campus.feeds,
        campus["lms_users"],
        campus.eligible_students,
        campus.eligible_accounts,
        campus.identities,
    )


@job
def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked to multiple students, which would join one student's activity to another's grades."""
    return identity_audit.identity_conflicts(
        stage(Campus.open(spark, data_dir, *IDENTITY_TABLES).identities)
    )


@job
def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest accounts for unmatched students by fuzzy name matching, ignoring case and allowing one typo."""
    campus = Campus.open(spark, data_dir, *IDENTITY_TABLES)
    return identity_audit.near_name_matches(
        campus.eligible_students, campus.eligible_accounts, campus.identities
    )


@job
def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students and accounts connected by shared logins or names, for data cleanup."""
    campus = Campus.open(spark, data_dir, *IDENTITY_TABLES)
    return identity_audit.identity_clusters(
        campus.eligible_students, campus.eligible_accounts
    )


@job
def site_course_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a transcript course for each site by student overlap, to recover labels lost to invalid codes."""
    campus = Campus.open(spark, data_dir, *TRAINING_TABLES)
    matches = site_matching.match_sites_to_courses(
        campus.feeds.enrollments(), stage(campus.identities), campus.all_labels
    )
    return site_matching.with_code_status(matches, campus.enrolled_courses)

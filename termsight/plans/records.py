"""Jobs that extract the cohort's student records and report on them.

If ``cohort_dir`` is set to the output directory of ``resolve_identities``, the cohort is read from there instead of
being resolved from the feeds.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termsight.operators import extracts, identity, record_reports
from termsight.operators.extracts import CENSUS_DAY
from termsight.operators.joins import union_all, with_row_counts
from termsight.operators.key_set import KeySet
from termsight.plans.campus import FEED_TABLES, LABEL_TABLES, Campus
from termsight.plans.registry import job
from termsight.plans.term_files import TermFiles
from termsight.sources.store import TableStore
from termsight.sources.tables import fingerprint_inputs

_FACT_TABLES = ("students", "program_facts", "calendar_days")
_REGISTRATION_TABLES = ("term_records", "calendar_days")
_CENSUS_TABLES = ("term_records", "program_codes", "weekly_page_views")
_EXTRACT_TABLES = (
    *LABEL_TABLES,
    "program_facts",
    "calendar_days",
    "term_records",
    "program_codes",
)


@job
def term_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct weeks of the terms that have page views."""
    campus = Campus.open(spark, data_dir, "calendar_days", "weekly_page_views")
    return extracts.term_calendar(campus["calendar_days"], campus["weekly_page_views"])


@job
def census_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot: int = CENSUS_DAY,
    cohort_dir: str | None = None,
) -> DataFrame:
    """Extract the first-day (1), census-day (2) or later (3) cohort, with program, STEM flag and unmet requests."""
    campus = Campus.of_cohort(spark, data_dir, cohort_dir, *_CENSUS_TABLES)
    return _extract_census(campus, campus.cohort, snapshot)


@job
def student_profile(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Extract admission test scores and entry attributes for recently enrolled cohort members."""
    campus = Campus.of_cohort(
        spark, data_dir, cohort_dir, "students", "weekly_page_views"
    )
    return extracts.student_profile(
        campus["students"], campus.cohort, campus["weekly_page_views"]
    )


@job
def current_registration(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Extract the cohort's class standing and credits for the current term."""
    campus = Campus.of_cohort(spark, data_dir, cohort_dir, *_REGISTRATION_TABLES)
    return extracts.current_registration(
        campus["term_records"], campus["calendar_days"], campus.cohort
    )


@job
def current_courses(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Extract the cohort's course registrations for the current term, regardless of status."""
    campus = Campus.of_cohort(spark, data_dir, cohort_dir, *_REGISTRATION_TABLES)
    return extracts.current_courses(
        campus["term_records"], campus["calendar_days"], campus.cohort
    )


@job
def term_transcript(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Extract the cohort's transcript totals per term, with first and second major and the number of majors."""
    campus = Campus.of_cohort(spark, data_dir, cohort_dir, "term_records")
    return extracts.term_transcript(campus["term_records"], campus.cohort)


@job
def course_transcript(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Extract the cohort's raw transcript course records."""
    return Campus.of_cohort(
        spark, data_dir, cohort_dir, "transcript_courses"
    ).transcript


@job
def program_enrollment(
    spark: SparkSession,
    data_dir: str,
    census_day_only: bool = False,
    cohort_dir: str | None = None,
) -> DataFrame:
    """Extract the warehouse's cumulative GPA and credit facts for the cohort, with student and calendar attributes."""
    campus = Campus.of_cohort(spark, data_dir, cohort_dir, *_FACT_TABLES)
    return extracts.program_enrollment(
        _extract_facts(campus, campus.cohort, census_day_only)
    )


@job
def cohort_extract_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: int = CENSUS_DAY,
) -> DataFrame:
    """Resolve the cohort once, write all eight extracts for it, and return their row and student counts.

    Each table is tagged with its run ID, and the counts are written last. A cohort without matching counts
    therefore indicates an interrupted run, which is resumed unless the inputs have changed.
    """
    campus = Campus.open(spark, data_dir, *_EXTRACT_TABLES)
    store = TableStore(spark, output_dir)
    input_hash = sha256(
        f"{snapshot};{fingerprint_inputs(spark, data_dir, _EXTRACT_TABLES)}".encode()
    ).hexdigest()[:16]
    run_id = store.tag("cohort") or ""
    if not run_id.startswith(input_hash) or store.tag("cohort_extract_run") == run_id:
        run_id = f"{input_hash}-{uuid4().hex[:8]}"
        store.publish("cohort", campus.identities, tag=run_id)

    tables = _build_extracts(
        campus, KeySet(store.read("cohort"), "student_key"), snapshot
    )
    store.publish_all(
        {name: df for name, df in tables.items() if store.tag(name) != run_id},
        tag=run_id,
    )
    counts = union_all(_extract_counts(name, store.read(name)) for name in tables)
    return store.publish("cohort_extract_run", counts, tag=run_id)


@job
def cohort_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored cohort with a new term's accounts, and extract its current records.

    Only the first run reads the historical feeds, to store their accounts and the initial cohort. Students are added
    or relinked to another account, but never removed. Every step is additive, so a rerun completes an interrupted run.
    """
    campus = Campus.open(
        spark,
        data_dir,
        "lms_users",
        "students",
        "transcript_courses",
        *_REGISTRATION_TABLES,
    )
    files = TermFiles(spark, data_dir, landing_dir)
    store = TableStore(spark, output_dir)

    def publish_and_link_accounts(users: DataFrame) -> DataFrame:
        accounts = identity.eligible_accounts(
            campus["lms_users"], store.publish("accounts_in_scope", users)
        )
        return identity.resolve_identities(campus.eligible_students, accounts)

    if store.current("starting_cohort") is None:
        store.publish(
            "starting_cohort",
            publish_and_link_accounts(
                Campus.open(spark, data_dir, *FEED_TABLES).feeds.users()
            ),
        )
    initial_df = store.read("starting_cohort")
    existing_df = store.read("cohort") if store.current("cohort") else initial_df
    new_term_users = files.lines().filter("reason IS NULL").select("user_id")
    linked_df = publish_and_link_accounts(
        store.read("accounts_in_scope").union(new_term_users).distinct()
    )
    refreshed_df = store.publish(
        "cohort",
        linked_df.union(existing_df.join(linked_df, "student_key", "left_anti")),
    )

    records = campus["term_records"]
    calendar = campus["calendar_days"]
    cohort = KeySet(refreshed_df, "student_key")
    published = store.publish_all(
        {
            "current_registration": extracts.current_registration(
                records, calendar, cohort
            ),
            "current_courses": extracts.current_courses(records, calendar, cohort),
            "course_transcript": extracts.course_transcript(
                campus["transcript_courses"], cohort
            ),
        }
    )
    tables_to_count = dict(
        zip(
            ["n_registrations", "n_current_courses", "n_transcript_courses"],
            published.values(),
        )
    )
    return with_row_counts(
        identity.cohort_changes(initial_df, refreshed_df),
        "student_key",
        **tables_to_count,
    )


@job
def census_day_majors(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Aggregate the cohort's census-day headcount, full-time count, credits and mean GPA by term and major."""
    campus = Campus.of_cohort(spark, data_dir, cohort_dir, *_FACT_TABLES)
    return record_reports.census_day_majors(
        _extract_facts(campus, campus.cohort, census_day_only=True)
    )


@job
def gpa_reconciliation(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Reconcile the warehouse's cumulative GPA against the term transcripts."""
    campus = Campus.of_cohort(
        spark, data_dir, cohort_dir, *_FACT_TABLES, "term_records"
    )
    facts = _extract_facts(campus, campus.cohort, census_day_only=True)
    return record_reports.gpa_reconciliation(facts, campus["term_records"])


@job
def census_changes(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Find students who left, joined, or changed credits or major between the first day of term and census day."""
    campus = Campus.of_cohort(
        spark, data_dir, cohort_dir, "term_records", "weekly_page_views"
    )
    return record_reports.census_changes(
        campus["term_records"], campus.cohort, campus["weekly_page_views"]
    )


@job
def major_transitions(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Count term-to-term transitions between first majors, and how many follow an adverse outcome."""
    campus = Campus.of_cohort(
        spark, data_dir, cohort_dir, "transcript_courses", "term_records"
    )
    return record_reports.major_transitions(
        campus["term_records"], campus.cohort, campus.all_labels
    )


@job
def outcomes_by_background(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Compute adverse-outcome rates by class level, STEM program, unmet course requests and conditional admission."""
    campus = Campus.of_cohort(
        spark, data_dir, cohort_dir, *_CENSUS_TABLES, "students", "transcript_courses"
    )
    profiles = extracts.student_profile(
        campus["students"], campus.cohort, campus["weekly_page_views"]
    )
    return record_reports.outcomes_by_background(
        campus.all_labels, _extract_census(campus, campus.cohort), profiles
    )


def _extract_census(
    campus: Campus, cohort: KeySet, snapshot: int = CENSUS_DAY
) -> DataFrame:
    records, codes, page_views = (campus[table] for table in _CENSUS_TABLES)
    return extracts.census_snapshot(records, codes, cohort, page_views, snapshot)


def _extract_facts(
    campus: Campus, cohort: KeySet, census_day_only: bool = False
) -> DataFrame:
    tables = campus["program_facts"], campus["students"], campus["calendar_days"]
    return extracts.cohort_facts(*tables, cohort, census_day_only)


def _build_extracts(
    campus: Campus, cohort: KeySet, snapshot: int
) -> dict[str, DataFrame]:
    records = campus["term_records"]
    calendar = campus["calendar_days"]
    return {
        "term_calendar": extracts.term_calendar(calendar, campus["weekly_page_views"]),
        "census_snapshot": _extract_census(campus, cohort, snapshot),
        "student_profile": extracts.student_profile(
            campus["students"], cohort, campus["weekly_page_views"]
        ),
        "current_registration": extracts.current_registration(
            records, calendar, cohort
        ),
        "current_courses": extracts.current_courses(records, calendar, cohort),
        "term_transcript": extracts.term_transcript(records, cohort),
        "course_transcript": extracts.course_transcript(
            campus["transcript_courses"], cohort
        ),
        "program_enrollment": extracts.program_enrollment(
            _extract_facts(campus, cohort)
        ),
    }


def _extract_counts(name: str, df: DataFrame) -> DataFrame:
    n_students_expr = (
        "count(DISTINCT student_key)" if "student_key" in df.columns else "bigint(null)"
    )
    return df.selectExpr(
        f"'{name}' AS extract_name",
        "count(*) AS n_rows",
        f"{n_students_expr} AS n_students",
    )

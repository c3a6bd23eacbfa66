"""Jobs that extract a subset of the records database: one cohort's rows, or changed rows.

``source`` is a JDBC URL or a directory containing the database's tables, and defaults to the data directory. The other
source options are the same as for ``land_records``.
"""

from pyspark.sql import DataFrame, SparkSession

from termsight.operators import identity
from termsight.operators.changes import diff_rows
from termsight.operators.joins import with_row_counts
from termsight.operators.key_set import KeySet
from termsight.operators.source_tables import (
    CENSUS_KEY,
    combine_students,
    program_counts,
)
from termsight.plans.campus import FEED_TABLES, Campus
from termsight.plans.registry import job
from termsight.runtime import stage
from termsight.sources.mirror import TableMirror
from termsight.sources.records_source import RecordsSource
from termsight.sources.schemas import STUDENT_SOURCES
from termsight.sources.store import TableStore
from termsight.sources.tables import read_table

_STUDENT_KEYED_TABLES = (*STUDENT_SOURCES, "transcript_courses")
_IS_PROGRAM = "record_type <=> 'census_program'"


@job
def fetch_cohort_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    source_tables: dict[str, str] | None = None,
    jdbc_options: dict[str, str] | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """Resolve the cohort against the student master, store only its records, and return row counts per student.

    The cohort's key ranges are pushed down to the source, and other students' rows in those ranges are filtered out
    on read. Census programs link to a student through a census row, and program facts through any warehouse key.
    """
    campus = Campus.open(spark, data_dir, *FEED_TABLES, "lms_users")
    records_source = RecordsSource(
        spark, source or data_dir, source_tables, jdbc_options, max_connections
    )
    tables = records_source.open(
        *_STUDENT_KEYED_TABLES, "term_records", "program_facts"
    )
    store = TableStore(spark, output_dir)
    students = identity.eligible_students(tables["student_master"])
    identities = store.publish(
        "cohort", identity.resolve_identities(students, campus.eligible_accounts)
    )
    cohort_keys = KeySet(identities, "student_key")

    def fetch_table(table: str, keys: KeySet = cohort_keys) -> DataFrame:
        return store.publish(table, _filter_by_keys(tables[table], keys))

    _, entries, warehouse_keys, courses = records_source.for_each(
        fetch_table, _STUDENT_KEYED_TABLES
    )
    facts = fetch_table("program_facts", KeySet(warehouse_keys, "warehouse_key"))
    non_program_records = records_source.snapshot(
        _filter_by_keys(
            tables["term_records"].filter(f"NOT {_IS_PROGRAM}"), cohort_keys
        )
    )
    census_keys = KeySet(
        non_program_records.filter("record_type = 'census'"), *CENSUS_KEY
    )
    term_records = store.publish(
        "term_records",
        non_program_records.union(
            _filter_by_keys(tables["term_records"].filter(_IS_PROGRAM), census_keys)
        ),
    )

    row_counts = with_row_counts(
        identities.select("student_key", "user_id"),
        "student_key",
        n_entries=entries,
        n_warehouse_keys=warehouse_keys,
        n_courses=courses,
        n_facts=facts.join(warehouse_keys, "warehouse_key"),
    )
    row_counts = row_counts.join(
        program_counts(term_records), "student_key", "left"
    ).fillna(0, "n_programs")
    return with_row_counts(
        row_counts,
        "student_key",
        n_term_records=term_records.filter(f"NOT {_IS_PROGRAM}"),
    )


@job
def resync_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    source_tables: dict[str, str] | None = None,
    jdbc_options: dict[str, str] | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """Sync the ``students`` mirror with the database and report inserted, updated and deleted students.

    The mirror is initialized from the data directory's ``students``, which is always the baseline for the report. Only
    key ranges that differ are rewritten, and they are verified by value before they replace the old ones.
    """
    baseline_df = read_table(spark, data_dir, "students")
    records_source = RecordsSource(
        spark, source or data_dir, source_tables, jdbc_options, max_connections
    )
    current_df = stage(
        combine_students(
            *map(
                records_source.snapshot, records_source.open(*STUDENT_SOURCES).values()
            )
        )
    )
    mirror = TableMirror(TableStore(spark, output_dir), "students", "student_key")
    if not mirror.exists():
        mirror.sync(baseline_df)
    mirror.sync(current_df, records_source.own_count("student_master"))
    mirrored_df = mirror.read().select(
        "student_key", "login", "student_name", "warehouse_key"
    )
    return diff_rows(baseline_df, current_df, "student_key").join(
        mirrored_df, "student_key", "left"
    )


def _filter_by_keys(df: DataFrame, keys: KeySet) -> DataFrame:
    return keys.keep(df.filter(keys.in_ranges)).select(df.columns)

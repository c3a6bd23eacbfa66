"""Jobs that ingest a new term's files and prepare its enrollments for scoring.

Files are read from the object store if ``landing_dir`` is set, and from the ``feed_files`` table otherwise.
"""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from termsight.functions.weeks import EARLY_WEEKS, feature_column
from termsight.keys import ENROLLMENT_KEY
from termsight.operators import assignments, extracts, feed_files, record_reports
from termsight.operators.feed_tables import InferredFeeds
from termsight.operators.joins import union_all
from termsight.operators.ordering import sort_with_row_number
from termsight.operators.profiling import distinct_profile
from termsight.plans.campus import IDENTITY_TABLES, Campus
from termsight.plans.registry import job
from termsight.plans.term_files import TermFiles
from termsight.runtime import (
    parallel_map,
    run_concurrently,
    create_small_dataframe,
    stage,
)
from termsight.sources.store import TableStore
from termsight.sources.tables import read_table


@job
def feed_manifest(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """List the new term's files and assign each to its feed by path."""
    return TermFiles(spark, data_dir, landing_dir).manifest()


@job
def ingest_term_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load each file into its feed table, quarantine malformed lines, and count loaded and rejected lines per file.

    Each run fully overwrites the tables, so rerunning after a failure at any point never loads a file twice.
    """
    files = TermFiles(spark, data_dir, landing_dir)
    manifest = files.manifest()
    lines = files.staged_lines
    TableStore(spark, output_dir).publish_all(
        {
            **{
                f"new_term_{feed}": feed_files.loaded_lines(lines, feed)
                for feed in feed_files.FEED_MARKERS
            },
            "rejected_lines": feed_files.rejected_lines(lines),
            "files_without_feed": manifest.filter("feed IS NULL"),
        }
    )
    return feed_files.load_report(manifest, lines)


@job
def infer_feed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load each feed's files into one table with a merged, inferred schema, and profile the columns.

    The tables are named ``inferred_<feed>``. Each run fully overwrites them, even if the schema has changed.
    """
    feeds = InferredFeeds(TermFiles(spark, data_dir, landing_dir).found)
    store = TableStore(spark, output_dir)

    def load_and_profile(feed: str) -> DataFrame:
        columns = feeds.columns(feed)
        profile = distinct_profile(
            store.publish(f"inferred_{feed}", feeds.table(feed, columns))
        )
        metadata_schema = "feed string, column_name string, stored string, column_type string, n_files bigint"
        metadata_df = create_small_dataframe(
            spark, [(feed, *astuple(column)) for column in columns], metadata_schema
        )
        return metadata_df.join(
            profile.withColumnRenamed("column_name", "stored"), "stored"
        ).drop("stored")

    store.publish("rejected_lines", feeds.rejected())
    return union_all(parallel_map(spark, load_and_profile, feed_files.FEED_MARKERS))


@job
def ingest_assignment_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse the new term's assignment files into typed rows, deduplicating to keep the latest pull."""
    return feed_files.current_assignments(
        TermFiles(spark, data_dir, landing_dir).lines()
    )


@job
def ingest_count_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Unpivot the new term's page-view and URL files, which gain columns every week, into one long table of counts."""
    return feed_files.current_counts(TermFiles(spark, data_dir, landing_dir).lines())


@job
def enrollment_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write the sorted enrollment keys from the new term's files, plus the distinct accounts, courses and terms."""
    valid_lines = (
        TermFiles(spark, data_dir, landing_dir).lines().filter("reason IS NULL")
    )
    keys = stage(
        valid_lines.groupBy(ENROLLMENT_KEY).agg(
            expr("bool_or(feed = 'page_views') AS has_views")
        )
    )
    published = TableStore(spark, output_dir).publish_all(
        {
            "enrollment_keys": sort_with_row_number(
                keys.select(ENROLLMENT_KEY), ENROLLMENT_KEY, "sort_position"
            ),
            "new_term_users": keys.select("user_id").distinct(),
            "new_term_courses": keys.select("course_id").distinct(),
            "new_term_terms": keys.filter("has_views").select("yrq").distinct(),
        }
    )
    return published["enrollment_keys"]


@job
def assignment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert the new assignment files into the history table, overwriting only the affected term partitions.

    The table is initialized from the assignment panel. Readers see the previous version until the merge completes.
    """
    store = TableStore(spark, output_dir)
    history_table = "assignment_history"
    updates_df = ingest_assignment_files(spark, data_dir, landing_dir)

    def get_or_create_history() -> DataFrame:
        if store.current(history_table):
            return store.read(history_table)
        panel = assignments.assignment_panel(
            read_table(spark, data_dir, "weekly_assignments")
        )
        return store.publish(
            history_table,
            panel.withColumn("merge_action", lit("kept")),
            partition_by=["yrq"],
        )

    history_df, updates_df = run_concurrently(
        spark, get_or_create_history, partial(stage, updates_df)
    )
    affected_terms = [row.yrq for row in updates_df.select("yrq").distinct().collect()]
    merged_df = feed_files.merge_assignments(
        history_df.filter(col("yrq").isin(affected_terms)), updates_df
    )
    store.replace_partitions(history_table, merged_df, "yrq")
    return store.read(history_table)


@job
def new_term_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build linked, unlabelled rows from the new term's files, with the same features as the training set."""
    campus = Campus.open(spark, data_dir, "lms_users", "lms_enrollments", "students")
    files = TermFiles(spark, data_dir, landing_dir)
    published = TableStore(spark, output_dir).publish_all(
        {
            "new_term_features": campus.new_term(files).scoring_set(),
            "rejected_lines": feed_files.rejected_lines(files.staged_lines),
        }
    )
    return published["new_term_features"]


@job
def registered_without_activity(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Build an outreach list of current-term course registrations with no page views."""
    campus = Campus.open(
        spark,
        data_dir,
        *IDENTITY_TABLES,
        "lms_enrollments",
        "term_records",
        "calendar_days",
    )
    term = campus.new_term(TermFiles(spark, data_dir, landing_dir))
    return find_inactive_registrations(campus, term.scoring_set("csum_pgvw"))


def find_inactive_registrations(campus: Campus, activity: DataFrame) -> DataFrame:
    """Return the cohort's current registrations that have no page views in the new term's linked features."""
    registrations = extracts.current_courses(
        campus["term_records"], campus["calendar_days"], campus.cohort
    )
    return record_reports.registered_without_activity(
        registrations, activity, feature_column("csum_pgvw", EARLY_WEEKS)
    )

"""Structured Streaming jobs that process the feeds incrementally.

Each job processes the files that have arrived since its last run with the same ``output_dir`` and returns
its output table. If ``every`` is set to a trigger interval, such as ``"5 minutes"``, it keeps running instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termsight.plans.campus import IDENTITY_TABLES, Campus
from termsight.plans.registry import job
from termsight.runtime import stage
from termsight.sources.store import TableStore
from termsight.sources.tables import stream_table
from termsight.streaming import activity, assignments, feed_files


@job
def stream_course_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each enrollment's cumulative points and score as new pulls, regrades and duplicates arrive."""
    pulls = assignments.scored_pulls(
        stream_table(spark, data_dir, "weekly_assignments")
    )
    return assignments.COURSE_TOTALS.follow(TableStore(spark, output_dir), pulls, every)


@job
def stream_missing_work_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    threshold: int = assignments.ALERT_THRESHOLD,
) -> DataFrame:
    """Maintain adviser alerts for students with at least ``threshold`` missing assignments early in a course.

    Identities are resolved again on each start, and alerts are recomputed for new or changed links.
    """
    store = TableStore(spark, output_dir)
    identities = stage(Campus.open(spark, data_dir, *IDENTITY_TABLES).identities)
    alerts = assignments.missing_work_alerts(identities, threshold)
    pulls = assignments.early_missing_pulls(
        stream_table(spark, data_dir, "weekly_assignments")
    )
    alerts.reconcile(store)
    return alerts.follow(store, pulls, every)


@job
def stream_pull_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor daily assignment ingestion: counts of rows, duplicates, rows with missing keys and course sites."""
    events = assignments.pull_events(
        stream_table(spark, data_dir, "weekly_assignments")
    )
    return assignments.PULL_VOLUME.follow(TableStore(spark, output_dir), events, every)


@job
def stream_course_week_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the average page views per course site and week."""
    page_views = stream_table(spark, data_dir, "weekly_page_views")
    return activity.COURSE_WEEK_VIEWS.follow(
        TableStore(spark, output_dir), page_views, every
    )


@job
def stream_activity_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the page-view and URL streams into one row of early activity per enrollment."""
    streams = [
        stream_table(spark, data_dir, table)
        for table in ("weekly_page_views", "weekly_url_counts")
    ]
    return activity.ACTIVITY_MERGE.follow(
        TableStore(spark, output_dir), activity.early_activity(*streams), every
    )


@job
def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest a new term's files as they arrive, and maintain an activity summary per enrollment."""
    store = TableStore(spark, output_dir)
    files = stream_table(spark, data_dir, "feed_files")
    return feed_files.FEED_ACTIVITY.follow(
        store, files, every, prepare=partial(feed_files.load_batch, store)
    )

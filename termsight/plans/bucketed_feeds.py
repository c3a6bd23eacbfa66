"""Store the three feeds as co-bucketed tables so that features can be built without a shuffle.

Features are rebuilt from the same history for different horizons, models and reports. Landing does the shared work
once: it deduplicates each feed to the current version of every row and writes an account's rows for a term to the
same bucket in all three tables.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from termsight.keys import ACCOUNT_TERM_KEY, ENROLLMENT_KEY, ENROLLMENT_BY_ACCOUNT_KEY
from termsight.operators.assignments import current_pulls, graded_pulls
from termsight.operators.features import merge_max_counts
from termsight.operators.joins import union_all
from termsight.operators.scope import Feeds
from termsight.runtime import parallel_map, stage
from termsight.sources.store import TableStore

BUCKETED_TABLES = ("bucketed_assignments", "bucketed_page_views", "bucketed_url_counts")
ROWS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class BucketedFeeds:
    """The current rows of each feed and their bucket key. ``feeds.assignments`` covers graded sites only."""

    feeds: Feeds
    key: list[str]

    @classmethod
    def land(
        cls, store: TableStore, feeds: Feeds, tag: str, n_buckets: int | None = None
    ) -> "BucketedFeeds":
        """Write the feeds as bucketed tables, unless all three already exist with this ``tag``.

        To handle skew, bucket by the full enrollment key if any account has more rows in a term than an average bucket.
        The feeds still merge without a shuffle; only the aggregates across an account's courses need one.
        """
        if all(store.tag(table) == tag for table in BUCKETED_TABLES):
            return cls.open(store)
        spark = store.spark
        wide_feeds = (feeds.page_views, feeds.url_counts)
        merged_counts = [
            merge_max_counts(feed, feed.drop(*ENROLLMENT_KEY).columns)
            for feed in wide_feeds
        ]
        current_feeds = parallel_map(
            spark,
            stage,
            [current_pulls(graded_pulls(feeds.assignments)), *merged_counts],
        )
        n_rows, max_account_rows = _count_total_and_max_account_rows(current_feeds)
        n_buckets = n_buckets or max(
            math.ceil(n_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
        )
        bucket_key = (
            ACCOUNT_TERM_KEY
            if max_account_rows * n_buckets <= n_rows
            else ENROLLMENT_BY_ACCOUNT_KEY
        )
        parallel_map(
            spark,
            lambda name_and_df: store.publish_bucketed(
                *name_and_df, n_buckets, bucket_key, tag
            ),
            zip(BUCKETED_TABLES, current_feeds),
        )
        return cls.open(store)

    @classmethod
    def open(cls, store: TableStore) -> "BucketedFeeds":
        feeds = Feeds(*map(store.read, BUCKETED_TABLES))
        if len({store.tag(table) for table in BUCKETED_TABLES}) > 1:
            raise ValueError(
                f"the feeds in {store.root} are from different landings; run the landing again"
            )
        return cls(feeds, store.current(BUCKETED_TABLES[0]).layout["bucket_by"])


def _count_total_and_max_account_rows(tables: list[DataFrame]) -> tuple[int, int]:
    """Return the total row count across the tables and the maximum row count for any account and term."""
    row_counts = (
        union_all(df.select(ACCOUNT_TERM_KEY) for df in tables)
        .groupBy(ACCOUNT_TERM_KEY)
        .count()
    )
    return row_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()

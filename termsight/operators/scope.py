"""The three activity feeds and their scope: the users, courses and terms they cover."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from termsight.functions.terms import year_of
from termsight.keys import ENROLLMENT_KEY, has_key
from termsight.operators.joins import union_all
from termsight.runtime import stage


@dataclass(frozen=True)
class Feeds:
    """Raw activity feeds for past terms or a new term. Linking and extracts are limited to their scope.

    Any row puts its user and course in scope, even if its other key columns are null. The term range
    comes from page views only, and appears in query plans as scalar subqueries.
    """

    assignments: DataFrame
    page_views: DataFrame
    url_counts: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "assignments": self.assignments,
            "page_views": self.page_views,
            "url_counts": self.url_counts,
        }

    def key_rows(self) -> DataFrame:
        """Return the enrollment keys from all feeds, including nulls and duplicates."""
        return union_all(
            feed.select(ENROLLMENT_KEY) for feed in self.by_name().values()
        )

    def users(self) -> DataFrame:
        return _distinct_keys(self.key_rows(), ["user_id"])

    def courses(self) -> DataFrame:
        return _distinct_keys(self.key_rows(), ["course_id"])

    def enrollments(self) -> DataFrame:
        return _distinct_keys(self.key_rows(), ENROLLMENT_KEY)

    def terms(self) -> DataFrame:
        """Return the ``yrq`` values in the page views, possibly with duplicates."""
        return self.page_views.select("yrq")

    def covers_term(self, yrq: Column) -> Column:
        return yrq.between(
            *(self.terms().agg(agg_fn("yrq")).scalar() for agg_fn in (F.min, F.max))
        )

    def with_staged_scope(self) -> "Feeds":
        """Return these feeds with their scope staged in one pass over each, for jobs that use several parts of it."""
        id_cols = ["user_id", "course_id"]
        keys = union_all(
            [
                self.assignments.select(id_cols),
                self.page_views.select(ENROLLMENT_KEY),
                self.url_counts.select(id_cols),
            ]
        )
        members = keys.groupingSets(
            [[name] for name in ENROLLMENT_KEY], *ENROLLMENT_KEY
        ).agg(grouping_id())
        return _StagedFeeds(
            *self.by_name().values(), stage(members.select(ENROLLMENT_KEY))
        )


@dataclass(frozen=True)
class _StagedFeeds(Feeds):
    """Feeds with a staged scope. ``members`` has one row per user, course or term, with the other two columns null."""

    members: DataFrame

    def users(self) -> DataFrame:
        return self.members.select("user_id").dropna()

    def courses(self) -> DataFrame:
        return self.members.select("course_id").dropna()

    def terms(self) -> DataFrame:
        return self.members.select("yrq")


def first_year(page_views: DataFrame) -> Column:
    return page_views.agg(year_of(F.min("yrq")).cast("int")).scalar()


def activity_scope(feeds: Feeds) -> DataFrame:
    """Return the scope of the feeds as a single table of ``member_type`` and ``member_id``."""
    term_bounds = feeds.terms().agg(
        F.min("yrq").alias("first_term"), F.max("yrq").alias("last_term")
    )
    return union_all(
        [
            feeds.users().selectExpr("'user' AS member_type", "user_id AS member_id"),
            feeds.courses().selectExpr(
                "'course' AS member_type", "course_id AS member_id"
            ),
            term_bounds.unpivot([], None, "member_type", "member_id").filter(
                "member_id IS NOT NULL"
            ),
        ]
    )


def _distinct_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.filter(has_key(key)).select(key).distinct()

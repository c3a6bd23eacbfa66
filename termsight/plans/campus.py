"""Pipeline steps shared across jobs, built from one set of input tables::

feeds --+--> feature blocks ---------------------------------------+
        +--> enrolled courses ----+--> crosswalk --+               +--> training set
        +--> identities ----------+                +--> outcomes --+
        +--> cohort --> transcript --> labels -----+
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termsight.functions.grades import DEFAULT_POLICY, GradingPolicy
from termsight.functions.weeks import EARLY_WEEKS, count_categories
from termsight.keys import CASE
from termsight.operators import (
    enrollments,
    extracts,
    feed_files,
    identity,
    outcomes,
    training,
)
from termsight.operators.assignments import graded_pulls
from termsight.operators.features import (
    assignment_block,
    build_feature_table,
    page_view_block,
    panel_block,
    url_block,
)
from termsight.operators.key_set import KeySet
from termsight.operators.partitioning import estimate_task_count
from termsight.operators.scope import Feeds
from termsight.plans.bucketed_feeds import BucketedFeeds
from termsight.plans.term_files import TermFiles
from termsight.runtime import parallel_map
from termsight.sources.schemas import URL_CATEGORIES
from termsight.sources.store import TableStore
from termsight.sources.tables import read_table

FEED_TABLES = ("weekly_assignments", "weekly_page_views", "weekly_url_counts")
IDENTITY_TABLES = (*FEED_TABLES, "lms_users", "students")
LABEL_TABLES = (*IDENTITY_TABLES, "transcript_courses")
TRAINING_TABLES = (*LABEL_TABLES, "lms_enrollments")


@dataclass(frozen=True)
class Campus:
    """A job's input tables and the query plans derived from them. Each plan is built lazily and reused."""

    tables: dict[str, DataFrame]
    policy: GradingPolicy = DEFAULT_POLICY
    enrolled_since: int = identity.EARLIEST_LINKED_YEAR
    bucketed: BucketedFeeds | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, *tables: str, **settings
    ) -> "Campus":
        """Open all of a job's input tables and validate their columns before processing starts."""
        dfs = parallel_map(
            spark, lambda table: read_table(spark, data_dir, table), tables
        )
        return cls(dict(zip(tables, dfs)), **settings)

    @classmethod
    def of_cohort(
        cls,
        spark: SparkSession,
        data_dir: str,
        cohort_dir: str | None,
        *tables: str,
        **settings
    ) -> "Campus":
        """Open ``tables`` with the cohort stored in ``cohort_dir``, or with the identity tables if it is None."""
        if cohort_dir is None:
            return cls.open(
                spark, data_dir, *dict.fromkeys((*IDENTITY_TABLES, *tables)), **settings
            )
        return cls.open(spark, data_dir, *tables, **settings).with_cohort(
            TableStore(spark, cohort_dir).read("cohort")
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]

    def with_cohort(self, identities: DataFrame) -> "Campus":
        """Return a copy that uses the already resolved ``identities`` as its cohort."""
        return replace(self, tables=self.tables | {"cohort": identities})

    def with_feeds(self, feeds: Feeds) -> "Campus":
        """Return a copy with the given activity feeds, which also determine the scope of record linkage."""
        return replace(
            self,
            tables=self.tables | dict(zip(FEED_TABLES, feeds.by_name().values())),
            bucketed=None,
        )

    def new_term(self, files: TermFiles) -> "Campus":
        """Return a copy with feeds parsed from a new term's files, including at least the past terms' URL categories."""
        past_url_counts = self.tables.get("weekly_url_counts")
        categories = (
            URL_CATEGORIES
            if past_url_counts is None
            else count_categories(past_url_counts.columns)
        )
        return self.with_feeds(
            feed_files.lines_to_feeds(files.staged_lines, categories)
        )

    @cached_property
    def feeds(self) -> Feeds:
        """The activity feeds. Linking both accounts and enrollments needs the full scope, so it is staged in one pass."""
        feeds = Feeds(*(self[table] for table in FEED_TABLES))
        return (
            feeds.with_staged_scope()
            if {"lms_users", "lms_enrollments"} <= self.tables.keys()
            else feeds
        )

    @cached_property
    def eligible_students(self) -> DataFrame:
        return identity.eligible_students(self["students"], self.enrolled_since)

    @cached_property
    def eligible_accounts(self) -> DataFrame:
        return identity.eligible_accounts(self["lms_users"], self.feeds.users())

    @cached_property
    def identities(self) -> DataFrame:
        if "cohort" in self.tables:
            return self["cohort"]
        return identity.resolve_identities(
            self.eligible_students, self.eligible_accounts
        )

    @cached_property
    def cohort(self) -> KeySet:
        if "cohort" in self.tables:
            return KeySet(self["cohort"], "student_key")
        return KeySet(
            identity.linked_students(self.eligible_students, self.eligible_accounts),
            "student_key",
        )

    @cached_property
    def enrolled_courses(self) -> DataFrame:
        return enrollments.enrolled_courses(self["lms_enrollments"], self.feeds)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return enrollments.enrollment_crosswalk(self.enrolled_courses, self.identities)

    @cached_property
    def _crosswalk_of_any_site(self) -> DataFrame:
        """The crosswalk without a site filter. Safe to join with features, which exist only for in-scope sites."""
        courses = enrollments.distinct_course_enrollments(
            self["lms_enrollments"], self.feeds
        )
        return enrollments.enrollment_crosswalk(courses, self.identities)

    @cached_property
    def links(self) -> DataFrame:
        """One row per case, to be joined with features."""
        return self._crosswalk_of_any_site.select(CASE).distinct()

    @cached_property
    def transcript(self) -> DataFrame:
        return extracts.course_transcript(self["transcript_courses"], self.cohort)

    @cached_property
    def grades(self) -> DataFrame:
        return outcomes.label_grades(self.transcript, self.policy)

    @cached_property
    def labels(self) -> DataFrame:
        return outcomes.outcome_labels(self.grades)

    @cached_property
    def all_labels(self) -> DataFrame:
        """Labels for all students. Joining with the crosswalk already restricts them to the cohort."""
        return outcomes.outcome_labels(
            outcomes.label_grades(self["transcript_courses"], self.policy)
        )

    @cached_property
    def linked_outcomes(self) -> DataFrame:
        """The transcript rows for each linked enrollment, to be joined with features."""
        return training.linked_outcomes(self._crosswalk_of_any_site, self.all_labels)

    @cached_property
    def graded_pulls(self) -> DataFrame:
        return graded_pulls(self["weekly_assignments"])

    def features(
        self,
        *measures: str,
        last_week: int,
        with_final_score: bool = False,
        fill: float | None = None
    ) -> DataFrame:
        """Build the given weekly measures (default: all) from the three feeds, using bucketed tables if available."""
        n_tasks = None
        if self.bucketed:
            panel, page_views, url_counts = self.bucketed.feeds.by_name().values()
            assignment_features = panel_block(panel, last_week, with_final_score)
        else:
            page_views = self["weekly_page_views"]
            url_counts = self["weekly_url_counts"]
            if not measures and last_week > EARLY_WEEKS:
                # Shuffling rows this wide costs more than a second scan of the feeds' keys.
                n_tasks = estimate_task_count(
                    page_views.sparkSession,
                    sum(self[table].count() for table in FEED_TABLES),
                )
            assignment_features = assignment_block(
                self.graded_pulls, last_week, with_final_score, n_tasks
            )
        blocks = [assignment_features, page_view_block(page_views, last_week, n_tasks)]
        blocks.append(url_block(url_counts, last_week, beside=blocks, n_tasks=n_tasks))
        selected_blocks = [
            block.only(*measures) if measures else block for block in blocks
        ]
        return build_feature_table(
            *selected_blocks,
            fill=fill,
            bucketed_by=self.bucketed and self.bucketed.key,
            n_tasks=n_tasks
        )

    def early_features(self, *measures: str, last_week: int = EARLY_WEEKS) -> DataFrame:
        """Build the given measures (default: all) for each enrollment's early weeks, filling missing values with 0."""
        return self.features(*measures, last_week=last_week, fill=0)

    def training_set(self, *measures: str, last_week: int = EARLY_WEEKS) -> DataFrame:
        return training.with_features(
            self.early_features(*measures, last_week=last_week), self.linked_outcomes
        )

    def training_cases(self) -> DataFrame:
        """Build the training set with one row per case, deduplicating before the feature join widens the rows."""
        linked_df = training.linked_outcomes(
            self.links, outcomes.deduplicate_attempts(self.all_labels)
        )
        return training.with_features(self.early_features(), linked_df)

    def scoring_set(self, *measures: str) -> DataFrame:
        """Build the same features as the training set for every linked enrollment, without labels."""
        return training.with_features(self.early_features(*measures), self.links)

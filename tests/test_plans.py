"""Tests for physical plan properties that affect job scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from termsight.operators import joins, scope
from termsight.operators.features import build_feature_table, page_view_block
from termsight.plans import features, linking, outcomes, records
from termsight.plans.campus import FEED_TABLES, TRAINING_TABLES, Campus
from tests.compare import assert_same_rows, run_reference_query

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def final_plan(configure, capsys):
    """Return a helper that executes a query and returns its final adaptive (AQE) plan."""
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return execute_and_explain


def test_training_set_avoids_python_udfs_and_deduplicates_assignments_once(
    spark, small_dir, final_plan
):
    plan = final_plan(Campus.open(spark, small_dir, *TRAINING_TABLES).training_set())
    assert not re.search("Python|Cartesian|NestedLoop|Window", plan)
    assert len([line for line in plan.splitlines() if "partial_max_by" in line]) == 1
    assert (
        "views_week_3" in plan
        and "views_week_4" not in plan
        and "statusfloating" not in plan
    )


def count_table_scans(plan: str) -> Counter:
    return Counter(re.findall(r"FileScan.*?/(\w+)\.parquet", plan))


def test_training_set_scope_scans_each_feed_once(
    spark, small_dir, final_plan, monkeypatch
):
    staged_dfs, original_stage = [], scope.stage
    monkeypatch.setattr(
        scope, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    feature_scans = count_table_scans(
        final_plan(Campus.open(spark, small_dir, *TRAINING_TABLES).training_set())
    )
    assert [count_table_scans(final_plan(df)) for df in staged_dfs] == [
        Counter(FEED_TABLES)
    ]
    assert [feature_scans[feed] for feed in FEED_TABLES] == [1, 1, 1]


def test_term_transcript_scans_term_records_twice(spark, small_dir, final_plan):
    assert (
        count_table_scans(final_plan(records.term_transcript(spark, small_dir)))[
            "term_records"
        ]
        == 2
    )


def test_extracts_skip_identity_resolution_for_stored_cohort(
    spark, small_dir, output_dir, final_plan
):
    linking.resolve_identities(spark, small_dir, output_dir)
    for job in (
        records.census_snapshot,
        records.program_enrollment,
        outcomes.outcome_labels,
    ):
        extract_df = job(spark, small_dir, cohort_dir=output_dir)
        assert (
            not {"weekly_assignments", "weekly_url_counts", "lms_users"}
            & count_table_scans(final_plan(extract_df)).keys()
        )
        assert_same_rows(extract_df, run_reference_query(job.__name__, small_dir))


def test_page_views_are_scanned_once(spark, small_dir, final_plan):
    assert (
        final_plan(features.page_view_features(spark, small_dir)).count("FileScan") == 1
    )


def test_extracts_push_down_filters_and_prune_columns(spark, small_dir, final_plan):
    plan = final_plan(records.current_registration(spark, small_dir))
    assert "EqualTo(record_type,registration)" in plan and "major_abbr" not in plan
    assert "And(EqualTo(yr,2025),EqualTo(qtr,2))" in plan


def test_high_risk_courses_applies_rank_limit_before_shuffle(
    spark, small_dir, final_plan
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(outcomes.high_risk_courses(spark, small_dir)),
    )


@pytest.fixture
def one_hot_course(spark, configure) -> DataFrame:
    """Return data with a third of its rows in one course, lowering AQE thresholds so it counts as skewed."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS course_id"
    )


def test_group_totals_join_splits_skewed_partition(one_hot_course, final_plan):
    assert "skew=true" in final_plan(
        joins.with_group_totals(one_hot_course, ["course_id"], count("*").alias("n"))
    )


def test_page_view_features_use_skew_join_with_spark_defaults(
    one_hot_course, configure, final_plan
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.sources.fileCompressionFactor": 1,
        }
    )
    week_exprs = [f"double(id % 50) AS views_week_{week}" for week in range(1, 13)]
    views_df = one_hot_course.selectExpr(
        "20241 AS yrq", "id AS user_id", "course_id", *week_exprs
    )
    assert "skew=true" in final_plan(
        build_feature_table(page_view_block(views_df, last_week=1))
    )


def test_broadcast_is_skipped_above_row_limit(spark, final_plan):
    df = spark.range(10)
    assert "Broadcast" in final_plan(df.join(joins.broadcast_if_small(df, 10), "id"))
    assert "Broadcast" not in final_plan(
        df.join(joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS + 1), "id")
    )

"""Tests that task size stays bounded as the assignment feed grows, using synthetic feeds."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from termsight.operators import assignments, partitioning
from termsight.plans import features
from termsight.sources.schemas import ASSIGNMENT_MEASURES
from tests.measured import count_shuffled_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 600)


def feed(spark, n_rows: int, user_id: str = "id div 12") -> DataFrame:
    key_exprs = (
        "20241 AS yrq",
        f"{user_id} AS user_id",
        "7L AS course_id",
        "int(id % 12 + 1) AS week",
    )
    measure_exprs = [f"double(id) AS {name}" for name in ASSIGNMENT_MEASURES]
    return spark.range(n_rows, numPartitions=1).selectExpr(
        *key_exprs, *measure_exprs, "timestamp_seconds(id) AS pulled_at"
    )


@pytest.mark.parametrize(
    "job",
    [features.assignment_running_totals, features.course_summary, features.week_grid],
)
def test_large_file_is_shuffled_once_into_bounded_partitions(spark, tmp_path, job):
    feed(spark, 24_000).write.parquet(f"{tmp_path}/weekly_assignments.parquet")
    result_df = job(spark, str(tmp_path)).withColumn("task", spark_partition_id())
    assert count_shuffled_rows(result_df) == 24_000
    assert (
        12 * result_df.toPandas().groupby("task")["user_id"].nunique().max()
        <= 2 * partitioning.ROWS_PER_TASK
    )


def test_assignment_features_have_bounded_output_partitions(
    spark, tmp_path, like_a_cluster
):
    feed(spark, 24_000).write.parquet(f"{tmp_path}/weekly_assignments.parquet")
    features_df = features.assignment_features(spark, str(tmp_path))
    partition_sizes = (
        features_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.sum() == 2_000
    assert 12 * partition_sizes.max() <= 2 * partitioning.ROWS_PER_TASK


def test_skewed_enrollment_is_deduplicated_before_shuffle(spark):
    panel_df = assignments.assignment_panel(
        feed(spark, 120).union(feed(spark, 24_000, user_id="-1L"))
    )
    assert count_shuffled_rows(panel_df) <= 120 + 2 * 12
    assert sorted(row.score for row in panel_df.collect()) == [
        *range(120),
        *range(23_988, 24_000),
    ]

"""Check that fetches copy only cohort rows and incremental syncs rewrite only changed partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from termsight.operators import key_set
from termsight.operators.key_set import KeySet
from termsight.plans import fetching, records
from termsight.sources.mirror import TableMirror
from termsight.sources.store import TableStore, VerificationError
from termsight.sources.tables import read_table
from tests.compare import assert_same_rows, run_reference_query
from tests.measured import count_shuffled_rows


def has_same_rows(left_df, right_df) -> bool:
    return left_df.columns == right_df.columns and Counter(
        map(repr, left_df.collect())
    ) == Counter(map(repr, right_df.collect()))


@pytest.fixture
def source(spark):
    return spark.range(800).selectExpr(
        "nullif(id div 2, 0) AS key", "'x' AS a", "string(null) AS b"
    )


@pytest.fixture
def store(spark, output_dir) -> TableStore:
    return TableStore(spark, output_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_key_set_shuffles_few_unmatched_rows_without_broadcast(spark, monkeypatch):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, null, id - 1000) AS key")
    keys_df = spark.range(-1_000, 299_000, 100).toDF("key")
    expected = sorted(df.join(keys_df, "key", "left_semi").collect())
    filtered_df = KeySet(keys_df, "key").keep(df)
    assert (
        count_shuffled_rows(filtered_df) < 3_000 + len(expected) + 2_000
        and sorted(filtered_df.collect()) == expected
    )
    monkeypatch.setattr(key_set, "MAX_FILTER_WORDS", 2)
    assert sorted(KeySet(keys_df.union(keys_df), "key").keep(df).collect()) == expected


def test_small_key_set_avoids_shuffle_and_range_filter_covers_all_keys(spark):
    values = [-(2**63), *range(5_000, 5_100), 2**63 - 1, None]
    keys_df = spark.createDataFrame([(value,) for value in values], "key bigint")
    small_key_set = KeySet(keys_df, "key")
    df = spark.range(10_000).toDF("key").union(keys_df)
    assert (
        count_shuffled_rows(small_key_set.keep(df)) == 0
        and df.filter(small_key_set.in_ranges).count() == 202
    )
    assert df.filter(KeySet(keys_df.limit(0), "key").in_ranges).isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "job",
    [records.term_transcript, records.census_snapshot, records.program_enrollment],
)
def test_extracts_match_reference_with_bloom_filter(spark, messy_dir, job):
    assert_same_rows(
        job(spark, messy_dir), run_reference_query(job.__name__, messy_dir)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_fetches_exactly_the_cohort_rows(spark, messy_dir, store):
    report_df = fetching.fetch_cohort_records(spark, messy_dir, store.root)
    assert_same_rows(report_df, run_reference_query("fetch_cohort_records", messy_dir))
    in_cohort = col("student_key").isin(
        [row.student_key for row in report_df.collect()]
    )
    term_records_df, warehouse_students_df = (
        read_table(spark, messy_dir, table)
        for table in ("term_records", "warehouse_students")
    )
    snapshot_key = expr("student_no || '/' || yr || '/' || qtr || '/' || proc_ind")
    census_keys_df = term_records_df.filter(
        in_cohort & expr("record_type = 'census'")
    ).select(snapshot_key)
    cohort_filters = {
        **dict.fromkeys(
            [
                "student_master",
                "student_entries",
                "warehouse_students",
                "transcript_courses",
            ],
            in_cohort,
        ),
        "program_facts": col("warehouse_key").isin(
            warehouse_students_df.filter(in_cohort).select("warehouse_key")
        ),
        "term_records": when(
            expr("record_type = 'census_program'"), snapshot_key.isin(census_keys_df)
        ).otherwise(in_cohort),
    }
    for table, condition in cohort_filters.items():
        assert has_same_rows(
            store.read(table), read_table(spark, messy_dir, table).filter(condition)
        ), table


def test_sync_rewrites_only_changed_partitions_even_with_same_row_count(source, store):
    mirror = TableMirror(store, "t", "key")
    assert (
        mirror.sync(source) == list(range(8))
        and mirror.sync(source.orderBy(desc("key"))) == []
    )
    initial_parts = set(store.parts("t"))
    updated_df = source.selectExpr(
        "key", "if(key <=> 399, b, a) AS a", "if(key <=> 399, a, b) AS b"
    )
    assert (
        mirror.sync(updated_df) == [7]
        and len(initial_parts & set(store.parts("t"))) == 7
        and has_same_rows(mirror.read(), updated_df)
    )

    filtered_df = updated_df.filter("key > 70")
    assert (
        mirror.sync(filtered_df) == [0, 1]
        and len(store.parts("t")) == 7
        and has_same_rows(mirror.read(), filtered_df)
    )
    assert len(mirror.sync(source.limit(0))) == 7 and mirror.read().isEmpty()


def test_sync_repartitions_after_table_growth_or_new_column(source, store):
    mirror = TableMirror(store, "t", "key")
    for version_df in source.limit(0), source, source.withColumn("c", lit(1)):
        assert len(mirror.sync(version_df)) == 8 * (
            not version_df.isEmpty()
        ) and has_same_rows(mirror.read(), version_df)


def test_sync_does_not_publish_when_verification_fails(source, store, monkeypatch):
    mirror = TableMirror(store, "t", "key")
    original_write = store._write
    mirror.sync(source)
    with pytest.raises(VerificationError, match="expected 801"):
        mirror.sync(source, expected_rows=801)
    monkeypatch.setattr(
        store,
        "_write",
        lambda table, df, *args: original_write(table, df.fillna("spoiled"), *args),
    )
    with pytest.raises(VerificationError, match=r"ranges \[7\] differ"):
        mirror.sync(source.filter("NOT key <=> 399"))
    assert has_same_rows(mirror.read(), source)


def test_interrupted_resync_preserves_previous_version_and_completes_on_rerun(
    spark, messy_dir, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TableStore, "replace_partitions")
        fetching.resync_students(spark, messy_dir, store.root)
    assert has_same_rows(
        read_table(spark, store.root, "students"),
        read_table(spark, messy_dir, "students"),
    )
    for _ in range(2):
        assert_same_rows(
            fetching.resync_students(spark, messy_dir, store.root),
            run_reference_query("resync_students", messy_dir),
        )
    assert store.current("students").number == 2

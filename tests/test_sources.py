"""Tests for input validation and lossless CSV, object store and JDBC reads. Names and dirty data are synthetic."""

from math import inf
from uuid import uuid4

import pytest
from termsight.operators.extracts import filter_by_record_type
from termsight.plans import features, fetching, new_term
from termsight.sources.schemas import (
    RECORD_TYPES,
    STUDENT_SOURCES,
    SchemaError,
    conform_to_schema,
)
from termsight.sources.store import TableStore
from termsight.sources.tables import read_table
from tests.compare import assert_same_rows, run_reference_query
from tests.rows import collect_by_key


def test_all_schema_errors_are_reported_at_once(spark):
    df = spark.createDataFrame([], "a string, c bigint")
    with pytest.raises(
        SchemaError,
        match="t: a is string, expected int; b is missing; c is bigint, expected int",
    ):
        conform_to_schema(df, {"a": "int", "b": "int", "c": "int"}, "t")


def test_columns_are_resolved_by_name_and_upcast(spark):
    source_df = spark.createDataFrame([(1, "x", 2)], "b int, extra string, a int")
    conformed_df = conform_to_schema(source_df, {"a": "bigint", "b": "double"}, "t")
    assert (conformed_df.dtypes, tuple(conformed_df.first())) == (
        [("a", "bigint"), ("b", "double")],
        (2, 1.0),
    )


def test_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="weekly_url_counts"):
        features.url_features(spark, str(tmp_path))


@pytest.mark.parametrize("root", ["", "data-new-preds", "data-new-preds/spring/"])
def test_object_store_ingest_includes_hidden_empty_and_special_character_files(
    spark, tmp_path, output_dir, root
):
    csv_text = "yrq,user_id,course_id,week\n1,1,1,1\n"
    file_names = [
        "_assignments.csv",
        ".assignments.csv",
        "_late/assignments.csv",
        ".a/assignments {1}*[%20].csv",
    ]
    file_contents = {
        **dict.fromkeys(file_names, csv_text),
        "assignments-empty.csv": "",
        "roster.csv": csv_text,
    }
    file_contents = {
        f"data-new-preds/spring/{name}": text for name, text in file_contents.items()
    }
    for path, text in {
        **file_contents,
        "data-new-preds/spring/assignments.log": csv_text,
    }.items():
        (tmp_path / "bucket" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bucket" / path).write_text(text)

    landing_dir = f"{tmp_path}/bucket/{root}"
    manifest_df = new_term.feed_manifest(spark, "unused", landing_dir=landing_dir)
    assert collect_by_key(manifest_df, "file_path", "n_bytes") == {
        path: len(text) for path, text in file_contents.items()
    }
    loaded_counts = collect_by_key(
        new_term.ingest_term_feeds(spark, "unused", output_dir, landing_dir),
        "file_path",
        "n_loaded",
    )
    assert loaded_counts == {
        path: int(bool(text))
        for path, text in file_contents.items()
        if "assignments" in path
    }
    unmatched_df = TableStore(spark, output_dir).read("files_without_feed")
    assert collect_by_key(unmatched_df, "file_path", "feed") == {
        "data-new-preds/spring/roster.csv": None
    }


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of an empty in-memory Derby database embedded in Spark's JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid4().hex};create=true"


def test_cohort_fetch_and_resync_over_jdbc_match_reference(
    spark, tiny_dir, database_url
):
    term_records_df = read_table(spark, tiny_dir, "term_records")
    for name in [
        *STUDENT_SOURCES,
        "transcript_courses",
        "program_facts",
        *RECORD_TYPES,
    ]:
        df = (
            filter_by_record_type(term_records_df, name)
            if name in RECORD_TYPES
            else read_table(spark, tiny_dir, name)
        )
        df.write.jdbc(database_url, name)
    for job in fetching.fetch_cohort_records, fetching.resync_students:
        assert_same_rows(
            job(spark, tiny_dir, source=database_url, max_connections=1),
            run_reference_query(job.__name__, tiny_dir),
        )

"""Check that reads split across tasks match single-task reads. The files and their malformed records are synthetic."""

import bz2
import csv
import gzip
import io
import random
from uuid import uuid4

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from termsight.plans import new_term
from termsight.plans.term_files import TermFiles
from termsight.sources import task_files
from termsight.sources.filesystem import FileSystem
from termsight.sources.object_store import list_files
from tests.rows import collect_by_key, write_bucket

FEED_HEADER = "yrq,user_id,course_id,week\n"
FIELDS = [
    "",
    "plain",
    '5" disk',
    'a""b',
    '""',
    '"a,b"',
    '"two\nlines"',
    '"\n\n"',
    '"say ""hi"",\r\n""bye"""',
    "é",
]


@pytest.fixture
def in_blocks_of(configure):
    return lambda n_bytes: configure({"spark.sql.files.maxPartitionBytes": n_bytes})


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """Mount the test's temporary directory at a ViewFS URI that only the Hadoop client can open."""
    mount_table = f"store{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/in"


def collect_lines_by_position(lines_df: DataFrame) -> dict:
    return {
        (row.file_path, row.line_no): row
        for row in lines_df.drop("modified_at").collect()
    }


@settings(deadline=None)
@given(st.text("ab\n", max_size=30), st.integers(1, 8))
def test_every_line_is_in_exactly_one_split(tmp_path_factory, text, split_size):
    path = tmp_path_factory.getbasetemp() / "lines.txt"
    path.write_text(f"{text}written after the listing")
    offsets = range(0, len(text), split_size)
    splits = [
        task_files.read_lines_in_range(
            f"file:{path}", start, start + split_size, len(text)
        )
        for start in offsets
    ]
    assert [
        line for split in splits for line in split.splitlines(True)
    ] == text.encode().splitlines(True)


def test_rows_rejects_and_line_numbers_are_independent_of_split_size(
    spark, messy_dir, tmp_path, in_blocks_of
):
    expected = collect_lines_by_position(TermFiles(spark, messy_dir).lines())
    in_blocks_of(61)
    assert (
        collect_lines_by_position(
            TermFiles(spark, "unused", str(write_bucket(messy_dir, tmp_path))).lines()
        )
        == expected
    )


def test_single_feed_file_is_read_in_parallel_and_not_on_driver(
    spark, tmp_path, in_blocks_of, monkeypatch, capsys
):
    for method_name in "walk", "copy", "read_text":
        monkeypatch.delattr(FileSystem, method_name)
    in_blocks_of(2_000)
    body = "".join(f"1,{line_no},1,1\r\n" for line_no in range(3_002, 20_000))
    (tmp_path / "data-new-preds-assignments.csv").write_text(
        "\n" * 3_000 + FEED_HEADER + body
    )
    lines_df = TermFiles(spark, "unused", str(tmp_path)).lines()
    lines_df.join(lines_df, "user_id").explain()
    assert lines_df.inputFiles() == [] and "Broadcast" not in capsys.readouterr().out
    actual = lines_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(actual) == 16_998 and actual.line_no.equals(actual.user_id)
    assert actual.task.nunique() == spark.sparkContext.defaultParallelism


def test_list_files_traverses_deep_and_wide_directory_tree(spark, tmp_path):
    names = [f"{a}/{b}/_{c}" for a in "xy_" for b in range(30) for c in "12"] + [
        "top",
        "a/b/c/d/e f+%20*",
    ]
    for name in [*names, "x/.top.crc"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "empty").mkdir()
    assert collect_by_key(list_files(spark, str(tmp_path)), "name", "n_bytes") == {
        name: len(name) for name in names
    }
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/absent")


def test_hadoop_only_filesystem_falls_back_to_spark_reader(
    spark, tmp_path, hadoop_only, in_blocks_of
):
    in_blocks_of(500)
    (tmp_path / "data-new-preds").mkdir()
    for name in "assignments a+b%20.csv", "_assignments.csv", "assignments.csv.gz":
        (tmp_path / "data-new-preds" / name).write_text(
            FEED_HEADER + "".join(f"1,{n},1,1\n\nx\n" for n in range(300))
        )
    direct_df, fallback_df = (
        TermFiles(spark, "unused", root).lines()
        for root in (str(tmp_path), hadoop_only)
    )
    assert collect_lines_by_position(fallback_df) == collect_lines_by_position(
        direct_df
    )
    assert new_term.feed_manifest(spark, "unused", hadoop_only).count() == 3

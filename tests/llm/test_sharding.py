"""Tests that shards are balanced, contain every row exactly once, and have contiguous slot numbers."""

import re
import zlib
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from termsight.llm import jobs, sharding
from termsight.llm.sharding import assign_shards, write_shards
from termsight.runtime import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    get_query_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_by_key

SAMPLE_DOCS = [
    (doc_id, generate_text(doc_id % 50 + 1, doc_id % 3_000)) for doc_id in range(4_000)
]


def assert_balanced(
    layout: pd.DataFrame, n_shards: int, tolerance: float = 0.02
) -> None:
    mean_size = layout["size"].sum() / n_shards
    shard_sizes = (
        layout.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0)
    )
    assert layout.shard.between(0, n_shards - 1).all()
    assert (shard_sizes - mean_size).abs().max() <= max(
        tolerance * mean_size, layout["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in layout.groupby("shard").slot
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "hot",
    [
        [],
        [(n, generate_text(30, 0)) for n in range(5_000, 7_000)],
        [(7, generate_text(30, 0))] * 2_000,
        [(None, None)] * 9_000,
    ],
    ids=["none", "copies", "repeated row", "null rows"],
)
def test_shard_sizes_are_balanced_under_key_skew(spark, hot):
    result = assign_shards(documents(spark, SAMPLE_DOCS + hot), 7).toArrow()
    assert Counter(
        zip(result["doc_id"].to_pylist(), result["text"].to_pylist())
    ) == Counter(SAMPLE_DOCS + hot)
    assert_balanced(result.to_pandas(), 7)


def test_layout_matches_global_sort_and_split_within_tolerance(spark):
    docs = create_small_dataframe(
        spark,
        [(n, f"{n} {'x' * (n % 40)}") for n in range(20_000)],
        "doc_id bigint, text string",
    )
    layout = (
        assign_shards(docs, 10)
        .selectExpr("*", "xxhash64(0, text) AS key")
        .toPandas()
        .sort_values("key")
    )
    assert layout.equals(layout.sort_values(["shard", "slot"]))
    midpoints = (
        (layout["size"].cumsum() - layout["size"] / 2) * 10 / layout["size"].sum()
    )
    assert (midpoints - layout.shard).between(-0.01, 1.01).all()


def test_duplicate_groups_are_not_split_when_they_fit_in_a_shard(spark):
    group_sizes = {
        generate_text(30, -seed): n_copies
        for seed, n_copies in enumerate([40, 60, 90, 150, 300, 500, 1_500], 5_000)
    }
    duplicates = list(
        enumerate(
            (text for text, n_copies in group_sizes.items() for _ in range(n_copies)),
            10_000,
        )
    )
    layout = assign_shards(documents(spark, SAMPLE_DOCS + duplicates), 7).toPandas()
    assert_balanced(layout, 7)
    assert (
        layout.is_split.equals(layout.groupby("text").shard.transform("nunique") > 1)
        and layout.is_split.sum() == 1_500
    )


def test_thousands_of_shards_are_balanced(spark):
    docs = spark.range(18_000).selectExpr(
        "id AS doc_id", "lpad(id, 5 + id % 3, 'x') AS text"
    )
    layout = assign_shards(docs, 6_000).toPandas()
    assert_balanced(layout, 6_000)
    assert len(layout) == 18_000 and layout.shard.nunique() == 6_000


def test_oversized_ranges_from_sparse_sampling_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 1)
    assert_balanced(
        assign_shards(documents(spark, SAMPLE_DOCS), 20, tolerance=0.05).toPandas(),
        20,
        tolerance=0.05,
    )


def test_layout_is_spark_native_colocates_small_groups_and_ignores_partitioning(
    spark, capsys
):
    single_partition, multi_partition = (
        assign_shards(documents(spark, SAMPLE_DOCS, partitions), 5)
        for partitions in (1, 6)
    )
    assert collect_by_key(single_partition, "doc_id", "shard slot") == collect_by_key(
        multi_partition, "doc_id", "shard slot"
    )
    assert single_partition.toPandas().groupby("text").shard.nunique().max() == 1
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_query_plan(multi_partition, capsys)
    )


def test_assigns_slots_to_edge_case_and_long_records(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "size", "shard", "slot", "range"
    )
    sharded = assign_shards(docs, 24)
    assert collect_by_key(sharded, "doc_id", "size") == {
        n: len((text or "").encode()) + 8 for n, text in enumerate(texts)
    }
    assert_balanced(sharded.select("size", "shard", "slot").toPandas(), 24)
    assert preserves_input_columns(sharded)


@pytest.mark.usefixtures("like_a_cluster")
def test_shard_files_are_sorted_by_slot(spark, output_dir):
    write_shards(assign_shards(documents(spark, SAMPLE_DOCS), 3), output_dir)
    for shard in range(3):
        files = sorted(Path(output_dir, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_job_reports_every_document(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    layout = jobs.shard_layout(spark, medium_dir).toPandas().merge(docs, "outer")
    assert_balanced(layout, 24)
    assert layout.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in layout.text
    ]
    assert (layout.law == "bytes").all() and layout.grown_shard.isna().all()

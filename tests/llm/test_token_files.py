"""Tests that token files round-trip exactly, for both sequential reads and random access."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from termsight.llm import dac, jobs
from termsight.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_by_key


@pytest.mark.parametrize("count", [1, 255, 256, 257, 5_000])
@pytest.mark.parametrize("bits", [0, 1, 9, 16, 32])
def test_dac_round_trips_with_full_decode_and_random_access(count, bits):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    values[-1] = 2**bits - 1
    levels = dac.encode(values)
    positions = rng.permutation(count)
    assert dac.decode_all(levels, count).tolist() == values.tolist()
    assert dac.decode_at(levels, positions).tolist() == values[positions].tolist()


def test_dac_compresses_mostly_small_values():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 65_535)
    levels = dac.encode(values)
    assert len(levels) > 2
    assert sum(
        len(level.chunks + level.continues + level.ranks) for level in levels
    ) < len(values)


@pytest.mark.usefixtures("like_a_cluster")
def test_token_stream_contains_all_rows_ordered_by_doc_id(
    spark, word_path, library_ids, output_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(200)),
        LONG_TEXT,
    ]
    rows = [(-7, "twice"), (-7, "twice"), *enumerate(texts), (None, "last")]
    docs = add_conflicting_columns(documents(spark, rows), "ids", "part", "text_hash")
    write_token_files(docs, output_dir, word_path, end_id=2, segment_tokens=500)

    files = TokenFiles(spark, output_dir)
    actual = files.documents().toArrow().sort_by("start").to_pydict()
    expected = [[*library_ids(word_path, text), 2] for _, text in rows]
    assert (actual["doc_id"], actual["ids"]) == (
        [doc_id for doc_id, _ in rows],
        expected,
    )
    assert [*actual["start"], files.n_tokens] == np.cumsum(
        [0, *map(len, expected)]
    ).tolist()

    stream = np.concatenate(expected)
    valid_positions = [*range(3_000), *range(3_000, len(stream), 997), len(stream) - 1]
    positions_df = spark.createDataFrame(
        [(position,) for position in [*valid_positions, 5, -1, len(stream), None]],
        "position bigint",
    )
    assert collect_by_key(
        files.tokens_at(positions_df), "position", "token_id"
    ) == dict(zip(valid_positions, stream[valid_positions]))


def test_existing_files_are_not_overwritten(spark, word_path, output_dir):
    write_token_files(documents(spark, [(1, "first")]), output_dir, word_path, end_id=2)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, [(2, "second")]), output_dir, word_path, end_id=2
        )
    assert collect_by_key(
        TokenFiles(spark, output_dir).documents(), "doc_id", "n_tokens"
    ) == {1: 2}


def test_job_checksums_match_reference_tokenizer(
    spark, small_dir, word_path, library_ids
):
    expected, start = {}, 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*library_ids(word_path, doc["text"]), 2], "<u4")
        expected[doc["doc_id"]] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert (
        collect_by_key(
            jobs.token_file_checksums(spark, small_dir),
            "doc_id",
            "start n_tokens ids_crc32",
        )
        == expected
    )

"""Tests that BPE encoding and decoding match the tokenizers library."""

import json
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termsight.llm import bpe, jobs, tasks
from termsight.llm.backtracking import BacktrackingEncoder
from termsight.llm.pieces import PieceEncoder, read_tokenizer
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    add_conflicting_columns,
)
from tests.rows import collect_by_key

FRAGMENTS = [*" \n\t.,'aeS1é  ́\x1c漢Σ", "'s", "ll", "the", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def encoders(byte_path, word_path) -> list[tuple[str, PieceEncoder]]:
    return [
        (byte_path, bpe.backtracking_encoder(read_tokenizer(byte_path))),
        *(
            (path, PieceEncoder.of_library(read_tokenizer(path)))
            for path in (byte_path, word_path)
        ),
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_whole_text_encoding(encoders, library_ids, texts):
    for path, encoder in encoders:
        sliced = pa.array(["skipped", *texts])[1:]
        assert encoder.of_texts(sliced).to_pylist() == [
            library_ids(path, text) for text in texts
        ]


def test_backtracking_matches_naive_bpe_on_all_short_words():
    merges = [
        ["a", "a"],
        ["b", "a"],
        ["a", "b"],
        ["aa", "a"],
        ["ba", "b"],
        ["aa", "b"],
        ["b", "b"],
        ["ba", "ba"],
    ]
    vocabulary = {
        token: id_ for id_, token in enumerate(["a", "b", *map("".join, merges)])
    }
    encoder = BacktrackingEncoder(vocabulary, merges)
    for letters in (
        letters for length in range(12) for letters in product("ab", repeat=length)
    ):
        tokens = list(letters)
        while candidates := [
            (merges.index([*pair]), i)
            for i, pair in enumerate(pairwise(tokens))
            if [*pair] in merges
        ]:
            pos = min(candidates)[1]
            tokens[pos : pos + 2] = ["".join(tokens[pos : pos + 2])]
        assert encoder.encode("".join(letters)) == [
            vocabulary[token] for token in tokens
        ]


def test_lfu_eviction_keeps_hot_key_and_returns_correct_values():
    cache_misses = []
    cache = tasks.LfuCache(
        lambda keys: cache_misses.extend(keys)
        or pa.array([int(key) for key in keys], pa.int64()),
        400,
    )
    for start in range(1, 200, 10):
        numbers = [0, *range(start, start + 10)]
        assert cache(pa.array(map(str, numbers))).to_pylist() == numbers
    assert cache_misses.count("0") == 1


def test_edge_case_long_and_duplicate_rows_round_trip(spark, byte_path, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, "xq" * 100_000]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "ids", "decoded")
    for result in bpe.round_trip(docs, byte_path), bpe.decode(
        bpe.encode(docs, byte_path), byte_path
    ):
        actual = result.toArrow().to_pylist()
        assert len(actual) == len(rows)
        assert all(row["ids"] == library_ids(byte_path, row["text"]) for row in actual)
        assert all(row["decoded"] == (row["text"] or "") for row in actual)
    assert preserves_input_columns(bpe.round_trip(docs.filter("doc_id < 5"), byte_path))


def test_decoding_malformed_id_lists_matches_library(spark, byte_path):
    id_lists = [[127], [47249], [47249, 15496, 50256], [99_999, 13], []]
    df = spark.createDataFrame(
        [*enumerate([*id_lists, [None, -1, 13], None])], "n int, ids array<int>"
    )
    expected = Tokenizer.from_file(byte_path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert collect_by_key(
        bpe.decode(df.coalesce(1), byte_path), "n", "decoded"
    ) == dict(enumerate([*expected, ".", ""]))


def test_rejects_unsupported_tokenizers(spark, byte_path, word_path, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), word_path)
    config = json.loads(read_tokenizer(byte_path))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word boundaries"):
        read_tokenizer(str(tmp_path / "unsplit.json"))


def test_job_digests_match_library(spark, small_dir, byte_path, library_ids):
    expected = {}
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = library_ids(byte_path, doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        expected[doc["doc_id"]] = (len(ids), *digests)
    assert (
        collect_by_key(
            jobs.bpe_round_trip(spark, small_dir),
            "doc_id",
            "n_tokens ids_sha256 decoded_sha256",
        )
        == expected
    )

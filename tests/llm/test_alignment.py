"""Tests that chunked alignment matches whole-text tokenization for any chunk boundaries. Texts are synthetic."""

from collections import Counter
from functools import reduce
from hashlib import sha256
from itertools import accumulate
from operator import add

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termsight.llm import fragments, jobs
from termsight.llm.alignment import align_tokens, explode_groups, with_link_support
from termsight.llm.fragments import Fragment
from termsight.llm.pieces import resolve_tokenizer_path
from termsight.llm.tokenizer_pair import TokenizerPair, read_tokenizer_pair
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    generate_text,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab .,;'\n\r\t▁ 　é漢😀\x00",
    "  ",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "12",
    "\r\n",
]


@pytest.fixture(scope="module")
def paths(byte_path) -> tuple[str, str]:
    return byte_path, resolve_tokenizer_path(jobs.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def pair(paths) -> TokenizerPair:
    return TokenizerPair(*read_tokenizer_pair(*paths))


@pytest.fixture(scope="module")
def whole_tokens(paths):
    """Return a function that tokenizes a whole text into (id, start, end) spans with each reference library."""
    a_tokenizer = Tokenizer.from_file(paths[0])
    b_tokenizer = SentencePieceProcessor(model_file=paths[1])
    a_tokenizer.encode_special_tokens = True

    def build_spans(ids: list[int], pieces: list) -> list[tuple]:
        offsets = list(accumulate(map(len, pieces), initial=0))
        return list(zip(ids, offsets, offsets[1:]))

    def get_piece_bytes(id_: int) -> bytes:
        piece = b_tokenizer.id_to_piece(id_)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text: str | None) -> tuple[list, list]:
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], []
        # A byte-level token has one character per byte.
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        return build_spans(encoded.ids, encoded.tokens), build_spans(
            b_ids, list(map(get_piece_bytes, b_ids))
        )

    return tokenize


def compute_reference_alignment(
    a_tokens: list[tuple], b_tokens: list[tuple]
) -> tuple[str, list[tuple]]:
    boundaries = {end for *_, end in a_tokens} & {end for *_, end in b_tokens}
    groups = []
    for tokens in a_tokens, b_tokens:
        groups.append(
            "".join(
                f"{id_}{';' if end in boundaries else ','}" for id_, _, end in tokens
            ).split(";")[:-1]
        )
    tokens_by_byte = (
        [token for token in tokens for _ in range(*token[1:])]
        for tokens in (a_tokens, b_tokens)
    )
    return ";".join(map("|".join, zip(*groups))), [
        (x[0], y[0]) for x, y in set(zip(*tokens_by_byte))
    ]


def brute_force_alignment(rows: list[tuple], tokenize) -> Counter:
    tokens = [tokenize(text) for _, text in rows]
    alignments = [compute_reference_alignment(*doc_tokens) for doc_tokens in tokens]
    link_counts = Counter(link for _, links in alignments for link in set(links))
    max_counts = Counter()
    result = Counter()
    for (a_id, _), count in link_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a_tokens, b_tokens), (groups, links) in zip(
        rows, tokens, alignments
    ):
        support = sum(link_counts[link] == max_counts[link[0]] for link in links), sum(
            link_counts[link] for link in links
        )
        result[
            doc_id,
            len(a_tokens),
            len(b_tokens),
            groups.count("|"),
            len(links),
            groups,
            *support,
        ] += 1
    return result


def plain(fragment: Fragment) -> dict:
    return fragments.to_arrow(
        [fragments.from_arrow(fragments.to_arrow([fragment])[0])]
    )[0].as_py()


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=25).map(
        "".join
    ),
    st.integers(1, 9),
)
def test_fragment_merge_is_associative_and_matches_whole_text(
    pair, whole_tokens, text, chunk_bytes
):
    windows, starts, ends = zip(*pair.windows(pa.array([f" {text}"]), chunk_bytes))
    parts = list(
        pair.fragments(pa.array(windows, pa.string()), pa.array(starts), pa.array(ends))
    )
    left_fold = reduce(add, parts, Fragment())
    right_fold = reduce(lambda acc, x: x + acc, parts[::-1], Fragment())
    assert plain(left_fold) == plain(right_fold)

    a_tokens, b_tokens = whole_tokens(text)
    assert [left_fold.a_ids.tolist(), left_fold.b_ids.tolist()] == [
        [token[0] for token in tokens] for tokens in (a_tokens, b_tokens)
    ]
    groups = [
        group.split("|")
        for group in compute_reference_alignment(a_tokens, b_tokens)[0].split(";")
        if group
    ]
    assert left_fold.groups().tolist() == [
        [ids.count(",") + 1 for ids in group] for group in groups
    ]


def test_mid_group_fragment_has_no_suffix_and_unsplittable_text_is_not_duplicated(pair):
    text = pa.array([" 😀"] * 5)
    offsets = pa.array(range(6))
    parts = list(pair.fragments(text, offsets[:5], offsets[1:]))
    assert parts[3].suffix is None and parts[4].suffix.tolist() == [0, 0]
    assert (
        sum(
            len(window)
            for window, _, _ in pair.windows(pa.array([f" {'x' * 9_999} y"]), 10)
        )
        <= 20_002
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in", "max_pairs"),
    [(1 << 16, 16, 10**6), (23, 3, 40), (200, 2, 0)],
)
def test_edge_case_alignment_is_independent_of_chunking(
    spark, paths, whole_tokens, chunk_bytes, fan_in, max_pairs
):
    unalignable_text = f"{generate_text(70, 1)} ▁ {generate_text(70, 2)}"
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ",
                unalignable_text,
                "</s><unk>",
                *(generate_text(3 * n, n) for n in range(40)),
            ]
        )
    )
    rows += [
        (None, generate_text(50, 1)),
        (None, generate_text(60, 2)),
        (3, generate_text(80, 3)),
        rows[-1],
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "row", "chunk", "start", "groups", "links"
    )
    actual = with_link_support(
        align_tokens(docs, *paths, chunk_bytes, fan_in), max_pairs
    )
    assert Counter(map(tuple, actual.collect())) == brute_force_alignment(
        rows, whole_tokens
    )


def test_long_text_is_merged_by_tree_aggregation(spark, paths, whole_tokens, capsys):
    rows = [(1, generate_text(250_000, seed=1))]
    aligned = align_tokens(documents(spark, rows), *paths)
    assert get_query_plan(aligned, capsys).count("FlatMapGroupsInArrow") == 2
    assert Counter(
        map(tuple, with_link_support(aligned).collect())
    ) == brute_force_alignment(rows, whole_tokens)


def test_explode_groups_returns_one_row_per_group(spark, paths, whole_tokens):
    rows = sorted(
        explode_groups(
            align_tokens(
                documents(spark, [(1, "Tokenizers differ"), (2, None)]), *paths
            )
        ).collect()
    )
    serialized = ";".join(
        "|".join(",".join(map(str, ids)) for ids in (row.a_ids, row.b_ids))
        for row in rows
    )
    assert (
        serialized == compute_reference_alignment(*whole_tokens("Tokenizers differ"))[0]
    )


def test_job_reports_every_document(spark, small_dir, whole_tokens):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    expected = {
        (*counts, n_best, count_sum, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups, n_best, count_sum in brute_force_alignment(
            list(zip(docs.doc_id, docs.text)), whole_tokens
        )
    }
    assert (
        set(map(tuple, jobs.tokenizer_alignment(spark, small_dir).collect()))
        == expected
    )

"""Tests that counts updated incrementally via token trees match a full re-tokenization of the edited text."""

import random

import pytest

from termsight.llm.token_counts import apply_edits, index_tokens
from termsight.runtime import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_by_key

EDITS_SCHEMA = "doc_id bigint, start bigint, end bigint, replacement string"
REPLACEMENTS = [
    "",
    " ",
    "\n\n",
    "'s",
    "x",
    ",",
    "é ",
    "<|endoftext|>",
    generate_text(150, seed=1),
]


@pytest.mark.parametrize("tokenizer", ["byte_path", "word_path"])
def test_counts_stay_exact_across_persisted_revisions(
    spark, request, tokenizer, library_ids, tmp_path
):
    tokenizer_path = request.getfixturevalue(tokenizer)
    rng = random.Random(0)
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(10 * seed, seed) for seed in range(80))]
        )
    )
    indexed = index_tokens(
        documents(spark, texts.items(), partitions=1), tokenizer_path
    )
    for revision in range(3):
        edits = []
        for doc_id, text in texts.items():
            text = text or ""
            offsets = sorted(
                rng.sample(
                    range(len(text) + 1), min(len(text) + 1, rng.choice([0, 1, 4, 40]))
                )
            )
            for start, limit in reversed(list(zip(offsets, [*offsets[1:], len(text)]))):
                end = min(limit, start + rng.choice([0, 1, 2, 500]))
                replacement = rng.choice(REPLACEMENTS)
                edits.append((doc_id, start, end, replacement))
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
        apply_edits(
            indexed, create_small_dataframe(spark, edits, EDITS_SCHEMA), tokenizer_path
        ).write.parquet(f"{tmp_path}/{revision}")
        indexed = spark.read.parquet(f"{tmp_path}/{revision}")
        expected = {
            doc_id: (text, len(library_ids(tokenizer_path, text)))
            for doc_id, text in texts.items()
        }
        assert collect_by_key(indexed, "doc_id", "text n_tokens") == expected


def test_edit_at_any_offset_accounts_for_adjacent_segments(
    spark, byte_path, library_ids
):
    text = generate_text(100, seed=2)
    changes = [
        (offset, offset + n, replacement)
        for offset in range(len(text) + 1)
        for n, replacement in [(1, ""), (0, " "), (0, "ing")]
    ]
    indexed = index_tokens(
        documents(spark, enumerate([text] * len(changes)), partitions=1), byte_path
    )
    edits = create_small_dataframe(
        spark,
        [(doc_id, *change) for doc_id, change in enumerate(changes)],
        EDITS_SCHEMA,
    )
    expected = [
        len(library_ids(byte_path, text[:start] + replacement + text[end:]))
        for start, end, replacement in changes
    ]
    assert collect_by_key(
        apply_edits(indexed, edits, byte_path), "doc_id", "n_tokens"
    ) == dict(enumerate(expected))


def test_small_edit_to_long_text_avoids_full_retokenization(
    spark, byte_path, library_ids
):
    indexed = index_tokens(documents(spark, [(1, LONG_TEXT)]), byte_path)
    row = apply_edits(
        indexed,
        create_small_dataframe(spark, [(1, 2_000_000, 2_000_003, "new")], EDITS_SCHEMA),
        byte_path,
    ).first()
    assert row.n_chars_encoded < 500
    assert row.n_tokens == len(
        library_ids(byte_path, f"{LONG_TEXT[:2_000_000]}new{LONG_TEXT[2_000_003:]}")
    )


def test_edge_case_edits_and_rows_behave_as_documented(spark, byte_path):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "abcdef"),
        (3, None),
        (4, "kept"),
        (None, "no id"),
    ]
    edits = [
        *[(1, 1, 3, "X")] * 2,
        (1, 2, 5, "Y"),
        (2, -5, 1, None),
        (2, 3, None, "b"),
        (2, 3, None, "a"),
        (2, 99, 120, "!"),
        (3, 0, 0, "new"),
        (4, None, 2, "ignored"),
        (None, 0, 1, "ignored"),
        (9, 0, 1, "ignored"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "n_tokens", "token_tree", "n_edits", "start"
    )
    edited = apply_edits(
        index_tokens(docs, byte_path),
        create_small_dataframe(spark, edits, EDITS_SCHEMA),
        byte_path,
    )
    assert sorted((row.text, row.n_edits) for row in edited.collect()) == [
        ("aXYf", 2),
        ("aXYf", 2),
        ("bcabdef!", 4),
        ("kept", 0),
        ("new", 1),
        ("no id", 0),
    ]
    assert preserves_input_columns(edited)


def test_row_without_token_tree_is_indexed_before_editing(spark, byte_path):
    indexed = index_tokens(documents(spark, [(1, "two words")]), byte_path)
    partially_indexed = indexed.unionByName(
        documents(spark, [(2, "two words"), (3, None)]), allowMissingColumns=True
    )
    edited = apply_edits(
        partially_indexed,
        create_small_dataframe(spark, [(2, 3, 3, " more")], EDITS_SCHEMA),
        byte_path,
    )
    assert collect_by_key(edited, "doc_id", "n_tokens") == {1: 2, 2: 3, 3: 0}


def test_token_trees_of_unedited_documents_are_not_deserialized(spark, byte_path):
    # The token tree is deliberately corrupt, so a worker would fail if it tried to deserialize it.
    rows = [
        (1, "kept", 7, [1, 2, 3]),
        (2, "two words", None, None),
        (3, None, 0, [1, 2, 3]),
    ]
    indexed = create_small_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, n_tokens bigint, token_tree array<int>",
    )
    edited = apply_edits(
        indexed.coalesce(1),
        create_small_dataframe(spark, [(2, 3, 3, " more")], EDITS_SCHEMA),
        byte_path,
    )
    assert collect_by_key(edited, "doc_id", "text n_tokens n_edits") == {
        1: ("kept", 7, 0),
        2: ("two more words", 3, 1),
        3: ("", 0, 0),
    }


def test_empty_inputs_are_a_no_op(spark, byte_path):
    empty_edits = create_small_dataframe(spark, [], EDITS_SCHEMA)
    assert (
        apply_edits(
            index_tokens(documents(spark, []), byte_path), empty_edits, byte_path
        ).collect()
        == []
    )
    edited = apply_edits(
        index_tokens(documents(spark, [(1, "two words")]), byte_path),
        empty_edits,
        byte_path,
    )
    assert collect_by_key(edited, "doc_id", "n_tokens n_chars_encoded") == {1: (2, 0)}

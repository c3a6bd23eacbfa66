"""Tests that phrase counts and collocations match a brute-force count. Texts are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest

from termsight.llm import itemsets, jobs
from termsight.llm.collocations import top_collocations, score_collocations
from termsight.llm.itemsets import PhraseCounts, find_frequent_phrases
from termsight.runtime import shared_dir, create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_query,
    add_conflicting_columns,
)
from tests.rows import collect_by_key


def corpus(spark, rows: list[tuple]):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "lang string, text string"),
        "shard",
        "salt",
        "phrase",
    ).repartition(3)


def count_phrases(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for n in range(1, max_words + 1):
                counts.update(
                    ("und" if lang is None else lang, *ngram)
                    for ngram in zip(*(words[i:] for i in range(n)))
                )
    return counts


def brute_force_collocations(
    counts: Counter, min_count: int, per_language: int
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    subsumed, totals, scored = set(), Counter(), []
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    for (lang, *words), count in candidates.items():
        subphrases = [
            (lang, *words[i:j])
            for j in range(len(words) + 1)
            for i in range(j)
            if j - i < len(words)
        ]
        subsumed.update(
            subphrase for subphrase in subphrases if 2 * count >= counts[subphrase]
        )
    for lang, *words in candidates.keys() - subsumed:
        count = counts[lang, *words]
        splits = [
            (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append((lang, -score, -count, " ".join(words).encode(), left, right))
    ranks, rows = Counter(), []
    for lang, score, count, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        rows.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left,
                right,
                totals[lang],
                -score,
            )
        )
    return [row for row in rows if row[1] <= per_language]


@pytest.mark.parametrize(
    ("max_words", "n_shards", "table_bits"), [(3, 3, 20), (4, 2, 6), (2, 1, 12)]
)
def test_counts_and_ranks_are_exact_for_any_shard_count_and_table_size(
    spark, max_words, n_shards, table_bits
):
    rows = [
        (["en", "de", None, "und", ""][n % 5], generate_text(n % 90, n))
        for n in range(700)
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] * 4 + [
        ("en", "ha ha ha ha\tHA; É x, é x\x0bｚ 😀 ｚ")
    ] * 4
    rows += [("tied", text) for text in ["a b", "c d", "ｅ f", "😀 g"]] * 4 + [
        ("rare", "a b")
    ] * 3
    counts = find_frequent_phrases(
        corpus(spark, rows), 4, max_words, n_shards, table_bits
    )
    reference_counts = count_phrases(rows, max_words)
    expected = {
        (lang, " ".join(words)): n
        for (lang, *words), n in reference_counts.items()
        if n >= 4
    }
    assert collect_by_key(counts.phrases, "lang phrase", "count") == expected
    assert sorted(
        map(tuple, top_collocations(score_collocations(counts), 150).collect())
    ) == brute_force_collocations(reference_counts, 4, 150)


def test_interleaves_phrase_lengths_and_prunes_rare_prefixes(spark, monkeypatch):
    scan_results, original_scan = [], itemsets._scan
    monkeypatch.setattr(
        itemsets,
        "_scan",
        lambda *args: scan_results.append(original_scan(*args)) or scan_results[-1],
    )
    rows = [
        ("en", f"{'x y z. ' * 9} once{n} twice{n}. late {n % 2 * 'x'}")
        for n in range(9)
    ]
    find_frequent_phrases(
        create_small_dataframe(spark, rows, "lang string, text string").coalesce(1),
        9,
        3,
        n_shards=3,
    )
    phrases_by_step = [
        {row.phrase for row in counts.collect()} for counts in scan_results
    ]
    steps_by_phrase = {
        phrase: [
            step for step, phrases in enumerate(phrases_by_step) if phrase in phrases
        ]
        for phrase in set().union(*phrases_by_step)
    }
    assert {
        phrase: steps
        for phrase, steps in steps_by_phrase.items()
        if " " in phrase or phrase == "x"
    } == {
        "x": [0, 1, 2],
        "x y": [1, 2, 3],
        "y z": [1, 2, 3],
        "x y z": [2, 3, 4],
        "late x": [3, 4, 5],
    }


def test_rare_phrases_are_not_stored_as_individual_rows(spark):
    rows = [
        ("en", " ".join(f"w{n}x{pos}" for pos in range(500)) + " the end")
        for n in range(100)
    ]
    existing_dirs = set(Path(shared_dir(spark)).glob("tallies-*"))
    counts = find_frequent_phrases(corpus(spark, rows), 10, 2, n_shards=2)
    (counts_dir,) = set(Path(shared_dir(spark)).glob("tallies-*")) - existing_dirs
    assert spark.read.parquet(str(counts_dir)).count() < 100 * 500 / 20
    assert collect_by_key(counts.phrases, "phrase", "count") == {
        "the": 100,
        "end": 100,
        "the end": 100,
    }
    assert collect_by_key(counts.totals, "lang", "n_words") == {"en": 100 * 502}


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")], [("en", "a b a"), ("de", "a")]]
)
def test_counts_unigrams_in_empty_and_minimal_input(spark, rows):
    counts = find_frequent_phrases(corpus(spark, rows), 1, 1, n_shards=1)
    assert collect_by_key(counts.phrases, "lang phrase", "count") == count_phrases(
        rows, 1
    )


def test_counts_long_text_without_truncation(spark):
    rows = [("en", f"{LONG_TEXT} the end"), *[("en", "the end")] * 999]
    counts = find_frequent_phrases(corpus(spark, rows), 1_000, 2, n_shards=2)
    expected = {
        " ".join(words): n
        for (_, *words), n in count_phrases(rows, 2).items()
        if n >= 1_000
    }
    assert (
        collect_by_key(counts.phrases, "phrase", "count") == expected
        and expected["the end"] == 1_000
    )
    assert collect_by_key(counts.totals, "lang", "n_words") == {"en": 902_000}


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base = 10**13 + 1
    counts = {
        "x": 3 * base,
        "y": 10 * base,
        "z": 4 * base + 1,
        "x y": 3 * base,
        "y z": 4 * base,
        "x y z": base,
    }
    rows = [("en", phrase, phrase.count(" ") + 1, n) for phrase, n in counts.items()]
    phrases = create_small_dataframe(
        spark, rows, "lang string, phrase string, n_words int, count bigint"
    )
    scored = score_collocations(
        PhraseCounts(
            phrases,
            create_small_dataframe(
                spark, [("en", 20 * base)], "lang string, n_words bigint"
            ),
        )
    )
    assert collect_by_key(scored, "phrase", "l r score") == {
        "x y": (3 * base, 10 * base, 300_000),
        "y z": (10 * base, 4 * base + 1, 399_999),
        "x y z": (3 * base, 4 * base, 83_333),
    }


def test_job_matches_reference_query(spark, medium_dir):
    assert_same_rows(
        jobs.phrase_collocations(spark, medium_dir),
        run_reference_query("phrase_collocations", medium_dir),
    )

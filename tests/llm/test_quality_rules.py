"""Tests for rule-based quality metrics and the likelihood ratio filter. The spam samples are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from termsight.llm import jobs
from termsight.llm.quality_rules import PSEUDO_COUNT, apply_rules, fit_log_ratios
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    preserves_input_columns,
    generate_text,
    run_reference_query,
    add_conflicting_columns,
)
from tests.rows import collect_by_key


def test_metrics_match_hand_computed_values(spark):
    distinct_words = [f"w{n:02d}" for n in range(50)]
    texts = [
        None,
        " \n\t\n \n",
        "a b c x a b c",
        "a a a a",
        "é😀 x <b>&\nsame\nsame\r\nsame\n\n\nsame",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "n_words", "kept", "log_ratio"
    )
    result = apply_rules(docs, np.zeros(8, np.float32), min_log_ratio=0.0)
    assert collect_by_key(
        result, "doc_id", "n_words word_chars n_symbols n_dup_lines n_repeat_words kept"
    ) == {
        0: (0, 0, 0, 0, 0, False),
        1: (0, 0, 0, 0, 0, False),
        2: (7, 7, 0, 0, 6, False),
        3: (4, 4, 0, 0, 4, False),
        4: (6, 24, 3, 2, 4, False),
        5: (49, 147, 0, 0, 0, False),
        6: (60, 180, 0, 0, 30, True),
        7: (59, 177, 0, 0, 30, False),
    }
    assert preserves_input_columns(result)


def test_log_ratio_matches_unhashed_counts_and_rejects_spam(spark):
    def extract_ngrams(text: str) -> list:
        words = text.split()
        char_classes = "".join(
            "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
            for c in text
        )
        return [
            *words,
            *zip(words, words[1:]),
            *zip(re.sub(r"([Aa0])\1+", r"\1", char_classes).split()),
        ]

    clean = [generate_text(100, seed) for seed in range(60)]
    raw = [
        *clean,
        *(generate_text(50, seed).replace(" ", " BUY ") for seed in range(100, 110)),
        "",
    ]
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (clean[:30], raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + PSEUDO_COUNT) / (n * scale + PSEUDO_COUNT)
        )
        for ngram, n in raw_counts.items()
    }

    docs = documents(spark, enumerate(raw))
    result = apply_rules(
        docs, fit_log_ratios(docs.where("doc_id < 30"), docs, n_buckets=1 << 22)
    )
    assert collect_by_key(result, "doc_id", "log_ratio kept") == {
        n: (
            pytest.approx(
                np.mean([log_ratios[ngram] for ngram in extract_ngrams(text)] or [0]),
                abs=5e-3,
            ),
            n < 60,
        )
        for n, text in enumerate(raw)
    }


def test_singleton_words_are_scored_by_word_shape(spark):
    markup = " ".join(f"<td>{n}</td>" for n in range(200))
    docs = documents(
        spark, enumerate([*(generate_text(100, seed) for seed in range(20)), markup])
    )
    result = apply_rules(docs, fit_log_ratios(docs.where("doc_id < 10"), docs))
    assert collect_by_key(result, "doc_id", "kept") == {n: n < 20 for n in range(21)}


def test_long_and_duplicate_rows_pass_with_empty_trusted_corpus(spark):
    docs = documents(
        spark,
        [
            (1, LONG_TEXT),
            (2, generate_text(60, 1)),
            (2, generate_text(60, 1)),
            (None, generate_text(60, 2)),
        ],
    )
    result = apply_rules(docs, fit_log_ratios(docs.limit(0), docs)).select(
        "n_words", "log_ratio", "kept"
    )
    assert sorted(result.collect()) == [(60, 0, True)] * 3 + [(900_000, 0, True)]


def test_job_matches_reference_query_and_held_out_labels(spark, medium_dir, tmp_path):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    result = jobs.rule_verdicts(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        result.drop_columns(["kept", "log_ratio"]),
        run_reference_query("base_rule_measures", medium_dir),
    )
    held_out = result.to_pandas().query("not base_failed").merge(labels[1::2])
    assert (held_out.kept == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

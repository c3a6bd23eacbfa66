"""Tests for the toxicity classifier and its string kernel. The insults and surrounding sentences are synthetic."""

import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from termsight.llm import jobs
from termsight.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    SUBSEQUENCE_LENGTHS,
    Landmarks,
    fit_svm,
    inner_products,
    upper_bounds,
)
from termsight.llm.toxicity import (
    LOG_ODDS_PER_MARGIN,
    ToxicityModel,
    fit_on_sentences,
    filter_non_toxic,
    labelled_sentences,
    score_toxicity,
)
from termsight.runtime import create_small_dataframe
from tests.conftest import sample_dir
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import collect_by_key

INSULTS = ["nitwit", "blockhead", "dummkopf"]


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        (
            f"{generate_text(4, seed)[:-1]} {INSULTS[seed % 3]} {generate_text(3, -seed).lower()}",
            1,
        )
        for seed in range(60)
    ]
    clean = [(generate_text(9, seed), 0) for seed in range(100, 500)]
    edge_cases = [(None, 1), ("", 0), ("unlabelled", None), toxic[0]]
    return fit_on_sentences(
        create_small_dataframe(
            spark, toxic + clean + edge_cases, "text string, label int"
        )
    )


def test_kernel_matches_brute_force_definition():
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for length in SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(word)), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= MAX_SKIPPED:
                    weights[word[0], word[-1], "".join(word[i] for i in indices)] += (
                        DECAY**skipped
                    )
        return weights

    words = [
        "nit wit",
        "nitwit",
        "nixtwit",
        "titwin",
        "aaaaaaa",
        "größe",
        "blockhead",
        "head",
    ]
    features = [compute_subsequence_weights(word) for word in words]
    gram = np.array(
        [
            [sum(weight * b[key] for key, weight in a.items()) for b in features]
            for a in features
        ]
    )
    gram /= np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    landmarks = Landmarks(words)
    coefficients = np.arange(8.0) - 3
    np.testing.assert_allclose(
        landmarks.kernel(words * 40), np.tile(gram, (40, 1)), atol=1e-6
    )
    assert not landmarks.kernel(["", "a", "nt"]).any()
    np.testing.assert_allclose(
        inner_products(words, landmarks.collapsed(coefficients)),
        gram @ coefficients,
        atol=1e-5,
    )


def test_upper_bound_holds_and_is_tight_without_repeated_letters():
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice(list("abcdé"), rng.integers(0, 12))) for _ in range(2_000)
    ]
    weights = Landmarks(words[:200]).collapsed(rng.normal(size=200))
    slack = upper_bounds(words, weights) - np.maximum(inner_products(words, weights), 0)
    assert (
        slack.min() > -1e-5
        and slack[[len(set(word)) == len(word) for word in words]].max() < 1e-5
    )
    assert (
        upper_bounds([""], weights).tolist()
        == upper_bounds(["ab"], weights).tolist()
        == [0]
    )


def test_fit_matches_exact_kernel_svm_when_all_examples_are_landmarks():
    words = [
        f"n{middle}t"
        for middle in sorted(set(generate_text(120, seed=1).lower().split()))
    ]
    landmarks = Landmarks(words)
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], len(words))
    costs = rng.uniform(0.5, 4, len(words))
    # Solve the squared hinge loss dual by coordinate ascent. Adding a constant to the kernel models the bias term.
    gram = landmarks.kernel(words).astype(float)
    duals = np.zeros(len(words))
    hessian = np.outer(signs, signs) * (gram + 1) + np.diag(1 / costs)
    for i in [*range(len(words))] * 2_000:
        duals[i] = max(duals[i] + (1 - hessian[i] @ duals) / hessian[i, i], 0)
    coefficients, bias = fit_svm(landmarks, words, signs, costs)
    np.testing.assert_allclose(
        gram @ coefficients + bias, (gram + 1) @ (signs * duals), atol=1e-3
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    large_dir = sample_dir("sf0.1")
    scored = jobs.toxicity_scores(spark, large_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    positive_rates = held_out.predicted.groupby(held_out.toxic).mean()
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.88


def test_ignores_similar_benign_words_and_detects_two_word_insults(spark):
    insults = ["moron", "stupid", "loser", "trash", "idiot", "pathetic", "drop dead"]
    toxic = [
        (f"{generate_text(4, n)[:-1]} {insults[n % 7]} {generate_text(3, -n)}", 1)
        for n in range(210)
    ]
    clean = [
        (
            f"{generate_text(4, n)[:-1]} {['drop', 'dead'][n % 2]} {generate_text(3, -n)}",
            0,
        )
        for n in range(300, 700)
    ]
    model = fit_on_sentences(
        create_small_dataframe(spark, toxic + clean, "text string, label int")
    )
    toxic_terms = [
        *insults,
        "mo ron",
        "stu pid",
        "id iot",
        "path etic",
        "traxsh",
        "dr-op  deead",
    ]
    benign_terms = "morning studio closer lose lower crash rash idiom oxymoron empathetic sympathetic moon".split()
    benign_terms += [
        "drop",
        "dead",
        "dead drop",
        "drop. Dead",
        "drop deadlines",
        "drop forward",
        "more on",
    ]
    docs = documents(
        spark,
        [(n, f"Ba ce {word} di.") for n, word in enumerate(toxic_terms + benign_terms)],
    )
    assert sorted(
        row.text[6:-4] for row in filter_non_toxic(docs, model).collect()
    ) == sorted(benign_terms)


def test_document_score_is_maximum_over_all_windows(spark, model):
    rng = np.random.default_rng(0)
    misspellings = [
        "".join(letter * rng.choice([0, 1, 1, 1, 2]) for letter in insult) or "a"
        for insult in INSULTS * 100
    ]
    texts = [
        [str(word) for word in rng.choice(misspellings, 1 + n % 5)] + ["ba", "ce"]
        for n in range(200)
    ]
    weights = Landmarks(list(model.landmarks)).collapsed(np.array(model.coefficients))
    margins = [
        inner_products([*words, *map(" ".join, pairwise(words))], weights).max()
        + model.bias
        for words in texts
    ]
    expected = 1 / (1 + np.exp(-LOG_ODDS_PER_MARGIN * np.maximum(margins, model.floor)))
    scored = score_toxicity(documents(spark, enumerate(map(" ".join, texts))), model)
    assert collect_by_key(scored, "doc_id", "score") == pytest.approx(
        dict(enumerate(expected))
    )


def test_zero_margin_is_classified_as_toxic(spark):
    docs = documents(spark, [(1, "one")])
    zero_margin_model = ToxicityModel(bias=0.0)
    assert (
        score_toxicity(docs, zero_margin_model).first()[-2:] == (0.5, 1)
        and filter_non_toxic(docs, zero_margin_model).isEmpty()
    )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = [
        "NITWIT!",
        "n i t w i t",
        "n.i.t.w.i.t",
        "n. i. t. w. i. t.",
        "nit-wit",
        "nit7wit",
        "you,nitwit",
    ]
    obfuscated += ["blocqkhead", "blxockhezad", "duummkopff", "du​mmkopf"]
    texts = [
        f"{generate_text(40, n)} {word} {generate_text(40, -n)}"
        for n, word in enumerate(obfuscated)
    ]
    texts += [generate_text(n, n) for n in range(50)]
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_by_key(scored, "doc_id", "predicted") == {
        n: int(n < len(obfuscated)) for n in range(len(texts))
    }


def test_keeps_edge_case_rows_and_flags_insult_at_end_of_long_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (20, LONG_TEXT),
        (21, f"{LONG_TEXT} nitwit"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score", "predicted")
    scored = score_toxicity(docs, model).drop("text")
    assert [row.doc_id for row in scored.collect() if not 0 < row.score < 0.5] == [
        21
    ] and preserves_input_columns(scored)
    non_toxic = filter_non_toxic(docs, model)
    assert non_toxic.columns == docs.columns and non_toxic.count() == len(rows) - 1


def test_only_insulting_sentences_inherit_toxic_document_label(spark):
    rows = [
        (n, f"{generate_text(18, n)} Ba nitwit ce.\n{generate_text(9, -n)}", 1)
        for n in range(10)
    ]
    rows += [(n, generate_text(90, n), 0) for n in range(10, 40)]
    sentences = labelled_sentences(
        create_small_dataframe(spark, rows, "doc_id bigint, text string, label int")
    ).collect()
    assert [row.text for row in sentences if row.label] == [
        "ba nitwit ce."
    ] * 10 and len(sentences) == 10 + 30 * 10


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_flags_nothing(spark, label):
    sentences = create_small_dataframe(
        spark,
        [(generate_text(9, seed), label) for seed in range(30)],
        "text string, label int",
    )
    assert filter_non_toxic(sentences, fit_on_sentences(sentences)).count() == 30

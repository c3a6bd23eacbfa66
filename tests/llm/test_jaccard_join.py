"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from termsight.llm import jaccard_join, jobs
from termsight.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_classes,
    similarity_components,
)
from termsight.llm.partenum import PartEnum
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    preserves_input_columns,
    generate_text,
    run_reference_query,
    add_conflicting_columns,
)


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold_percent: int
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(
        [
            i
            for i, (doc_id, _) in enumerate(rows)
            if shingle_sets[i] and doc_id is not None
        ],
        2,
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min(rows[member][0] for member in component) for component in components
    ]
    return Counter(
        (doc_id, len(shingle_sets[i]), component_ids[i], n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def mutate_text(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_changes):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_guaranteed_signature_count(threshold):
    scheme = PartEnum(threshold)
    rng = np.random.default_rng(0)
    for n_common in [*range(1, 140)] * 10 + [*range(140, 4_200, 13)]:
        n_different = int(n_common / threshold) - n_common
        shingles = rng.integers(0, 2**64, n_common + n_different, np.uint64)
        n_left_only = rng.choice([0, n_different // 2])
        left = shingles[: n_left_only + n_common]
        right = shingles[n_left_only:]
        n_shared = len(
            np.intersect1d(scheme.signatures(left), scheme.signatures(right))
        )
        assert n_shared >= max(scheme.n_shared(len(left)), scheme.n_shared(len(right)))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_clusters_chains_and_boilerplate_match_brute_force_across_blocks(
    spark, width, percent
):
    rng = random.Random(width)
    boilerplate = generate_text(80, seed=1)
    cluster = [
        mutate_text(generate_text(130, seed=2), rng.randrange(5), rng)
        for _ in range(200)
    ]
    chain = [generate_text(200, seed=3)]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], 2, rng))
    with_boilerplate = [
        f"{generate_text(rng.randrange(30), seed)} {boilerplate}"
        for seed in range(100, 180)
    ]
    pairs = [
        mutate_text(generate_text(size, seed=1_000 + size), n, rng)
        for size in range(1, 280, 3)
        for n in (0, size // 50)
    ]
    texts = [
        *cluster,
        *chain,
        *with_boilerplate,
        *pairs,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    expected = brute_force_jaccard_join(rows, width, percent)
    actual = similarity_classes(docs, width, percent / 100, block_shingles=20_000)
    assert Counter(map(tuple, actual.collect())) == expected
    components = similarity_components(
        docs, width, percent / 100, block_shingles=20_000
    )
    assert Counter(map(tuple, components.collect())) == Counter(
        (*row, n_links > 0) for *row, n_links in expected
    )


def test_handles_ties_long_texts_and_edge_case_ids(spark):
    ten_shingles = " ".join("abcdefghijkl")
    other_text = generate_text(50, seed=4)
    rows = [
        *[
            (1, ten_shingles),
            (2, ten_shingles[:-2].upper()),
            (3, ten_shingles[:-4]),
            (4, "É x"),
            (5, "é x"),
            (6, "é  X"),
        ],
        *[
            (7, LONG_TEXT),
            (8, f"{LONG_TEXT[: len(LONG_TEXT) // 4]} {generate_text(5_000, seed=5)}"),
            (9, LONG_TEXT[100_000:]),
        ],
        *[
            (None, ten_shingles),
            (10, other_text),
            (10, other_text),
            (10, ten_shingles),
            (1, f"{other_text} more"),
            (-(2**63), f"first {other_text}"),
        ],
    ]
    actual = similarity_classes(
        add_conflicting_columns(
            documents(spark, rows), "n_shingles", "set_id", "fingerprint"
        ),
        3,
        0.9,
    )
    assert Counter(map(tuple, actual.collect())) == brute_force_jaccard_join(
        rows, 3, 90
    )


@pytest.fixture
def without_tiles(monkeypatch):
    def fail_on_comparison(tile, threshold):
        raise AssertionError(f"{len(tile)} sets were compared")

    monkeypatch.setattr(jaccard_join, "links_in_tile", fail_on_comparison)


@pytest.mark.usefixtures("without_tiles")
def test_templated_texts_just_below_threshold_are_not_compared(spark):
    docs = documents(
        spark, [(n, f"{generate_text(12, seed=8)} w{n}") for n in range(3_000)]
    )
    assert (
        similarity_classes(docs, 3, 0.9).filter("component_id = doc_id").count()
        == 3_000
    )


@pytest.mark.usefixtures("without_tiles")
def test_links_all_serial_numbered_copies_without_pairwise_comparison(spark):
    docs = documents(
        spark,
        [
            (n, f"{generate_text(40, seed=8)} w{n} {generate_text(40, seed=9)}")
            for n in range(3_000)
        ],
    )
    assert (
        similarity_classes(docs, 3, 0.9)
        .filter("component_id = 0 AND n_links = 2999")
        .count()
        == 3_000
    )


@pytest.mark.usefixtures("without_tiles")
def test_drops_mutated_copies_without_pairwise_comparison(spark):
    rng = random.Random(0)
    text = generate_text(400, seed=10)
    docs = documents(spark, [(n, mutate_text(text, 3, rng)) for n in range(2_000)])
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]


def test_copies_far_from_first_hub_are_assigned_to_additional_hubs(spark, monkeypatch):
    route_results = []
    original_routes = jaccard_join._routes
    monkeypatch.setattr(
        jaccard_join,
        "_routes",
        lambda *args: route_results.append(original_routes(*args)) or route_results[-1],
    )
    # Three versions of a text, each just similar enough to link to the next. A copy links only to its own version.
    rng = random.Random(0)
    words = generate_text(460, seed=11).split()
    versions = [" ".join(words[start : start + 400]) for start in (0, 20, 40)]
    rows = list(
        enumerate(
            [*versions, *(mutate_text(versions[n % 3], 3, rng) for n in range(1_500))]
        )
    )
    assert similarity_components(documents(spark, rows), 3, 0.9).filter(
        "component_id = 0"
    ).count() == len(rows)
    assert sum(len(row.other_blocks) for row in route_results[0].collect()) <= len(rows)


def test_small_component_is_not_staged_in_every_shuffle_partition(
    spark, staged_partitions
):
    rng = random.Random(0)
    text = generate_text(400, seed=10)
    docs = documents(
        spark, [(0, text), *((n, mutate_text(text, 3, rng)) for n in range(1, 200))]
    )
    assert similarity_components(docs, 3, 0.9).filter("component_id = 0").count() == 200
    # Only the tiles use that many partitions, because their cost is not proportional to their row count.
    assert sum(n > 200 for n in staged_partitions) <= 1


def test_near_duplicates_link_directly_transitively_or_not_at_all(spark):
    # With one word appended, variants of a 20-word text are just similar enough to link to each other.
    # Variants of 19- and 11-word texts link only to their original; those of a 10-word text do not link.
    texts = [generate_text(size, seed=size) for size in (10, 11, 19, 20)]
    texts += [
        f"{text} w{n}"
        for text in [*texts, generate_text(19, seed=1), generate_text(20, seed=2)]
        for n in (1, 2, 2, 3, 3, 3)
    ]
    rows = list(enumerate(reversed(texts)))
    assert Counter(
        map(tuple, similarity_classes(documents(spark, rows), 3, 0.9).collect())
    ) == brute_force_jaccard_join(rows, 3, 90)


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(100, seed=6)
    other_text = generate_text(100, seed=7)
    rows = [
        (3, text),
        *[(2, f"{text} more"), (4, other_text)] * 2,
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "component_id", "stays")
    deduplicated = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 4, 5, 6, None]
    )
    assert deduplicated.columns == docs.columns and preserves_input_columns(
        deduplicated
    )


def test_deduplicating_small_input_stages_few_files(spark, staged_partitions):
    text = generate_text(100, seed=6)
    deduplicated = drop_near_duplicates(
        documents(
            spark, [(1, text), (2, f"{text} more"), (3, generate_text(100, seed=7))]
        )
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3]
    assert sum(n > 200 for n in staged_partitions) <= 1


def test_job_matches_reference_query(spark, small_dir):
    assert_same_rows(
        jobs.near_duplicate_components(spark, small_dir),
        run_reference_query("near_duplicate_components", small_dir),
    )

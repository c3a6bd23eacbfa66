"""Tests that the block join returns the same nearest neighbors as a brute-force search."""

from math import inf, nan

import numpy as np
import pytest

from termsight.llm import jobs, neighbors
from termsight.llm.neighbors import nearest_neighbors
from termsight.llm.tiles import (
    QuantizedBlock,
    top_k_matches,
    score_bounds,
    quantize_blocks,
)
from termsight.runtime import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import run_reference_query, add_conflicting_columns
from tests.rows import collect_by_key

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbors(vectors: np.ndarray, query: int, k: int) -> list[int]:
    scores = np.cumsum(vectors.astype(np.float64) * vectors[query], axis=1)[:, -1]
    return [
        item for item in np.argsort(-scores, kind="stable").tolist() if item != query
    ][:k]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return vectors with widely varying norms.

    A third are identical, and some others differ from that vector by less than one quantization step, up to scale.
    """
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(900, 16)) * rng.lognormal(0, 1, (900, 1))
    embeddings[::3] = 10 * embeddings[0]
    embeddings[1::9] = embeddings[0] * (1 + rng.normal(0, 1e-5, (100, 16)))
    return embeddings.astype(np.float32)


@pytest.mark.parametrize("length", [1, 64, 2_000])
def test_score_bounds_are_tight_and_contain_exact_scores(length):
    rng = np.random.default_rng(length)
    embeddings = (
        rng.normal(size=(200, length)) * 10.0 ** rng.integers(-20, 20, (200, 1))
    ).astype(np.float32)
    block = QuantizedBlock(np.arange(200), embeddings)
    exact = embeddings.astype(np.float64)
    lower, upper = score_bounds(block, block)
    assert ((lower <= exact @ exact.T) & (exact @ exact.T <= upper)).all()
    assert (upper - lower < 0.05 * np.outer(block.norms, block.norms)).all()


def test_heaps_retain_top_k_across_tiles(vectors):
    ids = np.arange(len(vectors))
    actual = top_k_matches(
        QuantizedBlock(ids, vectors),
        quantize_blocks(ids[::-1], vectors[::-1], 64),
        10,
        skip_own_id=True,
    )
    assert [[id_ for _, id_ in matches] for matches in actual] == [
        brute_force_neighbors(vectors, query, 10) for query in ids
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_full_recall_across_many_blocks_and_merges(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbors, "LISTS_PER_MERGE", 4)
    items = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    actual = nearest_neighbors(
        items.filter("vec_id % 4 = 0"), items, k=7, block_values=1_500
    )
    neighbor_ids = {
        query: brute_force_neighbors(vectors, query, 7) for query in range(0, 900, 4)
    }
    expected = {
        (query, rank): item
        for query in neighbor_ids
        for rank, item in enumerate(neighbor_ids[query], 1)
    }
    assert collect_by_key(actual, "query_id rank", "vec_id") == expected


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [3.0, 1.0]),
        (3, [4.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    items = create_small_dataframe(
        spark,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    items = add_conflicting_columns(items, "rank", "score", "length", "query_id")
    assert collect_by_key(
        nearest_neighbors(items, items, k=5), "query_id rank", "vec_id score"
    ) == {
        (1, 1): (3, 3),
        (1, 2): (2, -2),
        (2, 1): (1, -2),
        (2, 2): (3, -5),
        (3, 1): (1, 3),
        (3, 2): (2, -5),
    }
    with_self_matches = nearest_neighbors(items, items, 1, skip_own_id=False)
    assert collect_by_key(with_self_matches, "query_id", "vec_id") == {
        1: 3,
        2: 2,
        3: 3,
        4: 4,
    }


def test_job_matches_reference_query(spark, small_dir):
    assert_same_rows(
        jobs.embedding_neighbors(spark, small_dir),
        run_reference_query("embedding_neighbors", small_dir),
    )

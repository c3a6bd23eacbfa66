"""Check that k-d tree cell search uses bounded memory regardless of query count. The points are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from termsight.operators import kdtree


def table(id_column: str, points: np.ndarray) -> pa.Table:
    point_structs = pa.StructArray.from_arrays(list(points.T), list("abc"))
    return pa.table(
        {
            id_column: np.arange(len(points)),
            "point": point_structs,
            "radius": np.full(len(points), np.inf),
        }
    )


def test_search_cell_uses_bounded_memory_for_clustered_queries():
    rng = np.random.default_rng(0)
    query_points = rng.normal(0.5, 0.001, (30_000, 3))
    item_points = rng.random((2_000, 3))
    queries = table("query", query_points)
    items = table("item", item_points)
    tracemalloc.start()
    try:
        actual = kdtree.search_cell(queries, items, 10)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30e6
    for row in actual.take(np.arange(0, len(query_points), 97)).to_pylist():
        expected = np.sort(
            np.linalg.norm(item_points - query_points[row["query"]], axis=1)
        )[:10]
        np.testing.assert_allclose(
            sorted(match["distance"] for match in row["matches"]), expected, atol=1e-7
        )


def test_fan_out_to_bordering_cells_does_not_exceed_input_batch_size():
    rng = np.random.default_rng(1)
    tree, leaves = kdtree.build(rng.random((640, 3)), 10)
    batches = list(
        kdtree.to_bordering_cells(
            table("query", rng.random((100, 3))).to_batches(), tree
        )
    )
    assert max(map(len, batches)) <= 100 and sum(map(len, batches)) == 100 * (
        len(leaves) - 1
    )


def test_empty_cell_returns_no_matches():
    actual = kdtree.search_cell(
        table("query", np.ones((2, 3))), table("item", np.ones((0, 3))), 10
    )
    assert actual["matches"].to_pylist() == [[], []]

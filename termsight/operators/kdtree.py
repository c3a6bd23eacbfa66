"""Task-local k-d tree routines for ``nearest_neighbors``, operating on a single Arrow batch or cell."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_POINTS_PER_LEAF = 256
# Each query needs about 10 kB of working memory during a leaf scan, and a tenth of that during tree traversal.
_QUERIES_PER_LEAF = 512
_QUERY_BATCH_SIZE = 4_096


class Split(NamedTuple):
    """An internal tree node that splits on one dimension. Each child is another split or a leaf ID."""

    dimension: int
    left_end: float
    right_start: float
    left: "Split | int"
    right: "Split | int"


def build(points: np.ndarray, leaf_size: int) -> tuple[Split | int, list[np.ndarray]]:
    """Split points at medians into leaves of at most ``leaf_size``. Return the tree and each leaf's row indices."""
    leaves = []

    def build_node(rows: np.ndarray) -> Split | int:
        if len(rows) > leaf_size:
            dimension = int(points[rows].var(axis=0).argmax())
            values = points[rows, dimension]
            median = np.median(values)
            is_left = min(
                values < median,
                values <= median,
                key=lambda mask: abs(mask.mean() - 0.5),
            )
            if is_left.any() and not is_left.all():
                return Split(
                    dimension,
                    values[is_left].max(),
                    values[~is_left].min(),
                    build_node(rows[is_left]),
                    build_node(rows[~is_left]),
                )
        leaves.append(rows)
        return len(leaves) - 1

    return build_node(np.arange(len(points))), leaves


def to_coordinate_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the ``point`` struct column to a matrix with one row per point."""
    return np.column_stack([field.to_numpy() for field in rows["point"].flatten()])


def to_home_cells(
    batches: Iterable[pa.RecordBatch], tree: Split | int
) -> Iterator[pa.RecordBatch]:
    """Add a ``cell`` column identifying the cell that contains each row's point."""
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(_find_containing_leaves(tree, to_coordinate_matrix(batch)))
        )


def to_bordering_cells(
    batches: Iterable[pa.RecordBatch], tree: Split | int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per ``cell`` closer to its point than ``radius``, excluding the containing cell."""
    for batch in batches:
        points = to_coordinate_matrix(batch)
        for leaf_id, rows in _find_neighboring_leaves(
            tree,
            points,
            batch["radius"].to_numpy() ** 2,
            _find_containing_leaves(tree, points),
        ):
            yield batch.take(rows).append_column(
                "cell", pa.array(np.full(len(rows), leaf_id))
            )


def search_cell(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query with its ``matches``: up to ``k`` nearest items closer than its ``radius``."""
    query_points = to_coordinate_matrix(queries)
    item_points = to_coordinate_matrix(items)
    tree, leaves = build(item_points, _POINTS_PER_LEAF)
    sq_radii = queries["radius"].to_numpy() ** 2
    nearest = np.empty((len(query_points), k), np.int32)
    distances = np.empty((len(query_points), k))
    # Batch queries by leaf, since queries in the same leaf scan the same neighboring leaves.
    rows_by_leaf = np.argsort(
        _find_containing_leaves(tree, query_points), kind="stable"
    )
    for rows in _pieces(rows_by_leaf, _QUERY_BATCH_SIZE):
        nearest[rows] = _nearest_rows(
            tree, leaves, item_points, query_points[rows], sq_radii[rows], k
        )
        batch_rows, match_cols = np.nonzero(nearest[rows] >= 0)
        query_rows = rows[batch_rows]
        distances[query_rows, match_cols] = np.linalg.norm(
            query_points[query_rows] - item_points[nearest[query_rows, match_cols]],
            axis=1,
        )
    is_match = nearest >= 0
    matched_items = items["item"].combine_chunks().take(nearest[is_match])
    matches = pa.StructArray.from_arrays(
        [distances[is_match], matched_items], ["distance", "item"]
    )
    offsets = np.append(0, is_match.sum(axis=1).cumsum()).astype(np.int32)
    pa.default_memory_pool().release_unused()
    return queries.select(["query", "point"]).append_column(
        "matches", pa.ListArray.from_arrays(offsets, matches)
    )


def _pieces(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _nearest_rows(
    tree: Split | int,
    leaves: list[np.ndarray],
    item_points: np.ndarray,
    query_points: np.ndarray,
    sq_radii: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the row indices of each query's nearest items within squared distance ``sq_radii``, padded with -1."""
    sq_dists = np.repeat(sq_radii[:, None], k, axis=1)
    nearest = np.full(sq_dists.shape, -1)

    def update_neighbors(leaf_id: int, rows: np.ndarray) -> None:
        batch = query_points[rows]
        item_rows = leaves[leaf_id]
        leaf_sq_dists = (
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ item_points[item_rows].T
            + (item_points[item_rows] ** 2).sum(axis=1)
        )
        candidate_sq_dists = np.hstack([sq_dists[rows], leaf_sq_dists])
        candidate_rows = np.hstack(
            [nearest[rows], np.broadcast_to(item_rows, leaf_sq_dists.shape)]
        )
        top_k = np.argpartition(candidate_sq_dists, k - 1, axis=1)[:, :k]
        sq_dists[rows], nearest[rows] = np.take_along_axis(
            candidate_sq_dists, top_k, 1
        ), np.take_along_axis(candidate_rows, top_k, 1)
        sq_radii[rows] = sq_dists[rows].max(axis=1)

    containing_leaves = _find_containing_leaves(tree, query_points)
    queries_by_leaf = (
        (leaf_id, np.flatnonzero(containing_leaves == leaf_id))
        for leaf_id in np.unique(containing_leaves)
    )
    for leaf_id, query_rows in chain(
        queries_by_leaf,
        _find_neighboring_leaves(tree, query_points, sq_radii, containing_leaves),
    ):
        for rows in _pieces(query_rows, _QUERIES_PER_LEAF):
            update_neighbors(leaf_id, rows)
    return nearest


def _find_containing_leaves(tree: Split | int, points: np.ndarray) -> np.ndarray:
    leaf_ids = np.zeros(len(points), np.int64)
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, int):
            leaf_ids[rows] = node
        elif len(rows):
            is_right = (
                points[rows, node.dimension] >= (node.left_end + node.right_start) / 2
            )
            stack += [(node.left, rows[~is_right]), (node.right, rows[is_right])]
    return leaf_ids


def _find_neighboring_leaves(
    tree: Split | int,
    points: np.ndarray,
    sq_radii: np.ndarray,
    containing_leaves: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of outside points whose squared distance to its bounds is below ``sq_radii``."""
    stack = [(tree, np.arange(len(points)), np.zeros(points.shape))]
    while stack:
        node, rows, axis_dists = stack.pop()
        in_radius = (axis_dists**2).sum(axis=1) < sq_radii[rows]
        rows = rows[in_radius]
        axis_dists = axis_dists[in_radius]
        if isinstance(node, int):
            if len(outside_rows := rows[containing_leaves[rows] != node]):
                yield node, outside_rows
        elif len(rows):
            values = points[rows, node.dimension]
            for child, boundary_dist in (node.left, values - node.left_end), (
                node.right,
                node.right_start - values,
            ):
                child_axis_dists = axis_dists.copy()
                child_axis_dists[:, node.dimension] = np.maximum(
                    axis_dists[:, node.dimension], boundary_dist
                )
                stack.append((child, rows, child_axis_dists))

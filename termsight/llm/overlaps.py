"""Exact verification for a Jaccard join: compare two bounded blocks and return link counts and a spanning forest."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

LINK_SCHEMA = "set_id bigint, root_id bigint, n_links bigint"

_COLUMNS_PER_BATCH = 4_096


def links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's connected component root within the tile and its number of linked documents.

    ``tile`` has ``set_id``, ``n_copies``, ``shingles`` and ``block``. If it contains two blocks, only cross-block pairs
    are compared, so each pair is counted exactly once across all tiles.
    """
    blocks, set_ids, n_copies = (
        tile[name].to_numpy() for name in ("block", "set_id", "n_copies")
    )
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(
        sets.flatten().to_numpy(),
        np.repeat(np.arange(len(set_ids)), sizes),
        left,
        right,
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_similar = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    rows, columns = np.nonzero(is_similar & (left[:, None] != right))
    src, dst = left[rows], right[columns]
    if blocks.min() < blocks.max():
        src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])

    roots = np.arange(len(set_ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    n_links = np.bincount(src, n_copies[dst], len(set_ids)).astype(np.int64)
    return pa.table(
        {"set_id": set_ids, "root_id": set_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _intersection_sizes(
    elements: np.ndarray, set_indices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes as a column-batched incidence matrix product, skipping elements unique to one set."""
    sort_order = np.argsort(elements)
    elements = elements[sort_order]
    set_indices = set_indices[sort_order]
    equals_next = np.append(elements[1:] == elements[:-1], False)
    equals_prev = np.roll(equals_next, 1)
    columns = np.cumsum(~equals_prev[equals_next | equals_prev]) - 1
    set_indices = set_indices[equals_next | equals_prev]

    sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (max(left[-1], right[-1]) + 1, min(n_columns - start, _COLUMNS_PER_BATCH)),
            np.float32,
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes

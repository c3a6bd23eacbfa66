"""Exact top-k inner product search between blocks of vectors, using int8 quantization to prune candidates."""

import heapq

import numpy as np

TILE_QUERIES = 256
TILE_ITEMS = 4_096
_CODE_RANGE = 127
# Covers rounding error in both the bound and the double-precision scores.
_ROUNDING_TOLERANCE = 1e-9


class QuantizedBlock:
    """Vectors with their int8 quantization: ``scales[i] * codes[i]`` is within ``errors[i]`` of ``vectors[i]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        exact = vectors.astype(np.float64)
        max_abs = np.abs(exact).max(axis=1, keepdims=True)
        scaled = exact / max_abs * _CODE_RANGE
        self.codes = np.rint(scaled).astype(np.int8)
        self.scales = max_abs[:, 0] / _CODE_RANGE
        self.norms = np.linalg.norm(scaled, axis=1) * self.scales
        self.errors = (
            np.linalg.norm(scaled - self.codes, axis=1) * self.scales
            + _ROUNDING_TOLERANCE * self.norms
        )


def quantize_blocks(
    ids: np.ndarray, vectors: np.ndarray, size: int
) -> list[QuantizedBlock]:
    return [
        QuantizedBlock(ids[i : i + size], vectors[i : i + size])
        for i in range(0, len(ids), size)
    ]


def score_bounds(
    queries: QuantizedBlock, items: QuantizedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each inner product, using the quantized codes and Cauchy-Schwarz."""
    # NumPy has no fast integer matmul. Floats give exact results as long as the integers fit in the mantissa.
    dtype = (
        np.float32 if queries.codes.shape[1] * _CODE_RANGE**2 < 2**24 else np.float64
    )
    estimates = (
        queries.codes.astype(dtype) @ items.codes.astype(dtype).T
    ) * items.scales
    estimates *= queries.scales[:, None]
    max_error = np.column_stack(
        [queries.errors, queries.norms + queries.errors]
    ) @ np.stack([items.norms, items.errors])
    return estimates - max_error, estimates + max_error


def top_k_matches(
    queries: QuantizedBlock,
    item_blocks: list[QuantizedBlock],
    k: int,
    skip_own_id: bool,
) -> list[list[tuple[float, int]]]:
    """Return the top ``k`` (score, id) pairs per query by descending score, breaking ties by ascending id."""
    # Each min-heap stores (score, -id), so its root is the next match to evict.
    heaps = [[] for _ in queries.ids]
    for items in item_blocks:
        lower, upper = score_bounds(queries, items)
        allowed = (
            queries.ids[:, None] != items.ids
            if skip_own_id
            else np.ones(lower.shape, bool)
        )
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        if len(items.ids) >= k and np.isneginf(thresholds).any():
            lower[~(allowed & np.isfinite(lower))] = -np.inf
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(allowed & ~(upper < thresholds[:, None]))

        scores = _exact_scores(queries.vectors, items.vectors, rows, columns)
        ids = items.ids[columns]
        sort_order = np.lexsort((ids, -scores, rows))
        top_k = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        for row, score, id_ in zip(
            rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
        ):
            (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
                heaps[row], (score, -id_)
            )
    return [
        [(score, -negated_id) for score, negated_id in sorted(heap, reverse=True)]
        for heap in heaps
    ]


def _exact_scores(
    queries: np.ndarray, items: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products in float64, summing left to right so equal vectors score the same in every tile."""
    scores = np.zeros(len(rows))
    for query_values, item_values in zip(queries.T, items.T):
        scores += query_values[rows].astype(np.float64) * item_values[columns]
    return scores

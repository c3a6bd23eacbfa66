"""Partition-local union-find for ``connected_components``: merges the edges within a single task."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

LINK_SCHEMA = "node bigint, root bigint, rank bigint"


def link_to_roots(
    batches: Iterable[pa.RecordBatch], seed: int, max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Link each node to the lowest-ranked node in its component, flushing and resetting state at ``max_nodes`` nodes."""
    parents: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            root, other_root = sorted(
                (_find_root(parents, a), _find_root(parents, b)),
                key=lambda node: _hash_rank(node, seed),
            )
            parents[other_root] = root
            if len(parents) >= max_nodes:
                yield _build_link_batch(parents, seed)
                parents = {}
    yield _build_link_batch(parents, seed)


def _hash_rank(node: int, seed: int) -> int:
    # Every step of this hash is invertible on 64 bits, so distinct nodes never collide.
    mixed = (node + seed * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 % 2**64
    return (mixed ^ mixed >> 31) * 0x94D049BB133111EB % 2**64 - 2**63


def _find_root(parents: dict[int, int], node: int) -> int:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node


def _build_link_batch(parents: dict[int, int], seed: int) -> pa.RecordBatch:
    roots = [_find_root(parents, node) for node in parents]
    columns = {
        "node": list(parents),
        "root": roots,
        "rank": [_hash_rank(root, seed) for root in roots],
    }
    return pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )

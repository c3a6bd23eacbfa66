"""Utilities for running vectorised code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use roughly 30 times the memory of the input slice.
SLICE_BYTES = 1 << 20
# Each cache lookup scans all cached keys, so callers that use a cache take larger slices.
CACHE_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 32 << 20


def iter_slices[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch], max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Yield slices of at most ``max_bytes``, preserving row order. An oversized row is yielded intact as its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from iter_slices(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch
            pa.default_memory_pool().release_unused()


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` one slice at a time using an Arrow UDF.

    The UDF is marked nondeterministic only to prevent Spark from evaluating it twice when the result is filtered.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_slices(batches, slice_bytes))

    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(column)


def to_string_list(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


class WorkerLocal[Value]:
    """A value built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class LfuCache:
    """Cache for a batch function over distinct strings, computing results only for cache misses.

    When the cache exceeds ``max_bytes``, the least frequently used half of its entries is evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.string())
        self._values = compute([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        distinct_keys = distinct_keys.cast(pa.string())
        input_indices = pc.index_in(self._keys, value_set=distinct_keys)
        is_hit = input_indices.is_valid().to_numpy(zero_copy_only=False)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(is_hit)
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._keys) + np.arange(len(miss_indices))

        missing_keys = distinct_keys.take(miss_indices)
        keys = pa.concat_arrays([self._keys, missing_keys])
        values = pa.concat_arrays(
            [self._values, self._compute(to_string_list(missing_keys))]
        )
        access_counts = np.append(
            self._uses + is_hit, np.ones(len(miss_indices), np.int32)
        )
        result = values.take(cache_indices)
        while len(keys) and keys.nbytes + values.nbytes > self._max_bytes:
            retained = np.argsort(-access_counts, kind="stable")[: len(keys) // 2]
            keys = keys.take(retained)
            values = values.take(retained)
            access_counts = access_counts[retained]
        self._keys, self._values, self._uses = keys, values, access_counts
        return result

"""Storage for partial phrase counts, packed a few hundred per row.

A corpus produces nearly as many partial counts as it has words, mostly for rare phrases. Packing them reduces
storage and shuffle costs. Only candidate frequent phrases are unpacked into individual rows.
"""

from collections.abc import Callable, Iterator
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from termsight.llm.tasks import iter_slices
from termsight.runtime import shared_dir

# Sentinel ``since`` value for a phrase that is already known to be frequent.
SETTLED = -1
PARTIAL_COUNT_SCHEMA = "lang string, n_words int, since int, bucket int, total long, phrases string, counts binary, keys binary"

_PHRASES_PER_ROW = 256
_TEXT_BYTES_PER_BUCKET = 16 << 20


class PartialCountStore:
    """Partial counts in one table in the shared directory, partitioned by step so any range of steps takes one scan.

    Keys are hash-partitioned into ``n_buckets`` buckets. The bucket count scales with corpus size to keep buckets small.
    """

    def __init__(self, spark: SparkSession, n_bytes: int):
        self._spark = spark
        self._folder = f"{shared_dir(spark)}/tallies-{uuid4().hex}"
        self.n_buckets = max(
            ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )

    def write(self, step: int, packed_df: DataFrame) -> DataFrame:
        packed_df.write.parquet(f"{self._folder}/step={step}")
        return self.phrases(range(step, step + 1))

    def read(self, steps: range) -> DataFrame:
        packed_df = self._spark.read.schema(
            f"{PARTIAL_COUNT_SCHEMA}, step int"
        ).parquet(self._folder)
        return packed_df.filter(col("step").between(steps[0], steps[-1]))

    def frequent_keys(
        self, steps: range, condition: Column, min_count: int
    ) -> DataFrame:
        """Return each ``key`` whose total count across rows matching ``condition`` is at least ``min_count``."""

        def find_frequent_keys(bucket: pa.Table) -> pa.Table:
            counts = np.minimum(
                _from_binary(bucket["counts"], np.int32), np.int64(min_count)
            )
            keys = np.repeat(_from_binary(bucket["keys"], np.int64), counts)
            keys.sort()
            shifted_keys = keys[min_count - 1 :]
            return pa.table(
                {
                    "key": np.unique(
                        shifted_keys[shifted_keys == keys[: len(shifted_keys)]]
                    )
                }
            )

        packed_df = (
            self.read(steps).filter(condition).select("bucket", "keys", "counts")
        )
        return packed_df.groupBy("bucket").applyInArrow(
            find_frequent_keys, "key bigint"
        )

    def phrases(
        self, steps: range, key_filter: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> DataFrame:
        """Unpack ``lang``, ``phrase``, ``n_words`` and ``count``. ``SETTLED`` phrases bypass the optional ``key_filter``."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_slices(batches):
                phrase_lists = pc.split_pattern(batch["phrases"], "\n")
                parent_rows = pc.list_parent_indices(phrase_lists).to_numpy()
                selected = np.arange(len(phrase_lists.values))
                if key_filter:
                    is_known_frequent = batch["since"].to_numpy() == SETTLED
                    selected = selected[
                        is_known_frequent[parent_rows]
                        | key_filter(_from_binary(batch["keys"], np.int64))
                    ]
                yield pa.record_batch(
                    {
                        "lang": batch["lang"].take(parent_rows[selected]),
                        "phrase": phrase_lists.values.take(selected),
                        "n_words": batch["n_words"].take(parent_rows[selected]),
                        "count": _from_binary(batch["counts"], np.int32)[
                            selected
                        ].astype(np.int64),
                    }
                )

        return self.read(steps).mapInArrow(
            unpack, "lang string, phrase string, n_words int, count bigint"
        )


def pack_counts(batch: pa.RecordBatch, n_words: int, n_buckets: int) -> pa.RecordBatch:
    """Pack dictionary-encoded ``lang`` with ``phrase``, ``count``, ``key`` and ``since`` into ``PARTIAL_COUNT_SCHEMA`` rows."""
    keys = batch["key"].to_numpy()
    since = batch["since"].to_numpy()
    buckets = (keys % n_buckets).astype(np.int32)
    group_ids = (
        batch["lang"].indices.to_numpy().astype(np.int64) * 256 + since - SETTLED
    ) * n_buckets + buckets
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    is_row_start = np.diff(group_ids[order], prepend=-1) != 0
    is_row_start[::_PHRASES_PER_ROW] = True
    starts = np.flatnonzero(is_row_start)
    counts = batch["count"].to_numpy()[order]
    first_indices = order[starts]
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.record_batch(
        {
            "lang": batch["lang"].take(first_indices).dictionary_decode(),
            "n_words": np.full(len(starts), n_words, np.int32),
            "since": since[first_indices],
            "bucket": buckets[first_indices],
            "total": np.add.reduceat(counts, starts),
            "phrases": pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["phrase"].take(order)), "\n"
            ),
            "counts": _to_binary(counts.astype(np.int32), offsets),
            "keys": _to_binary(keys[order], offsets),
        }
    )


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary(binary: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binary.to_numpy(zero_copy_only=False)), dtype)

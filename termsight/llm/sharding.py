"""Size-balanced sharding using sampled range boundaries. Records are processed only with DataFrame operations.

Records are ordered by a hash of their text. A size-weighted sample of these keys gives quantile boundaries
(splitters) that partition the key space into many small ranges. Exact range sizes are then computed, and oversized
ranges are resampled and split again. Each shard is assembled from ranges, so no task ever holds a whole shard.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from fractions import Fraction
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from termsight.llm.columns import unused_column_name
from termsight.llm.salting import find_skewed_keys, salt_skewed_keys
from termsight.operators.ordering import long_array, range_index, sort_with_row_number
from termsight.runtime import stage

RECORD_OVERHEAD_BYTES = 8
SAMPLES_PER_RANGE = 8
RANGE_BYTES = 256 << 20
# The target range size drops below this fraction of the data only if the tolerance requires it. The number of splitters
# in the query plan therefore scales with the requested shard count rather than the data size.
MIN_RANGE_SHARE = 2**-18


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.02,
    seed: int = 0,
    max_group_share: float = 1.0,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 8), ``shard`` (0-based) and ``slot`` (contiguous 0-based index in the shard).

    Each shard's size differs from the mean by at most ``tolerance`` times the mean or the largest record, whichever is
    greater. Identical texts are co-located unless their total size exceeds ``max_group_share`` of the mean or no shard
    has enough remaining capacity. An additional ``is_split`` column flags rows whose group spans multiple shards.

    Every row gets a unique slot, including duplicates and rows with a null ``doc_id`` or text; null text counts as zero
    bytes. Ties are broken by ``doc_id``, so the result does not depend on input partitioning. Some shards may be
    empty if records are few or very large. Existing columns with these four names are replaced.

    The driver holds about ``2 * n_shards / tolerance`` splitters, so increase the tolerance for very large shard counts.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("n_shards and tolerance must be positive")
    key_col = unused_column_name(docs, "_key")
    range_col = unused_column_name(docs, "_range")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES
    # This coalesce merges no partitions. It prevents Spark from evaluating an in-memory table on the driver.
    records = docs.coalesce(2**31 - 1).withColumns(
        {"size": size, key_col: xxhash64(lit(seed), "text")}
    )

    sizes_df = stage(records.select("doc_id", "size", key_col))
    total_bytes, max_record_bytes = sizes_df.selectExpr(
        "coalesce(sum(size), 1)", "coalesce(max(size), 1)"
    ).first()
    range_bytes = min(
        total_bytes * tolerance / n_shards,
        max(total_bytes * MIN_RANGE_SHARE, RANGE_BYTES),
    )
    max_bytes = int(max(max_record_bytes, range_bytes))
    skewed_keys = find_skewed_keys(sizes_df, key_col, col("size"), max_bytes)
    records, sizes_df = salt_skewed_keys(
        records, sizes_df, key_col, col("size"), max_bytes, skewed_keys
    )
    # Salting preserves the upper 32 bits, so each skewed group spans a contiguous key interval and gets its own ranges.
    skewed_groups = {skewed_key >> 32 for skewed_key in skewed_keys}
    group_bounds = {
        prefix << 32
        for group in skewed_groups
        for prefix in (group, group + 1)
        if prefix < 2**31
    }

    keys = stage(
        sizes_df.groupBy(key_col)
        .agg(F.count("*"), F.sum("size"))
        .toDF("key", "rows", "size")
    )
    splitters, ranges = _compute_bounded_ranges(
        keys, range_bytes, max_bytes, group_bounds
    )
    group_by_range = {
        i: start >> 32
        for i, start in enumerate(splitters, 1)
        if start >> 32 in skewed_groups
    }
    shards = _assign_ranges_to_shards(
        ranges, group_by_range, len(splitters) + 1, n_shards, max_group_share
    )
    slot_offsets = _slot_offsets(ranges, shards)
    shards_per_group = Counter(
        group
        for group, _ in {
            (group_by_range.get(row.range), shards[row.range]) for row in ranges
        }
    )
    is_split = [
        int(i in group_by_range and shards_per_group[group_by_range[i]] > 1)
        for i in range(len(shards))
    ]
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id")) - 1
    )
    return (
        records.withColumn(range_col, range_index(col(key_col), splitters))
        .withColumn("slot", index_in_range)
        .withColumns(
            {
                "shard": get(long_array(shards), range_col).cast("int"),
                "slot": get(long_array(slot_offsets), range_col) + col("slot"),
                "is_split": get(long_array(is_split), range_col) == 1,
            }
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet files to ``<folder>/shard=N/``. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _compute_bounded_ranges(
    keys: DataFrame, range_bytes: float, max_bytes: int, group_bounds: set[int]
) -> tuple[list[int], list[Row]]:
    """Return the splitters, including ``group_bounds``, and the exact row and byte counts of each range.

    No range exceeds ``max_bytes`` in total, or ``range_bytes`` excluding its largest key.
    """
    is_oversized = expr(
        f"count(*) > 1 AND sum(size) > least({max_bytes}, max(size) + {int(range_bytes)}) AS overfull"
    )
    splitters, oversized_ranges = [], {0}
    for attempt in count():
        needs_split = long_array(
            [int(i in oversized_ranges) for i in range(len(splitters) + 1)]
        )
        candidate_keys = keys.filter(
            get(needs_split, range_index(col("key"), splitters)) == 1
        )
        new_splitters = _sample_splitters(
            candidate_keys, range_bytes / 2 ** (attempt + 1), attempt
        )
        splitters = sorted({*splitters, *new_splitters, *group_bounds})
        ranges = (
            keys.groupBy(range_index(col("key"), splitters).alias("range"))
            .agg(
                F.sum("rows").alias("rows"), F.sum("size").alias("bytes"), is_oversized
            )
            .collect()
        )
        oversized_ranges = {row.range for row in ranges if row.overfull}
        if not oversized_ranges:
            return splitters, sorted(ranges)


def _sample_splitters(keys: DataFrame, range_bytes: float, attempt: int) -> list[int]:
    """Select splitters about ``range_bytes`` apart by taking every n-th key of a sorted, size-weighted sample."""
    uniform = shiftrightunsigned(xxhash64("key", lit(attempt)), 11) / 2**53
    sample = keys.filter(uniform < col("size") * (SAMPLES_PER_RANGE / range_bytes))
    numbered = sort_with_row_number(sample.select("key"), ["key"], "place")
    stride = max(SAMPLES_PER_RANGE >> attempt, 1)
    return [
        row.key for row in numbered.filter((col("place") - 1) % stride == 0).collect()
    ]


def _assign_ranges_to_shards(
    ranges: list[Row],
    group_by_range: dict[int, int],
    n_ranges: int,
    n_shards: int,
    max_group_share: float,
) -> list[int]:
    """Return each range's shard. Skewed groups go to the least-loaded shard, largest first, if they fit without splitting.

    The other ranges then fill the remaining capacity in order, each assigned to the shard containing its midpoint.
    """
    mean_bytes = Fraction(sum(row.bytes for row in ranges), n_shards)
    group_sizes = Counter()
    for row in ranges:
        if row.range in group_by_range:
            group_sizes[group_by_range[row.range]] += row.bytes
    loads = [(0, shard) for shard in range(n_shards)]
    shard_by_group = {}
    for group, size in group_sizes.most_common():
        load, shard = loads[0]
        if size <= max_group_share * mean_bytes and load + size <= mean_bytes:
            shard_by_group[group] = shard
            heapq.heapreplace(loads, (load + size, shard))

    end_offsets = list(
        accumulate(
            mean_bytes - load for load, _ in sorted(loads, key=lambda entry: entry[1])
        )
    )
    shards, byte_offset = [0] * n_ranges, 0
    for row in ranges:
        if group_by_range.get(row.range) in shard_by_group:
            shards[row.range] = shard_by_group[group_by_range[row.range]]
        else:
            shards[row.range] = bisect_right(
                end_offsets, byte_offset + Fraction(row.bytes, 2)
            )
            byte_offset += row.bytes
    return shards


def _slot_offsets(ranges: list[Row], shards: list[int]) -> list[int]:
    offsets = [0] * len(shards)
    rows_per_shard = Counter()
    for row in ranges:
        offsets[row.range] = rows_per_shard[shards[row.range]]
        rows_per_shard[shards[row.range]] += row.rows
    return offsets

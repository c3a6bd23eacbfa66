"""Aggregate a feed in bounded-size partitions, keeping each enrollment within one partition.

Nearly every row of a feed has a unique key. Map-side aggregation would therefore hold an entire input split in a hash
table without reducing it, at about twenty times its Parquet size. Instead, rows are repartitioned first, with the
partition count based on the row count, and downstream per-enrollment operations reuse that partitioning.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from termsight.keys import ENROLLMENT_KEY

ROWS_PER_TASK = 400_000

_N_CELLS = 4_096


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about ``ROWS_PER_TASK`` rows."""
    return max(ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def merge_by_enrollment(
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    n_tasks: int | None = None,
) -> DataFrame:
    """Repartition ``rows`` by enrollment and apply ``merge_fn``, which must be idempotent and preserve the columns.

    One pass over the keys counts rows in a fixed number of hash buckets. A skewed bucket indicates a heavily
    duplicated enrollment, so its rows are merged map-side before being shuffled to a single task.
    """
    bucket = pmod(xxhash64(*ENROLLMENT_KEY), lit(_N_CELLS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if skewed_buckets := [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > ROWS_PER_TASK + 2 * n_rows / _N_CELLS
    ]:
        rows = rows.filter(~bucket.isin(skewed_buckets)).unionByName(
            merge_fn(rows.filter(bucket.isin(skewed_buckets)))
        )
    return merge_fn(
        rows.repartition(
            n_tasks or estimate_task_count(rows.sparkSession, n_rows), *ENROLLMENT_KEY
        )
    )

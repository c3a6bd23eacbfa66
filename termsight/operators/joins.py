"""Join helpers that handle skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count

MAX_BROADCAST_ROWS = 1_000_000

_MAX_PARTITIONS = 2**31 - 1


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing Spark's skew join optimization to apply.

    Adaptive query execution broadcasts the lookup if it is small at runtime. Otherwise it splits skewed
    partitions, but only when both sides come directly from a shuffle, which is not the case for an aggregate
    already partitioned by the join key. The coalesce merges no partitions. It only hides that partitioning
    from the planner, so that the lookup gets its own shuffle.
    """
    return rows.join(lookup.coalesce(_MAX_PARTITIONS), keys, how)


def with_group_totals(rows: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never forces a whole group into one task."""
    return lookup_join(rows, rows.groupBy(keys).agg(*aggs), keys)


def with_row_counts(rows: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add one column per named table with the number of its rows that match on ``key``."""
    for name, table in tables.items():
        rows = rows.join(
            table.groupBy(key).agg(count("*").alias(name)), key, "left"
        ).select(*rows.columns, name)
    return rows.fillna(0, list(tables))


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow table if ``n_rows``, an upper bound on its row count, is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def full_join(tables: Iterable[DataFrame], keys: list[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, keys, "full"), tables)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )

"""Row numbers and cumulative sums for groups too large for a single window partition.

Rows are range-partitioned into blocks of consecutive values. Each block computes local positions,
then adds the total size of the preceding blocks as an offset. The blocks are staged because their
boundaries come from a sample, and both steps must see the same boundaries.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from termsight.operators.joins import lookup_join
from termsight.runtime import stage

# monotonically_increasing_id() stores the row number within a partition in the lowest 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


def with_preceding_weight(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], weight: Column
) -> DataFrame:
    """Add ``weight_before``, the total weight of preceding rows in the group, and ``group_weight``, the group total.

    ``order_cols`` must have no ties within a group, and ``group_cols`` must not contain nulls.
    """
    blocks = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        blocks.groupBy(*group_cols, "block")
        .agg(F.sum(weight).alias("size"))
        .select(
            *group_cols,
            "block",
            (F.sum("size").over(group_window.orderBy("block")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("group_weight"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(blocks, offsets, [*group_cols, "block"])
        .withColumn(
            "weight_before",
            col("offset") + F.sum(weight).over(cumulative_window) - weight,
        )
        .drop("block", "offset")
    )


def sort_with_row_number(
    df: DataFrame, order_cols: list[str], output_col: str
) -> DataFrame:
    """Sort distinct rows and number them consecutively from 1. Only one count per partition is collected."""
    blocks = stage(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"block": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    block_sizes = dict(blocks.groupBy("block").count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    offset = get(long_array(list(offsets)), col("block"))
    return blocks.withColumn(
        output_col, offset + col("serial").bitwiseAND(_ROW_NUMBER_MASK)
    ).drop("block", "serial")


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` at or below ``key`` using binary search. Return 0 for a null key."""
    bounds_array = long_array(bounds)
    steps = array(*(lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1)))

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)

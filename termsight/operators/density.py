"""Gaussian kernel density estimation for groups of any size, with a proven error bound.

Values are grouped into bins a small fraction of the bandwidth wide, and each bin is represented by its mean and count.
Each grid point needs only the bins within the kernel cutoff, so after one aggregation the cost no longer depends on the
number of values or on how far outliers extend the range.

Binning gives each value's contribution a relative error of at most
``(KERNEL_CUTOFF ** 2 - 1) / (8 * CELLS_PER_BANDWIDTH ** 2)``, or 0.25%. Each contribution beyond the cutoff is less
than 3e-18 times that of the minimum value at the first grid point.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, when, zeroifnull

from termsight.operators.joins import broadcast_if_small, lookup_join
from termsight.operators.statistics import quantile, value_ranks
from termsight.runtime import stage

N_POINTS = 512
CELLS_PER_BANDWIDTH = 64
# Kernel truncation radius, in bandwidths.
KERNEL_CUTOFF = 9
# A spread at or below this threshold is treated as rounding noise.
MIN_SPREAD = 1e-9


def kernel_density(
    df: DataFrame, group_cols: list[str], value_col: str, n_points: int = N_POINTS
) -> DataFrame:
    """Estimate each group's density on an evenly spaced grid from its minimum to its maximum value.

    The result has one row per group and ``point``, with ``n_values``, ``bandwidth``, ``x`` and ``density``.
    The bandwidth follows Silverman's rule of thumb. Values must be finite, and groups with no spread are omitted.
    """
    if n_points < 2:
        raise ValueError(f"a density needs at least two points, not {n_points}")
    ranks = value_ranks(df, group_cols, value_col).withColumnRenamed(value_col, "value")
    grids = stage(_build_grids(ranks, group_cols, n_points))
    grids = broadcast_if_small(grids, grids.count())

    def get_grid_x(point: Column) -> Column:
        return when(point == n_points - 1, col("high")).otherwise(
            col("low") + point * col("step")
        )

    # Measure offsets from the nearest grid point, in bandwidths, so they stay small regardless of the range.
    bins = (
        ranks.select(*group_cols, "value", "n_equal")
        .join(grids, group_cols)
        .withColumn("nearest", expr("int(round((value - low) / step))"))
        .withColumn(
            "offset", (col("value") - get_grid_x(col("nearest"))) / col("bandwidth")
        )
        .filter(F.abs("offset") <= KERNEL_CUTOFF)
        .groupBy(*group_cols, "nearest", floor(col("offset") * CELLS_PER_BANDWIDTH))
        .agg(
            F.sum("n_equal").alias("weight"),
            expr("sum(offset * n_equal) / sum(n_equal) AS offset"),
            expr("max(step / bandwidth) AS spacing"),
        )
    )
    radius_sql = f"int(least({KERNEL_CUTOFF} / spacing + 1, {n_points}))"
    nearby_points = expr(
        f"sequence(greatest(nearest - {radius_sql}, 0), least(nearest + {radius_sql}, {n_points - 1}))"
    )
    kernel_sum = expr(
        "sum(weight * exp(-pow(offset + (nearest - point) * spacing, 2) / 2)) AS height"
    )
    kernel_sums = (
        bins.withColumn("point", explode(nearby_points))
        .groupBy(*group_cols, "point")
        .agg(kernel_sum)
    )
    density = zeroifnull("height") / (
        col("n_values") * col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn("point", explode(expr(f"sequence(0, {n_points - 1})")))
        .join(kernel_sums, [*group_cols, "point"], "left")
        .select(
            *group_cols,
            "point",
            "n_values",
            "bandwidth",
            get_grid_x(col("point")).alias("x"),
            density.alias("density"),
        )
    )


def _build_grids(ranks: DataFrame, group_cols: list[str], n_points: int) -> DataFrame:
    """Compute each group's ``n_values``, ``bandwidth``, grid bounds (``low``, ``high``) and grid ``step``."""
    stats = ranks.groupBy(group_cols).agg(
        F.sum("n_equal").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr("sum(value * n_equal) / sum(n_equal) AS mean"),
        (quantile("value", 0.75) - quantile("value", 0.25)).alias("middle_half"),
    )
    stddev = expr(
        "sqrt(sum(n_equal * pow(value - mean, 2)) / (n_values - 1)) AS deviation"
    )
    spread_sql = f"if(middle_half > {MIN_SPREAD}, least(deviation, middle_half / 1.34D), deviation)"
    return (
        lookup_join(
            ranks.drop("n_values"),
            stats.filter(f"high - low > {MIN_SPREAD}"),
            group_cols,
        )
        .groupBy(stats.columns)
        .agg(stddev)
        .withColumn("bandwidth", expr(f"0.9D * {spread_sql} / pow(n_values, 0.2D)"))
        .withColumn("step", expr(f"(high - low) / {n_points - 1}"))
    )

"""Exact statistics for groups of any size. Values are pre-aggregated into counts, and no task sorts a whole group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    covar_pop,
    explode,
    floor,
    isnotnull,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from termsight.functions.numbers import clamp
from termsight.operators.ordering import with_preceding_weight


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant (``corr`` would fail)."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = nanvl(
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), lit(None)
    )
    return when(has_variance & pearson.isNotNull(), clamp(pearson, -1.0, 1.0))


def fill_missing_groups(
    stats: DataFrame, key_col: str, group_names: list[str], count: str
) -> DataFrame:
    """Return one row per group name. Groups without data get 0 in the ``count`` column and null for other metrics."""
    expected_groups = stats.sparkSession.range(1, numPartitions=1).select(
        explode(lit(group_names)).alias(key_col)
    )
    return expected_groups.join(stats, key_col, "left").withColumn(
        count, zeroifnull(count)
    )


def value_ranks(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group and distinct value, count rows equal to it (``n_equal``), below it (``n_below``) and in total."""
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    ranked = with_preceding_weight(
        value_counts, group_cols, [value_col], col("n_equal")
    )
    return ranked.withColumnsRenamed(
        {"weight_before": "n_below", "group_weight": "n_values"}
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile over the output of ``value_ranks``."""

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("n_below") <= position, col(value_col)))

    position = (col("n_values") - 1) * probability
    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Compute the count, min, max, mean and named quantiles of each group."""
    return (
        value_ranks(df, group_cols, value_col)
        .groupBy(group_cols)
        .agg(
            F.sum("n_equal").alias("n_values"),
            F.min(value_col).alias("min_value"),
            *[
                quantile(value_col, probability).alias(name)
                for name, probability in probabilities.items()
            ],
            F.max(value_col).alias("max_value"),
            (F.sum(col(value_col) * col("n_equal")) / F.sum("n_equal")).alias(
                "mean_value"
            ),
        )
    )

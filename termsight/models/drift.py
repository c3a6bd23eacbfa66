"""Measure feature drift between the training data and a new term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, expr, lit

from termsight.functions.numbers import finite_or_null
from termsight.functions.weeks import feature_columns
from termsight.operators.statistics import fill_missing_groups, value_ranks

N_BINS = 10
# Keeps the population stability index (PSI) finite when a bin is empty.
MIN_BIN_FRACTION = 1e-4
# Values that exceed a bin edge only by rounding error stay in the lower bin.
BIN_EDGE_TOLERANCE = 1e-9


def feature_drift(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute each weekly feature's mean in both datasets and its PSI over the exact training deciles."""
    feature_names = feature_columns(train_df.columns)
    train_df, new_df = (
        df.unpivot([], feature_names, "feature", "value") for df in (train_df, new_df)
    )
    edge_exprs = [
        f"min(if((n_below + n_equal) * {N_BINS} >= {k} * n_values, value, null))"
        for k in range(1, N_BINS)
    ]
    # One row per feature, so small enough to broadcast.
    deciles = (
        value_ranks(train_df, ["feature"], "value")
        .groupBy("feature")
        .agg(array(*map(expr, edge_exprs)).alias("cuts"))
    )
    bin_index_sql = " + ".join(
        f"int(value > cuts[{k}] + {BIN_EDGE_TOLERANCE})" for k in range(N_BINS - 1)
    )
    values = train_df.withColumn("side", lit("train")).union(
        new_df.withColumn("side", lit("new"))
    )
    bins = (
        values.join(broadcast(deciles), "feature", "left")
        .groupBy("feature", "side", expr(bin_index_sql).alias("bin"))
        .agg(
            count("*").alias("n"),
            F.sum(finite_or_null("value")).alias("total"),
            count(finite_or_null("value")).alias("n_finite"),
        )
    )

    def sum_sql(column: str, side: str, condition: str = "true") -> str:
        return (
            f"coalesce(sum({column}) FILTER (WHERE side = '{side}' AND {condition}), 0)"
        )

    def bin_psi_sql(bin_index: int) -> str:
        train_fraction, new_fraction = (
            f"greatest(try_divide({sum_sql('n', side, f'bin = {bin_index}')}, {sum_sql('n', side)}), {MIN_BIN_FRACTION}D)"
            for side in ("train", "new")
        )
        return f"({new_fraction} - {train_fraction}) * ln({new_fraction} / {train_fraction})"

    metrics = bins.groupBy("feature").agg(
        *(expr(f"{sum_sql('n', side)} AS n_{side}") for side in ("train", "new")),
        *(
            expr(
                f"try_divide({sum_sql('total', s)}, {sum_sql('n_finite', s)}) AS mean_{s}"
            )
            for s in ("train", "new")
        ),
        expr(
            f"if(min(side) < max(side), {' + '.join(map(bin_psi_sql, range(N_BINS)))}, null) AS psi"
        ),
    )
    return fill_missing_groups(
        metrics, "feature", feature_names, count="n_train"
    ).fillna(0, "n_new")

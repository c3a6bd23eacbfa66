"""Distribution reports for the final score and the missing, on-time and late rates in ``course_summary``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from termsight.functions.numbers import clamp, finite_or_null
from termsight.operators.assignments import STATUS_RATES
from termsight.operators.density import N_POINTS, kernel_density
from termsight.operators.statistics import (
    correlation,
    exact_quantiles,
    fill_missing_groups,
)

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

_TERM_MEASURE_KEY = ["yrq", "measure_name"]


def _measure_values(summary: DataFrame) -> DataFrame:
    unpivoted = summary.unpivot(
        "yrq", ["fin_pct", *STATUS_RATES], "measure_name", "value"
    )
    return unpivoted.filter(isnotnull(finite_or_null("value")))


def score_status_correlations(summary: DataFrame) -> DataFrame:
    """Correlate the final score with each status rate, using the enrollments that have both values."""
    rate_cols = list(STATUS_RATES)
    correlations = (
        summary.unpivot("fin_pct", rate_cols, "rate_name", "rate")
        .filter(
            isnotnull(finite_or_null("fin_pct")) & isnotnull(finite_or_null("rate"))
        )
        .groupBy("rate_name")
        .agg(
            count("*").alias("n_pairs"),
            correlation("fin_pct", "rate").alias("correlation"),
        )
    )
    return fill_missing_groups(correlations, "rate_name", rate_cols, count="n_pairs")


def term_score_quantiles(summary: DataFrame) -> DataFrame:
    """Compute exact quantiles of each measure per term."""
    return exact_quantiles(
        _measure_values(summary), _TERM_MEASURE_KEY, "value", QUANTILES
    )


def approx_term_score_quantiles(
    summary: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles per term and across all terms (null ``yrq``), using mergeable sketches to avoid a sort."""
    approx_quantiles = percentile_approx(
        "value", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        _measure_values(summary)
        .groupingSets([_TERM_MEASURE_KEY, ["measure_name"]], *_TERM_MEASURE_KEY)
        .agg(count("*").alias("n_values"), approx_quantiles.alias("found"))
        .select(
            *_TERM_MEASURE_KEY,
            "n_values",
            *[get("found", i).alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def term_score_histogram(summary: DataFrame, n_bins: int = 16) -> DataFrame:
    """Compute a histogram of each measure per term, with equal-width bins from 0 to 1.

    Empty bins are included, and out-of-range values are clamped to the first or last bin.
    """
    bin_count = zeroifnull(try_element_at("counts", col("bin")))
    return (
        _measure_values(summary)
        .groupBy(
            *_TERM_MEASURE_KEY,
            clamp(col("value") * n_bins, 0, n_bins - 1).cast("int").alias("bin")
        )
        .count()
        .groupBy(_TERM_MEASURE_KEY)
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
            F.sum("count").alias("n"),
        )
        .withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
        .select(
            *_TERM_MEASURE_KEY,
            "bin",
            bin_count.alias("n_values"),
            (bin_count / col("n")).alias("share")
        )
    )


def term_score_density(summary: DataFrame, n_points: int = N_POINTS) -> DataFrame:
    """Compute a kernel density estimate for each measure and term, with a separate bandwidth per group."""
    return kernel_density(
        _measure_values(summary), _TERM_MEASURE_KEY, "value", n_points
    )

"""Detect disengagement from page views and compare enrollments with their course peers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    posexplode,
)

from termsight.functions.numbers import finite_sql
from termsight.functions.weeks import (
    EARLY_WEEKS,
    TERM_WEEKS,
    count_categories,
    count_column,
    feature_column,
    weeks_through,
)
from termsight.keys import COURSE_TERM_KEY, ENROLLMENT_KEY, has_key
from termsight.operators.features import (
    build_feature_table,
    merged_counts,
    page_view_block,
)
from termsight.operators.joins import lookup_join, union_all, with_group_totals
from termsight.operators.statistics import value_ranks
from termsight.runtime import stage

# Maps each within-course percentile rank to its source feature.
RANKED_MEASURES = {"views": "csum_pgvw", "score": "csum_pct_score"}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def engagement_drops(
    page_views: DataFrame, min_prior_views: float = 10, threshold_ratio: float = 0.25
) -> DataFrame:
    """Find weeks with views below ``threshold_ratio`` of both the enrollment's prior two-week mean and the course mean."""
    features = build_feature_table(
        page_view_block(page_views).only("views", "crs_avg_pgvw")
    )
    view_cols = {
        week: feature_column("views", week) for week in weeks_through(TERM_WEEKS)
    }
    weekly_stats = array(
        *[
            expr(f"""struct({week} AS week, {view_cols[week]} AS week_views,
                          ({view_cols[week - 2]} + {view_cols[week - 1]}) / 2 AS prior_mean,
                          {feature_column("crs_avg_pgvw", week)} AS course_mean)""")
            for week in range(3, TERM_WEEKS + 1)
        ]
    )
    drops = F.filter(
        weekly_stats,
        lambda w: (w.prior_mean >= min_prior_views)
        & (w.week_views < least(w.prior_mean, w.course_mean) * threshold_ratio),
    )
    return (
        features.select(*ENROLLMENT_KEY, posexplode(drops).alias("position", "found"))
        .select("*", "found.*")
        .selectExpr(
            *ENROLLMENT_KEY,
            "week",
            "position + 1 AS drop_no",
            "week_views",
            "prior_mean",
            "course_mean",
        )
    )


def inactivity_streaks(page_views: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Find maximal runs of inactive weeks and classify each by when it started and whether activity resumed."""
    weeks = weeks_through(TERM_WEEKS)
    # Encode the term as a string ('#' active, '.' inactive) with a '#' sentinel at each end: '##..#########.#'.
    flags_sql = ", ".join(
        f"if({count_column('views', week)} > 0, '#', '.')" for week in weeks
    )
    streak_type = f"""CASE WHEN n_weeks = {TERM_WEEKS} THEN 'never_active' WHEN first_week = 1 THEN 'late_start'
                           WHEN last_week = {TERM_WEEKS} THEN 'vanished' ELSE 'returned' END AS streak_type"""
    return (
        merged_counts(page_views, ["views"], weeks)
        .selectExpr(*ENROLLMENT_KEY, f"concat('#', {flags_sql}, '#') AS term")
        .selectExpr("*", f"explode(sequence(1, {TERM_WEEKS})) AS first_week")
        .filter("substr(term, first_week, 2) = '#.'")
        .selectExpr(
            *ENROLLMENT_KEY,
            "first_week",
            "locate('#', term, first_week + 1) - 2 AS last_week",
        )
        .selectExpr("*", "last_week - first_week + 1 AS n_weeks")
        .filter(col("n_weeks") >= min_weeks)
        .selectExpr("*", streak_type)
    )


def course_peer_ranks(features: DataFrame, week: int = EARLY_WEEKS) -> DataFrame:
    """Compute each enrollment's within-course percentile rank (0 to 1) on a week's unimputed ``RANKED_MEASURES``."""
    measure_exprs = [
        f"{feature_column(measure, week)} AS early_{name}"
        for name, measure in RANKED_MEASURES.items()
    ]
    enrollments = stage(features.selectExpr(*ENROLLMENT_KEY, *measure_exprs))
    unpivoted = enrollments.unpivot(
        COURSE_TERM_KEY,
        [f"early_{name}" for name in RANKED_MEASURES],
        "measure",
        "value",
    )
    ranks = value_ranks(unpivoted, [*COURSE_TERM_KEY, "measure"], "value")
    ranked = with_group_totals(
        enrollments, COURSE_TERM_KEY, count("*").alias("n_peers")
    )
    for name in RANKED_MEASURES:
        percentile_ranks = ranks.filter(col("measure") == f"early_{name}").selectExpr(
            *COURSE_TERM_KEY,
            f"value AS early_{name}",
            f"(n_below + n_equal / 2) / n_values AS {name}_standing",
        )
        ranked = lookup_join(
            ranked, percentile_ranks, [*COURSE_TERM_KEY, f"early_{name}"], "left"
        )
    return ranked.select(
        *ENROLLMENT_KEY,
        "n_peers",
        "early_views",
        "views_standing",
        "early_score",
        "score_standing",
    )


def approx_active_users(page_views: DataFrame, url_counts: DataFrame) -> DataFrame:
    """Estimate distinct active accounts and sites per week, per term and overall by rolling up weekly HLL sketches."""
    id_col_by_metric = {"n_users": "user_id", "n_courses": "course_id"}
    activity = union_all(map(_active_weeks, [page_views, url_counts]))
    grain = "CASE WHEN week IS NOT NULL THEN 'week' WHEN yrq IS NOT NULL THEN 'term' ELSE 'all' END AS grain"
    return (
        activity.groupBy("yrq", "week")
        .agg(
            *[
                hll_sketch_agg(id_col, SKETCH_PRECISION).alias(name)
                for name, id_col in id_col_by_metric.items()
            ]
        )
        .rollup("yrq", "week")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_col_by_metric
            ]
        )
        .selectExpr(grain, "*")
    )


def _active_weeks(feed: DataFrame) -> DataFrame:
    categories = count_categories(feed.columns)

    def is_active_sql(week: int) -> str:
        return " OR ".join(
            f"{finite_sql(count_column(category, week))} > 0" for category in categories
        )

    weeks_sql = ", ".join(
        f"if({is_active_sql(week)}, {week}, null)" for week in weeks_through(TERM_WEEKS)
    )
    valid_df = feed.filter(has_key(ENROLLMENT_KEY))
    return valid_df.selectExpr(
        *ENROLLMENT_KEY, f"explode(array({weeks_sql})) AS week"
    ).filter("week IS NOT NULL")

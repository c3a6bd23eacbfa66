"""Transformations of the assignment feed in long format: one row per enrollment and week.

The raw feed contains every pull of each week, including exact duplicates. All operators first
deduplicate it to the latest rows, in tasks of bounded size; even a billion copies of a row are merged
map-side. Window functions run afterwards and span only the distinct weeks of one enrollment.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    max_by,
    nvl2,
    struct,
    try_element_at,
    when,
)

from termsight.functions.numbers import (
    final_score,
    finite_sql,
    ratio,
    score_ratio_sql,
    total,
)
from termsight.functions.weeks import TERM_WEEKS, weeks_through
from termsight.keys import (
    ENROLLMENT_KEY,
    ENROLLMENT_BY_ACCOUNT_KEY,
    ENROLLMENT_WEEK_KEY,
    has_key,
)
from termsight.operators.joins import broadcast_if_small
from termsight.operators.partitioning import merge_by_enrollment
from termsight.runtime import stage
from termsight.sources.schemas import ASSIGNMENT_MEASURES

# Maps each running total column to the measure it sums.
RUNNING_TOTALS = {
    "csum_pts": "pts_possible",
    "csum_score": "score",
    "csum_late": "statuslate",
    "csum_miss": "statusmissing",
    "csum_ontime": "statuson_time",
    "csum_assgn": "n_assgn",
}

# Weekly aggregates across an account's courses. {rows} is a placeholder for an optional FILTER clause.
ACCOUNT_WORKLOAD_EXPRS = {
    "all_late": "coalesce(sum(statuslate) {rows}, 0D)",
    "all_miss": "coalesce(sum(statusmissing) {rows}, 0D)",
    "all_mean_curr_score": "nanvl(avg("
    + score_ratio_sql("score", "pts_possible")
    + ") {rows}, null)",
    "all_assignments": "coalesce(sum(n_assgn) {rows}, 0D)",
}

# Maps each end-of-term rate column to the status count used as its numerator.
STATUS_RATES = {
    "fin_miss": "statusmissing",
    "fin_ontime": "statuson_time",
    "fin_late": "statuslate",
}


def clean_pulls(
    assignments: DataFrame, key_cols: list[str] = ENROLLMENT_WEEK_KEY
) -> DataFrame:
    """Drop rows with an incomplete key and replace NaN and infinite measures with null."""
    measures = [f"{finite_sql(name)} AS {name}" for name in ASSIGNMENT_MEASURES]
    return assignments.filter(has_key(key_cols)).selectExpr(
        *ENROLLMENT_WEEK_KEY, *measures, "pulled_at"
    )


def pulls_with_missing_keys(assignments: DataFrame) -> DataFrame:
    """Return rows with an incomplete key, adding a ``reason`` that names the first null key column."""
    reasons = [when(isnull(name), f"missing_{name}") for name in ENROLLMENT_WEEK_KEY]
    return assignments.filter(~has_key(ENROLLMENT_WEEK_KEY)).withColumn(
        "reason", coalesce(*reasons)
    )


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """Return the latest row per enrollment and week. Rows tied on ``pulled_at`` are identical, so ties are harmless."""
    value_cols = [
        name
        for name in pulls.columns
        if name not in {*ENROLLMENT_WEEK_KEY, "pulled_at"}
    ]
    latest_exprs = [expr(f"max_by({name}, pulled_at) AS {name}") for name in value_cols]
    return pulls.groupBy(ENROLLMENT_WEEK_KEY).agg(
        *latest_exprs, F.max("pulled_at").alias("pulled_at")
    )


def current_pulls(pulls: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Apply ``latest_pulls`` to a stored feed of any size, keeping each enrollment's weeks in one partition."""
    return merge_by_enrollment(pulls, latest_pulls, n_tasks)


def assignment_panel(assignments: DataFrame) -> DataFrame:
    """Clean the feed and deduplicate it to the latest row per enrollment and week."""
    return current_pulls(clean_pulls(assignments))


def _zero_point_course_ids(pulls: DataFrame) -> DataFrame:
    """Return the IDs of course sites whose latest rows sum to zero possible points.

    A single scan classifies nearly every site without deduplicating the feed. The latest row for a
    site and week cannot have been superseded, so if it has points and no row is negative, the total
    is positive. If no pull ever had points, the total is zero. Only the remaining sites are summed.
    """
    points = coalesce("pts_possible", lit(0.0))
    candidates = stage(
        pulls.groupBy("course_id", "week")
        .agg(
            F.min(points).alias("least"),
            F.max(points).alias("most"),
            max_by(points, "pulled_at").alias("newest"),
        )
        .groupBy("course_id")
        .agg(
            F.min("least").alias("least"),
            F.max("most").alias("most"),
            F.max("newest").alias("newest"),
        )
        .filter("least < 0 OR newest = 0")
        .selectExpr("course_id", "least < 0 OR most > 0 AS unsettled")
    )
    n_candidates, n_unresolved = candidates.agg(
        count("*"), count_if("unsettled")
    ).first()
    course_ids = candidates.filter("NOT unsettled").select("course_id")
    if n_unresolved:
        unresolved = broadcast_if_small(candidates.filter("unsettled"), n_unresolved)
        latest = latest_pulls(pulls.join(unresolved, "course_id", "left_semi"))
        totals = latest.groupBy("course_id").agg(total("pts_possible").alias("points"))
        course_ids = stage(
            course_ids.union(totals.filter("points = 0").select("course_id"))
        )
    return broadcast_if_small(course_ids, n_candidates)


def graded_pulls(assignments: DataFrame) -> DataFrame:
    """Return valid pulls for course sites that award points. Sites that grade elsewhere carry no progress signal."""
    pulls = clean_pulls(assignments)
    return pulls.join(_zero_point_course_ids(pulls), "course_id", "left_anti")


def zero_point_courses(assignments: DataFrame) -> DataFrame:
    """Return the sites excluded by ``graded_pulls``, with a summary of each site's data."""
    pulls = clean_pulls(assignments)
    return (
        current_pulls(
            pulls.join(_zero_point_course_ids(pulls), "course_id", "left_semi")
        )
        .groupBy("course_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            F.min("yrq").alias("first_yrq"),
            F.max("yrq").alias("last_yrq"),
            total("score").alias("total_score"),
        )
    )


def running_totals(panel: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute running totals per enrollment, along with the weekly and cumulative scores.

    A total is null from its first null input onward, unless ``skip_nulls`` is set to treat nulls as 0.
    """
    window_sql = f"PARTITION BY {', '.join(ENROLLMENT_BY_ACCOUNT_KEY)} ORDER BY week ROWS UNBOUNDED PRECEDING"
    # sum() ignores nulls but propagates NaN, so NaN serves as a sentinel for missing values.
    null_fill = "0D" if skip_nulls else "double('nan')"
    sum_exprs = [
        f"nanvl(sum(coalesce({measure}, {null_fill})) OVER ({window_sql}), null) AS {name}"
        for name, measure in RUNNING_TOTALS.items()
    ]
    totals = panel.selectExpr(
        *ENROLLMENT_WEEK_KEY,
        *sum_exprs,
        f"{score_ratio_sql('score', 'pts_possible')} AS curr_pct_score",
    )
    return totals.selectExpr(
        "*", f"{score_ratio_sql('csum_score', 'csum_pts')} AS csum_pct_score"
    )


def student_week_load(panel: DataFrame) -> DataFrame:
    """Aggregate each account's weekly workload across all its courses."""
    names = ["all_late", "all_miss", "all_assignments", "all_mean_curr_score"]
    agg_exprs = [
        expr(ACCOUNT_WORKLOAD_EXPRS[name].format(rows="")).alias(name) for name in names
    ]
    return panel.groupBy("yrq", "user_id", "week").agg(
        count("*").alias("n_courses"), *agg_exprs
    )


def course_summary(panel: DataFrame) -> DataFrame:
    """Compute end-of-term totals, final score and status rates per enrollment."""
    totals = panel.groupBy(ENROLLMENT_KEY).agg(
        total("pts_possible").alias("tot_crs_pts"),
        total("n_assgn").alias("tot_crs_assgn"),
        total("score").alias("fin_pts"),
        *[total(status).alias(status) for status in STATUS_RATES.values()],
    )
    return totals.select(
        *ENROLLMENT_KEY,
        "tot_crs_pts",
        "tot_crs_assgn",
        "fin_pts",
        final_score("fin_pts", "tot_crs_pts").alias("fin_pct"),
        *[
            ratio(status, "tot_crs_assgn").alias(rate)
            for rate, status in STATUS_RATES.items()
        ],
        log("tot_crs_pts").alias("log_crs_pts"),
        log("fin_pts").alias("log_fin_pts"),
    )


def build_week_grid(
    assignments: DataFrame,
    weeks: Iterable[int] = weeks_through(TERM_WEEKS),
    fill: float = 0.0,
) -> DataFrame:
    """Return a row per observed enrollment and requested week, setting the measures of missing weeks to ``fill``."""
    grid_weeks = sorted(set(weeks))
    # Rows outside the grid collapse to one null-week row, so their enrollment still appears in the output.
    pulls = clean_pulls(assignments, ENROLLMENT_KEY).withColumn(
        "week", when(col("week").isin(grid_weeks), col("week"))
    )
    map_entry = when(isnotnull("week"), struct("week", struct(*ASSIGNMENT_MEASURES)))
    week_measures = try_element_at("by_week", col("week"))
    return (
        current_pulls(pulls)
        .groupBy(ENROLLMENT_BY_ACCOUNT_KEY)
        .agg(map_from_entries(collect_list(map_entry)).alias("by_week"))
        .withColumn("week", explode(lit(grid_weeks)))
        .select(*ENROLLMENT_WEEK_KEY, week_measures.alias("found"))
        .select(
            *ENROLLMENT_WEEK_KEY,
            isnotnull("found").alias("observed"),
            *[
                nvl2("found", col(f"found.{name}"), lit(fill)).alias(name)
                for name in ASSIGNMENT_MEASURES
            ],
        )
    )

"""Data quality checks for the activity feeds: coverage, duplicates, late arrivals and point-in-time accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    when,
)

from termsight.functions.numbers import score_ratio_sql
from termsight.functions.terms import utc_date
from termsight.functions.weeks import EARLY_WEEKS
from termsight.keys import ENROLLMENT_KEY, ENROLLMENT_WEEK_KEY, has_key
from termsight.operators.joins import union_all
from termsight.operators.scope import Feeds

# A week's data is late if it is first pulled more than this many days after the week's end.
GRACE_DAYS = 7


def feed_coverage(feeds: Feeds) -> DataFrame:
    """Count the enrollments covered by each combination of feeds, per term."""
    flags = [f"in_{name}" for name in feeds.by_name()]
    flagged_keys = union_all(
        feed.selectExpr(*ENROLLMENT_KEY, f"true AS {flag}")
        for flag, feed in zip(flags, feeds.by_name().values())
    )
    return (
        flagged_keys.filter(has_key(ENROLLMENT_KEY))
        .groupBy(ENROLLMENT_KEY)
        .agg(*[expr(f"count({flag}) > 0 AS {flag}") for flag in flags])
        .groupBy("yrq", *flags)
        .agg(
            count("*").alias("n_enrollments"),
            count_distinct("course_id").alias("n_courses"),
        )
        .withColumn(
            "share",
            col("n_enrollments")
            / F.sum("n_enrollments").over(Window.partitionBy("yrq")),
        )
    )


def feed_quality(feeds: Feeds) -> DataFrame:
    """Count null-key rows, exact duplicates and keys with conflicting rows, per feed and term."""
    return union_all(
        _key_quality(
            feed, ENROLLMENT_WEEK_KEY if "week" in feed.columns else ENROLLMENT_KEY
        ).selectExpr(f"'weekly_{name}' AS table_name", "*")
        for name, feed in feeds.by_name().items()
    )


def _key_quality(feed: DataFrame, key: list[str]) -> DataFrame:
    if "pulled_at" in feed.columns:
        value_columns = [
            name for name in feed.columns if name not in {*key, "pulled_at"}
        ]
        conflict_sql = " OR ".join(
            f"min({c}) <> max({c}) OR count({c}) BETWEEN 1 AND count(*) - 1"
            for c in value_columns
        )
    else:
        conflict_sql = "count(*) > 1"
    key_stats = (
        feed.groupBy(feed.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(key)
        .agg(
            F.sum("n_copies").alias("n"),
            count("*").alias("n_versions"),
            expr(conflict_sql).alias("conflicting"),
        )
        .withColumn("keyed", has_key(key))
    )
    return key_stats.groupBy("yrq").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(keyed, 0, n)) AS n_null_key"),
        expr("count_if(keyed) AS n_keys"),
        expr("sum(if(keyed, n - n_versions, 0)) AS n_exact_repeats"),
        expr("count_if(keyed AND conflicting) AS n_conflicting_keys"),
    )


def _week_end_dates(calendar_days: DataFrame) -> DataFrame:
    """Return the last day of each term week. At about 50 rows a year, this is always small enough to broadcast."""
    valid_days = calendar_days.filter(has_key(["yrq", "week", "calendar_date"]))
    return valid_days.groupBy("yrq", "week").agg(
        F.max("calendar_date").alias("week_end")
    )


def late_pulls(
    assignments: DataFrame, calendar_days: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Summarize arrival delays and restatements of assignment rows, per term week."""
    pull_times = (
        assignments.filter(has_key(ENROLLMENT_WEEK_KEY))
        .groupBy(ENROLLMENT_WEEK_KEY)
        .agg(
            F.min("pulled_at").alias("first_pull"),
            F.max("pulled_at").alias("last_pull"),
        )
    )
    return (
        pull_times.join(broadcast(_week_end_dates(calendar_days)), ["yrq", "week"])
        .withColumn("delay", datediff(utc_date("first_pull"), "week_end"))
        .groupBy("yrq", "week")
        .agg(
            count("*").alias("n_keys"),
            count_if(col("delay") > grace_days).alias("n_late"),
            expr("count_if(last_pull > first_pull) AS n_restated"),
            avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def early_scores_as_known(
    pulls: DataFrame, calendar_days: DataFrame, week: int = EARLY_WEEKS
) -> DataFrame:
    """Compare the cumulative score for ``week``, as of the end of the following week, with its final value.

    Takes the output of ``graded_pulls`` and computes both versions in the same two aggregations.
    """
    cutoffs = (
        _week_end_dates(calendar_days).filter(col("week") == week + 1).drop("week")
    )
    # Replace nulls with NaN so that missing values propagate through the sum instead of being skipped.
    timestamped_pulls = (
        pulls.filter(col("week") <= week)
        .join(broadcast(cutoffs), "yrq")
        .select(
            *ENROLLMENT_WEEK_KEY,
            expr("coalesce(score, double('nan')) AS earned"),
            expr("coalesce(pts_possible, double('nan')) AS points"),
            when(utc_date("pulled_at") <= col("week_end"), col("pulled_at")).alias(
                "known_at"
            ),
            col("pulled_at").alias("final_at"),
        )
    )
    versions = ["known", "final"]
    latest_exprs = [
        f"max_by({name}, {v}_at) AS {v}_{name}"
        for v in versions
        for name in ("earned", "points")
    ]
    score_exprs = [
        f"if(bool_or(week = {week} AND {v}_points IS NOT NULL), "
        f"{score_ratio_sql(f'sum({v}_earned)', f'sum({v}_points)')}, null) AS {v}_score"
        for v in versions
    ]
    return (
        timestamped_pulls.groupBy(ENROLLMENT_WEEK_KEY)
        .agg(*map(expr, latest_exprs))
        .groupBy(ENROLLMENT_KEY)
        .agg(*map(expr, score_exprs))
        .filter("final_score IS NOT NULL")
        .withColumn("revised", expr("known_score IS DISTINCT FROM final_score"))
    )

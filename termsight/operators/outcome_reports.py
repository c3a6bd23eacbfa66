"""Label quality checks and adverse-outcome rates by course, term and student history.

Window functions run after aggregating to one row per student and term, or per student, course and term.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from termsight.functions.grades import DEFAULT_POLICY, GradingPolicy
from termsight.functions.numbers import finite_or_null
from termsight.functions.terms import next_regular_term, quarters_between
from termsight.keys import ATTEMPT_KEY, STUDENT_TERM_KEY
from termsight.operators.joins import lookup_join
from termsight.operators.outcomes import label_grades
from termsight.runtime import stage

# Maximum number of a student's courses in one term collected into a single row for pair generation.
COURSES_PER_CHUNK = 64


def _label_counts() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        expr("count_if(y = 1) AS n_adverse"),
        expr("count_if(y = 0) AS n_not_adverse"),
        expr("count_if(y IS NULL) AS n_unknown"),
    ]


def grade_code_audit(
    transcript: DataFrame, policy: GradingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report how each raw grade value is parsed and labelled."""
    return (
        label_grades(transcript.withColumn("raw_grade", col("grade")), policy)
        .groupBy("raw_grade", "numeric_grade")
        .agg(*_label_counts(), count_distinct("student_key").alias("n_students"))
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Find duplicate course records per student and term, and flag those with conflicting labels."""
    return (
        labels.filter("course IS NOT NULL")
        .groupBy(ATTEMPT_KEY)
        .agg(*_label_counts())
        .filter("n_rows > 1")
        .withColumn("contradictory", expr("n_adverse > 0 AND n_not_adverse > 0"))
    )


def prior_outcomes(grades: DataFrame) -> DataFrame:
    """Summarize each student's history as of the start of each term, so it can be used as a feature without leakage."""
    credits = when(
        isnotnull("numeric_grade") & (finite_or_null("course_credits") > 0),
        col("course_credits"),
    )
    term_totals = grades.groupBy(STUDENT_TERM_KEY).agg(
        count("*").alias("courses"),
        expr("count_if(y = 1) AS adverse"),
        F.sum(credits).alias("credits"),
        F.sum(credits * col("numeric_grade")).alias("points"),
    )
    history_window = (
        Window.partitionBy("student_key")
        .orderBy("yrq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return term_totals.select(
        *STUDENT_TERM_KEY,
        count("*").over(history_window).alias("n_terms"),
        zeroifnull(F.sum("courses").over(history_window)).alias("n_courses"),
        zeroifnull(F.sum("adverse").over(history_window)).alias("n_adverse"),
        F.max(expr("if(adverse > 0, yrq, null)"))
        .over(history_window)
        .alias("last_adverse_yrq"),
        try_divide(
            F.sum("points").over(history_window), F.sum("credits").over(history_window)
        ).alias("prior_gpa"),
    )


def adverse_rate_rollup(grades: DataFrame) -> DataFrame:
    """Compute adverse-outcome rates by course, with department and term subtotals and a grand total."""
    rollup_cols = ["yrq", "dept_abbrev", "course_number"]
    grain_expr = """CASE WHEN course_number IS NOT NULL THEN 'course' WHEN dept_abbrev IS NOT NULL THEN 'department'
                    WHEN yrq IS NOT NULL THEN 'term' ELSE 'all' END AS grain"""
    return (
        grades.filter("course IS NOT NULL")
        .rollup(rollup_cols)
        .agg(
            count("*").alias("n_rows"),
            count("y").alias("n_labelled"),
            expr("count_if(y = 1) AS n_adverse"),
            count_distinct("student_key").alias("n_students"),
        )
        .selectExpr(
            grain_expr, "*", "try_divide(n_adverse, n_labelled) AS adverse_rate"
        )
    )


def high_risk_courses(
    attempts: DataFrame, top_n: int = 10, min_attempts: int = 10
) -> DataFrame:
    """Return each term's ``top_n`` courses by adverse rate. Tasks apply the limit locally before the final shuffle."""
    rank_window = Window.partitionBy("yrq").orderBy(
        desc("adverse_rate"), desc("n_attempts"), "course"
    )
    return (
        attempts.groupBy("yrq", "course")
        .agg(count("y").alias("n_attempts"), F.sum("y").alias("n_adverse"))
        .filter(col("n_attempts") >= max(min_attempts, 1))
        .withColumn("adverse_rate", col("n_adverse") / col("n_attempts"))
        .withColumn("risk_rank", row_number().over(rank_window))
        .filter(col("risk_rank") <= top_n)
        .select("yrq", "risk_rank", "course", "n_attempts", "n_adverse", "adverse_rate")
    )


def term_retention(labels: DataFrame) -> DataFrame:
    """Compute the share of students who return in the next regular term, by term and number of adverse courses."""
    student_terms = labels.groupBy(STUDENT_TERM_KEY).agg(
        expr("int(count(DISTINCT if(y = 1, course, null))) AS n_adverse_courses")
    )
    next_term = next_regular_term(col("yrq"))
    has_returned = array_contains(
        collect_list("yrq").over(Window.partitionBy("student_key")), next_term
    )
    counts = stage(
        student_terms.withColumn("returned", has_returned)
        .groupBy("yrq", "n_adverse_courses")
        .agg(count("*").alias("n_students"), count_if("returned").alias("n_returned"))
    )
    observable_counts = counts.filter(next_term <= counts.agg(F.max("yrq")).scalar())
    return observable_counts.withColumn(
        "retention_rate", col("n_returned") / col("n_students")
    )


def course_retakes(attempts: DataFrame) -> DataFrame:
    """Count adverse attempts, retakes and successful retakes per course, with the mean time to retake in quarters."""
    attempt_window = Window.partitionBy("student_key", "course").orderBy("yrq")
    return (
        attempts.withColumns(
            {
                "retake_yrq": lead("yrq").over(attempt_window),
                "retake_y": lead("y").over(attempt_window),
            }
        )
        .filter("y = 1")
        .groupBy("course")
        .agg(
            count("*").alias("n_adverse"),
            count("retake_yrq").alias("n_retaken"),
            expr("count_if(retake_y = 0) AS n_recovered"),
            avg(quarters_between(col("yrq"), col("retake_yrq"))).alias(
                "mean_gap_quarters"
            ),
        )
    )


def course_pair_risk(
    attempts: DataFrame, min_pairs: int = 10, chunk_size: int = COURSES_PER_CHUNK
) -> DataFrame:
    """Report how often one or both outcomes are adverse for each pair of courses taken in the same term."""
    labelled_attempts = stage(
        attempts.filter("y IS NOT NULL").select(*ATTEMPT_KEY, "y")
    )
    # Prune courses with fewer than min_pairs attempts, since none of their pairs can reach the threshold.
    frequent_courses = (
        labelled_attempts.groupBy("course").count().filter(col("count") >= min_pairs)
    )
    return (
        _same_term_attempt_pairs(
            lookup_join(labelled_attempts, frequent_courses, ["course"], "left_semi"),
            chunk_size,
        )
        .groupBy(col("a.course").alias("course_a"), col("b.course").alias("course_b"))
        .agg(
            count("*").alias("n_pairs"),
            F.sum(greatest("a.y", "b.y")).alias("n_any_adverse"),
            F.sum(least("a.y", "b.y")).alias("n_both_adverse"),
        )
        .filter(col("n_pairs") >= min_pairs)
        .withColumn("both_rate", col("n_both_adverse") / col("n_pairs"))
    )


def _same_term_attempt_pairs(attempts: DataFrame, chunk_size: int) -> DataFrame:
    """Generate attempt pairs (``a``, ``b``) per student and term, for map-side aggregation.

    A student's courses in a term are split into chunks, and a realistic course load fits in one. For skewed
    groups, the join key includes both chunk IDs, which spreads the work across the cluster in bounded units.
    """
    student_term_window = Window.partitionBy(STUDENT_TERM_KEY)
    chunks = (
        attempts.withColumns(
            {
                "chunk": floor(
                    (row_number().over(student_term_window.orderBy("course")) - 1)
                    / chunk_size
                ),
                "last_chunk": floor(
                    (count("*").over(student_term_window) - 1) / chunk_size
                ),
            }
        )
        .groupBy(*STUDENT_TERM_KEY, "chunk", "last_chunk")
        .agg(collect_list(struct("course", "y")).alias("courses"))
    )
    left_chunks = chunks.filter("chunk < last_chunk").selectExpr(
        *STUDENT_TERM_KEY,
        "courses AS firsts",
        "chunk AS low",
        "explode(sequence(chunk + 1, last_chunk)) AS high",
    )
    right_chunks = chunks.filter("chunk > 0").selectExpr(
        *STUDENT_TERM_KEY,
        "courses AS seconds",
        "chunk AS high",
        "explode(sequence(0, chunk - 1)) AS low",
    )
    chunk_pairs = left_chunks.join(
        right_chunks.hint("merge"), [*STUDENT_TERM_KEY, "low", "high"]
    ).select("firsts", "seconds")
    return (
        chunk_pairs.union(chunks.select("courses", "courses"))
        .selectExpr("explode(firsts) AS a", "seconds")
        .selectExpr("a", "explode(seconds) AS b")
        .filter("a.course < b.course")
    )

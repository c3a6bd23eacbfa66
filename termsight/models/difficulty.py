"""Estimate course grading difficulty, adjusted for student ability.

A grade is modelled as the overall mean plus a student effect plus a course effect, with a ridge
penalty on both. Student effects have a closed form given the course effects, which leaves a linear
system in the courses alone. It is solved with the conjugate gradient variant of Chronopoulos and
Gear (1989), which needs one pass over the grades per iteration. Vectors stay in a DataFrame with one
row per course; only three aggregates per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from termsight.models.newton import ConvergenceError
from termsight.operators.joins import broadcast_if_small, lookup_join
from termsight.runtime import stage

L2_PENALTY = 5.0
TOLERANCE = 1e-6
MAX_ITERATIONS = 500


def course_difficulty(
    grades: DataFrame, penalty: float = L2_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each course's raw mean grade and ``adjusted_grade``, the expected grade of an average student.

    Every adjusted grade is within ``tolerance`` of the exact solution.
    """
    grade_totals = stage(
        grades.filter("numeric_grade BETWEEN 0 AND 4 AND course IS NOT NULL")
        .groupBy("student_key", "course")
        .agg(count("*").alias("n"), F.sum("numeric_grade").alias("total"))
    )
    n_pairs, global_mean = grade_totals.selectExpr(
        "count(*)", "coalesce(sum(total) / sum(n), 0D)"
    ).first()
    state = stage(_course_equations(grade_totals, global_mean, penalty))
    n_courses = state.count()

    step_size, previous_norm_sq = 1.0, float("inf")
    for _ in range(MAX_ITERATIONS):
        state = stage(
            _with_matrix_vector_product(
                state, grade_totals, penalty, n_courses, n_pairs
            )
        )
        # Each matrix row is diagonally dominant by `margin`, which gives an error bound for every course.
        residual_norm_sq, curvature, error_bound = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(image * residual / diagonal)",
            "max(abs(residual) / margin)",
        ).first()
        if n_courses == 0 or error_bound <= tolerance:
            return state.select(
                "course",
                "n_grades",
                "mean_grade",
                (col("effect") + global_mean).alias("adjusted_grade"),
            )
        momentum = residual_norm_sq / previous_norm_sq
        step_size = residual_norm_sq / (
            curvature - momentum * residual_norm_sq / step_size
        )
        previous_norm_sq = residual_norm_sq
        state = state.withColumns(
            {
                "direction": expr(f"residual / diagonal + {momentum!r}D * direction"),
                "direction_image": expr(f"image + {momentum!r}D * direction_image"),
            }
        ).withColumns(
            {
                "effect": expr(f"effect + {step_size!r}D * direction"),
                "residual": expr(f"residual - {step_size!r}D * direction_image"),
            }
        )
    raise ConvergenceError(f"course effects did not converge in {MAX_ITERATIONS} steps")


def _course_equations(
    grade_totals: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Build the initial solver state, with one equation per course and all course effects set to 0."""
    students = grade_totals.groupBy("student_key").agg(
        ((F.sum("total") - F.sum("n") * global_mean) / (F.sum("n") + penalty)).alias(
            "strength"
        ),
        (penalty / (F.sum("n") + penalty)).alias("shrinkage"),
    )
    return (
        lookup_join(grade_totals, students, ["student_key"])
        .groupBy("course")
        .agg(
            F.sum("n").alias("n_grades"),
            (F.sum("total") / F.sum("n")).alias("mean_grade"),
            (F.sum("n") + penalty).alias("diagonal"),
            (F.sum(col("n") * col("shrinkage")) + penalty).alias("margin"),
            F.sum(col("total") - col("n") * (col("strength") + global_mean)).alias(
                "residual"
            ),
        )
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS direction_image")
    )


def _with_matrix_vector_product(
    state: DataFrame,
    grade_totals: DataFrame,
    penalty: float,
    n_courses: int,
    n_pairs: int,
) -> DataFrame:
    """Set ``image`` to the system matrix times the preconditioned residual, aggregating by student and then by course."""
    preconditioned = broadcast_if_small(
        state.selectExpr("course", "residual / diagonal AS probe"), n_courses
    )
    students = (
        grade_totals.join(preconditioned, "course")
        .groupBy("student_key")
        .agg(expr(f"sum(n * probe) / (sum(n) + {penalty!r}D) AS absorbed"))
    )
    course_adjustments = (
        lookup_join(
            grade_totals, broadcast_if_small(students, n_pairs), ["student_key"]
        )
        .groupBy("course")
        .agg(expr("sum(n * absorbed) AS absorbed"))
    )
    joined = state.join(broadcast_if_small(course_adjustments, n_courses), "course")
    return joined.withColumn("image", expr("residual - absorbed")).drop("absorbed")

"""Tables with one row per student and term, for advisers and for student-level models."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, expr, lit

from termsight.functions.numbers import finite_or_null
from termsight.functions.terms import term_code
from termsight.functions.weeks import EARLY_WEEKS, feature_column, weeks_through
from termsight.keys import ENROLLMENT_KEY, STUDENT_TERM_KEY
from termsight.operators.joins import lookup_join, union_all
from termsight.operators.ordering import with_preceding_weight
from termsight.operators.outcome_reports import prior_outcomes

CENSUS_GROUPS = ["resident", "special_program", "class_level"]


def build_worklist(
    features: DataFrame, scores: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Rank students with new-term features or a registration without activity by descending risk within each term."""
    missing_sql = " + ".join(
        feature_column("missing", week) for week in weeks_through(EARLY_WEEKS)
    )
    signals = union_all(
        [
            features.select(*STUDENT_TERM_KEY, "course").distinct(),
            features.groupBy("student_key", *ENROLLMENT_KEY).agg(
                expr(f"max({missing_sql}) AS missing")
            ),
            gaps.select(*STUDENT_TERM_KEY, "gap"),
            scores.filter("risk_rank = 1").selectExpr(
                *STUDENT_TERM_KEY, "course AS top_course", "risk"
            ),
        ]
    )
    students = signals.groupBy("yrq", "student_key").agg(
        count("course").alias("n_courses"),
        expr("coalesce(sum(missing), 0D) AS n_missing"),
        count("gap").alias("n_gaps"),
        F.max("top_course").alias("top_course"),
        F.max("risk").alias("top_risk"),
    )
    ranked = with_preceding_weight(
        students, ["yrq"], [desc_nulls_last("top_risk"), "student_key"], lit(1)
    )
    return ranked.selectExpr(*students.columns, "weight_before + 1 AS priority")


def with_student_groups(
    cases: DataFrame, census: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add the student's census attributes for the term and ``conditional`` as strings; nulls become ``unknown``."""
    attributes = _group_by_student_term(census).agg(
        *(F.max(name).alias(name) for name in CENSUS_GROUPS)
    )
    enriched = lookup_join(cases, attributes, STUDENT_TERM_KEY, "left")
    enriched = enriched.join(
        profiles.select("student_key", "conditional"), "student_key", "left"
    )
    group_exprs = [
        f"coalesce(string({name}), 'unknown') AS {name}"
        for name in [*CENSUS_GROUPS, "conditional"]
    ]
    return enriched.selectExpr(*cases.columns, *group_exprs)


def student_term_features(
    census: DataFrame,
    profiles: DataFrame,
    grades: DataFrame,
    crosswalk: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Build features as of the early weeks for each student and term in the census, with the worst outcome as ``y``.

    ``activity`` must have one row per enrollment, with ``early_views`` and ``early_missing`` columns.
    """
    student_terms = _group_by_student_term(census).agg(
        F.max("class_level").alias("class_level"),
        F.max(finite_or_null("current_credits")).alias("current_credits"),
        F.max("n_unmet").alias("n_unmet"),
        expr("bool_or(stem_flag <=> 'Y') AS in_stem"),
    )
    # Add a placeholder row for each census term so that terms without a transcript still get prior outcomes.
    history = prior_outcomes(
        union_all([grades, student_terms.select(STUDENT_TERM_KEY)])
    )
    sites = lookup_join(
        crosswalk.select("student_key", *ENROLLMENT_KEY).distinct(),
        activity,
        ENROLLMENT_KEY,
        "left",
    )
    feature_dfs = [
        history.selectExpr(
            *STUDENT_TERM_KEY, "prior_gpa", "n_adverse AS prior_adverse"
        ),
        sites.groupBy(STUDENT_TERM_KEY).agg(
            count("*").alias("n_sites"),
            *(F.sum(name).alias(name) for name in ("early_views", "early_missing")),
        ),
        grades.groupBy(STUDENT_TERM_KEY).agg(F.max("y").alias("y")),
    ]
    result = student_terms.join(
        profiles.select("student_key", "conditional", "hs_math_level"),
        "student_key",
        "left",
    )
    for feature_df in feature_dfs:
        result = result.join(feature_df, STUDENT_TERM_KEY, "left")
    return result.fillna(0, "n_sites")


def _group_by_student_term(census: DataFrame) -> GroupedData:
    return census.groupBy("student_key", term_code("yr", "qtr").alias("yrq"))

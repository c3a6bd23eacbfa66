"""Normalize transcript grades to a common scale and derive the adverse-outcome label ``y``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termsight.functions.grades import DEFAULT_POLICY, GradingPolicy
from termsight.functions.terms import term_code
from termsight.functions.text import course_name, parse_decimal, trim_whitespace
from termsight.keys import ATTEMPT_KEY

COURSE_ATTRIBUTES = [
    "course_credits",
    "course_branch",
    "honor_course",
    "repeat_course",
    "writing",
]

_FLAG_COLUMNS = ["deductible", "honor_course", "incomplete", "repeat_course", "writing"]
_PADDED_TEXT_COLUMNS = ["dept_abbrev", "section_id", "grade"]


def normalize_grades(
    transcript: DataFrame, policy: GradingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the term code and 0-4 numeric grade, convert flags to numbers and trim padded text columns."""
    return transcript.withColumns(
        {
            "yrq": term_code("tran_yr", "tran_qtr"),
            "numeric_grade": policy.numeric_grade(col("grade")),
            "duplicate_indic": parse_decimal(
                trim_whitespace("duplicate_indic"), signs="+-"
            ),
            **{name: col(name).cast("int") for name in _FLAG_COLUMNS},
            **{name: trim_whitespace(name) for name in _PADDED_TEXT_COLUMNS},
        }
    )


def label_grades(
    transcript: DataFrame, policy: GradingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply ``normalize_grades``, then add the label ``y`` and the ``course`` name."""
    return normalize_grades(transcript, policy).withColumns(
        {
            "y": policy.label(col("numeric_grade"), col("grade"), col("incomplete")),
            "course": course_name("dept_abbrev", "course_number"),
        }
    )


def outcome_labels(grades: DataFrame) -> DataFrame:
    """Select the columns needed for training from the output of ``label_grades``."""
    return grades.select("y", "student_key", "course", "yrq", *COURSE_ATTRIBUTES)


def deduplicate_attempts(labels: DataFrame) -> DataFrame:
    """Return one row per student, term and course. An adverse outcome takes precedence among duplicates."""
    agg_exprs = [F.max(name).alias(name) for name in ["y", *COURSE_ATTRIBUTES]]
    return labels.filter("course IS NOT NULL").groupBy(ATTEMPT_KEY).agg(*agg_exprs)

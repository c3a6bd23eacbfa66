"""Jobs that normalize grades, label the cohort's transcript courses and report on the outcomes.

If ``cohort_dir`` is set, the cohort is read from there instead of being resolved from the feeds.
"""

from pyspark.sql import DataFrame, SparkSession

from termsight.functions.grades import ADVERSE_CODES, GRADE_CUTOFF, GradingPolicy
from termsight.operators import outcome_reports, outcomes
from termsight.plans.campus import Campus
from termsight.plans.registry import job


def _load_transcripts(
    spark: SparkSession, data_dir: str, cohort_dir: str | None, **settings
) -> Campus:
    return Campus.of_cohort(
        spark, data_dir, cohort_dir, "transcript_courses", **settings
    )


def _load_attempts(
    spark: SparkSession, data_dir: str, cohort_dir: str | None
) -> DataFrame:
    return outcomes.deduplicate_attempts(
        _load_transcripts(spark, data_dir, cohort_dir).labels
    )


@job
def normalize_grades(
    spark: SparkSession,
    data_dir: str,
    trim_letters: bool = False,
    cohort_dir: str | None = None,
) -> DataFrame:
    """Return the cohort's transcript courses with grades on the 0-4 scale, numeric flags and trimmed strings."""
    transcript = _load_transcripts(spark, data_dir, cohort_dir).transcript
    return outcomes.normalize_grades(
        transcript, GradingPolicy(trim_letters=trim_letters)
    )


@job
def outcome_labels(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = GRADE_CUTOFF,
    adverse_codes: tuple[str, ...] = ADVERSE_CODES,
    cohort_dir: str | None = None,
) -> DataFrame:
    """Label each transcript course of the cohort as adverse (1), not adverse (0) or unknown (null)."""
    return _load_transcripts(
        spark, data_dir, cohort_dir, policy=GradingPolicy(cutoff, adverse_codes)
    ).labels


@job
def grade_code_audit(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Report how each raw grade code is parsed and labelled, and which codes produce an unknown outcome."""
    return outcome_reports.grade_code_audit(
        _load_transcripts(spark, data_dir, cohort_dir).transcript
    )


@job
def label_conflicts(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Find duplicate course records per student and term, which cause join fan-out in the training set."""
    return outcome_reports.label_conflicts(
        outcome_labels(spark, data_dir, cohort_dir=cohort_dir)
    )


@job
def prior_outcomes(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Summarize each student's prior courses, adverse outcomes and GPA as of the start of each term."""
    return outcome_reports.prior_outcomes(
        _load_transcripts(spark, data_dir, cohort_dir).grades
    )


@job
def adverse_rate_rollup(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Roll up adverse-outcome rates by course, department and term, with subtotals and a grand total."""
    return outcome_reports.adverse_rate_rollup(
        _load_transcripts(spark, data_dir, cohort_dir).grades
    )


@job
def high_risk_courses(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    min_attempts: int = 10,
    cohort_dir: str | None = None,
) -> DataFrame:
    """Return the courses with the highest adverse-outcome rates in each term."""
    return outcome_reports.high_risk_courses(
        _load_attempts(spark, data_dir, cohort_dir), top, min_attempts
    )


@job
def term_retention(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Compute the student retention rate into the next regular term, by number of adverse outcomes."""
    return outcome_reports.term_retention(
        outcome_labels(spark, data_dir, cohort_dir=cohort_dir)
    )


@job
def course_retakes(
    spark: SparkSession, data_dir: str, cohort_dir: str | None = None
) -> DataFrame:
    """Report each course's retake rate after an adverse outcome, time to retake and retake results."""
    return outcome_reports.course_retakes(_load_attempts(spark, data_dir, cohort_dir))


@job
def course_pair_risk(
    spark: SparkSession,
    data_dir: str,
    min_pairs: int = 10,
    cohort_dir: str | None = None,
) -> DataFrame:
    """For each pair of courses taken in the same term, report how often one or both have an adverse outcome."""
    return outcome_reports.course_pair_risk(
        _load_attempts(spark, data_dir, cohort_dir), min_pairs
    )

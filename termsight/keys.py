"""Grouping and join keys.

A term is coded as ``yrq`` (year * 10 + quarter). An *enrollment* is one platform account on one
course site in one term. A *student* is a person in the records database, who may have several accounts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ENROLLMENT_KEY = ["yrq", "user_id", "course_id"]
# The same key reordered for windows and joins. Spark sorts fastest when the first column has high cardinality.
ENROLLMENT_BY_ACCOUNT_KEY = ["user_id", "course_id", "yrq"]
ENROLLMENT_WEEK_KEY = [*ENROLLMENT_KEY, "week"]
ACCOUNT_TERM_KEY = ["user_id", "yrq"]
COURSE_TERM_KEY = ["course_id", "yrq"]

STUDENT_TERM_KEY = ["student_key", "yrq"]
STUDENT_QUARTER_KEY = ["student_key", "yr", "qtr"]
ATTEMPT_KEY = ["student_key", "yrq", "course"]

# The enrollment key plus the linked student and transcript course.
CASE = [*ENROLLMENT_KEY, "student_key", "course"]


def has_key(key_columns: list[str]) -> Column:
    """Check that all key columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))

"""Arithmetic with explicit handling of null, infinite and NaN values.

The ``*_sql`` variants return SQL strings. The wide feature tables apply each rule to dozens of columns,
and parsing one SQL expression is much faster than building it through individual Column API calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit

INFINITY = "double('inf')"


def finite_sql(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"if(abs({value}) < {INFINITY}, {value}, null)"


def ratio_sql(numerator: str, denominator: str) -> str:
    return f"nanvl(if({denominator} = 0, {numerator} * {INFINITY}, try_divide({numerator}, {denominator})), null)"


def score_ratio_sql(score: str, points: str) -> str:
    """Build SQL for the fraction of points earned, defaulting to 1 for 0/0 or null (ungraded) inputs."""
    return f"coalesce({ratio_sql(score, points)}, 1D)"


def final_score_sql(score: str, points: str) -> str:
    ratio_expr = ratio_sql(score, points)
    return f"if({ratio_expr} > 1, 1D, {ratio_expr})"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return expr(finite_sql(name))


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null for 0/0 and signed infinity for any other number divided by 0."""
    return expr(ratio_sql(numerator, denominator))


def final_score(score: str, points: str) -> Column:
    """Return the fraction of a term's points earned, capped at 1 even with extra credit. 0/0 is null."""
    return expr(final_score_sql(score, points))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))

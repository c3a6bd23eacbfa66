"""Link students to platform accounts. The two systems share no ID, only logins and names.

A match key is a login or a name (``handle``), tagged with its ``match_method``. One side is always
deduplicated by match key before a join, so common names never cause a many-to-many join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termsight.functions.text import remove_spaces
from termsight.operators.joins import lookup_join

MATCH_KEY = ["handle", "match_method"]

# Students last enrolled before this year are not linked.
EARLIEST_LINKED_YEAR = 2006


def is_provisioned() -> Column:
    """Check whether an account row is active and was created by the student information system (SIS)."""
    return expr("status = 'active' AND created_by_sis")


def eligible_accounts(lms_users: DataFrame, users_in_scope: DataFrame) -> DataFrame:
    """Return ``user_id``, ``login`` and ``name`` for the provisioned account rows that have any activity."""
    in_scope = lookup_join(
        lms_users.filter(is_provisioned()), users_in_scope, ["user_id"], "left_semi"
    )
    return in_scope.select(
        "user_id",
        col("login_id").alias("login"),
        remove_spaces("sortable_name").alias("name"),
    )


def eligible_students(
    students: DataFrame, enrolled_since: int = EARLIEST_LINKED_YEAR
) -> DataFrame:
    """Return ``student_key``, ``login`` and ``name`` for students last enrolled in or after ``enrolled_since``.

    Spaces are removed because the two systems space names differently.
    """
    return students.filter(col("last_yr_enrolled") >= enrolled_since).select(
        "student_key",
        remove_spaces("login").alias("login"),
        remove_spaces("student_name").alias("name"),
    )


def explode_match_keys(df: DataFrame) -> DataFrame:
    """Explode eligible students or accounts to one row per non-empty match key."""
    exploded = df.selectExpr(
        "*", "stack(2, login, 'login', name, 'name') AS (handle, match_method)"
    )
    return exploded.filter("handle <> ''")


def _find_candidate_matches(students: DataFrame, accounts: DataFrame) -> DataFrame:
    min_user_ids = (
        explode_match_keys(accounts)
        .groupBy(MATCH_KEY)
        .agg(F.min("user_id").alias("user_id"))
    )
    return lookup_join(explode_match_keys(students), min_user_ids, MATCH_KEY)


def resolve_identities(students: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each student to the lowest ``user_id`` that matches by login, falling back to a match by name."""
    best_matches = (
        _find_candidate_matches(students, accounts)
        .groupBy("student_key", "login")
        .agg(
            expr("min(if(match_method = 'login', user_id, null)) AS by_login"),
            expr("min(if(match_method = 'name', user_id, null)) AS by_name"),
        )
    )
    return best_matches.selectExpr(
        "student_key",
        "coalesce(by_login, by_name) AS user_id",
        "login",
        "if(by_login IS NULL, 'name', 'login') AS match_method",
    )


def linked_students(students: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each linked ``student_key``, at most twice. Meant for filtering, which needs no account resolution."""
    account_match_keys = explode_match_keys(accounts).select(MATCH_KEY).distinct()
    return lookup_join(
        explode_match_keys(students), account_match_keys, MATCH_KEY, "left_semi"
    ).select("student_key")


def cohort_changes(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Annotate each ``current`` identity with its ``baseline`` account and a change type: added, moved or kept."""
    change_type_sql = "if(previous_user_id IS NULL, 'added', if(previous_user_id = user_id, 'kept', 'moved'))"
    previous = baseline.selectExpr("student_key", "user_id AS previous_user_id")
    return current.join(previous, "student_key", "left").withColumn(
        "change_type", expr(change_type_sql)
    )

"""Audit exact-match identity resolution for shared accounts, unlinked accounts and misspelled names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    get,
    levenshtein,
    lit,
    lower,
    struct,
    when,
)

from termsight.operators.components import connected_components
from termsight.operators.identity import MATCH_KEY, explode_match_keys, is_provisioned
from termsight.operators.joins import lookup_join, union_all, with_group_totals
from termsight.operators.scope import Feeds
from termsight.runtime import stage

# Reasons an account is unlinked, indexed by the number of linking steps it passed.
UNLINKED_REASONS = ["unknown_account", "ineligible", "no_match", "outranked"]

# Maximum number of segments a name is split into for fuzzy matching.
NAME_SEGMENTS = 32


def identity_conflicts(identities: DataFrame) -> DataFrame:
    """Find students linked to the same account and identify its likely owner."""
    with_counts = with_group_totals(
        identities,
        ["user_id"],
        count("*").alias("n_students"),
        expr("count_if(match_method = 'login') AS n_by_login"),
    )
    verdict_expr = """CASE WHEN match_method = 'login' AND n_by_login = 1 THEN 'owner'
                      WHEN match_method = 'name' AND n_by_login >= 1 THEN 'namesake'
                      ELSE 'ambiguous' END AS verdict"""
    return with_counts.filter("n_students > 1").selectExpr(
        "student_key",
        "user_id",
        "match_method",
        "n_students",
        "n_by_login",
        verdict_expr,
    )


def unlinked_accounts(
    feeds: Feeds,
    lms_users: DataFrame,
    students: DataFrame,
    accounts: DataFrame,
    identities: DataFrame,
) -> DataFrame:
    """Return accounts with activity but no linked student, with the failure reason and affected enrollment count."""
    activity = feeds.key_rows().filter("user_id IS NOT NULL").distinct()
    matched = lookup_join(
        explode_match_keys(accounts),
        explode_match_keys(students).select(MATCH_KEY).distinct(),
        MATCH_KEY,
        "left_semi",
    )
    steps_passed = union_all(
        [
            activity.selectExpr(
                "user_id",
                "0 AS steps",
                "int(yrq IS NOT NULL AND course_id IS NOT NULL) AS enrolled",
            ),
            lms_users.select(
                "user_id", when(is_provisioned(), 2).otherwise(1).alias("steps")
            ),
            matched.selectExpr("user_id", "3 AS steps"),
            identities.selectExpr("user_id", "4 AS steps"),
        ]
    )
    return (
        steps_passed.groupBy("user_id")
        .agg(
            get(lit(UNLINKED_REASONS), F.max("steps")).alias("reason"),
            F.sum("enrolled").alias("n_enrollments"),
        )
        .filter("reason IS NOT NULL AND n_enrollments IS NOT NULL")
    )


def identity_clusters(students: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cluster students and accounts that are transitively connected by shared logins or names.

    Each record with a matched key gets an edge to that key's *hub*, its lowest ``student_key``. This needs
    one edge per record instead of one per pair. Only records with edges to different hubs connect
    hubs, so unambiguous links are excluded from the connected components computation.
    """
    match_keys = explode_match_keys(union_all([students, accounts])).select(
        *MATCH_KEY, "student_key", "user_id"
    )
    hubs = (
        match_keys.groupBy(MATCH_KEY)
        .agg(F.min("student_key").alias("hub"), count("user_id").alias("n_accounts"))
        .filter("hub IS NOT NULL AND n_accounts > 0")
    )
    edges = stage(
        lookup_join(match_keys, hubs, MATCH_KEY).selectExpr(
            "coalesce(student_key, user_id) AS person",
            "student_key IS NOT NULL AS is_student",
            "hub",
        )
    )
    people = edges.groupBy("person", "is_student").agg(
        F.min("hub").alias("node"), F.max("hub").alias("last_hub")
    )
    hub_edges = lookup_join(
        edges, people.filter("node <> last_hub"), ["person", "is_student"]
    )
    components = connected_components(
        hub_edges.filter("node <> hub").selectExpr("node AS a", "hub AS b").distinct()
    )
    members = lookup_join(people, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = with_group_totals(
        stage(members),
        ["component"],
        expr("min(if(is_student, person, null)) AS cluster_id"),
        expr("count_if(is_student) AS n_students"),
        expr("count_if(NOT is_student) AS n_accounts"),
    )
    return clusters.filter("is_student").selectExpr(
        "person AS student_key", "cluster_id", "n_students", "n_accounts"
    )


def near_name_matches(
    students: DataFrame, accounts: DataFrame, identities: DataFrame
) -> DataFrame:
    """Match each unlinked student by name to the closest unlinked account within edit distance 1, ignoring case."""
    student_names = _unlinked_names(students, identities, "student_key")
    account_names = _collapse_same_name_accounts(
        _unlinked_names(accounts, identities, "user_id").distinct()
    )
    # Stage both sides as one table so that they share the identity resolution work.
    unlinked = stage(union_all([student_names, account_names]))
    student_names = unlinked.filter("student_key IS NOT NULL").select(
        student_names.columns
    )
    account_names = unlinked.filter("user_id IS NOT NULL").select(account_names.columns)
    pairs = _names_within_one_edit(
        student_names.select("name").distinct(), account_names.select("name").distinct()
    )
    best_matches = (
        pairs.join(account_names.withColumnRenamed("name", "other_name"), "other_name")
        .groupBy("name", "user_id", "n_accounts")
        .agg(F.min("distance").alias("distance"))
        .groupBy("name")
        .agg(
            F.min(struct("distance", "user_id")).alias("closest"),
            F.sum("n_accounts").alias("n_candidates"),
        )
    )
    return lookup_join(student_names, best_matches, ["name"]).select(
        "student_key", "closest.user_id", "closest.distance", "n_candidates"
    )


def _unlinked_names(df: DataFrame, identities: DataFrame, key: str) -> DataFrame:
    return (
        df.filter("name <> ''")
        .join(identities, key, "left_anti")
        .select(key, lower("name").alias("name"))
    )


def _collapse_same_name_accounts(account_names: DataFrame) -> DataFrame:
    """Aggregate accounts with the same name to their lowest ``user_id`` and a count.

    An account with multiple names is kept separate, so that it is counted once however many of them match.
    """
    return (
        with_group_totals(account_names, ["user_id"], count("*").alias("n_names"))
        .groupBy("name", expr("if(n_names > 1, user_id, null) AS kept_apart"))
        .agg(F.min("user_id").alias("user_id"), count("*").alias("n_accounts"))
        .drop("kept_apart")
    )


def _names_within_one_edit(names: DataFrame, other_names: DataFrame) -> DataFrame:
    # Hint a sort-merge join to prevent a broadcast: Spark's size estimate ignores the dozens of keys per name.
    other_keys = _with_blocking_keys(other_names).withColumnRenamed(
        "name", "other_name"
    )
    return (
        _with_blocking_keys(names)
        .join(other_keys.hint("merge"), "gap_key")
        .select(
            "name", "other_name", levenshtein("name", "other_name", 1).alias("distance")
        )
        .filter("distance >= 0")
        .distinct()
    )


def _with_blocking_keys(names: DataFrame) -> DataFrame:
    """Generate one blocking key per name segment by hashing the text before and after that segment.

    Two names at edit distance 1 differ in only one segment of the longer name, so they share a key if
    each is segmented for both its own length and its length plus one. Segments are single characters
    except in very long names, so a shared surname alone does not produce a candidate pair.
    """
    return (
        names.selectExpr(
            "name", "explode(array(length(name), length(name) + 1)) AS span"
        )
        .selectExpr("*", f"int(ceil(span / {NAME_SEGMENTS})) AS width")
        .selectExpr("*", "explode(sequence(0, span - 1, width)) AS start")
        .selectExpr(
            "name",
            "xxhash64(span, start, left(name, start), right(name, span - start - width)) AS gap_key",
        )
    )

"""Tests for section code parsing, identity resolution and their audits. All names and logins are synthetic."""

import random

import pytest

from termsight.operators import identity, identity_audit
from termsight.operators.enrollments import enrollment_rejects, parse_enrollments
from tests.rows import collect_by_key, make_feeds, table

SECTION_CODES = [
    "2020-winter-MATH-124-AB",
    "2019,autumn,CHEM,142/A",
    "2019.autumn.B BIO.180.C",
    "2020-winter-MATH-124",
    "2020-winter-A/B-101-C",
    "2020-Winter-MATH-124-A",
    "course_77",
    "2020-spring-MATH-124-A",
    None,
]


@pytest.fixture(scope="module")
def export(spark):
    enrollments = [
        (user_id, code, "ta" if user_id else "student")
        for user_id, code in enumerate(SECTION_CODES)
    ]
    course_fields = {"course_id": 1, "section_id": 1, "course_code": "x"}
    enrollments = table(
        spark,
        "lms_enrollments",
        "user_id section_code role",
        enrollments,
        **course_fields,
    )
    return enrollments, make_feeds(spark, [(20194, 0, 1), (20201, 0, 1)])


def test_section_codes_are_split_at_every_separator(export):
    assert collect_by_key(
        parse_enrollments(*export), "user_id", "yrq course section2"
    ) == {
        0: (20201, "MATH_124", "AB"),
        1: (20194, "CHEM_142", "A"),
        2: (20194, "B BIO_180", "C"),
        3: (20201, "MATH_124", ""),
        4: (20201, "A_B", "101"),
    }


def test_rejected_enrollments_report_first_applicable_reason(export):
    assert collect_by_key(enrollment_rejects(*export), "user_id", "reason") == {
        5: "unreadable_term",
        6: "placeholder_code",
        7: "term_not_in_scope",
        8: "missing_value",
    }


def test_enrollments_can_be_filtered_by_role(export):
    assert [
        row.user_id for row in parse_enrollments(*export, role="student").collect()
    ] == [0]


def test_identity_resolution_prefers_login_over_name_then_lowest_user_id(spark):
    students_df = table(
        spark,
        "students",
        "student_key login student_name last_yr_enrolled",
        [
            (1, "ann  ", "Lee,Ann", 2020),
            (2, "bo", "Ray,Bo", 2020),
            (3, "cy", "Fox,Cy", 2020),
            (4, "bo2", "Ray,Bo", 2020),
            (5, "di", "Orr,Di", 2005),
            (6, "ed", "Poe,Ed", 2020),
            (7, " ", None, 2020),
        ],
    )
    accounts = [
        (11, "ann", "Lee, A", "active"),
        (10, "x", "Lee, Ann", "active"),
        (20, "old", "Ray, Bo", "active"),
        (31, "cy", "Fox, Cy", "active"),
        (30, "cy", "Fox, Cy", "active"),
        (50, "di", "Orr, Di", "active"),
        (60, "ed", "Poe, Ed", "deleted"),
        (70, "", None, "active"),
    ]
    users_df = table(
        spark,
        "lms_users",
        "user_id login_id sortable_name status",
        accounts,
        created_by_sis=True,
    )
    eligible_dfs = identity.eligible_students(students_df), identity.eligible_accounts(
        users_df, users_df.select("user_id")
    )
    assert collect_by_key(
        identity.resolve_identities(*eligible_dfs),
        "student_key",
        "user_id match_method",
    ) == {
        1: (11, "login"),
        2: (20, "name"),
        3: (30, "login"),
        4: (20, "name"),
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_fuzzy_name_matches_equal_brute_force_results(spark, like_a_cluster):
    rng, alphabet = random.Random(1), "abé𝒳"

    def mutate_name(name: str) -> str:
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.choice([0, len(name) - 1, len(name), rng.randrange(len(name))])
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
                or "a"
            )
        return rng.choice([name, name.upper()])

    base_names = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 5, 31, 32, 33, 64, 65, 97)
    ]
    students = [(key, None, mutate_name(rng.choice(base_names))) for key in range(60)]
    accounts = [
        (rng.randrange(50), None, mutate_name(rng.choice(base_names)))
        for _ in range(80)
    ]
    expected = {}
    for key, _, name in students:
        candidates = [
            (d, user_id)
            for user_id, _, account_name in accounts
            if (d := edit_distance(name.lower(), account_name.lower())) <= 1
        ]
        if candidates:
            expected[key] = (
                *min(candidates),
                len({user_id for _, user_id in candidates}),
            )

    actual_df = identity_audit.near_name_matches(
        spark.createDataFrame(
            students, "student_key bigint, login string, name string"
        ),
        spark.createDataFrame(accounts, "user_id bigint, login string, name string"),
        spark.createDataFrame([], "student_key bigint, user_id bigint"),
    )
    assert len(expected) > 20
    assert (
        collect_by_key(actual_df, "student_key", "distance user_id n_candidates")
        == expected
    )


def test_identity_clusters_link_transitively_and_keep_id_namespaces_separate(
    spark, like_a_cluster
):
    students = [(i, f"login{i}", f"name{i}") for i in range(40)] + [
        (100, "solo", "twin"),
        (101, None, "twin"),
    ]
    accounts = [(100 + i, f"login{i}", f"name{i + 1}") for i in range(40)] + [
        (0, "solo", None)
    ]
    clusters_df = identity_audit.identity_clusters(
        spark.createDataFrame(
            students, "student_key bigint, login string, name string"
        ),
        spark.createDataFrame(accounts, "user_id bigint, login string, name string"),
    )
    expected = dict.fromkeys(range(40), (0, 40, 40)) | {100: (100, 1, 1)}
    assert (
        collect_by_key(clusters_df, "student_key", "cluster_id n_students n_accounts")
        == expected
    )

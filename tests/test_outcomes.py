"""Tests for grade parsing, outcome labels and the training set built from them."""

import random
from collections import Counter
from itertools import combinations

import pytest

from termsight.functions.grades import GradingPolicy
from termsight.operators.outcome_reports import course_pair_risk
from termsight.operators.outcomes import label_grades
from termsight.plans.training import training_set
from tests.rows import collect_by_key, table

# Raw grade and incomplete flag, then the expected numeric grade and label.
GRADES = [
    ("A", False, 4.0, 0),
    ("B-", False, 2.8, 0),
    ("C+", False, 2.4, 1),
    ("D-", False, 0.8, 1),
    ("25", False, 2.5, 1),
    ("26", False, 2.6, 0),
    ("W3", False, None, 1),
    ("W ", False, None, 1),
    ("A ", False, None, None),
    ("A+", False, None, None),
    ("CR", False, None, None),
    ("3D", False, None, None),
    ("3.7", False, pytest.approx(0.37), 1),
    ("A", True, 4.0, 1),
    ("A", None, 4.0, None),
    (None, False, None, None),
]


def test_grades_are_parsed_and_labelled(spark):
    rows = [(i, grade, incomplete) for i, (grade, incomplete, *_) in enumerate(GRADES)]
    labelled_df = label_grades(
        table(spark, "transcript_courses", "index1 grade incomplete", rows)
    )
    assert collect_by_key(labelled_df, "index1", "numeric_grade y") == {
        i: case[2:] for i, case in enumerate(GRADES)
    }


def test_custom_grading_policy_changes_labels(spark):
    transcript_df = table(
        spark,
        "transcript_courses",
        "grade",
        [("A ",), ("C+",), ("W",), ("CR",)],
        incomplete=False,
    )
    policy = GradingPolicy(cutoff=2.0, adverse_codes=("CR",), trim_letters=True)
    assert collect_by_key(label_grades(transcript_df, policy), "grade", "y") == {
        "A": 0,
        "C+": 0,
        "W": None,
        "CR": 1,
    }


def test_course_pairs_are_counted_once_when_schedule_exceeds_chunk_size(
    spark, like_a_cluster
):
    rng = random.Random(2)
    catalogue = [f"C_{number}" for number in range(20)]
    schedules = [rng.sample(catalogue, size) for size in (1, 3, 4, 7, 20, 20)]
    rows = [
        (student, 20241, course, 1)
        for student, courses in enumerate(schedules)
        for course in courses
    ]
    attempts_df = spark.createDataFrame(
        rows, "student_key bigint, yrq int, course string, y int"
    )
    expected = Counter(
        pair for courses in schedules for pair in combinations(sorted(courses), 2)
    )
    assert (
        collect_by_key(
            course_pair_risk(attempts_df, min_pairs=1, chunk_size=3),
            "course_a course_b",
            "n_pairs",
        )
        == expected
    )

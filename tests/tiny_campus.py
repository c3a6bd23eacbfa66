"""Synthetic campus dataset, small enough to calculate every job's expected output by hand.

Ann (student 1) has LMS accounts 10 and 11, and gets account 5 in the new term. Bo (2) has account 20, which also
matches student 3, who has the same name. Cy (4) is first active in the new term, with account 40. MATH 101 is LMS
course 7 in winter and 8 in spring, and ART 100 is course 9, which has no points possible. The new term is summer,
with BIO 200 as course 12.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termsight.sources.schemas import SCHEMAS, to_ddl

WINTER, SPRING, SUMMER = 20241, 20242, 20243


def noon_on_day(day_of_year: int) -> datetime:
    """Return noon UTC on the given day of 2024, where day 1 is January 1."""
    return datetime(2024, 1, 1, 12, tzinfo=UTC) + timedelta(day_of_year - 1)


def _rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def _make_records(record_type: str, columns: str, *rows: tuple) -> list[dict]:
    return _rows(columns, *rows, record_type=record_type, yr=2024)


_NEW_ASSIGNMENTS = """yrq,user_id,course_id,week,pts_possible,score,statusmissing
20241,20,7,3,10,9,0
20241,20,7,1,10,NA,0
20243,40,12,1,10,0,2
20243,40,12
"""

TABLES = {
    "weekly_assignments": _rows(
        "yrq user_id course_id week pts_possible score n_assgn statuslate statusmissing statuson_time pulled_at",
        *[(WINTER, 10, 7, 1, 10, 10, 2, 0, 0, 2, noon_on_day(8))] * 2,
        (WINTER, 10, 7, 3, 10, 6, 2, 2, 0, 0, noon_on_day(31)),
        (WINTER, 10, 7, 3, 10, 0, 2, 0, 2, 0, noon_on_day(22)),
        (WINTER, 20, 7, 1, 10, 4, 2, 0, 1, 1, noon_on_day(18)),
        (WINTER, 20, 7, 3, 10, 0, 2, 0, 2, 0, noon_on_day(22)),
        (SPRING, 20, 8, 5, 10, 10, 2, 0, 0, 2, noon_on_day(120)),
        (WINTER, 10, 9, 1, 0, 2, 1, 0, 1, 0, noon_on_day(8)),
        (WINTER, 99, None, 1, 10, 10, 2, 0, 0, 2, noon_on_day(8)),
    ),
    "weekly_page_views": _rows(
        "yrq user_id course_id views_week_1 views_week_2 views_week_3 views_week_12",
        (WINTER, 10, 7, 20, 20, 30, 1),
        (WINTER, 10, 7, 20, 5),
        (WINTER, 20, 7, 10, 10, 2),
        (WINTER, 10, 9),
        (SPRING, 20, 8, 0, 0, 4),
        (None, 31, 7, 9),
    ),
    "weekly_url_counts": _rows(
        "yrq user_id course_id files_week_1 quiz_week_2",
        (WINTER, 10, 7, 3, 1),
        (WINTER, 11, 7, 1),
        (20234, 30, 6, 2),
    ),
    "feed_files": _rows(
        "file_path modified_at file_text",
        ("data-new-preds/assignments.csv", noon_on_day(22), _NEW_ASSIGNMENTS),
        (
            "data-new-preds/page-views.csv",
            noon_on_day(200),
            "yrq,user_id,course_id,views_week_1\n20243,5,12,6\n20243,40,12,0",
        ),
        ("data-new-preds/roster.csv", noon_on_day(200), "é"),
        ("archive/assignments.csv", noon_on_day(300), _NEW_ASSIGNMENTS),
    ),
    "lms_users": _rows(
        "user_id login_id sortable_name status",
        *[(user_id, "ann", "Lee, Ann") for user_id in (5, 10, 11)],
        (20, "bo", "Kim, Bo"),
        (30, "tutor", "Roe, Di"),
        (31, "bo", "Kim, Bo", "deleted"),
        (40, "cy", "Ng, Cy"),
        status="active",
        created_by_sis=True,
    ),
    "lms_enrollments": _rows(
        "course_id user_id section_id section_code role",
        *[(7, user_id, 1, "2024-winter-MATH-101-A") for user_id in (10, 11, 20, 50)],
        (7, 10, 2, "2024-winter-MATH-101-AB"),
        (7, 30, 1, "2024-winter-MATH-101-A", "teacher"),
        (9, 10, 3, "2024.winter.ART.100.A"),
        (8, 20, 4, "2024-spring-MATH-101-A"),
        (77, 20, 6, "2024-winter-ART-100-B"),
        *[(12, user_id, 5, "2024-summer-BIO-200-A") for user_id in (5, 40)],
        role="student",
        course_code="site",
    ),
    "students": _rows(
        "student_key student_no warehouse_key login student_name s1_high_act entry",
        (1, 101, 201, "ann ", "Lee,Ann", 0, {"conditional": True, "hs_math_level": 3}),
        (2, 102, 202, "bo", "Kim,Bo", 25),
        (3, 103, None, None, "Kim,Bo", None, {}),
        (4, 104, 204, "cy", "Ng,Cy", 30, {"conditional": False}),
        last_yr_enrolled=2024,
    ),
    "transcript_courses": _rows(
        "student_key tran_qtr index1 dept_abbrev course_number course_credits grade",
        (1, 1, 1, "MATH ", 101, 5, "A"),
        (1, 1, 2, "ART", 100, 2, "CR"),
        (2, 1, 1, "MATH", 101, 5, "20"),
        (2, 1, 2, "MATH", 101, 5, "30"),
        (2, 1, 3, "ART", 100, 2, "W "),
        (2, 2, 1, "MATH", 101, 5, "A"),
        (4, 1, 1, "MATH", 101, 5, "E"),
        tran_yr=2024,
        incomplete=False,
    ),
    "term_records": [
        *_make_records(
            "census",
            "student_key student_no qtr proc_ind class_level current_credits yr",
            (1, 101, 1, 1, 1, 12),
            (1, 101, 1, 2, 1, 15),
            (1, 101, 2, 2, 2, 9),
            (1, 101, 4, 2, 1, 5, 2023),
            (2, 102, 1, 2, 2, 10),
            (2, 102, 2, 1, 2, 5),
            (4, 104, 1, 2, 1, 5),
        ),
        *_make_records(
            "census_program",
            "student_no qtr proc_ind index1 major_abbr cip_code",
            (101, 1, 1, 1, "MATH", 27),
            (101, 1, 2, 1, "MATH", 27),
            (101, 1, 2, 2, "ART", 50),
            (102, 1, 2, 0, "ART ", 50),
            (102, 1, 2, 1, "BIO", 99),
        ),
        *_make_records("unmet_request", "student_key qtr", (1, 1), (1, 1)),
        *_make_records(
            "registration",
            "student_key qtr class_level",
            (1, 3, 2),
            (1, 3, 2),
            (2, 4, 3),
            (4, 3, 1),
        ),
        *_make_records(
            "registration_course",
            "student_key qtr crs_curric_abbr crs_number request_status",
            (1, 3, "BIO ", 200, None),
            (1, 3, "ART", 100, "A"),
            (1, 4, "ART", 200, "A"),
            (2, 3, "BIO", 200, "D "),
            (4, 3, "BIO", 200, "A"),
        ),
        *_make_records(
            "transcript",
            "student_key qtr add_to_cum qtr_grade_points qtr_graded_attmp",
            *[(1, 1, True, 20, 5)] * 2,
            (2, 1, True, 25, 10),
            (2, 2, True, 20, 5),
            (3, 1, False, 0, 0),
        ),
        *_make_records(
            "major",
            "student_key qtr index1 major_abbr",
            (1, 1, 1, "MATH"),
            (1, 1, 2, "ART"),
            (1, 1, 4, "BIO"),
            (1, 2, 1, "LAW"),
            *[(2, 1, 1, "ART ")] * 2,
            (2, 2, 1, "BIO"),
        ),
    ],
    "program_facts": _rows(
        "warehouse_key date_key cum_gpa curr_qtr_credits full_time_ind",
        *[(201, 2, None, 15, "Y")] * 2,
        (201, 6, 4.0, 9, "N"),
        (202, 6, 3.0, 12, "Y"),
        (202, 1, None, 10, "N"),
        (202, -1),
        (204, 2),
        major_key=1,
    ),
    "calendar_days": _rows(
        "date_key calendar_date yrq week fiscal_yr qtr_key census_day_ind current_term_ind",
        (1, noon_on_day(7).date(), WINTER, 1, 2024, 1),
        (2, noon_on_day(21).date(), WINTER, 3, 2024, 1, "Y"),
        (3, noon_on_day(28).date(), WINTER, 4, 2024, 1),
        (4, noon_on_day(85).date(), WINTER, None, 2024, 1),
        (5, noon_on_day(86).date(), WINTER, None, 2024, 1),
        (6, noon_on_day(92).date(), SPRING, 1, 2024, 2, "Y"),
        (7, noon_on_day(93).date(), SPRING, 1, 2025, 2),
        (8, noon_on_day(190).date(), SUMMER, 1, 2025, 3, "N", "Y"),
        (9, noon_on_day(191).date(), SUMMER, 1, 2025, 3, "N", "Y"),
        (10, noon_on_day(1).date()),
        census_day_ind="N",
        current_term_ind="N",
    ),
    "program_codes": _rows(
        "cip_code academic_year stem_flag",
        (27, 2020, "N"),
        (27, 2023, "Y"),
        (50, 2020, "Y"),
        (50, 2023, None),
    ),
    "student_master": _rows("student_key login", (1, "ann "), (2, "bo"), (3, None)),
    "student_entries": _rows(
        "student_key conditional", (1, True), (1, True), (3, None), (4, False)
    ),
    "warehouse_students": _rows(
        "warehouse_key student_key", (211, 1), (201, 1), (202, 2), (204, 4), (205, None)
    ),
}


def write_tiny_campus(output_dir: Path) -> str:
    """Write each table as Parquet and return the directory path. Parsing the DDL requires an active SparkSession."""
    for table_name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table_name])))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)

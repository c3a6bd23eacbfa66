"""Builds a copy of the sample tables with many more data quality issues. All injected corruption is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termsight.sources.schemas import SCHEMAS

NON_NULL_COLUMNS = {
    "weekly_assignments": {"pulled_at"},
    "feed_files": {"file_path", "modified_at", "file_text"},
    "lms_users": {"user_id"},
    "students": {"student_key"},
    "transcript_courses": {"student_key", "tran_yr", "tran_qtr", "index1"},
    "term_records": {"record_type", "yr", "qtr"},
    "program_facts": {"warehouse_key", "date_key"},
    "calendar_days": {"date_key"},
    "program_codes": {"cip_code", "academic_year"},
    "student_master": {"student_key"},
    "student_entries": {"student_key"},
    "warehouse_students": {"warehouse_key"},
}
TABLES_WITHOUT_DUPLICATES = {
    "feed_files",
    "students",
    "calendar_days",
    "program_codes",
    "student_master",
    "warehouse_students",
}

EDGE_CASE_STRINGS = {
    "grade": [
        "+30",
        "-5",
        ".5",
        "25.",
        "1e1",
        "NaN",
        "٣٧",
        "\r\nW\n",
        "A\t",
        "99",
        ".",
    ],
    "section_code": [
        "",
        "2024",
        "2024-winter",
        "２０２４-winter-A-1-B",
        "2024\n-winter-A-1",
        "2024/spring/A_B/1/C/D/E",
    ],
    "login": ["", "   "],
    "login_id": ["", " "],
    "student_name": ["", "Same,Name"],
    "sortable_name": [" ", "Same, Name", "same, näme"],
    "major_abbr": ["", "\t", "Ärt"],
    "request_status": ["D\t", "d"],
}
EDGE_CASE_NUMBERS = [nan, inf, -inf, 0.0, -2.0]

_ASSIGNMENT_HEADER = "yrq,user_id,course_id,week,pts_possible,score"
EDGE_CASE_FILES = {
    "assignments-quoting.csv": f"""{_ASSIGNMENT_HEADER}
20252,1,2,1,"1,250","about -.5 or ""6"" pts"
20252,1,2,1,10,20
20252,1,2,2,"10,5
20252,1,2,3,1"0,5
20252,1,2,4,"10"x,5
" 20252 ","1",002,5,"",1.2.3
20252,1,2,-1,10,5
20252,1,2,2147483648,10,5
20252,9223372036854775807,2,1,10,5
20252,9223372036854775808,2,1,10,5
20252,1.0,2,1,10,5
20252,\t1,2,1,10,5
\x20
20252,1,2,6,10,5\r""",
    "assignments-blank-start.csv": f"\n\r\n{_ASSIGNMENT_HEADER}\r\n\r\n20252,3,2,1,10,5\r\n",
    "assignments-long.csv": f'{_ASSIGNMENT_HEADER}\n20252,4,2,1,10,"{'""x' * 50_000}7"\n{'"a",' * 50_000}\n',
    "assignments-broken-header.csv": f'"{_ASSIGNMENT_HEADER}\n20252,5,2,1,10,5\n',
    "assignments-only-breaks.csv": "\n\n\r\n",
    "assignments-only-header.csv": _ASSIGNMENT_HEADER,
    "page-views-names.csv": "views_week_1, yrq ,user_id,course_id,views_week_1,views_week_02,views_week_13,"
    '"a""b_week_12",user_id\n3,20252,1,2,99,99,99,"4",x\n"1,250",20252,6,2,,,,3D,x\n-1.,20252,7,2,,,,+1,x',
    "page-views-no-counts.csv": "yrq,user_id,course_id\n20253,8,2\n20253,9,2\r",
    "partic-urls-with-week.csv": "yrq,user_id,course_id,week,score,files_week_2\n20252,1,2,7,5,8\n20252,10,2,x,5,NA\n",
}


def write_messy_copy(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [_corrupt_row(row, name, rng) for row in table.to_pylist()]
        if name == "weekly_assignments":
            rows = _deduplicate_pulls(
                rows + _make_edge_case_pulls(table.to_pylist(), rng)
            )
        if name == "student_entries":
            rows = list({row["student_key"]: row for row in rows}.values())
        if name == "feed_files":
            modified_at = datetime(2025, 4, 30, tzinfo=UTC)
            rows += [
                {
                    "file_path": f"data-new-preds/{path}",
                    "modified_at": modified_at,
                    "file_text": text,
                }
                for path, text in EDGE_CASE_FILES.items()
            ]
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _corrupt_row(row: dict, table_name: str, rng: random.Random) -> dict:
    for column, data_type in SCHEMAS[table_name].items():
        if column not in NON_NULL_COLUMNS.get(table_name, ()) and rng.random() < (
            0.1 if column in EDGE_CASE_STRINGS else 0.03
        ):
            row[column] = rng.choice(
                [
                    None,
                    *(
                        EDGE_CASE_NUMBERS
                        if data_type == "double"
                        else EDGE_CASE_STRINGS.get(column, [])
                    ),
                ]
            )
    return row


def _make_edge_case_pulls(rows: list[dict], rng: random.Random) -> list[dict]:
    """Build rows for assignments due before the term, and courses whose points sum to zero or change between pulls.

    The changes cover points that are withdrawn (set to null) and points that are added by a regrade.
    """
    pre_term_rows = [
        row | {"week": rng.choice([0, -1, -2])} for row in rng.sample(rows, 200)
    ]
    course_cases = [
        (1, 1, 0, 5.0),
        (1, 2, 0, -5.0),
        (2, 1, 0, 5.0),
        (2, 1, 1, None),
        (3, 1, 0, 0.0),
        (3, 1, 1, 5.0),
    ]
    base_row = next(row for row in rows if None not in row.values())
    return pre_term_rows + [
        base_row
        | {
            "course_id": course_id,
            "week": week,
            "pulled_at": base_row["pulled_at"] + timedelta(day_offset),
            "pts_possible": pts,
        }
        for course_id, week, day_offset, pts in course_cases
    ]


def _deduplicate_pulls(rows: list[dict]) -> list[dict]:
    key_columns = ["yrq", "user_id", "course_id", "week", "pulled_at"]
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )

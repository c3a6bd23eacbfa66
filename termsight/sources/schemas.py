"""Input table schemas, and schema validation that resolves columns by name."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from termsight.functions.weeks import (
    TERM_WEEKS,
    count_categories,
    count_column,
    split_count_column,
    weeks_through,
)
from termsight.keys import STUDENT_QUARTER_KEY

Schema = Mapping[str, str]

ASSIGNMENT_MEASURES = [
    "pts_possible",
    "score",
    "n_assgn",
    "statusfloating",
    "statuslate",
    "statusmissing",
    "statuson_time",
]
# Default categories for a URL feed that has no category columns.
URL_CATEGORIES = ("files", "quiz")
TEST_SCORES = [
    "s1_high_satv",
    "s1_high_satm",
    "s1_high_satrw",
    "s1_high_satmth",
    "s1_high_act",
    "s1_high_acte",
    "s1_high_actm",
    "s1_high_actr",
    "s1_high_actsr",
]

# For each declared type, the narrower types that can be upcast to it losslessly.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


def _weekly_count_schema(*categories: str) -> dict[str, str]:
    return {
        count_column(category, week): "double"
        for category in categories
        for week in weeks_through(TERM_WEEKS)
    }


_ENROLLMENT_FIELDS = _columns("yrq int, user_id bigint, course_id bigint")

ENTRY_FIELDS = _columns("""
    first_yr_regis int, first_qtr_regis int, conditional boolean, provisional boolean,
    hs_for_lang_yrs int, hs_math_level int
""")

SCHEMAS: dict[str, Schema] = {
    "weekly_assignments": {
        **_ENROLLMENT_FIELDS,
        "week": "int",
        **dict.fromkeys(ASSIGNMENT_MEASURES, "double"),
        "pulled_at": "timestamp",
    },
    "weekly_page_views": {**_ENROLLMENT_FIELDS, **_weekly_count_schema("views")},
    "weekly_url_counts": {
        **_ENROLLMENT_FIELDS,
        **_weekly_count_schema(*URL_CATEGORIES),
    },
    "feed_files": _columns("file_path string, modified_at timestamp, file_text string"),
    "lms_users": _columns(
        "user_id bigint, login_id string, sortable_name string, status string, created_by_sis boolean"
    ),
    "lms_enrollments": _columns(
        "course_id bigint, user_id bigint, section_id bigint, course_code string, section_code string, role string"
    ),
    "students": {
        **_columns("""
            student_key bigint, student_no bigint, warehouse_key bigint,
            login string, student_name string, last_yr_enrolled int
        """),
        **dict.fromkeys(TEST_SCORES, "int"),
        "entry": f"struct<{','.join(f'{name}:{data_type}' for name, data_type in ENTRY_FIELDS.items())}>",
    },
    "transcript_courses": _columns("""
        student_key bigint, tran_yr int, tran_qtr int, index1 int, dept_abbrev string, course_number int,
        section_id string, course_credits double, course_branch int, grade_system int, grade string,
        duplicate_indic string, deductible boolean, honor_course boolean, incomplete boolean,
        repeat_course boolean, writing boolean
    """),
    "term_records": _columns("""
        record_type string, student_key bigint, student_no bigint, yr int, qtr int, proc_ind int, index1 int,
        resident int, class_level int, honors_program int, special_program int,
        current_credits double, tenth_day_credits double,
        branch int, college string, major_abbr string, pathway int, deg_level int, deg_type int, cip_code bigint,
        sln int, credits double, grading_system int, course_branch int, honor_course boolean, dup_enroll string,
        repeat_ind string, writing_ind boolean, crs_curric_abbr string, crs_number int, crs_section_id string,
        request_status string, crs_fee_amt double,
        num_courses int, enroll_status int, add_to_cum boolean,
        qtr_grade_points double, qtr_graded_attmp double, qtr_nongrd_earned double, qtr_deductible double,
        over_qtr_grade_pt double, over_qtr_grade_at double, over_qtr_nongrd double, over_qtr_deduct double
    """),
    "program_facts": _columns("""
        warehouse_key bigint, date_key bigint, major_key bigint,
        cum_addtnl_applied_credits double, cum_addtnl_credits double, cum_deductible_credits double,
        cum_gpa double, cum_gpa_credits double, cum_gpa_grade_points double, cum_enrolled_qtrs int,
        cum_non_graded_earned_credits double, cum_total_earned_credits double, cum_total_transfer_credits double,
        cum_institution_credits double, curr_qtr_class_level_fte double, curr_qtr_credits double,
        full_time_ind string, multi_major_ind string, student_enrolled_cnt int, student_registered_cnt int
    """),
    "calendar_days": _columns("""
        date_key bigint, calendar_date date, qtr_key bigint, yrq int, yrq_desc string, fiscal_yr int, qtr int,
        week int, census_day_ind string, begin_ind string, last_instruction_ind string, current_term_ind string
    """),
    "program_codes": _columns("cip_code bigint, academic_year int, stem_flag string"),
}

PROGRAM_COLUMNS = [
    "branch",
    "college",
    "major_abbr",
    "pathway",
    "deg_level",
    "deg_type",
    "cip_code",
]

# The per-term tables that are combined into term_records, and the columns that each one populates.
RECORD_TYPES = {
    "census": [
        "proc_ind",
        "yr",
        "qtr",
        "student_no",
        "student_key",
        "honors_program",
        "resident",
        "class_level",
        "current_credits",
        "special_program",
    ],
    "census_program": [
        "proc_ind",
        "yr",
        "qtr",
        "student_no",
        "index1",
        *PROGRAM_COLUMNS,
    ],
    "unmet_request": STUDENT_QUARTER_KEY,
    "registration": [
        *STUDENT_QUARTER_KEY,
        "class_level",
        "tenth_day_credits",
        "current_credits",
    ],
    "registration_course": [
        *STUDENT_QUARTER_KEY,
        "index1",
        "sln",
        "credits",
        "grading_system",
        "course_branch",
        "honor_course",
        "dup_enroll",
        "repeat_ind",
        "writing_ind",
        "crs_curric_abbr",
        "crs_number",
        "crs_section_id",
        "request_status",
        "crs_fee_amt",
    ],
    "transcript": [
        *STUDENT_QUARTER_KEY,
        "resident",
        "class_level",
        "special_program",
        "honors_program",
        "tenth_day_credits",
        "num_courses",
        "enroll_status",
        "add_to_cum",
        "qtr_grade_points",
        "qtr_graded_attmp",
        "qtr_nongrd_earned",
        "qtr_deductible",
        "over_qtr_grade_pt",
        "over_qtr_grade_at",
        "over_qtr_nongrd",
        "over_qtr_deduct",
    ],
    "major": [*STUDENT_QUARTER_KEY, "index1", "major_abbr"],
}

# The student master and its related tables, which the landing job combines into students.
STUDENT_SOURCES: dict[str, Schema] = {
    "student_master": {
        name: data_type
        for name, data_type in SCHEMAS["students"].items()
        if name not in ("warehouse_key", "entry")
    },
    "student_entries": {"student_key": "bigint", **ENTRY_FIELDS},
    "warehouse_students": _columns("student_key bigint, warehouse_key bigint"),
}
SCHEMAS |= STUDENT_SOURCES

# Schemas of the source tables in the records database, before any are combined.
DATABASE_SCHEMAS: dict[str, Schema] = {
    **STUDENT_SOURCES,
    **{
        table: {name: SCHEMAS["term_records"][name] for name in names}
        for table, names in RECORD_TYPES.items()
    },
    **{
        table: SCHEMAS[table]
        for table in (
            "transcript_courses",
            "program_facts",
            "calendar_days",
            "program_codes",
        )
    },
}


def schema_for(table: str, columns: Sequence[str]) -> Schema:
    """Return the expected schema for a table, given its actual ``columns``.

    The URL feed requires the twelve standard weeks for each category present. Both wide feeds keep any extra weeks.
    """
    if table not in ("weekly_page_views", "weekly_url_counts"):
        return SCHEMAS[table]
    categories = count_categories(columns) if table == "weekly_url_counts" else []
    base_schema = (
        {**_ENROLLMENT_FIELDS, **_weekly_count_schema(*categories)}
        if categories
        else SCHEMAS[table]
    )
    return {
        **base_schema,
        **dict.fromkeys(filter(split_count_column, columns), "double"),
    }


def sanitize_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map names to identifiers that need no quoting: ASCII punctuation becomes ``_`` and non-ASCII ``u<hex code>``."""

    def replace_character(match: re.Match) -> str:
        return "_" if match[0].isascii() else _escape_character(match)

    return _disambiguate_names(
        {name: re.sub(r"\W", replace_character, name, flags=re.ASCII) for name in names}
    )


def resolve_case_collisions(names: Iterable[str]) -> dict[str, str]:
    """Map each name to itself, disambiguating those that differ only in case, since Spark is case-insensitive."""
    return _disambiguate_names({name: name for name in names})


def _disambiguate_names(candidates: dict[str, str]) -> dict[str, str]:
    """Resolve name collisions by escaping every character except lowercase letters, digits and ``_``."""
    name_counts = Counter(name.lower() for name in candidates.values())
    resolved = dict(candidates)
    used_names = {name for name, n in name_counts.items() if n == 1}
    for name in sorted(
        name for name in candidates if name_counts[candidates[name].lower()] > 1
    ):
        resolved[name] = re.sub("[^a-z0-9_]", _escape_character, name)
        while resolved[name] in used_names:
            resolved[name] = f"_{resolved[name]}"
        used_names.add(resolved[name])
    return resolved


def _escape_character(character: re.Match) -> str:
    return f"u{ord(character[0]):04x}"


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the schema's columns by name and upcast numeric types. Report all mismatches before running any job."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in schema.items()
        if actual_types.get(name)
        not in {expected_type, *_NARROWER_TYPES.get(expected_type, ())}
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    aliases = sanitize_column_names(schema)
    if df.dtypes == list(zip(aliases.values(), schema.values())):
        return df
    return df.selectExpr(
        *[
            f"cast({quoted(name)} AS {expected_type}) AS {aliases[name]}"
            for name, expected_type in schema.items()
        ]
    )

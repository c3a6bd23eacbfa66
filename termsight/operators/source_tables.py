"""Combine the records database's source tables into the ``students`` and ``term_records`` inputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from termsight.operators.joins import lookup_join, union_all
from termsight.sources.schemas import ENTRY_FIELDS, SCHEMAS

# Census programs have no student key, so they are linked to students by joining to census rows on these columns.
CENSUS_KEY = ["student_no", "yr", "qtr", "proc_ind"]


def combine_students(
    master: DataFrame, entries: DataFrame, warehouse_keys: DataFrame
) -> DataFrame:
    """Build ``students``: one row per master row, with its entry record, if any, and its lowest warehouse key."""
    entry_structs = entries.distinct().select(
        "student_key", struct(*ENTRY_FIELDS).alias("entry")
    )
    min_keys = warehouse_keys.groupBy("student_key").agg(
        F.min("warehouse_key").alias("warehouse_key")
    )
    return (
        master.join(entry_structs, "student_key", "left")
        .join(min_keys, "student_key", "left")
        .select(*SCHEMAS["students"])
    )


def find_unmatched_entries(entries: DataFrame, students: DataFrame) -> DataFrame:
    """Return the entry records with no match in ``students``, with a ``reason`` column."""
    return entries.join(students, "student_key", "left_anti").withColumn(
        "reason", lit("unknown_student")
    )


def find_unmatched_warehouse_keys(
    warehouse_keys: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the warehouse keys with no match in ``students``, with a ``reason`` column."""
    reason_expr = "if(student_key IS NULL, 'missing_student_key', if(held IS NULL, 'unknown_student', 'not_lowest_key'))"
    return (
        warehouse_keys.join(
            students.selectExpr("student_key", "warehouse_key AS held"),
            "student_key",
            "left",
        )
        .filter("warehouse_key IS DISTINCT FROM held")
        .selectExpr(*warehouse_keys.columns, f"{reason_expr} AS reason")
    )


def combine_term_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-term tables into ``term_records``, with each source table's name as ``record_type``."""
    combined = union_all(
        df.withColumn("record_type", lit(name)) for name, df in tables.items()
    )
    return combined.select(*SCHEMAS["term_records"])


def program_counts(term_records: DataFrame) -> DataFrame:
    """Return ``n_programs`` per ``student_key``. Census rows are deduplicated, but duplicate programs are counted."""
    census = (
        term_records.filter("record_type = 'census'")
        .select("student_key", *CENSUS_KEY)
        .distinct()
    )
    programs = (
        term_records.filter("record_type = 'census_program'")
        .groupBy(CENSUS_KEY)
        .count()
    )
    return (
        lookup_join(census, programs, CENSUS_KEY)
        .groupBy("student_key")
        .agg(F.sum("count").alias("n_programs"))
    )

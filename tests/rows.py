"""Test helpers for building small input tables and collecting results."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from termsight.operators.scope import Feeds
from termsight.sources.schemas import SCHEMAS, to_ddl

TERM = 20241
PULLED_AT = datetime(2024, 1, 15, tzinfo=UTC)


def table(
    spark: SparkSession, name: str, columns: str, rows: list[tuple], **constants
) -> DataFrame:
    """Build an input table from the given space-separated columns and constants.

    ``yrq`` and ``pulled_at`` default to ``TERM`` and ``PULLED_AT``. All other columns are null.
    """
    schema = SCHEMAS[name]
    records = [
        {
            "yrq": TERM,
            "pulled_at": PULLED_AT,
            **constants,
            **dict(zip(columns.split(), row)),
        }
        for row in rows
    ]
    values = [
        [
            _coerce_value(record.get(column), data_type)
            for column, data_type in schema.items()
        ]
        for record in records
    ]
    return spark.createDataFrame(values, to_ddl(schema))


def make_feeds(spark: SparkSession, enrollments: list[tuple]) -> Feeds:
    """Feeds in which the given (yrq, user_id, course_id) have page views and nothing else."""
    return Feeds(
        table(spark, "weekly_assignments", "", []),
        table(spark, "weekly_page_views", "yrq user_id course_id", enrollments),
        table(spark, "weekly_url_counts", "", []),
    )


def write_bucket(data_dir: str, bucket: Path, transform=lambda text: text) -> Path:
    """Write each row of ``feed_files`` as a file under ``bucket``, applying ``transform`` to its text."""
    for file in pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist():
        path = bucket / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(transform(file["file_text"]).encode())
        os.utime(path, (0, file["modified_at"].timestamp()))
    return bucket


def collect_by_key(rows: DataFrame, key_columns: str, value_columns: str) -> dict:
    """Collect rows into a dict, asserting that keys are unique. Multiple space-separated columns produce tuples."""

    def extract_values(row, columns: str):
        values = tuple(row[column] for column in columns.split())
        return values if len(values) > 1 else values[0]

    collected = rows.collect()
    result = {
        extract_values(row, key_columns): extract_values(row, value_columns)
        for row in collected
    }
    assert len(result) == len(collected), f"{key_columns} is not unique"
    return result


def _coerce_value(value, data_type: str):
    return float(value) if data_type == "double" and value is not None else value

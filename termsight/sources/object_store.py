"""List the files in an object store, or any other file system, as a DataFrame.

A listing can be too large for the driver, so folders are listed breadth-first on the executors and only the number
of folders at the next level is returned to the driver.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    substr,
    timestamp_millis,
    when,
)

from termsight.operators.joins import union_all
from termsight.runtime import stage
from termsight.sources import task_files
from termsight.sources.filesystem import FileSystem

FOLDERS_PER_TASK = 64


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list every file under ``root``, including hidden and empty files, without opening any.

    Each row has the file's ``address``, its ``name`` relative to ``root`` (empty if ``root`` is the file itself),
    ``n_bytes`` and ``modified_at``. The result is staged, so it is a stable snapshot. If only Hadoop has a client or
    credentials for the store, tasks cannot access it and the listing falls back to the driver.
    """
    fs = FileSystem(spark, root)
    root = fs.qualified(root)
    if not fs.exists(root):
        raise FileNotFoundError(root)
    if task_files.can_open(root):
        files_df = _list_files_distributed(spark, root)
    else:
        files_df = _create_dataframe_without_stats(
            spark,
            fs.walk(root),
            "address string, n_bytes bigint, modified_at timestamp",
        )
    relative_path = substr("address", lit(len(root.rstrip("/")) + 2))
    return files_df.select(
        "address", relative_path.alias("name"), "n_bytes", "modified_at"
    )


def filter_matching_files(files_df: DataFrame, pattern: str) -> DataFrame:
    """Keep files whose full address contains a match for ``pattern``, and add a ``file_path`` column.

    ``file_path`` is relative to the listed folder, but includes parent folders if needed to keep the match intact.
    """
    path_from_match = regexp_extract(
        "address", rf"(?s)(?<![^/])[^/]*?(?:{pattern}).*", 0
    )
    file_path = when(
        length(path_from_match) > length("name"), path_from_match
    ).otherwise(col("name"))
    return files_df.filter(col("address").rlike(pattern)).withColumn(
        "file_path", file_path
    )


def filter_visible_files(files_df: DataFrame) -> DataFrame:
    """Exclude marker and in-progress files: any under a ``_`` or ``.`` prefixed name, or ending in ``._COPYING_``."""
    return files_df.filter(~col("name").rlike(r"(^|/)[_.]|\._COPYING_\z"))


def _list_files_distributed(spark: SparkSession, root: str) -> DataFrame:
    files_by_level = []
    folders_df = _create_dataframe_without_stats(spark, [(root,)], "address string")
    n_folders = 1
    while n_folders:
        n_tasks = math.ceil(
            max(
                min(n_folders, spark.sparkContext.defaultParallelism),
                n_folders / FOLDERS_PER_TASK,
            )
        )
        entries_df = stage(
            folders_df.repartition(n_tasks).mapInArrow(
                task_files.list_entries, task_files.ENTRY_FIELDS
            )
        )
        files_by_level.append(entries_df.filter("NOT is_folder"))
        folders_df = entries_df.filter("is_folder").select("address")
        n_folders = folders_df.count()
    return union_all(files_by_level).withColumn(
        "modified_at", timestamp_millis("modified_ms")
    )


def _create_dataframe_without_stats(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with no size statistics, so Spark does not assume that data derived from it is also small."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

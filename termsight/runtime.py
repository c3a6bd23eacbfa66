"""Helpers for staging intermediate results on shared storage and running independent actions concurrently."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from types import ModuleType
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_dir().name


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="termsight-", ignore_cleanup_errors=True)


def stage(rows: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so the result is cheap to reuse and survives executor loss.

    Each partition adds a file, and a task in every downstream stage. Set ``max_tasks`` to coalesce small DataFrames.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(rows.sparkSession))
    return (rows.coalesce(max_tasks) if max_tasks else rows).checkpoint()


def stage_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``stage``, but write Parquet to allow column and partition pruning. The files are not cleaned up."""
    staging_dir = f"{shared_dir(rows.sparkSession)}/staged-{uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the query plan and need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(module)


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each item concurrently in the caller's job group, returning results in input order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent branches of a job concurrently and return their results in order."""
    return tuple(parallel_map(spark, lambda action: action(), actions))

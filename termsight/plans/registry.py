"""The list of jobs, from which the command line is built."""

import inspect
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from termsight.session import runtime_defaults
from termsight.sources.store import output_root

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Mark an entry point. It runs with the library's defaults, and fails at once if it has nowhere to write."""
    signature = inspect.signature(function)

    @wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if "output_dir" in signature.parameters:
            output_root(
                spark,
                signature.bind(spark, *args, **kwargs).arguments.get("output_dir"),
            )
        with runtime_defaults(spark):
            return function(spark, *args, **kwargs)

    JOBS[function.__name__] = run
    return run

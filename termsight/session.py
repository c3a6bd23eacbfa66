"""Spark session settings tuned for these jobs. They affect performance only, never results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that must be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Split skewed partitions (campus-wide courses) even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress about 8x in Parquet. Estimating by file size alone would broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "8",
    # For the same reason, even small files and shuffles contain enough rows to be worth parallelizing.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, so wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "termsight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extend and override the library defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_defaults(spark, RUNTIME_DEFAULTS)
    return spark


@contextmanager
def runtime_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> Iterator[None]:
    """Temporarily apply defaults for any keys that an existing session has not set, and unset them on exit."""
    applied_keys = _apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``16m``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys

"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termsight.sources.filesystem import FileSystem
from termsight.sources.schemas import SCHEMAS, conform_to_schema, to_ddl, schema_for
from termsight.sources.store import TableStore

FILES_PER_BATCH_SETTING = "spark.termsight.stream.maxFilesPerBatch"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its schema. ``data_dir`` may also be a landing job's output folder."""
    store = TableStore(spark, data_dir)
    path = table_path(data_dir, table)
    df = spark.read.parquet(path) if store.files.exists(path) else store.read(table)
    return conform_to_schema(df, schema_for(table, df.columns), table)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream, after validating the schema of any existing files."""
    schema = SCHEMAS[table]
    try:
        existing_df = spark.read.parquet(table_path(data_dir, table))
        schema = schema_for(table, existing_df.columns)
        conform_to_schema(existing_df, schema, table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return conform_to_schema(
        reader.parquet(table_path(data_dir, f"{{{table}}}")), schema, table
    )


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Return a fingerprint that changes when files in these tables are added, removed or rewritten."""
    fs = FileSystem(spark, data_dir)
    paths = [
        path
        for table in sorted(tables)
        for path in (table_path(data_dir, table), f"{data_dir}/{table}")
    ]
    return ";".join(fs.signature(path) for path in paths if fs.exists(path))

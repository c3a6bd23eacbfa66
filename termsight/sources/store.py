"""Versioned table storage with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is committed, so a failure in
between loses both. Instead, every write goes to a new folder, and a small manifest, written last, lists
the folders that make up the table. Readers always see exactly one complete version::

    <root>/<table>/_manifests/00000002.json       the highest number is current
    <root>/<table>/v2-9f3a71c0/yrq=20252/...      replaced by the second write
    <root>/<table>/v1-07be44d2/yrq=20251/...      carried over from the first

Concurrent writes to the same table are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termsight.runtime import parallel_map, shared_dir
from termsight.sources.filesystem import FileSystem
from termsight.sources.schemas import quoted

OUTPUT_SETTING = "spark.termsight.output.dir"

# Callback that validates the written table and raises an error to abort the commit.
Verifier = Callable[[DataFrame], None]


class VerificationError(RuntimeError):
    """Raised when written data does not match its source. The write is not committed."""


@dataclass
class Manifest:
    """Metadata for one table version. ``tag`` is a writer-supplied label, such as a run or batch id.

    ``layout`` describes the bucketing or range partitioning, if any.
    """

    number: int
    folder: str
    tag: str | None = None
    parts: list[str] = field(default_factory=list)
    schema: dict | None = None
    layout: dict = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {self.folder, *map(_folder_name, self.parts)}


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Return ``root``, falling back to the session's output folder, then to a new folder on shared storage."""
    if configured_root := root or spark.conf.get(OUTPUT_SETTING, None):
        return configured_root
    try:
        return f"{shared_dir(spark)}/termsight-{uuid4().hex}"
    except RuntimeError as error:
        raise ValueError(
            f"pass output_dir, set {OUTPUT_SETTING}, or {error}"
        ) from error


class TableStore:
    """Reads and writes versioned tables under one output folder.

    ``root`` defaults to the session's ``spark.termsight.output.dir``, then to a new folder under the
    shared checkpoint folder. A run must use the same folder as an earlier run to overwrite or resume it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_root(spark, root)
        self.files = FileSystem(spark, self.root)
        self._written: dict[str, list[Manifest]] = defaultdict(list)

    def current(self, table: str) -> Manifest | None:
        """Return the latest committed manifest, or None if there is none yet."""
        folder = f"{self.root}/{table}/_manifests"
        names = [name for name in self.files.names(folder) if name.endswith(".json")]
        return (
            Manifest(**json.loads(self.files.read_text(f"{folder}/{names[-1]}")))
            if names
            else None
        )

    def tag(self, table: str) -> str | None:
        manifest = self.current(table)
        return manifest.tag if manifest else None

    def folder(self, table: str) -> str:
        """Return the folder of the latest committed write."""
        return f"{self.root}/{table}/{self._require(table).folder}"

    def parts(self, table: str) -> list[str]:
        """Return the current version's partitions, or its appended parts from oldest to newest."""
        return self._require(table).parts

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given parts."""
        manifest = self._require(table)
        return self._read(table, replace(manifest, parts=parts) if parts else manifest)

    @contextmanager
    def new_folder(self, table: str) -> Iterator[str]:
        """Yield a new folder for files of any format, and commit it as the current version if the block succeeds."""
        manifest = self._draft(self.current(table))
        yield f"{self.root}/{table}/{manifest.folder}"
        self._commit(table, manifest)

    def publish(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        tag: str | None = None,
        expected_rows: int | None = None,
        layout: dict | None = None,
        verify: Verifier | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the written data. If given, ``expected_rows`` is checked before committing."""
        manifest = self._write(
            table, rows, self._draft(self.current(table), tag, layout), partition_by
        )
        written_df = self._read(table, manifest)
        if (
            expected_rows is not None
            and (actual_rows := written_df.count()) != expected_rows
        ):
            raise VerificationError(
                f"{table}: wrote {actual_rows} rows, expected {expected_rows}"
            )
        if verify:
            verify(written_df)
        self._commit(table, manifest)
        return written_df

    def publish_bucketed(
        self,
        table: str,
        rows: DataFrame,
        n_buckets: int,
        bucket_by: list[str],
        tag: str,
    ) -> None:
        """Overwrite the table with one sorted file per bucket, so grouping by ``bucket_by`` needs no shuffle."""
        manifest = self._draft(
            self.current(table), tag, {"n_buckets": n_buckets, "bucket_by": bucket_by}
        )
        writer = (
            rows.repartition(n_buckets, *bucket_by)
            .write.bucketBy(n_buckets, bucket_by)
            .sortBy(bucket_by)
        )
        with self._catalog_entry() as temp_table:
            writer.saveAsTable(
                temp_table,
                "parquet",
                path=self.files.qualified(f"{self.root}/{table}/{manifest.folder}"),
            )
        self._commit(table, replace(manifest, schema=rows.schema.jsonValue()))

    def publish_all(
        self, tables: dict[str, DataFrame], tag: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables in parallel."""
        written_dfs = parallel_map(
            self.spark,
            lambda table: self.publish(table, tables[table], tag=tag),
            tables,
        )
        return dict(zip(tables, written_dfs))

    def append(
        self,
        table: str,
        rows: DataFrame,
        replacing: Container[str] = (),
        tag: str | None = None,
        file_options: Mapping[str, object] | None = None,
    ) -> None:
        """Append rows to an unpartitioned table as a new part, superseding the parts listed in ``replacing``."""
        previous = self.current(table)
        manifest = self._write(
            table, rows, self._draft(previous, tag), (), **file_options or {}
        )
        retained_parts = (
            [part for part in previous.parts if part not in replacing]
            if previous
            else []
        )
        self._commit(table, replace(manifest, parts=retained_parts + manifest.parts))

    def piece_sizes(self, table: str) -> dict[str, int]:
        """Return the size in bytes of each part of a table, oldest first."""
        return {
            part: self.files.n_bytes(f"{self.root}/{table}/{part}")
            for part in self.parts(table)
        }

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        also: Iterable[int] = (),
        verify: Verifier | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, drop any others listed in ``also``, and keep the rest."""
        previous = self.current(table)
        if previous and previous.parts == [previous.folder]:
            # The current version is unpartitioned, so partition it first to preserve the unaffected rows.
            self.publish(table, self.read(table), [column])
            previous = self.current(table)
        manifest = self._write(
            table,
            rows,
            self._draft(previous, layout=previous and previous.layout),
            [column],
        )
        replaced_values = {*also, *map(_partition_value, manifest.parts)}
        retained_parts = (
            [
                part
                for part in previous.parts
                if _partition_value(part) not in replaced_values
            ]
            if previous
            else []
        )
        manifest = replace(manifest, parts=retained_parts + manifest.parts)
        if verify:
            verify(self._read(table, manifest))
        self._commit(table, manifest)

    def superseded(self, table: str) -> list[str]:
        """List folders the current version does not reference. Retention rules may delete them while no job writes."""
        unreferenced = (
            set(self.files.names(f"{self.root}/{table}"))
            - self._require(table).folders()
            - {"_manifests"}
        )
        return [f"{self.root}/{table}/{name}" for name in sorted(unreferenced)]

    def discard_own_superseded(self, table: str, keep: int = 2) -> None:
        """Delete versions written by this instance that its last ``keep`` versions no longer reference.

        This bounds the storage used by a long-running stream. Files written by other runs are never deleted.
        """
        manifests = self._written[table]
        referenced_folders = {
            folder for manifest in manifests[-keep:] for folder in manifest.folders()
        }
        for manifest in manifests[:-keep]:
            if manifest.folder not in referenced_folders:
                self.files.remove(self._manifest_path(table, manifest))
                self.files.remove(f"{self.root}/{table}/{manifest.folder}")
                manifests.remove(manifest)

    def _write(
        self,
        table: str,
        rows: DataFrame,
        manifest: Manifest,
        partition_by: Sequence[str],
        **file_options: object,
    ) -> Manifest:
        folder = f"{self.root}/{table}/{manifest.folder}"
        rows.write.options(**file_options).parquet(
            folder, partitionBy=list(partition_by) or None
        )
        manifest.schema = rows.schema.jsonValue()
        if partition_by:
            partition_names = [
                name
                for name in self.files.names(folder)
                if name.startswith(f"{partition_by[0]}=")
            ]
            manifest.parts = [f"{manifest.folder}/{name}" for name in partition_names]
        return manifest

    def _read(self, table: str, manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if "bucket_by" in manifest.layout:
            return self._read_buckets(
                f"{self.root}/{table}/{manifest.folder}", schema, **manifest.layout
            )
        paths = defaultdict(list)
        for part in manifest.parts or [manifest.folder]:
            paths[f"{self.root}/{table}/{_folder_name(part)}"].append(
                f"{self.root}/{table}/{part}"
            )
        if len(paths) > 1 and not any("/" in part for part in manifest.parts):
            return self.spark.read.schema(schema).parquet(*paths)
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*paths[base])
            for base in paths
        ]
        df = reduce(DataFrame.union, dfs)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def _read_buckets(
        self, folder: str, schema: StructType, n_buckets: int, bucket_by: list[str]
    ) -> DataFrame:
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(bucket_by)}) INTO {n_buckets} BUCKETS"
        )
        with self._catalog_entry() as temp_table:
            ddl = f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {{folder}}"
            self.spark.sql(ddl, folder=self.files.qualified(folder))
            return self.spark.table(temp_table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires the catalog. Dropping the table keeps its files."""
        temp_table = f"termsight_{uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _require(self, table: str) -> Manifest:
        manifest = self.current(table)
        if manifest is None:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return manifest

    @staticmethod
    def _draft(
        previous: Manifest | None, tag: str | None = None, layout: dict | None = None
    ) -> Manifest:
        version = previous.number + 1 if previous else 1
        folder = f"v{version}-{uuid4().hex[:8]}"
        return Manifest(version, folder, tag, parts=[folder], layout=layout or {})

    def _commit(self, table: str, manifest: Manifest) -> None:
        self.files.create_text(
            self._manifest_path(table, manifest), json.dumps(asdict(manifest))
        )
        self._written[table].append(manifest)

    def _manifest_path(self, table: str, manifest: Manifest) -> str:
        return f"{self.root}/{table}/_manifests/{manifest.number:08d}.json"


def _folder_name(part: str) -> str:
    return part.partition("/")[0]


def _partition_value(part: str) -> int:
    return int(part.rpartition("=")[2])

"""Read, write and deduplicate WARC archives, replacing duplicate payloads with revisit records.

Only headers are shuffled. They are grouped by payload digest, and partial aggregation selects the original without
skew from heavily duplicated payloads. The duplicates' metadata is then grouped by archive and sent to the task that
rewrites that archive, streaming it from file to file.

The format is not splittable, so each archive is handled by one task; crawlers limit archives to about a gigabyte.
Tasks write to a hidden temporary file and rename it on completion, so failed or retried attempts are safe.
Folders must be on storage that executors can access (see ``task_files``).
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from termsight.llm.warc_records import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    WarcError,
    digest,
    new_record,
    read_records,
    normalize_digest,
    sanitize_target_uri,
    write_records,
)
from termsight.operators.joins import lookup_join, union_all
from termsight.runtime import stage
from termsight.sources.filesystem import FileSystem
from termsight.sources.object_store import list_files, filter_visible_files
from termsight.sources.task_files import resolve_filesystem

# Extension header that links a record to its source row.
PAGE_ID_HEADER = "WARC-Page-ID"
GZIP_LEVEL = 6

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_id": pa.string(),
        "payload": pa.binary(),
    }
)
_WRITE_RESULT_SCHEMA = pa.schema({"archive": pa.string(), "n_bytes": pa.int64()})


def write_responses(
    pages: DataFrame, folder: str, date: datetime | None = None, level: int = GZIP_LEVEL
) -> DataFrame:
    """Write one response record per row to a new folder and return the archive paths and sizes.

    Only ``page_id``, ``url`` and ``html`` are used. The payload is the full ``html`` in UTF-8, or empty if null. A null
    ID is omitted, a null URL is written as ``about:blank``, and duplicate rows produce separate records. Each non-empty
    partition becomes one archive, so empty input produces an empty folder. ``date`` defaults to the current time.
    """
    folder, timestamp = _create_output_folder(
        pages.sparkSession, folder
    ), _format_timestamp(date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        records = (
            _build_response_record(f"{archive}#{index}", timestamp, *row)
            for index, row in enumerate(rows)
        )
        if first := next(records, None):
            yield from _write_archive(
                archive, chain([first], records), timestamp, level
            ).to_batches()

    input_df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url"),
        col("html").cast("binary"),
    )
    return stage(
        input_df.toDF("page_id", "url", "html").mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into one ``_RECORD_SCHEMA`` row per record.

    Payload size and digest are computed rather than read from the header. Revisit records have only their declared
    digest. A corrupt archive fails the job with its path in the error, so records are never silently dropped.
    """
    return _read_archive_records(_list_archives(spark, folder), with_payload)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_archives``, filling revisit payload columns from the originals.

    The original is the response referenced by ID or, if no ID is given, the first response with the same digest.
    ``refers_to`` holds its ``page_id``. Unmatched revisits keep their existing values.
    ``records`` is scanned several times, so stage it first.
    """
    payload_columns = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    revisits = revisits.withColumn("handle", coalesce("refers_to_id", "payload_digest"))
    keyed_responses = responses.withColumn(
        "handle", explode(array("record_id", "payload_digest"))
    )
    referenced_responses = lookup_join(
        keyed_responses, revisits.select("handle").distinct(), ["handle"], "left_semi"
    )
    resolved = lookup_join(
        revisits,
        _first_response_per_key(referenced_responses, "handle", *payload_columns),
        ["handle"],
        "left",
    ).withColumns(
        {name: coalesce(f"original.{name}", name) for name in payload_columns}
        | {"refers_to": col("original.page_id")}
    )
    return responses.unionByName(
        resolved.drop("handle", "original"), allowMissingColumns=True
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 0,
    level: int = GZIP_LEVEL,
) -> DataFrame:
    """Deduplicate the archives in ``source`` into the new folder ``target`` and return the output paths and sizes.

    Responses with payloads of at least ``min_payload_bytes`` are grouped by SHA-1 digest, and the one with the lowest
    ``page_id`` is kept as the original. Null IDs sort last, and ties go to the earliest date, archive and position.
    Duplicates become revisit records that keep their HTTP headers, and existing revisits are repointed to the original.
    Other record types pass through. Each archive gets a new warcinfo record, and each record's length and block digest
    are recomputed.
    """
    archives = _list_archives(spark, source)
    target, timestamp = _create_output_folder(spark, target), _format_timestamp(None)
    headers = stage(_read_archive_records(archives, with_payload=False))
    meets_min_size = col("payload_bytes") >= min_payload_bytes
    responses = headers.where(meets_min_size & (col("record_type") == "response"))
    originals = _first_response_per_key(responses, "payload_digest", "record_id", "url")
    duplicates = (
        lookup_join(
            resolve_revisits(headers).where(meets_min_size),
            originals,
            ["payload_digest"],
        )
        .where("archive <> original.archive OR position <> original.position")
        .select(
            "archive",
            "position",
            "payload_digest",
            "original.record_id",
            "original.url",
            "original.date",
        )
    )

    def rewrite_archive(archive_plan: pa.Table) -> pa.Table:
        archive = archive_plan["archive"][0].as_py()
        name = archive_plan["name"].drop_null()[0].as_py()
        originals_by_position = {
            row["position"]: row
            for row in archive_plan.drop_columns(["archive", "name"]).to_pylist()
        }
        records = (
            (
                _build_revisit_record(record, originals_by_position[position])
                if position in originals_by_position
                else record.changed({})
            )
            for position, record in enumerate(_open_archive(archive))
        )
        return _write_archive(f"{target}/{name}", records, timestamp, level)

    rewrite_plan = union_all([duplicates, archives]).repartitionByRange(
        _n_tasks(archives), "archive"
    )
    return stage(
        rewrite_plan.groupBy("archive").applyInArrow(
            rewrite_archive, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )


def _first_response_per_key(responses: DataFrame, key: str, *columns: str) -> DataFrame:
    sort_keys = [
        isnull("page_id").alias("unnumbered"),
        "page_id",
        "date",
        "archive",
        "position",
    ]
    return responses.groupBy(key).agg(
        F.min(struct(*sort_keys, *columns)).alias("original")
    )


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    files = filter_visible_files(list_files(spark, folder)).where(
        col("address").rlike(r"\.warc(\.gz)?\z")
    )
    return files.selectExpr(
        "address AS archive",
        "if(name = '', substring_index(address, '/', -1), name) AS name",
    )


def _n_tasks(archives: DataFrame) -> int:
    return max(archives.count(), 1)


def _read_archive_records(archives: DataFrame, with_payload: bool) -> DataFrame:
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for position, record in enumerate(_open_archive(archive)):
                rows.append(
                    {"archive": archive, "position": position} | _record_to_dict(record)
                )
                n_bytes += len(record.block) + 1_000
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(_n_tasks(archives)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _record_to_dict(record: Record) -> dict:
    page_id = record[PAGE_ID_HEADER]
    header = {
        "record_type": record["WARC-Type"],
        "record_id": record["WARC-Record-ID"],
        "url": (record["WARC-Target-URI"] or "").strip("<>") or None,
        "date": record["WARC-Date"],
        "page_id": None if page_id is None else int(page_id),
        "refers_to_id": record["WARC-Refers-To"],
    }
    if record["WARC-Type"] == "revisit":
        return header | {
            "payload_digest": normalize_digest(record["WARC-Payload-Digest"])
        }
    payload = record.payload
    return header | {
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
        "payload": payload,
    }


def _build_response_record(
    seed: str, date: str, page_id: int | None, url: str | None, html: bytes | None
) -> Record:
    payload = html or b""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Target-URI": sanitize_target_uri(url),
        PAGE_ID_HEADER: None if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    return new_record(
        "response", f"{seed}@{date}", date, fields, http_headers.encode() + payload
    )


def _build_revisit_record(record: Record, original: dict) -> Record:
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": record["WARC-Profile"] or IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length" if record.http_headers else None,
    }
    return record.changed(fields, record.http_headers)


def _open_archive(archive: str) -> Iterator[Record]:
    fs, path = resolve_filesystem(archive)
    with fs.open_input_stream(path, compression=None) as stream:
        try:
            yield from read_records(stream)
        except (WarcError, EOFError, OSError, zlib.error) as error:
            raise WarcError(f"{archive}: {error}") from error


def _write_archive(
    archive: str, records: Iterable[Record], date: str, level: int
) -> pa.Table:
    fs, path = resolve_filesystem(archive)
    folder, _, name = path.rpartition("/")
    warcinfo_fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    warcinfo = new_record(
        "warcinfo",
        f"{archive}@{date}",
        date,
        warcinfo_fields,
        b"format: WARC File Format 1.1\r\n",
    )
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        write_records(
            stream, chain([warcinfo], records), level if name.endswith(".gz") else None
        )
        n_bytes = stream.tell()
    fs.move(temp_path, path)
    return pa.table([[archive], [n_bytes]], schema=_WRITE_RESULT_SCHEMA)


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    driver_fs = FileSystem(spark, folder)
    if driver_fs.exists(folder):
        raise FileExistsError(folder)
    arrow_fs, path = resolve_filesystem(driver_fs.qualified(folder))
    arrow_fs.create_dir(path)
    return driver_fs.qualified(folder)


def _format_timestamp(date: datetime | None) -> str:
    return (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

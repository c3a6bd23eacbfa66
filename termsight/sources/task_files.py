"""Executor-side file access through Arrow's filesystems for local disk, S3, Google Cloud Storage, Azure and HDFS.

Spark's file sources list files on the driver, and skip empty files and names that start with ``_`` or ``.``.
These helpers have neither limitation. An *address* is a fully qualified URI, as returned by ``FileSystem.qualified``.
"""

import re
import sys
from collections.abc import Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from termsight.runtime import register_pickle_by_value

ENTRY_FIELDS = "address string, is_folder boolean, n_bytes bigint, modified_ms bigint"
# File extensions that a task can decompress, mapped to Arrow codec names.
CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}

_ADDRESS = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# On local disk, Hadoop writes a checksum file next to every data file and hides it from listings.
_CHECKSUM_FILE = re.compile(r"file:.*/\.[^/]*\.crc", re.DOTALL)
_ENTRIES_PER_BATCH = 10_000
_LOOK_AHEAD_BYTES = 64 << 10
_COPY_BUFFER_BYTES = 8 << 20

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for a URI and the path within that filesystem."""
    scheme, authority, path = _ADDRESS.fullmatch(uri).groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, bucket = _filesystem_cache[root_uri]
    return filesystem, bucket.rstrip("/") + path


def can_open(uri: str) -> bool:
    """Return whether Arrow supports the URI's filesystem and can find the path with the available credentials."""
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def list_entries(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``address`` as ``ENTRY_FIELDS`` batches. A file URI yields the file itself."""
    types = [pa.string(), pa.bool_(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in ENTRY_FIELDS.split(",")]
    uris = (uri for batch in folders for uri in batch["address"].to_pylist())
    for entries in batched(
        (entry for uri in uris for entry in _list_entries(uri)), _ENTRIES_PER_BATCH
    ):
        yield pa.record_batch(list(map(pa.array, zip(*entries), types)), names)


def _list_entries(uri: str) -> Iterator[tuple[str, bool, int | None, int]]:
    filesystem, path = resolve_filesystem(uri)
    if (path_info := filesystem.get_file_info(path)).is_file:
        entries = {uri: path_info}
    else:
        children = filesystem.get_file_info(fs.FileSelector(path))
        entries = {f"{uri.rstrip('/')}/{entry.base_name}": entry for entry in children}
    for entry_uri, entry in entries.items():
        is_folder = entry.type == fs.FileType.Directory
        if is_folder or entry.is_file and not _CHECKSUM_FILE.fullmatch(entry_uri):
            yield entry_uri, is_folder, entry.size, (entry.mtime_ns or 0) // 10**6


def read_lines_in_range(uri: str, start: int, end: int, file_size: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``, never reading past ``file_size``."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        # Read one byte before the range to detect a line that begins exactly at its start.
        read_start, position = max(start - 1, 0), min(end, file_size)
        chunks = [file.read_at(position - read_start, read_start)]
        if start:
            chunks[0] = chunks[0].partition(b"\n")[2]
        while chunks[-1] and not chunks[-1].endswith(b"\n") and position < file_size:
            tail, newline, _ = file.read_at(
                min(_LOOK_AHEAD_BYTES, file_size - position), position
            ).partition(b"\n")
            chunks.append(tail + newline)
            position += len(chunks[-1])
    return b"".join(chunks)


def decompress_file(uri: str, output_dir: str) -> tuple[str, int]:
    """Stream-decompress a file into ``output_dir`` and return the new file's URI and size.

    Each attempt writes to a unique name, so failed or retried tasks are safe. A corrupt or truncated file raises an
    ``OSError`` that includes its URI.
    """
    target_uri = f"{output_dir}/{uuid4().hex}"
    (source_fs, source_path), (target_fs, target_path) = resolve_filesystem(
        uri
    ), resolve_filesystem(target_uri)
    target_fs.create_dir(target_path.rpartition("/")[0])
    try:
        with (
            source_fs.open_input_stream(
                source_path, compression=CODECS[source_path.rpartition(".")[2]]
            ) as reader,
            target_fs.open_output_stream(target_path, compression=None) as writer,
        ):
            while chunk := reader.read(_COPY_BUFFER_BYTES):
                writer.write(chunk)
            return target_uri, writer.tell()
    except OSError as error:
        raise OSError(f"{uri} cannot be unpacked: {error}") from error


register_pickle_by_value(sys.modules[__name__])

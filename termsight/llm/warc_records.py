"""Streaming reader and writer for web archive records (WARC 1.1, ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_HEX_SHA1 = re.compile("[0-9A-F]{40}")


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


@dataclass(frozen=True)
class Record:
    """A WARC record with ordered header ``fields``, which may repeat, and a content ``block``."""

    fields: tuple[tuple[str, str], ...]
    block: bytes

    def __getitem__(self, name: str) -> str | None:
        return self._by_name.get(name.lower())

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}

    @property
    def http_headers(self) -> bytes:
        """The HTTP status line and headers, including the trailing blank line. Empty for non-HTTP blocks."""
        if not (self["Content-Type"] or "").startswith("application/http"):
            return b""
        separator = _BLANK_LINE.search(self.block)
        return self.block[: separator.end()] if separator else self.block

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_headers) :]

    def changed(
        self, fields: dict[str, str | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields replaced (removed if None) and the length and block digest recomputed."""
        block = self.block if block is None else block
        fields = fields | {
            "WARC-Block-Digest": f"sha1:{digest(block)}",
            "Content-Length": str(len(block)),
        }
        replaced_names = {name.lower() for name in fields}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in replaced_names
        ]
        return Record(
            (
                *unchanged_fields,
                *((name, value) for name, value in fields.items() if value is not None),
            ),
            block,
        )


def new_record(
    record_type: str, seed: str, date: str, fields: dict[str, str | None], block: bytes
) -> Record:
    """Create a record with a deterministic ID derived from ``seed``, so task retries are idempotent."""
    record_id = f"<urn:uuid:{uuid5(NAMESPACE_URL, seed)}>"
    required_fields = (
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
    )
    return Record(required_fields, block).changed(fields)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def normalize_digest(value: str | None) -> str | None:
    """Convert a digest header to the format returned by ``digest``, or return None if it is not SHA-1."""
    algorithm, _, encoded = (value or "").upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return (
        base64.b32encode(bytes.fromhex(encoded)).decode()
        if _HEX_SHA1.fullmatch(encoded)
        else encoded
    )


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header line. Return ``about:blank`` for a missing or empty URL."""
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) if url else "about:blank"
    )


def write_records(
    stream: BinaryIO, records: Iterable[Record], level: int | None
) -> None:
    """Write each record as a separate gzip member so readers can seek to it, or uncompressed if ``level`` is None."""
    for record in records:
        header = "".join(f"{name}: {value}\r\n" for name, value in record.fields)
        serialized = f"{VERSION}\r\n{header}\r\n".encode() + record.block + b"\r\n\r\n"
        stream.write(
            serialized if level is None else gzip.compress(serialized, level, mtime=0)
        )


def read_records(raw_stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed or gzipped archive of any version. Invalid UTF-8 in headers is replaced."""
    stream = io.BufferedReader(raw_stream, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {line[:40]!r}")
        header = Record(tuple(_fields(stream)), b"")
        if not (header["Content-Length"] or "").isdecimal():
            raise WarcError(f"record {header['WARC-Record-ID']} has no length")
        if len(block := stream.read(int(header["Content-Length"]))) < int(
            header["Content-Length"]
        ):
            raise WarcError(f"record {header['WARC-Record-ID']} is cut off")
        yield Record(header.fields, block)


def _fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            line = f"{name}: {value} {line.lstrip(' \t')}"
        name, _, value = line.partition(":")
        fields.append((name, value.strip(" \t")))
    return fields

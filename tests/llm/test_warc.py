"""Tests that WARC archives deduplicate payloads and round-trip every page. Pages and corrupt files are synthetic."""

import gzip
import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from termsight.llm import jobs, warc
from termsight.runtime import create_small_dataframe, stage
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.rows import collect_by_key

WARC_LIKE_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nb\r\n\r\n"
)


def pages(spark, rows: list[tuple]):
    df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(4)
    return add_conflicting_columns(df, "payload", "archive", "payload_digest")


def members(path: Path) -> list[tuple[dict, bytes]]:
    """Return the headers and content block of each gzip member, asserting that it holds exactly one WARC record."""
    records, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (
            version == "WARC/1.1"
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            headers["WARC-Block-Digest"]
            == f"sha1:{b32encode(sha1(body[:-4]).digest()).decode()}"
        )
        records.append((headers, body[:-4]))
    return records


def read_resolved_archives(spark, archive_dir):
    return warc.resolve_revisits(stage(warc.read_archives(spark, str(archive_dir))))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("min_bytes", [0, 4])
def test_deduplicated_payloads_resolve_to_original_response(spark, tmp_path, min_bytes):
    texts = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, LONG_TEXT, "four"] * 2 + [
        "a third of all pages"
    ] * 15
    rows = [(50 - n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    rows += [
        (None, None, "four"),
        (None, "", "no id"),
        *[(-(2**63), "http://a b/\r\nWARC-Type: x", "twice")] * 2,
    ]
    warc.write_responses(pages(spark, rows), f"{tmp_path}/raw")
    warc.deduplicate_archives(spark, f"{tmp_path}/raw", f"{tmp_path}/lean", min_bytes)

    expected, first_page_ids = Counter(), {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        is_revisit = payload in first_page_ids and len(payload) >= min_bytes
        refers_to = first_page_ids.setdefault(payload, page_id)
        expected[
            page_id,
            payload,
            len(payload),
            *(("revisit", refers_to) if is_revisit else ("response", None)),
        ] += 1
    actual = read_resolved_archives(spark, tmp_path / "lean").select(
        "page_id", "payload", "payload_bytes", "record_type", "refers_to"
    )
    assert Counter(map(tuple, actual.collect())) == expected

    archives = [members(path) for path in (tmp_path / "lean").iterdir()]
    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for archive in archives
        for headers, block in archive
    }
    assert len(archives) == 4 and len(records) == sum(map(len, archives))
    assert all(archive[0][0]["WARC-Type"] == "warcinfo" for archive in archives)
    for headers, block in (
        record for record in records.values() if record[0]["WARC-Type"] == "revisit"
    ):
        original, _ = records[headers["WARC-Refers-To"]]
        assert (
            original["WARC-Type"] == "response"
            and block.index(b"\r\n\r\n") == len(block) - 4
        )
        assert headers["WARC-Profile"].endswith("identical-payload-digest")
        assert headers["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
        assert headers["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]


def build_raw_warc_record(
    record_id: int, record_type: str, block: bytes, *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: 200{record_id}-01-01T00:00:00Z",
    ]
    lines += [
        "Content-Type: application/http;\r\n msgtype=response",
        *extra_headers,
        f"content-length:{len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_revisits_from_other_crawlers_resolve_to_earliest_capture(spark, tmp_path):
    http_headers = b"HTTP/1.0 200 OK\nServer: x\n\n"
    later_records = [
        build_raw_warc_record(2, "response", http_headers + b"same"),
        build_raw_warc_record(
            3,
            "request",
            b"GET / HTTP/1.0\r\n\r\n",
            "WARC-Concurrent-To: <2>",
            "WARC-Concurrent-To: <4>",
        ),
        build_raw_warc_record(4, "revisit", b"", "WARC-Refers-To: <2>"),
        build_raw_warc_record(
            5,
            "revisit",
            http_headers,
            f"WARC-Payload-Digest: SHA1:{sha1(b'same').hexdigest()}",
        ),
        build_raw_warc_record(
            6, "revisit", http_headers, "WARC-Refers-To: <elsewhere>"
        ),
    ]
    (tmp_path / "raw/old").mkdir(parents=True)
    (tmp_path / "raw/a.warc.gz").write_bytes(gzip.compress(b"".join(later_records)))
    (tmp_path / "raw/old/b.warc").write_bytes(
        build_raw_warc_record(1, "response", http_headers + b"same")
    )
    (tmp_path / "raw/.a.warc.gz").write_bytes(b"left by a lost task")
    for source, target in ("raw", "once"), ("once", "twice"):
        warc.deduplicate_archives(spark, f"{tmp_path}/{source}", f"{tmp_path}/{target}")
    assert collect_by_key(
        read_resolved_archives(spark, tmp_path / "twice"),
        "record_id",
        "record_type refers_to_id payload",
    ) == {
        "<1>": ("response", None, b"same"),
        **dict.fromkeys(["<2>", "<4>", "<5>"], ("revisit", "<1>", b"same")),
        "<6>": ("revisit", "<elsewhere>", None),
    }
    assert (
        gzip.decompress((tmp_path / "twice/a.warc.gz").read_bytes()).count(
            b"WARC-Concurrent-To"
        )
        == 2
    )
    assert (tmp_path / "twice/old/b.warc").read_bytes().startswith(b"WARC/1.1\r\n")


# These corrupt files are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [
        build_raw_warc_record(1, "response", b"block")[:-6],
        gzip.compress(b"WARC/1.0")[:-4],
        b"<p>",
    ],
    ids=["cut_record", "cut_gzip", "no_archive"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises((PythonException, Py4JJavaError), match=re.escape("bad.warc: ")):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_responses(pages(spark, []), str(tmp_path))


def test_job_reports_every_page(spark, small_dir, tmp_path):
    originals = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    duplicates = [
        page | {"page_id": page["page_id"] + 10**6} for page in originals[::3]
    ]
    pq.write_table(
        pa.Table.from_pylist(duplicates + originals), tmp_path / "pages.parquet"
    )
    expected = {}
    for page in originals + duplicates:
        payload = page["html"].encode()
        original_id = page["page_id"] % 10**6
        record_fields = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        expected[page["page_id"]] = (
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *record_fields,
        )
    actual = jobs.archived_pages(spark, str(tmp_path))
    assert (
        collect_by_key(
            actual, "page_id", "payload_bytes payload_digest record_type refers_to"
        )
        == expected
    )

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from reachwise.llm.warc import parse_record
from reachwise.llm.web_archives import (
    find_packages,
    list_package_members,
    read_index,
    read_records,
    write_packages,
)
from reachwise.llm.zip_directory import ArchiveError, list_members, stream_member
from tests.helpers import collect_by_key, collect_column, frame
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_zip_archive(
    members: dict[str, tuple[bytes, int]], comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (content, compression) in members.items():
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def make_external_record(record_type: str, content_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record formatted as a third-party tool might write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type:\r\n {content_type}\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    members = {
        "small": (b"x", zipfile.ZIP_STORED),
        "archive/ä.warc": (b"stored " * 500, zipfile.ZIP_STORED),
        "empty": (b"", zipfile.ZIP_STORED),
        "indexes/index.cdxj": (b"deflated " * 400_000, zipfile.ZIP_DEFLATED),
    }
    data = build_zip_archive(
        members, comment=b"a comment with PK\x05\x06 and then enough for an end record"
    )
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    actual = {
        m.name: (b"".join(stream_member(file, m)), m.method) for m in list_members(file)
    }
    assert actual == members


def test_reads_offsets_beyond_four_gigabytes(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as out:
        out.seek(2**32 + 7)
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = list_members(file)
        assert member.offset > 2**32 and list(stream_member(file, member)) == [b"away"]


def test_corrupt_data_raises_archive_error():
    """The corrupt inputs are synthetic test data."""
    data = build_zip_archive({"a": (b"content", zipfile.ZIP_STORED)})
    for corrupt_data in (
        b"",
        b"PK\x05\x06",
        data[:-3],
        data[5:],
        data.replace(b"PK\x01", b"PK\x09"),
    ):
        with pytest.raises(ArchiveError):
            list(list_members(pa.BufferReader(corrupt_data)))
    with pytest.raises(ArchiveError):
        parse_record(
            make_external_record("resource", "text/plain", b"twelve bytes")[:-9]
        )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, tiny_broadcasts):
    edge_case_html = "Ü 東京\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [(n, f"https://a.example/{n}", f"<p>{n % 8}</p>") for n in range(100, 140)]
    pages += [
        (1, None, None),
        (2, "", ""),
        (4, "http://b.example/a b\r\nX: ü", edge_case_html),
    ]
    pages += [
        (3, "x", edge_case_html),
        (3, "x", edge_case_html),
        (None, "y", edge_case_html),
        (-5, "z", generate_text(1, 400_000)),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, SCHEMA, pages), "text", "original"
    ).repartition(3)
    output_dir = tmp_path / "with space"
    packages = write_packages(pages_df, str(output_dir), records_per_package=10)
    assert (
        sum(collect_column(packages, "n_records")) == len(pages)
        and packages.count() > 3
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            n
            for n, _, other_html in pages
            if n is not None and (other_html or "") == (html or "")
        )
        record_type, refers_to = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, record_type, refers_to, payload, base32_sha1(payload), True)
        )
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_digest",
        "digest_matches",
    )
    index_df = read_index(find_packages(spark, str(output_dir)))
    actual = [tuple(row) for row in read_records(index_df).select(*columns).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    revisit_df = index_df.filter("url = 'https://a.example/139'")
    assert collect_column(read_records(revisit_df, index_df), "payload") == [
        b"<p>3</p>"
    ]
    assert collect_column(read_records(revisit_df), "payload") == [None]

    archives = [zipfile.ZipFile(path) for path in output_dir.iterdir()]
    warc_bytes = b"".join(
        gzip.decompress(archive.read("archive/data.warc.gz")) for archive in archives
    )
    assert warc_bytes.count(b"<p>3</p>") == 1 and all(
        archive.testzip() is None for archive in archives
    )
    assert list_package_members(packages).count() == 3 * len(archives)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        SCHEMA,
        [(1, "a", "ab"), (2, "a", "ab"), (3, "a", "abc"), (4, "a", "abc")],
    )
    records = read_records(
        read_index(write_packages(pages_df, str(tmp_path), min_revisit_bytes=3))
    )
    assert collect_column(records.filter("record_type = 'revisit'"), "page_id") == [4]


def test_reads_third_party_package(spark, tmp_path):
    chunked_response = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked_response += b"2\r\nno\r\n1\r\nt\r\n0\r\n\r\n"
    raw_record = make_external_record("response", "application/http", chunked_response)
    gzipped_record = gzip.compress(
        make_external_record("resource", "text/plain", b"note")
    )
    entries = [("a.warc", 3, raw_record), ("b.warc.gz", 0, gzipped_record)]
    lines = [
        f"example)/ 2020 {json.dumps({'filename': name, 'offset': offset, 'length': len(record)})}"
        for name, offset, record in entries
    ]
    index = gzip.compress(f"!meta 0 {{}}\n{lines[0]}\n".encode()) + gzip.compress(
        lines[1].encode()
    )
    members = {
        "archive/a.warc": (b"pad" + raw_record, zipfile.ZIP_STORED),
        "archive/b.warc.gz": (gzipped_record, zipfile.ZIP_STORED),
        "indexes/index.cdx.gz": (index, zipfile.ZIP_DEFLATED),
    }
    path = tmp_path / "other.wacz"
    path.write_bytes(build_zip_archive(members))
    packages = frame(spark, "package string", [str(path), str(path), None])
    rows = collect_by_key(read_records(read_index(packages)), "record_type")
    assert (rows["response"].status, rows["response"].payload) == (404, b"not")
    assert (rows["resource"].payload, rows["resource"].digest_matches) == (
        b"note",
        None,
    )

    path.write_bytes(
        build_zip_archive(
            members | {"archive/a.warc": (raw_record, zipfile.ZIP_DEFLATED)}
        )
    )
    with pytest.raises(
        PythonException, match="other.wacz cannot be read: a.warc is not a stored"
    ):
        read_index(packages)


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    packages = write_packages(frame(spark, SCHEMA, []), str(tmp_path))
    assert (
        read_records(read_index(packages)).collect() == [] == list(tmp_path.iterdir())
    )

"""Read and write ZIP-packaged web archives (WACZ), using range reads instead of extraction.

A package holds WARC files without ZIP compression under ``archive/`` and their CDXJ indexes under
``indexes/``. Executors open packages through ``pyarrow.fs``, so they can be stored on a shared
mount, on HDFS or in an object store.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.blocks import BLOCK_BYTES, Columns, map_partitions, iter_text_blocks
from reachwise.llm.documents import join_document_results
from reachwise.llm.warc import (
    Capture,
    Record,
    format_record,
    format_index_line,
    parse_record,
    payload_digest,
)
from reachwise.llm.zip_directory import (
    STORED,
    ArchiveError,
    Member,
    inflate,
    list_members,
    read_range,
    stream_member,
)
from reachwise.session import get_task_count
from reachwise.sources.folder import Folder
from reachwise.sources.scratch import materialize

RECORDS_PER_PACKAGE = 100_000

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
# Offsets are bucketed into ranges of this size; one task reads each range sequentially.
_READ_RANGE_BYTES = 2**20
_BATCH_ROWS = 4096

_MEMBER_SCHEMA = (
    "package string, name string, method int, offset long, stored_size long, size long"
)
_INDEX_SCHEMA = (
    "url string, timestamp string, digest string, is_revisit boolean, "
    "package string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, date string, record_id string, record_type string, status int, "
    "refers_to long, payload binary, payload_digest string, digest_matches boolean"
)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write a record for each ``page_id, url, html`` row; return ``package`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and its duplicates as revisits. Null ids sort last, and rows that tie for
    the smallest id are all responses. Null html becomes an empty payload, a missing URL becomes
    ``about:blank``, other columns are ignored, and empty input writes no package. Large payloads
    are never split across records.

    Each task writes its packages to hidden temporary files and renames them on completion. A
    retried task overwrites its previous attempt's packages; nothing else in ``output_dir`` changes.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    prefix = (
        f"{Folder(pages.sparkSession, output_dir).qualified().path}/{uuid.uuid4().hex}"
    )
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("text"),
    )
    content_hash = F.unhex(F.sha2("text", 256))
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    )
    originals_df = (
        payloads_df.filter(F.length("text") >= min_revisit_bytes)
        .groupBy(content_hash.alias("doc"))
        .agg(first_page.alias("first"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .select("doc", "first.page_id", "first.url")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for block in iter_text_blocks(batches) for row in block.to_pylist())
        for package_idx, first_row in enumerate(rows):
            package = (
                f"{prefix}-{TaskContext.get().partitionId():05}-{package_idx:03}.wacz"
            )
            package_rows = chain([first_row], islice(rows, records_per_package - 1))
            yield {
                "package": [package],
                "n_records": [_write_package(package, package_rows, date)],
            }

    joined_df = join_document_results(
        payloads_df, content_hash, originals_df, "original"
    )
    return materialize(
        map_partitions(joined_df, "package string, n_records long", write_partition),
        "packages",
    )


def find_packages(
    spark: SparkSession, input_dir: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``package`` paths in a directory without reading the files."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files_df = reader.option("pathGlobFilter", pattern).load(input_dir)
    return files_df.select(F.col("path").alias("package"))


def list_package_members(packages: DataFrame) -> DataFrame:
    """Return one row per ZIP member of each distinct ``package``, with its data offset."""

    def read_members(package: str) -> Iterator[dict]:
        with _open_package(package) as file:
            yield from (
                {"package": package, **member._asdict()}
                for member in list_members(file)
            )

    return _flat_map_packages(packages, _MEMBER_SCHEMA, read_members)


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record of each distinct ``package``, with its byte range.

    Only the ZIP directory and the indexes are read; indexes may be deflated or gzipped. Null paths
    are skipped. The job fails with an ``ArchiveError`` naming the package if it is corrupt, has no
    index, or applies ZIP compression to a WARC file.
    """
    return materialize(
        _flat_map_packages(packages, _INDEX_SCHEMA, _read_index_entries),
        "archive-index",
    )


def read_records(entries: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Fetch the record for each ``read_index`` row; filter the rows first to reduce I/O.

    Revisits are matched to responses by digest, using ``index`` (default: ``entries``). A matched
    revisit gets the response's payload and its page id as ``refers_to``; otherwise both are null.
    ``payload_digest`` is the base32 SHA-1 of the bytes read, and ``digest_matches`` compares it
    with the record's declared digest (null if it declares no SHA-1). Only offsets and lengths are
    shuffled, not payloads, and large packages are split across tasks.
    """
    location = F.struct("package", "offset", "length")
    revisit_digests_df = entries.filter("is_revisit").select("digest").distinct()
    responses_df = (entries if index is None else index).filter("NOT is_revisit")
    originals_df = (
        responses_df.join(revisit_digests_df, "digest", "left_semi")
        .groupBy(F.col("digest").alias("doc"))
        .agg(F.min(location).alias("place"))
        .select("doc", "place.*")
    )
    requested_df = entries.select("package", "offset", "length", "digest", "is_revisit")
    resolved_df = join_document_results(
        requested_df, F.col("digest"), originals_df, "original"
    ).drop("digest")
    offset_bucket = F.floor(F.col("offset") / _READ_RANGE_BYTES)
    sorted_df = resolved_df.repartition(
        get_task_count(entries.sparkSession), "package", offset_bucket
    ).sortWithinPartitions("package", "offset")
    return map_partitions(
        sorted_df,
        _RECORD_SCHEMA,
        lambda batches: _batch_rows(_fetch_records(_rows(batches))),
    )


def _write_package(package: str, pages: Iterable[dict], date: str) -> int:
    filesystem, path = _resolve_file_system(package)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent_dir)
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(temp_path) as out, zipfile.ZipFile(
        out, "w"
    ) as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                record, line = _format_record_and_index_line(page, date, size)
                size += member.write(record)
                checksum.update(record)
                index_lines.append(line)
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(_INDEX_MEMBER, index)
        resources = [
            _resource_descriptor(_WARC_MEMBER, size, checksum.hexdigest()),
            _resource_descriptor(
                _INDEX_MEMBER, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(manifest))
    filesystem.move(temp_path, path)
    return len(index_lines)


def _format_record_and_index_line(
    row: dict, date: str, offset: int
) -> tuple[bytes, str]:
    page = Capture(row["page_id"], row["url"])
    digest = payload_digest(row["text"])
    is_revisit = row["original"] and row["original"]["page_id"] != page.page_id
    original = Capture(**row["original"]) if is_revisit else None
    record = format_record(page, row["text"], digest, date, original)
    line = format_index_line(
        page,
        date,
        mime="warc/revisit" if original else "text/html",
        status="200",
        digest=f"sha1:{digest}",
        length=str(len(record)),
        offset=str(offset),
        filename=posixpath.basename(_WARC_MEMBER),
    )
    return record, line


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}


def _flat_map_packages(packages: DataFrame, schema: str, read_package) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _batch_rows(
            result for row in _rows(batches) for result in read_package(row["package"])
        )

    paths_df = packages.select("package").dropna()
    partitioned_df = paths_df.repartition(
        get_task_count(packages.sparkSession), "package"
    ).distinct()
    return map_partitions(partitioned_df, schema, read_partition)


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = {member.name: member for member in list_members(file)}
        indexes = [
            member for name, member in members.items() if name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ArchiveError("There is no CDXJ index")
        for line in chain.from_iterable(_read_lines(file, index) for index in indexes):
            if line.strip() and not line.startswith(b"!"):
                yield {"package": package, **_resolve_index_entry(line, members)}


def _read_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = stream_member(file, member)
    partial_line = b""
    for chunk in (
        inflate(chunks, _GZIP_WINDOW_BITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _resolve_index_entry(line: bytes, members: dict[str, Member]) -> dict:
    """Parse an index line and convert its WARC-relative offset to a package offset."""
    _, timestamp, fields = line.split(b" ", 2)
    entry = json.loads(fields)
    name = entry["filename"]
    offset = int(entry["offset"])
    length = int(entry["length"])
    member = members.get(f"archive/{name}") or members.get(name)
    if not member or member.method != STORED:
        raise ArchiveError(f"{name} is not a stored member")
    if not 0 <= offset <= offset + length <= member.size:
        raise ArchiveError(f"The index points outside {name}")
    return {
        "url": entry.get("url"),
        "timestamp": timestamp.decode(),
        "digest": entry.get("digest", "").rpartition(":")[2] or None,
        "is_revisit": entry.get("mime") == "warc/revisit",
        "offset": member.offset + offset,
        "length": length,
    }


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    cache = _ResponseCache()
    for package, package_entries in groupby(entries, itemgetter("package")):
        with _open_package(package) as file:
            for entry in package_entries:
                record = parse_record(
                    read_range(file, entry["offset"], entry["length"])
                )
                if record.fields.get("warc-type") != "revisit":
                    yield _describe(record, record)
                else:
                    yield _describe(
                        record, entry["original"] and cache.at(**entry["original"])
                    )


class _ResponseCache:
    """Per-task cache of recent responses, to avoid refetching them for every revisit."""

    def __init__(self):
        self.records, self.n_bytes = {}, 0

    def at(self, package: str, offset: int, length: int) -> Record:
        if (package, offset) not in self.records:
            if self.n_bytes > 8 * BLOCK_BYTES:
                self.records, self.n_bytes = {}, 0
            with _open_package(package) as file:
                record = parse_record(read_range(file, offset, length))
            self.records[package, offset] = record
            self.n_bytes += length + len(record.payload)
        return self.records[package, offset]


def _describe(record: Record, original: Record | None) -> dict:
    """Convert a record to an output row, taking the payload from ``original``."""
    digest = original and payload_digest(original.payload)
    algorithm, _, declared_digest = record.fields.get(
        "warc-payload-digest", ""
    ).partition(":")
    return {
        "page_id": record.page_id,
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "status": record.status,
        "refers_to": original.page_id if original and original is not record else None,
        "payload": original and original.payload,
        "payload_digest": digest,
        "digest_matches": (
            digest == declared_digest if original and algorithm == "sha1" else None
        ),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_rows(rows: Iterable[dict]) -> Iterator[Columns]:
    """Group rows into columnar batches bounded by row count and payload size."""
    rows = iter(rows)
    for first_row in rows:
        batch, n_bytes = [], 0
        for row in chain([first_row], islice(rows, _BATCH_ROWS - 1)):
            batch.append(row)
            n_bytes += len(row.get("payload") or b"")
            if n_bytes > BLOCK_BYTES:
                break
        yield {name: [row[name] for row in batch] for name in first_row}


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, allowing for Hadoop's unescaped local ``file:`` URIs."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_file_system(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, OSError, zlib.error) as error:
            raise ArchiveError(f"{package} cannot be read: {error}") from error

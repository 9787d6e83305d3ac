"""Format and parse individual WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from reachwise.llm.zip_directory import ArchiveError

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Capture(NamedTuple):
    """The id and URL that identify a page in a WARC record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.page_id} {digest}').urn}>"


class Record(NamedTuple):
    fields: dict[str, str]  # WARC header fields, keyed by lowercase name
    status: int | None
    payload: bytes

    @property
    def page_id(self) -> int | None:
        value = self.fields.get(PAGE_ID_FIELD.lower(), "")
        return int(value) if re.fullmatch(r"-?\d{1,19}", value) else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a gzipped response record, or a revisit record with no payload if ``original`` is set."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        PAGE_ID_FIELD: page.page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original.record_id(digest)
        fields["WARC-Refers-To-Target-URI"] = original.uri
        fields["WARC-Refers-To-Date"] = date
    return gzip.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE, 1, mtime=0
    )


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. For HTTP messages, the payload is the de-chunked body."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    version, fields, content = _split_header(data)
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(content)
    ):
        raise ArchiveError("This is not a whole WARC record")
    block = content[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, block)
    start_line, http_headers, body = _split_header(block)
    status_match = re.match(r"HTTP/\S+ (\d{3})", start_line)
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return Record(fields, status_match and int(status_match[1]), body)


def format_index_line(page: Capture, date: str, **entry) -> str:
    """Format a CDXJ line: SURT-style URL key (host reversed), timestamp and JSON entry."""
    key = page.uri.lower()
    if url_match := re.match(r"https?://([^/?#]*)/?([^#]*)", key):
        key = f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
    timestamp = "".join(filter(str.isdigit, date))
    return f"{key} {timestamp} {json.dumps({'url': page.uri, **entry})}\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, _, value in pairs},
        body,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Some crawlers keep the header but store an already decoded body, which is returned unchanged.
    """
    size_pattern = re.compile(rb"([0-9a-fA-F]+)(;[^\r]*)?\r\n")
    chunks = []
    offset = 0
    while size_match := size_pattern.match(body, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = min(size_match.end() + size + 2, len(body))
    return body

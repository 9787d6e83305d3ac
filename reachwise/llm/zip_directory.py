"""Read the central directory of a ZIP or ZIP64 file using range reads (see PKWARE's APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record type. Unused fields are skipped as padding.
_EOCD_RECORD = (
    b"PK\x05\x06",
    "<10xHIIH",
)  # entries, directory size, directory offset, comment length
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<8xQ4x"  # offset of the ZIP64 EOCD record
_ZIP64_EOCD_RECORD = (
    b"PK\x06\x06",
    "<32xQQQ",
)  # entries, directory size, directory offset
# flags, method, stored size, size, name length, extra field length, comment length, header offset
_CENTRAL_DIRECTORY_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_FILE_HEADER = b"PK\x03\x04", "<26xHH"  # name length, extra field length

_ZIP64_FIELD, _IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


class Member(NamedTuple):
    name: str
    method: int
    offset: int  # byte offset of the member's data in the ZIP file
    stored_size: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory's members, resolving data offsets from their local headers."""
    n_entries, size, offset = _locate_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(n_entries):
        fields, pos = _unpack_record(_CENTRAL_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        pos += name_len + extra_len + comment_len
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        size, stored_size, header_offset = _apply_zip64_extra(
            (size, stored_size, header_offset), extra
        )
        # The local header's extra field may differ in length from the central directory's.
        lengths, fixed_size = _unpack_record(
            _LOCAL_FILE_HEADER,
            read_range(file, header_offset, _size(_LOCAL_FILE_HEADER)),
        )
        yield Member(
            name, method, header_offset + fixed_size + sum(lengths), stored_size, size
        )


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or length < 0 or offset + length > file.size():
        raise ArchiveError(f"Bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    end = member.offset + member.stored_size
    starts = range(member.offset, end, _CHUNK_BYTES)
    chunks = (
        read_range(file, start, min(_CHUNK_BYTES, end - start)) for start in starts
    )
    return inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ArchiveError("A compressed stream is cut short")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    length = min(
        file.size(),
        _size(_ZIP64_EOCD_LOCATOR) + _size(_EOCD_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = read_range(file, file.size() - length, length)
    # The signature can also appear in a comment. The real EOCD record's comment ends at EOF.
    pos = max(length - _size(_EOCD_RECORD) + len(_EOCD_RECORD[0]), 0)
    while (pos := tail.rfind(_EOCD_RECORD[0], 0, pos)) >= 0:
        (*directory_info, comment_len), end = _unpack_record(_EOCD_RECORD, tail, pos)
        if end + comment_len == length:
            break
    else:
        raise ArchiveError("There is no end of a ZIP directory")
    locator_pos = pos - _size(_ZIP64_EOCD_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR[0], locator_pos):
        (offset,), _ = _unpack_record(_ZIP64_EOCD_LOCATOR, tail, locator_pos)
        directory_info, _ = _unpack_record(
            _ZIP64_EOCD_RECORD, read_range(file, offset, _size(_ZIP64_EOCD_RECORD))
        )
    return tuple(directory_info)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    n_overflows = values.count(_IN_ZIP64_FIELD)
    pos = 0
    while n_overflows and pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD and 8 * n_overflows <= min(
            length, len(extra) - pos - 4
        ):
            zip64_values = iter(struct.unpack_from(f"<{n_overflows}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + length
    if n_overflows:
        raise ArchiveError("A ZIP64 extra field is missing")
    return list(values)


def _size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack_record(
    record_spec: tuple[bytes, str], data: bytes, pos: int = 0
) -> tuple[tuple[int, ...], int]:
    """Unpack the record at ``pos`` and return its fields and end position."""
    signature, struct_format = record_spec
    if not data.startswith(signature, pos) or pos + _size(record_spec) > len(data):
        raise ArchiveError(f"Expected a ZIP record {signature!r}")
    return struct.unpack_from(struct_format, data, pos), pos + _size(record_spec)

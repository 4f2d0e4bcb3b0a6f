"""Locate the members of a ZIP file with a few range reads, following PKWARE's APPNOTE 6.3."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8

# Signature and struct format of each record. Unused fields are skipped.
_EOCD = (
    b"PK\x05\x06",
    "<4x6xHIIH",
)  # entries, directory size, directory offset, comment length
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4x4xQ4x"  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = b"PK\x06\x06", "<4x28xQQQ"  # entries, directory size, directory offset
_CENTRAL_HEADER = (
    b"PK\x01\x02",
    "<4x4xHH8xIIHHH8xI",
)  # flags, method, two sizes, three lengths, offset
_LOCAL_HEADER = b"PK\x03\x04", "<4x22xHH"  # name length, extra length

_END_BYTES = 22
_LOCATOR_BYTES = 20
_END_64_BYTES = 56
_CENTRAL_BYTES = 46
_LOCAL_BYTES = 30
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_FIELD, _IN_ZIP64_FIELD = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


class Member(NamedTuple):
    name: str
    method: int
    header_offset: int
    stored_bytes: int


def read_directory(file: NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory."""
    num_entries, size, offset = _find_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(num_entries):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack(_CENTRAL_HEADER, directory, pos)
        extra_pos = pos + _CENTRAL_BYTES + name_len
        encoding = "utf-8" if flags & _UTF8_FLAG else "cp437"
        name = directory[pos + _CENTRAL_BYTES : extra_pos].decode(encoding)
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"member {name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset],
            directory[extra_pos : extra_pos + extra_len],
        )
        yield Member(name, method, header_offset, compressed_size)
        pos = extra_pos + extra_len + comment_len


def data_offset(file: NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header may be longer than its directory entry."""
    name_len, extra_len = _unpack(
        _LOCAL_HEADER, file.read_at(_LOCAL_BYTES, member.header_offset)
    )
    return member.header_offset + _LOCAL_BYTES + name_len + extra_len


def _find_directory(file: NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    tail_bytes = min(file.size(), _LOCATOR_BYTES + _END_BYTES + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    # The archive comment may contain the signature. The real EOCD record's comment ends at EOF.
    pos = len(tail) - _END_BYTES + 1
    while pos > 0 and (pos := tail.rfind(_EOCD[0], 0, pos + 3)) >= 0:
        *directory_info, comment_len = _unpack(_EOCD, tail, pos)
        if pos + _END_BYTES + comment_len != len(tail):
            continue
        if pos >= _LOCATOR_BYTES and tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], pos - _LOCATOR_BYTES
        ):
            (eocd_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, pos - _LOCATOR_BYTES)
            return _unpack(_ZIP64_EOCD, file.read_at(_END_64_BYTES, eocd_offset))
        return tuple(directory_info)
    raise ArchiveError("no end of central directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field, in order."""
    num_overflows = values.count(_IN_ZIP64_FIELD)
    pos = 0
    if not num_overflows:
        return values
    while pos + 4 + 8 * num_overflows <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflows}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + size
    raise ArchiveError("a ZIP64 extra field is missing")


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, fmt = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + struct.calcsize(
        fmt
    ):
        raise ArchiveError(
            f"a ZIP record with signature {signature.hex()} is missing or cut off"
        )
    return struct.unpack_from(fmt, data, offset)

"""List the members of a ZIP file from its central directory so they can be read by byte range."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

ReadRange = Callable[[int, int], bytes]
"""A callable that takes an offset and a length and returns the bytes in that range."""

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts. Pad bytes (x) skip fields that are not needed here.
_END, _END_LAYOUT = b"PK\x05\x06", "<4s6xHIIH"
_LOCATOR = b"PK\x06\x07"
_LOCATOR_LAYOUT = "<4s4xQ4x"
_END64, _END64_LAYOUT = b"PK\x06\x06", "<4s28xQQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = "<4s4xHH8xIIHHH8xI"
_LOCAL, _LOCAL_LAYOUT = b"PK\x03\x04", "<4s22xHH"
_ZIP64_FIELD = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class ArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt or does not support range reads."""


class ZipMember(NamedTuple):
    name: str
    method: int
    stored_size: int
    size: int
    header_offset: int


def list_members(read_range: ReadRange, file_size: int) -> Iterator[ZipMember]:
    """Yield the central directory entries, with ZIP64 sizes and offsets resolved."""
    entry_count, size, offset = _find_central_directory(read_range, file_size)
    directory, position = read_range(offset, size), 0
    for _ in range(entry_count):
        fields = _unpack(_ENTRY, _ENTRY_LAYOUT, directory, position)
        (
            flags,
            method,
            stored_size,
            size,
            name_size,
            extra_size,
            comment_size,
            header_pos,
        ) = fields
        name_pos = position + calcsize(_ENTRY_LAYOUT)
        extra_pos = name_pos + name_size
        position = extra_pos + extra_size + comment_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + extra_size]
        size, stored_size, header_pos = _resolve_zip64_values(
            [size, stored_size, header_pos], extra
        )
        yield ZipMember(name, method, stored_size, size, header_pos)


def get_data_offset(read_range: ReadRange, member: ZipMember) -> int:
    """Return the offset of a member's data.

    Reads the local header, whose length can differ from that of the central directory entry.
    """
    header = read_range(member.header_offset, calcsize(_LOCAL_LAYOUT))
    return (
        member.header_offset
        + len(header)
        + sum(_unpack(_LOCAL, _LOCAL_LAYOUT, header, 0))
    )


def _find_central_directory(
    read_range: ReadRange, file_size: int
) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file_size, calcsize(_LOCATOR_LAYOUT) + calcsize(_END_LAYOUT) + _MAX_COMMENT
    )
    tail = read_range(file_size - tail_size, tail_size)
    eocd_pos = max(0, len(tail) - calcsize(_END_LAYOUT) + len(_END))
    while (eocd_pos := tail.rfind(_END, 0, eocd_pos)) >= 0:
        entry_count, size, offset, comment_size = _unpack(
            _END, _END_LAYOUT, tail, eocd_pos
        )
        # The signature can also appear in the archive comment. The real end of central directory
        # (EOCD) record and its comment end exactly at the end of the file.
        if eocd_pos + calcsize(_END_LAYOUT) + comment_size != len(tail):
            continue
        locator_pos = eocd_pos - calcsize(_LOCATOR_LAYOUT)
        if locator_pos < 0 or not tail.startswith(_LOCATOR, locator_pos):
            return entry_count, size, offset
        (eocd64_pos,) = _unpack(_LOCATOR, _LOCATOR_LAYOUT, tail, locator_pos)
        return _unpack(
            _END64, _END64_LAYOUT, read_range(eocd64_pos, calcsize(_END64_LAYOUT)), 0
        )
    raise ArchiveError("no end of a ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the entry's ZIP64 extra field."""
    position = 0
    while position + 4 <= len(extra):
        header_id, size = unpack_from("<HH", extra, position)
        if header_id == _ZIP64_FIELD and size >= 8 * values.count(_SEE_ZIP64):
            zip64_values = iter(unpack_from(f"<{size // 8}Q", extra, position + 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        position += 4 + size
    return values


def _unpack(signature: bytes, layout: str, data: bytes, position: int) -> tuple:
    if position + calcsize(layout) > len(data) or not data.startswith(
        signature, position
    ):
        raise ArchiveError(f"the ZIP record {signature!r} is missing or cut off")
    return unpack_from(layout, data, position)[1:]

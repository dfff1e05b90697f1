"""Reading stored members of ZIP archives in place.

Only the directories at the end of an archive are parsed. They say where each
member lies, so a part of a stored member is read as a part of the archive,
without extraction. ZIP64 directories are understood, which archives over 4 GB
or with over 65,535 members have.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_STORED = 0
_MAX_COMMENT = 1 << 16


class Member(NamedTuple):
    """Where the content of a stored member starts in the archive, and its size."""

    start: int
    size: int


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the archive ends early")
    return data


def _directory(file: BinaryIO) -> tuple[int, int, int]:
    """Offset and size of the central directory, and its number of entries."""
    end = file.seek(0, 2)
    tail_at = max(0, end - 22 - _MAX_COMMENT)
    tail = _read(file, tail_at, end - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(b"PK\x05\x06", 0, at)  # the signature was part of a comment
    if at < 0:
        raise ValueError("not a ZIP archive")
    entries, size, offset = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (size, offset):
        signature, _, at64, _ = struct.unpack("<4sIQI", _read(file, tail_at + at - 20, 20))
        if signature == b"PK\x06\x07":
            entries, size, offset = struct.unpack_from("<QQQ", _read(file, at64, 56), 32)
    return offset, size, entries


def stored_members(file: BinaryIO) -> dict[str, Member]:
    """The uncompressed members of an archive by name."""
    offset, size, entries = _directory(file)
    directory, at, found = _read(file, offset, size), 0, {}
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, unpacked, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (local,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                values = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                unpacked = next(values) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(values) if packed == 0xFFFFFFFF else packed
                local = next(values) if local == 0xFFFFFFFF else local
            extra = extra[4 + length :]
        if method == _STORED and not flags & 1:
            header = _read(file, local, 30)
            start = local + 30 + sum(struct.unpack_from("<HH", header, 26))
            found[name] = Member(start, packed)
    return found


def read_range(file: BinaryIO, member: Member, offset: int, size: int) -> bytes:
    """``size`` bytes of a member from ``offset`` on."""
    if offset < 0 or offset + size > member.size:
        raise ValueError("the range leaves the member")
    return _read(file, member.start + offset, size)

"""Reader for ARC v1 and v2 files. Each record is a header line followed by the number of bytes it declares."""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

_MAX_LINE_BYTES = 1024 * 1024
_READ_BYTES = 16 * 1024 * 1024

# Header patterns by ARC version. Legacy crawlers left spaces in URLs and content types, and truncated dates.
_COMMON_FIELDS = (
    rb"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*?)"
)
_HEADERS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _COMMON_FIELDS + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,18})\r?\n"
    ),
}


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated."""


class ArcRecord(NamedTuple):
    """A capture, or the file description if `offset` is 0. Offsets are in uncompressed bytes; dates are UTC."""

    offset: int
    url: bytes
    address: str
    date: datetime
    content_type: str
    content: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records in file order. The first is the file description, which declares the version of all headers."""
    version, offset = None, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        content = b""
        if line.strip() or not version:
            # The length is the last field in both versions, so the content can be read before the version is known.
            content = read_exactly(
                stream, int(_parse_header(line, version or 1, offset)["length"])
            )
            version = version or _parse_version(line, content)
            yield _build_record(_parse_header(line, version, offset), offset, content)
        offset += len(line) + len(content)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record declares {length} bytes, but the file ends {remaining} short of that"
        )
    return b"".join(chunks)


def _parse_version(line: bytes, description: bytes) -> int:
    version_match = re.match(rb"([12]) ", description)
    if not line.startswith(b"filedesc:") or not version_match:
        raise CorruptArchiveError(
            "the file does not start with a description of ARC version 1 or 2"
        )
    return int(version_match[1])


def _parse_header(line: bytes, version: int, offset: int) -> re.Match:
    if not (header := _HEADERS[version].fullmatch(line)):
        raise CorruptArchiveError(f"no version {version} header at byte {offset}")
    return header


def _build_record(header: re.Match, offset: int, content: bytes) -> ArcRecord:
    digits = header["date"].decode().ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}")
    except ValueError as error:
        raise CorruptArchiveError(
            f"impossible date {digits} at byte {offset}"
        ) from error
    address, content_type = (
        header[name].decode("ascii", "replace") for name in ("address", "content_type")
    )
    return ArcRecord(offset, header["url"], address, date, content_type, content)

"""Writing and reading individual WARC 1.1 records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from hailyard.llm.arc import CorruptArchiveError, read_exactly

# The standard profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_HEADERS = re.compile(rb"\n\r?\n")


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty `fields` and adding the digest and length of `block`."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {' '.join(value.split())}\r\n"
        for name, value in all_fields.items()
        if value
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lower-case name) and block, verifying any declared SHA-1 block digest."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with a WARC version")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record declares no length")
        block = read_exactly(stream, int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != digest(block):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by WARC fields."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if it is not an HTTP response) and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = match.end() if (match := _END_OF_HEADERS.search(block)) else len(block)
    return block[:header_end], block[header_end:]


def parse_int_header(http_headers: bytes, name: str | None) -> int | None:
    """Parse the HTTP header `name` as a signed 64-bit integer, returning None if it is missing or invalid."""
    match = name and re.search(
        rb"(?im)^" + re.escape(name.encode()) + rb": *(-?\d{1,19})\r?$", http_headers
    )
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

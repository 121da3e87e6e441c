"""Record-level I/O for the legacy ARC format (versions 1 and 2) and WARC 1.1."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Record header fields for each ARC version.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: (
        "URL",
        "IP-address",
        "Archive-date",
        "Content-type",
        "Result-code",
        "Checksum",
        "Location",
        "Offset",
        "Filename",
        "Archive-length",
    ),
}

# Overrides for the default non-whitespace field pattern. Old crawlers left spaces in URLs and content types.
ARC_PATTERNS = {
    "URL": rb".+?",
    "Archive-date": rb"\d{8,17}",
    "Content-type": rb".*?",
    "Archive-length": rb"\d{1,18}",
}

GZIP_MAGIC = b"\x1f\x8b"
READ_BYTES = 1 << 20

_HEADER_LINES = {
    version: re.compile(
        b" ".join(b"(%s)" % ARC_PATTERNS.get(name, rb"\S+") for name in names)
    )
    for version, names in ARC_FIELDS.items()
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a record, or the remainder of a file, cannot be read."""


class ArcRecord(NamedTuple):
    url: str
    ip_address: str
    date: str
    content_type: str
    block: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return a buffered stream over `file`, decompressing all members if it is gzipped."""
    stream = io.BufferedReader(file, READ_BYTES)
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(GZIP_MAGIC)
        else stream
    )


def read_arc(
    stream: BinaryIO, on_bad_header: Callable[[str], None] | None = None
) -> Iterator[ArcRecord]:
    """Yield records with ISO dates and percent-encoded URLs. Each version block sets the layout of later records.

    If a header has a malformed field but a correct length, `on_bad_header` is called with the error message and
    only that record is skipped. Without a callback, it raises `CorruptArchiveError` like any other corruption.
    """
    version = None
    while line := _next_line(stream):
        length = line.rpartition(b" ")[2]
        if not re.fullmatch(ARC_PATTERNS["Archive-length"], length):
            raise CorruptArchiveError(f"no length in the header line {line[:80]!r}")
        block = _read_exactly(stream, int(length))
        if line.startswith(b"filedesc:"):
            version = int(block[:1]) if block[:2] in (b"1 ", b"2 ") else None
        elif stream.peek(1)[:1] not in b"\r\n":
            raise CorruptArchiveError(
                f"the record {line[:80]!r} does not end where its length says"
            )
        if not version:
            raise CorruptArchiveError(
                f"no known version is declared for the header line {line[:80]!r}"
            )
        try:
            yield _parse_arc_record(line, version, block)
        except CorruptArchiveError as error:
            if not on_bad_header:
                raise
            on_bad_header(str(error))


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block, verifying any SHA-1 block digest."""
    while line := _next_line(stream):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"{line[:80]!r} does not begin a record")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        block = _read_exactly(stream, int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != digest(block):
            raise CorruptArchiveError(
                f"the block of {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def build_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and content length."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_lines.encode(), block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def escape(field: bytes, also_safe: str = "") -> str:
    """Percent-encode characters that are not allowed in a URL."""
    return quote(field, safe=f"%/:?#[]@!$&'()*+,;={also_safe}")


def _parse_arc_record(line: bytes, version: int, block: bytes) -> ArcRecord:
    match = _HEADER_LINES[version].fullmatch(line)
    if not match:
        raise CorruptArchiveError(
            f"the header line {line[:80]!r} does not fit version {version}"
        )
    url, ip_address, date, content_type = match.groups()[:4]
    return ArcRecord(
        escape(url),
        escape(ip_address),
        _iso_date(date),
        escape(content_type, also_safe=" "),
        block,
    )


def _next_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line, with no length limit, or empty bytes at EOF."""
    while line := stream.readline():
        if line.strip():
            return line.strip()
    return b""


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length raises an error instead of causing a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"the file ends {length} bytes before its last record does"
            )
        length -= len(chunks[-1])
    return b"".join(chunks)


def _iso_date(digits: bytes) -> str:
    padded = digits.decode().ljust(14, "0")
    try:
        return f"{datetime.fromisoformat(f'{padded[:8]}T{padded[8:14]}').isoformat()}Z"
    except ValueError as error:
        raise CorruptArchiveError(f"{digits!r} is not a date") from error

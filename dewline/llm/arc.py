"""Parse legacy ARC web archives, versions 1 and 2, plain or gzipped.

A file starts with a ``filedesc://`` record, whose fields identify the version. Every record has one header line, whose
last field declares the length of the block that follows.
"""

import datetime
import gzip
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

# Record header fields by format version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
_FILEDESC_PREFIX = b"filedesc://"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LENGTH = 2**31 - 1


@dataclass(frozen=True)
class ArcRecord:
    """A record at a byte ``offset`` in the uncompressed file. On ``error``, ``block`` holds the corrupt bytes."""

    offset: int
    block: bytes
    version: int | None = None
    url: str | None = None
    ip_address: str | None = None
    date: datetime.datetime | None = None
    content_type: str | None = None
    error: str | None = None


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of one file, decompressing incrementally.

    Each corrupt byte range is emitted as a single error record, and parsing resumes at the next valid header line.
    Files may be concatenated: each ``filedesc://`` record sets the version for the records that follow it.
    """
    raw = io.BytesIO(content)
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16)
        if content.startswith(_GZIP_MAGIC)
        else raw
    )
    offset = 0
    try:
        for record in _iter_records(stream):
            offset = record.offset
            yield record
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, b"", error="damaged_gzip")


def _iter_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    version, offset, skipped = None, 0, bytearray()
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        is_filedesc = line.startswith(_FILEDESC_PREFIX)
        header = _parse_header(
            line, tuple(HEADER_FIELDS) if is_filedesc or version is None else (version,)
        )
        if header is None:
            if skipped or line.strip():
                skipped += line
            continue
        if skipped:
            yield ArcRecord(start - len(skipped), bytes(skipped), error="bad_header")
            skipped.clear()
        length, fields = header
        version = fields["version"]
        block = stream.read(length)
        trailing_bytes = b"" if is_filedesc else stream.readline()
        offset += len(block) + len(trailing_bytes)
        if len(block) < length:
            yield ArcRecord(start, block, **fields, error="truncated")
        elif trailing_bytes.strip():
            yield ArcRecord(
                start, block + trailing_bytes, **fields, error="wrong_length"
            )
        else:
            yield ArcRecord(start, block, **fields)
    if skipped:
        yield ArcRecord(offset - len(skipped), bytes(skipped), error="bad_header")


def _parse_header(line: bytes, versions: tuple[int, ...]) -> tuple[int, dict] | None:
    """Return the declared block length and header fields, or None if the line is not a header in any given version."""
    for version in versions:
        field_names = HEADER_FIELDS[version]
        # Old crawlers left unescaped spaces in URLs, so split from the right.
        values = (
            line.decode(errors="replace")
            .rstrip("\r\n")
            .rsplit(" ", len(field_names) - 1)
        )
        fields = dict(zip(field_names, values))
        if (
            len(values) == len(field_names)
            and _is_number(fields["length"], 10)
            and int(fields["length"]) <= _MAX_LENGTH
        ):
            if date := _parse_date(fields["date"]):
                record_fields = {
                    name: fields[name] for name in ("url", "ip_address", "content_type")
                }
                return int(fields["length"]), record_fields | {
                    "version": version,
                    "date": date,
                }
    return None


def _parse_date(digits: str) -> datetime.datetime | None:
    """Parse ``YYYYMMDDhhmmss`` as UTC. Some archives omit the seconds or the entire time of day."""
    if len(digits) not in (8, 12, 14) or not _is_number(digits, 14):
        return None
    try:
        return datetime.datetime.fromisoformat(
            f"{digits[:8]}T{digits[8:].ljust(6, '0')}Z"
        )
    except ValueError:
        return None


def _is_number(text: str, max_digits: int) -> bool:
    return text.isascii() and text.isdigit() and len(text) <= max_digits

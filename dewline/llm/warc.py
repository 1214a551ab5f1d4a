"""The WARC 1.1 record format: digests, serialising and parsing."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE = "application/http; msgtype=response"

# Maps each column of a records table to its WARC header field.
FIELD_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_RECORD_TERMINATOR = b"\r\n\r\n"


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest with a ``sha1:`` prefix, as is conventional in web archives."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header section, including the blank line, and its payload as transferred."""
    blank_line = _BLANK_LINE.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def serialise_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise one record with its non-null ``FIELD_NAMES`` headers, block digest and content length."""
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {_escape_header_value(fields[key])}"
            for key, name in FIELD_NAMES.items()
            if fields.get(key) is not None
        ),
        f"WARC-Block-Digest: {digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str | None], bytes]]:
    """Yield the fields and block of each record in a plain or gzipped file. Corrupt records raise ``ValueError``."""
    raw = io.BytesIO(content)
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16)
        if content.startswith(b"\x1f\x8b")
        else raw
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        header = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            header[name.lower()] = value.strip(" \t")
        block = stream.read(int(header.get("content-length", 0)))
        expected_digest = header.get("warc-block-digest", "")
        if (
            stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
            or expected_digest.startswith("sha1:")
            and expected_digest != digest(block)
        ):
            raise ValueError(
                f"record {header.get('warc-record-id')} does not match its length or its digest"
            )
        yield {
            key: header.get(name.lower()) for key, name in FIELD_NAMES.items()
        }, block


def _escape_header_value(value: str) -> str:
    """Percent-encode control characters to prevent header injection."""
    return _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)

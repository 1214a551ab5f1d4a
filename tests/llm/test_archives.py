"""Test ARC parsing and conversion to WARC. All archives are synthetic, and any corruption is intentional."""

import gzip
import zlib
from pathlib import Path

import pytest

from dewline.llm import warc
from dewline.llm.arc import parse_arc
from dewline.llm.archives import convert_arc, gzip_member, read_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HEADER_LIKE_BODY = (
    b"\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n\0\xff\r\n\r\n"
)


def make_arc_record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    length: int | None = None,
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Example\nURL IP-address\n".encode(), version
    )


@pytest.fixture
def legacy(tmp_path: Path) -> str:
    v1_records = [
        make_filedesc_record(1),
        make_arc_record("http://a.example/x y", HTTP_HEADER + HEADER_LIKE_BODY),
        make_arc_record("http://a.example/empty", HTTP_HEADER),
        make_arc_record("ftp://a.example/file", HEADER_LIKE_BODY),
        b"damage\n",
    ]
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(
            "http://b.example/earlier",
            b"HTTP/1.1 200 OK\n\n" + HEADER_LIKE_BODY,
            2,
            "199501020304",
        ),
        *[make_arc_record("http://b.example/large", HTTP_HEADER + b"x" * 3_000_000, 2)]
        * 2,
    ]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return str(tmp_path / "arc")


def test_filedesc_record_sets_version_of_subsequent_headers():
    content = (
        make_filedesc_record(2)
        + make_arc_record("http://a/", HEADER_LIKE_BODY, 2)
        + make_filedesc_record(1)
        + make_arc_record("http://b/ c", b"")
    )
    actual = [
        (record.version, record.url, record.block) for record in parse_arc(content)
    ][1::2]
    assert actual == [(2, "http://a/", HEADER_LIKE_BODY), (1, "http://b/ c", b"")]


def test_parser_resumes_after_corrupt_records():
    corrupt_records = [
        make_arc_record("http://a/", b"abcdef", length=2),
        make_arc_record("http://b/", b"x", date="19960231000000"),
    ]
    content = (
        make_filedesc_record(1)
        + b"".join(corrupt_records)
        + make_arc_record("http://c/", b"fine")
        + make_arc_record("http://d/", b"cut", length=99)
    )
    assert [record.error for record in parse_arc(content)] == [
        None,
        "wrong_length",
        "bad_header",
        None,
        "truncated",
    ]
    assert [record.error for record in parse_arc(gzip.compress(content)[:-30])][
        -1
    ] == "damaged_gzip"


@pytest.mark.parametrize("broadcasting", [True, False])
def test_conversion_deduplicates_payloads_without_data_loss(
    spark, request, legacy, tmp_path, broadcasting
):
    if not broadcasting:
        request.getfixturevalue("at_scale")
    corrupt_records = convert_arc(spark, legacy, str(tmp_path / "warc")).collect()
    records_by_id = {
        row.record_id: row for row in read_warc(spark, str(tmp_path / "warc")).collect()
    }
    assert [row.error for row in corrupt_records] == ["bad_header"]
    assert sorted(
        (row.url or "", row.record_type, row.date[:4]) for row in records_by_id.values()
    ) == [
        *[("", "warcinfo", "1996")] * 2,
        ("ftp://a.example/file", "resource", "1996"),
        ("http://a.example/empty", "response", "1996"),
        ("http://a.example/x%20y", "revisit", "1996"),
        ("http://b.example/earlier", "response", "1995"),
        ("http://b.example/large", "response", "1996"),
        ("http://b.example/large", "revisit", "1996"),
    ]
    for arc_record in read_arc(spark, legacy).where("error IS NULL").collect():
        warc_record = records_by_id[arc_record.record_id]
        assert (
            warc_record.http_head,
            records_by_id[warc_record.refers_to or warc_record.record_id].payload,
        ) == (arc_record.http_head, arc_record.payload)
        assert (
            warc_record.record_type == "warcinfo"
            or warc_record.payload_digest == warc.digest(arc_record.payload)
        )


def test_writes_valid_warc_with_one_gzip_member_per_record(spark, legacy, tmp_path):
    convert_arc(spark, legacy, str(tmp_path / "warc"), min_revisit_bytes=10**7)
    members = []
    for path in (tmp_path / "warc").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == 8 and not any(b"revisit" in member for member in members)
    (empty_response,) = (member for member in members if b"/empty" in member)
    assert empty_response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 1996-11-04T14:21:03Z\r\n" in empty_response
    assert (
        b"\r\nWARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        in empty_response
    )
    assert empty_response.endswith(
        b"Content-Length: 44\r\n\r\n" + HTTP_HEADER + b"\r\n\r\n"
    )


def test_large_gzip_member_ends_with_zero_byte():
    member = gzip_member(bytes(17 << 20))
    assert member.endswith(b"\0") and gzip.decompress(member) == bytes(17 << 20)


def test_modified_block_fails_digest_check():
    with pytest.raises(ValueError, match="digest"):
        list(
            warc.parse_warc(
                warc.serialise_record({"record_type": "resource"}, b"one").replace(
                    b"one", b"two"
                )
            )
        )


def test_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).count() == 0
    )
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0

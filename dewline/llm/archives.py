"""Convert directories of legacy ARC files to WARC with payload deduplication, and read WARC files.

All I/O goes through Spark, so any Spark-supported file system works and executor loss leaves no partially written
archive. Each task loads one compressed file at a time, which limits files to 2 GB; archives are typically 0.1 to 1 GB.
"""

import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    struct,
    substring,
    to_timestamp,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.llm import warc
from dewline.llm.arc import parse_arc
from dewline.llm.blocks import BLOCK_BYTES, iter_blocks
from dewline.operators.joins import lookup_join
from dewline.schemas import BIGINT, BINARY, INT, STRING, columns
from dewline.session import materialize
from dewline.sources.folders import Folder

_RECORD_FIELDS = dict.fromkeys(warc.FIELD_NAMES, STRING) | {
    "http_head": BINARY,
    "payload": BINARY,
    "payload_bytes": BIGINT,
}
WARC_SCHEMA = columns(archive=STRING, **_RECORD_FIELDS)
ARC_SCHEMA = columns(
    archive=STRING,
    offset=BIGINT,
    version=INT,
    error=STRING,
    content=STRING,
    **_RECORD_FIELDS,
)

# Placeholders that ARC writers use for unknown values.
_NULL_PLACEHOLDERS = ("", "-", "0", "0.0.0.0", "no-type")


def read_arc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read all ARC files under ``path``, mapping record headers to the equivalent WARC fields.

    File descriptions map to ``warcinfo``, HTTP and DNS responses to ``response``, and everything else to ``resource``.
    Record IDs are deterministic, derived from the file name, file content and record offset. Corrupt byte ranges are
    returned as rows with ``error`` set and the raw bytes in ``payload``.
    """
    return _read_files(spark, path, _parse_arc_rows, ARC_SCHEMA, with_payloads)


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read all WARC files under ``path``. A length or block digest mismatch fails the job."""
    return _read_files(spark, path, _parse_warc_rows, WARC_SCHEMA, with_payloads)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert ARC files under ``source`` to WARC in the new directory ``target``; return the skipped corrupt records.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the highest
    ``precedence`` keeps its payload and the rest become revisit records that refer to it. ``precedence`` is an
    expression over the ``read_arc`` columns and prefers the earliest capture by default. Nulls rank lowest and ties are
    broken by record ID. Empty payloads get no special treatment, and an empty directory produces an empty archive.

    The source is read twice, first for digests only, so payloads are shuffled only when there are very many duplicates.
    """
    precedence = (
        -unix_seconds(to_timestamp("date")) if precedence is None else precedence
    )
    is_dedup_candidate = (col("record_type") == "response") & (
        col("payload_bytes") >= min_revisit_bytes
    )
    dedup_key = when(is_dedup_candidate, col("content"))
    metadata_df = read_arc(spark, source, with_payloads=False).withColumns(
        {"content": dedup_key, "rank": precedence}
    )
    metadata_df = materialize(
        metadata_df.select("archive", "offset", "error", "record_id", "content", "rank")
    )
    originals_df = (
        metadata_df.where(col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.max(struct("rank", "record_id"))["record_id"].alias("original"),
            count("*").alias("records"),
        )
        .where(col("records") > 1)
        .drop("records")
    )
    # Records without a dedup key join on their own ID to avoid skew on the null key.
    records_df = (
        read_arc(spark, source)
        .where(isnull("error"))
        .withColumn("content", coalesce(dedup_key, "record_id"))
    )
    is_revisit = col("original") != col("record_id")
    revisit_columns = {
        "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "refers_to": when(is_revisit, col("original")),
        "profile": when(is_revisit, warc.IDENTICAL_PAYLOAD_PROFILE),
        "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
    }
    write_warc(
        lookup_join(
            records_df, materialize(originals_df), ["content"], "left"
        ).withColumns(revisit_columns),
        target,
    )
    return metadata_df.where(col("error").isNotNull()).select(
        "archive", "offset", "error"
    )


def write_warc(
    records_df: DataFrame, target: str, records_per_file: int = 50_000
) -> None:
    """Write rows in the ``read_warc`` schema to a new directory of ``.warc.gz`` files, one gzip member per record."""

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "payload"):
            rows = block.to_pylist()
            serialised = (
                warc.serialise_record(
                    row, (row["http_head"] or b"") + (row["payload"] or b"")
                )
                for row in rows
            )
            yield pa.record_batch(
                {"member": pa.array(map(gzip_member, serialised), pa.binary())}
            )

    projected_df = records_df.select(*warc.FIELD_NAMES, "http_head", "payload")
    write_gzip_members(
        projected_df.mapInArrow(compress_records, "member binary"),
        target,
        "warc.gz",
        records_per_file,
    )


def gzip_member(content: bytes) -> bytes:
    """Compress one record, ensuring that the output ends in a zero byte.

    Any member under 16 MiB already does, including an empty one, so an empty member is appended when needed.
    """
    member = gzip.compress(content, compresslevel=3, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def write_gzip_members(
    members_df: DataFrame, target: str, extension: str, members_per_file: int = 0
) -> None:
    """Concatenate the ``member`` column, as produced by ``gzip_member``, into files in a new directory.

    Spark has no binary sink, but its text sink writes arbitrary bytes followed by a line separator. Each member's
    trailing zero byte is stripped and then written back as that separator.
    """
    folder = Folder(members_df.sparkSession, target)
    member = col("member")
    lines_df = members_df.select(
        substring(member, 1, length(member) - 1).cast("string")
    )
    lines_df.write.option("maxRecordsPerFile", members_per_file).text(
        target, "none", lineSep="\0"
    )
    for name in folder.names():
        if name.endswith(".txt"):
            (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.{extension}")


def _read_files(
    spark: SparkSession,
    path: str,
    parse: Callable[[str, bytes], Iterable[dict]],
    schema: StructType,
    with_payloads: bool,
) -> DataFrame:
    schema = StructType(
        [field for field in schema if with_payloads or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in parse(file_path, content.as_py()):
                    rows.append(
                        row
                        | {"archive": file_path, "payload_bytes": len(row["payload"])}
                    )
                    buffered_bytes += len(row["payload"]) + 512
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "content").mapInArrow(parse_batches, schema)


def _parse_arc_rows(path: str, content: bytes) -> Iterator[dict]:
    file_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{path.rpartition('/')[2]}#{warc.digest(content)}"
    )
    warcinfo_id = None
    for record in parse_arc(content):
        row = {
            "offset": record.offset,
            "version": record.version,
            "error": record.error,
            "payload": record.block,
        }
        if record.error:
            yield row | {"url": record.url}
            continue
        row |= {
            "record_id": f"<{uuid.uuid5(file_id, str(record.offset)).urn}>",
            "date": record.date.isoformat().replace("+00:00", "Z"),
            "content_type": (
                "application/octet-stream"
                if record.content_type in _NULL_PLACEHOLDERS
                else record.content_type
            ),
        }
        if record.url.startswith("filedesc://"):
            warcinfo_id = row["record_id"]
            yield row | {"record_type": "warcinfo"}
            continue
        if record.block.startswith(b"HTTP/"):
            row |= dict(
                zip(("http_head", "payload"), warc.split_http(record.block)),
                content_type=warc.HTTP_RESPONSE,
            )
        yield row | {
            "record_type": (
                "response"
                if "http_head" in row or record.url.startswith("dns:")
                else "resource"
            ),
            "url": record.url.replace(" ", "%20"),
            "ip_address": (
                None if record.ip_address in _NULL_PLACEHOLDERS else record.ip_address
            ),
            "warcinfo_id": warcinfo_id,
            "payload_digest": warc.digest(row["payload"]),
            # SHA-1 has known collisions, so deduplicate on BLAKE2b instead.
            "content": hashlib.blake2b(row["payload"], digest_size=16).hexdigest(),
        }


def _parse_warc_rows(path: str, content: bytes) -> Iterator[dict]:
    try:
        for fields, block in warc.parse_warc(content):
            is_http = (fields["content_type"] or "").startswith("application/http")
            yield fields | dict(
                zip(
                    ("http_head", "payload"),
                    warc.split_http(block) if is_http else (None, block),
                )
            )
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from error

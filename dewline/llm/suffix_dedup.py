"""Exact substring deduplication: remove passages that occur byte for byte in an earlier document."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, percentile_approx
from pyspark.sql.types import ArrayType, StructType

from dewline.llm.arrays import concat_ranges
from dewline.llm.blocks import iter_blocks, map_batches, pack_row, to_record_batch
from dewline.llm.fragments import Fragmenter
from dewline.llm.suffix_index import SuffixIndex, document_key
from dewline.llm.suffix_shards import NO_SOURCE, RUN_DTYPE
from dewline.schemas import BINARY, INT, STRING, columns
from dewline.session import scratch_folder

_RESULT_SCHEMA = columns(
    removed_spans=ArrayType(columns(start=INT, end=INT)),
    kept_bytes=BINARY,
    kept_text=STRING,
)


def remove_repeats(
    documents: DataFrame,
    fragmenter: Fragmenter = Fragmenter(),
    batches: int = 4,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every substring of ``fragmenter.min_bytes`` bytes that occurs in a document with a smaller ``doc_id``.

    Documents are split into ``batches`` id ranges and processed through a temporary ``SuffixIndex``; more batches mean
    smaller shuffles but more merging. Adds the same columns as ``remove_repeated_spans``.

    Substrings are matched against the original input and never span documents. Repeats within one document, or between
    rows with the same id, are kept. Rows with a null id are excluded from matching. Null text is treated as empty.
    """
    index = SuffixIndex.create(
        scratch_folder(documents.sparkSession, "suffixes"),
        documents,
        fragmenter,
        1,
        shard_bytes,
    )
    *earlier_filters, last_filter = _id_range_filters(documents, batches)
    earlier_repeats = [
        index.add(batch_id, documents.where(in_range))
        for batch_id, in_range in enumerate(earlier_filters)
    ]
    repeats = index.search(documents.where(last_filter))
    index.abandon()
    for batch_repeats in earlier_repeats:
        repeats = repeats.union(batch_repeats)
    return remove_repeated_spans(documents, repeats, fragmenter.min_bytes)


def remove_repeated_spans(
    documents: DataFrame, repeats: DataFrame, min_bytes: int
) -> DataFrame:
    """Remove the ``repeats`` that an index found in these documents.

    Adds ``removed_spans``, the maximal removed byte ranges; ``kept_bytes``, the remaining bytes; and ``kept_text``, the
    remaining text without the partial UTF-8 characters left at span boundaries.
    """
    runs = repeats.groupBy("doc_id", "variant").agg(collect_set("runs").alias("runs"))
    joined = documents.select(
        pack_row(documents, *_RESULT_SCHEMA.names), *document_key()
    ).join(runs, ["doc_id", "variant"], "left")
    schema = StructType([joined.schema["row"], *_RESULT_SCHEMA])

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (
            batch.append_column("text", batch["row"].field("text").cast(pa.binary()))
            for batch in batches
        )
        for block in iter_blocks(with_text, "text"):
            results = map(
                _remove_document_spans,
                block["text"].to_pylist(),
                block["runs"].to_pylist(),
                itertools.repeat(min_bytes),
            )
            yield to_record_batch(_RESULT_SCHEMA, list(zip(*results))).add_column(
                0, "row", block["row"]
            )

    kept_bytes = coalesce("kept_bytes", col("row.text").cast("binary"), lit(b""))
    return (
        map_batches(joined.select("row", "runs"), remove_spans, schema)
        .withColumns(
            {
                "kept_bytes": kept_bytes,
                "kept_text": coalesce("kept_text", kept_bytes.cast("string")),
            }
        )
        .select("row.*", *_RESULT_SCHEMA.names)
    )


def _id_range_filters(documents: DataFrame, num_ranges: int) -> list[Column]:
    """Return filters that split documents into at most ``num_ranges`` ascending id ranges with similar row counts."""
    quantiles = percentile_approx(
        "doc_id", [(i + 1) / num_ranges for i in range(num_ranges)]
    )
    bounds = sorted(set((documents.agg(quantiles).first()[0] or [])[:-1]))
    bound_filters = [
        lit(False),
        *(col("doc_id") <= bound for bound in bounds),
        lit(True),
    ]
    return [upper & ~lower for lower, upper in itertools.pairwise(bound_filters)]


def _remove_document_spans(
    text: bytes | None, packs: list[bytes] | None, min_bytes: int
) -> tuple[list, bytes | None, str | None]:
    """Return one document's result columns. The bytes are None if unchanged; the text is None if it equals the bytes."""
    if not packs:
        return [], None, None
    runs = np.frombuffer(b"".join(packs), RUN_DTYPE)
    is_repeated = np.zeros(len(text), bool)
    cross_doc = runs[runs["source"] == NO_SOURCE]
    intra_doc = runs[runs["source"] != NO_SOURCE]
    if not len(cross_doc):
        return [], None, None
    is_repeated[concat_ranges(cross_doc["start"], cross_doc["count"])] = True
    is_repeated[
        concat_ranges(intra_doc["start"], intra_doc["count"])[
            is_repeated[concat_ranges(intra_doc["source"], intra_doc["count"])]
        ]
    ] = True
    windows = np.flatnonzero(is_repeated)
    gaps = np.flatnonzero(np.diff(windows) > min_bytes)
    starts = windows[np.append(0, gaps + 1)].tolist()
    ends = (windows[np.append(gaps, -1)] + min_bytes).tolist()
    parts = [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    kept_bytes = b"".join(parts)
    kept_text = "".join(part.decode(errors="ignore") for part in parts)
    return (
        list(zip(starts, ends)),
        kept_bytes,
        None if kept_text.encode() == kept_bytes else kept_text,
    )

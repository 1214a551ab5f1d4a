"""Executor-side logic of the suffix index: partition a batch's fragments by shard, and update each shard with them.

All records exchanged between tasks use ``SHUFFLE_SCHEMA``:

- A *piece* has the compressed fragments that one task sends to a shard in ``rows``, and their origins in ``places``.
- A *level* has a shard's compressed fragments in ``rows``, and their suffix array in ``places``.
- *Repeats* belong to one document, keyed by ``doc_id`` and the text hash ``variant``. ``places`` holds ``RUN_DTYPE``
  records.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard

from dewline.llm.arrays import run_start_mask, mix64
from dewline.llm.blocks import TextBuffer, iter_blocks, to_record_batch
from dewline.llm.fragments import Fragmenter, to_byte_strings, hash_rows
from dewline.llm.suffix_arrays import SuffixArray, find_repeats
from dewline.schemas import BIGINT, BINARY, INT, STRING, columns

SHUFFLE_SCHEMA = columns(
    shard=INT, doc_id=BIGINT, variant=BIGINT, rows=BINARY, places=BINARY, kind=STRING
)
PIECE = "piece"
LEVEL = "level"
REPEATS = "repeats"

# A run of ``count`` windows starting at byte ``start``. Without a ``source``, they occur in an earlier document.
# Otherwise they duplicate the windows at that offset in the same document, and are removed if those are.
RUN_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("source", "<i4")])
NO_SOURCE = -1

_ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4")])
_FRAGMENTS_PER_BATCH = 200_000


@dataclass(frozen=True)
class Sharding:
    """Defines how texts are fragmented and how many shards the fragments are partitioned into."""

    cutter: Fragmenter
    shards: int

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fragment rows of ``doc_id``, ``variant`` and ``text``, and partition them into per-shard pieces."""
        buffer, count = [], 0
        for block in iter_blocks(batches, "text"):
            texts = TextBuffer.of(block["text"])
            doc_ids = block["doc_id"].to_numpy()
            variants = block["variant"].to_numpy()
            for rows, shard_keys, starts in self.cutter.cut(texts):
                text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
                origins = _to_structured_array(
                    _ORIGIN_DTYPE,
                    doc_ids[text_idx],
                    variants[text_idx],
                    starts - texts.offsets[text_idx],
                )
                buffer.append((rows, hash_rows(rows), shard_keys, origins))
                count += len(rows)
                if count >= _FRAGMENTS_PER_BATCH:
                    yield from self._dispatch(buffer)
                    count = 0
        if count:
            yield from self._dispatch(buffer)

    def update(
        self, records: pa.Table, levels: pa.Table, levels_to_merge: int | None
    ) -> pa.Table:
        """Find the repeats among a shard's pieces, given its ``levels`` (``age`` 0 is the newest).

        Unless ``levels_to_merge`` is None, also return a level merging the new fragments with that many newest levels.
        """
        shard = (records if len(records) else levels)["shard"][0].as_py()
        pieces = records.filter(records["rows"].is_valid())
        batch = SuffixArray.build(self.cutter, self._unpack_rows(pieces["rows"]))
        origins = _decompress_arrays(pieces["places"], _ORIGIN_DTYPE)
        levels_by_age = {
            level["age"][0].as_py(): self._read_level(level)
            for level in levels.to_batches(1)
        }

        fragment_ids, offsets, counts = find_repeats(
            batch, origins["doc_id"], list(levels_by_age.values())
        )
        runs = _to_structured_array(
            RUN_DTYPE, origins["start"][fragment_ids] + offsets, counts, NO_SOURCE
        )
        results = [
            *records.filter(records["rows"].is_null()).to_batches(),
            _repeats(origins[fragment_ids], runs, shard),
        ]
        if levels_to_merge is not None:
            is_new = np.ones(len(origins), bool)
            is_new[
                fragment_ids[counts == self.cutter.extents(batch.rows)[1][fragment_ids]]
            ] = False
            newest_levels = [
                levels_by_age[age]
                for age in sorted(levels_by_age)
                if age < levels_to_merge
            ]
            level = reduce(SuffixArray.merge, newest_levels, batch.restrict(is_new))
            byte_planes = level.suffixes.astype("<u4").view(np.uint8).reshape(-1, 4).T
            results.append(
                _to_shuffle_batch(
                    LEVEL,
                    [shard],
                    [_compress_array(level.rows)],
                    [_compress_array(byte_planes)],
                )
            )
        return pa.concat_tables(
            [pa.table(result) for result in results], promote_options="permissive"
        )

    def _dispatch(
        self, buffer: list[tuple[np.ndarray, ...]]
    ) -> Iterator[pa.RecordBatch]:
        """Flush the buffer. Only the earliest of identical fragments is shuffled, so duplicates do not skew a shard."""
        rows, hashes, shard_keys, origins = map(np.concatenate, zip(*buffer))
        buffer.clear()
        duplicates, originals = _find_duplicate_fragments(rows, hashes, origins)
        if len(duplicates):
            is_same_doc = origins["doc_id"][duplicates] == origins["doc_id"][originals]
            sources = np.where(is_same_doc, origins["start"][originals], NO_SOURCE)
            runs = _to_structured_array(
                RUN_DTYPE,
                origins["start"][duplicates],
                self.cutter.extents(rows[duplicates])[1],
                sources,
            )
            yield _repeats(
                origins[duplicates], runs, hash(origins[0].item()) % self.shards
            )
        shards = (mix64(shard_keys) % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.delete(np.arange(len(rows)), duplicates)
        order = order[np.argsort(shards[order], kind="stable")]
        shard_starts = np.flatnonzero(run_start_mask(shards[order]))
        pieces = np.split(order, shard_starts[1:])
        blobs = (
            [_compress_array(array.take(piece, axis=0)) for piece in pieces]
            for array in (rows, origins)
        )
        yield _to_shuffle_batch(PIECE, shards[order[shard_starts]].tolist(), *blobs)

    def _read_level(self, level: pa.RecordBatch) -> SuffixArray:
        byte_planes = _decompress_arrays(level["places"], np.dtype(np.uint8)).reshape(
            4, -1
        )
        suffixes = (
            np.ascontiguousarray(byte_planes.T).view("<u4").ravel().astype(np.int64)
        )
        return SuffixArray(self.cutter, self._unpack_rows(level["rows"]), suffixes)

    def _unpack_rows(self, blobs: pa.Array) -> np.ndarray:
        return _decompress_arrays(blobs, np.dtype(np.uint8)).reshape(
            -1, self.cutter.width
        )


def _find_duplicate_fragments(
    rows: np.ndarray, hashes: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of fragments that duplicate one in the same or an earlier document, and of their originals."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    candidates = candidates[
        np.lexsort((origins["doc_id"][candidates], codes[candidates]))
    ]
    is_run_start = run_start_mask(codes[candidates])
    duplicates = candidates[~is_run_start]
    originals = candidates[is_run_start][np.cumsum(is_run_start) - 1][~is_run_start]
    duplicate_origins = origins[duplicates]
    first_origins = origins[originals]
    is_duplicate = (duplicate_origins["doc_id"] > first_origins["doc_id"]) | (
        duplicate_origins["variant"] == first_origins["variant"]
    )
    is_duplicate &= to_byte_strings(rows[duplicates]) == to_byte_strings(
        rows[originals]
    )
    return duplicates[is_duplicate], originals[is_duplicate]


def _repeats(origins: np.ndarray, runs: np.ndarray, shard: int) -> pa.RecordBatch:
    order = np.argsort(origins["doc_id"], kind="stable")
    doc_starts = np.flatnonzero(
        run_start_mask(origins["doc_id"][order], origins["variant"][order])
    )
    places = TextBuffer(
        runs[order].view(np.uint8),
        np.append(doc_starts, len(order)) * RUN_DTYPE.itemsize,
    ).to_arrow()
    documents = origins[order[doc_starts]]
    count = len(doc_starts)
    keys = [np.ascontiguousarray(documents[name]) for name in ("doc_id", "variant")]
    return to_record_batch(
        SHUFFLE_SCHEMA,
        [
            np.full(count, shard),
            *keys,
            pa.nulls(count),
            places,
            pa.repeat(REPEATS, count),
        ],
    )


def _to_shuffle_batch(
    kind: str, shards: list[int], rows: list[bytes], places: list[bytes]
) -> pa.RecordBatch:
    nulls = pa.nulls(len(shards))
    return to_record_batch(
        SHUFFLE_SCHEMA, [shards, nulls, nulls, rows, places, [kind] * len(shards)]
    )


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _compress_array(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def _decompress_arrays(blobs: pa.Array, dtype: np.dtype) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    return np.frombuffer(
        b"".join(decompressor.decompress(blob.as_buffer()) for blob in blobs), dtype
    )

"""Byte-level BPE encoding and decoding of a text column, using a token ranks file."""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from dewline.llm.arrays import lengths_to_offsets
from dewline.llm.blocks import TextBuffer, add_columns, to_list_array, sanitize_utf8
from dewline.llm.pretokenize import Pretokenizer
from dewline.schemas import BINARY, INT, columns

_NO_TOKEN = np.iinfo(np.int32).max
# Pieces up to this many bytes use a vectorised matrix merge; longer ones are merged individually with a heap.
_MATRIX_WIDTH = 48


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that matches tiktoken without special tokens.

    A piece in the vocabulary encodes as a single token; otherwise its pairs are merged, lowest rank first.
    ``tokens`` holds the bytes of each token ID. ``pairs`` maps two IDs, packed into one integer, to their merged ID.
    Each task caches the encodings of up to ``cache_size`` pieces.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Series
    pretokenizer: Pretokenizer
    cache_size: int = 120_000

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a file with one base64-encoded token and its rank per line. Executors do not need the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Self:
        """Build a tokenizer from token ranks, which must be contiguous from 0 and cover all 256 single bytes."""
        byte_tokens = [bytes([byte]) for byte in range(256)]
        if sorted(ranks.values()) != list(range(len(ranks))) or not ranks.keys() >= set(
            byte_tokens
        ):
            raise ValueError(
                "ranks must count from 0 without a gap and cover all 256 bytes"
            )
        pairs = {
            ranks[token[:split]] * len(ranks) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(sorted(ranks, key=ranks.get), pa.large_binary()),
            np.array([ranks[byte_token] for byte_token in byte_tokens], np.int32),
            # A lookup miss returns index -1, which selects this trailing sentinel.
            pd.Series(pairs | {-1: _NO_TOKEN}, dtype=np.int32),
            Pretokenizer.build(),
        )

    def encode(self, documents_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Add ``token_ids`` for the full ``text``, computing any ``extra_cols`` in the same pass.

        The optional columns are ``token_offsets`` (each token's starting byte offset) and ``decoded`` (see ``decode``).
        Null or empty text produces no tokens. Invalid UTF-8 is encoded as U+FFFD.
        """
        column_specs = {
            "token_offsets": (ArrayType(INT), self._offsets),
            "decoded": (BINARY, self.to_bytes),
        }
        added_schema = columns(
            token_ids=ArrayType(INT),
            **{name: column_specs[name][0] for name in extra_cols},
        )
        encoder = Encoder(self)

        def encode_block(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            return [ids, *(column_specs[name][1](ids) for name in extra_cols)]

        return add_columns(documents_df, "text", added_schema, encode_block)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column. Null lists and IDs decode as empty; unknown IDs fail."""
        return add_columns(
            encoded_df,
            "token_ids",
            columns(decoded=BINARY),
            lambda ids: [self.to_bytes(ids)],
        )

    def to_bytes(self, ids: pa.Array) -> pa.Array:
        """Return the concatenated token bytes for each list of IDs."""
        tokens = TextBuffer.of(self.tokens.take(ids.flatten()))
        return TextBuffer(
            tokens.data, tokens.offsets[lengths_to_offsets(_list_lengths(ids))]
        ).to_arrow()

    def merge(self, pieces: TextBuffer) -> pa.Array:
        """Encode non-empty pieces as token IDs by merging the leftmost lowest-ranked pair until no merges remain."""
        lengths = np.diff(pieces.offsets)
        long_indices = np.flatnonzero(lengths > _MATRIX_WIDTH)
        merged = [
            self._merge_long(pieces.data[pieces.offsets[i] : pieces.offsets[i + 1]])
            for i in long_indices
        ]
        piece_indices = [long_indices]
        results = [pa.array(merged, pa.list_(pa.int32()))]
        # Each merge shortens a piece by one token, so it is then batched with the pieces that start at that width.
        max_width = min(lengths.max(initial=0), _MATRIX_WIDTH)
        active_indices = np.zeros(0, np.int64)
        ids = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            active_indices = np.concatenate((active_indices, new_indices))
            ids = np.concatenate(
                (
                    ids,
                    self.byte_ids[
                        pieces.data[
                            pieces.offsets[new_indices, None] + np.arange(width)
                        ]
                    ],
                )
            )
            ranks = np.full(ids.shape, _NO_TOKEN, np.int32)
            ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), merge_pos]
            is_done = min_ranks == _NO_TOKEN
            piece_indices.append(active_indices[is_done])
            results.append(
                to_list_array(np.full(is_done.sum(), width), ids[is_done].ravel())
            )
            active_indices = active_indices[~is_done]
            merge_pos = merge_pos[~is_done]
            ids = ids[~is_done][np.arange(width) != merge_pos[:, None]].reshape(
                len(active_indices), width - 1
            )
            ids[np.arange(len(ids)), merge_pos] = min_ranks[~is_done]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(piece_indices)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self.tokens) + right
        return self.pairs.to_numpy()[
            self.pairs.index.get_indexer(keys.ravel())
        ].reshape(keys.shape)

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        byte_ids = self.byte_ids[piece]
        length = len(piece)
        vocab_size = len(self.tokens)
        ids = byte_ids.tolist()
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_TOKEN]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_TOKEN
        )
        pair_keys = self.pairs.index
        pair_ranks = self.pairs.to_numpy()
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = rank, _NO_TOKEN, _NO_TOKEN
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                key = (
                    ids[left] * vocab_size + ids[next_pos[left]]
                    if next_pos[left] < length
                    else -1
                )
                ranks[left] = (
                    int(pair_ranks[pair_keys.get_loc(key)])
                    if key in pair_keys
                    else _NO_TOKEN
                )
                if ranks[left] != _NO_TOKEN:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in ids if token != _NO_TOKEN]

    def _offsets(self, ids: pa.Array) -> pa.Array:
        counts = _list_lengths(ids)
        positions = lengths_to_offsets(
            pc.binary_length(self.tokens).take(ids.flatten()).to_numpy()
        )
        return to_list_array(
            counts,
            positions[:-1]
            - np.repeat(positions[lengths_to_offsets(counts)[:-1]], counts),
        )


class Encoder:
    """A tokenizer wrapper with a per-task cache of encoded pieces, seeded with the vocabulary."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocab_size = len(tokenizer.tokens)
        self._tokenizer = tokenizer
        self._pieces = tokenizer.tokens
        self._ids = to_list_array(
            np.ones(vocab_size, np.int64), np.arange(vocab_size, dtype=np.int32)
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        texts = TextBuffer.of(sanitize_utf8(column))
        num_cached = len(self._pieces)
        boundaries = self._tokenizer.pretokenizer.boundaries(texts)
        # Dictionary indices are assigned in first-seen order, so cached pieces keep theirs and new pieces are appended.
        dict_array = pa.concat_arrays(
            [self._pieces, TextBuffer(texts.data, boundaries).to_arrow()]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._ids,
                self._tokenizer.merge(
                    TextBuffer.of(dict_array.dictionary[num_cached:])
                ),
            ]
        )
        cache_limit = len(self._tokenizer.tokens) + self._tokenizer.cache_size
        self._pieces, self._ids = dict_array.dictionary[:cache_limit], ids[:cache_limit]
        ids_by_piece = ids.take(dict_array.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(np.searchsorted(boundaries, texts.offsets)),
            ids_by_piece.values,
        )


def _list_lengths(ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()

"""Split texts into fragments so that identical substrings anywhere in a corpus are routed to the same index shard.

A *window* is a span of ``min_bytes`` bytes within one text. Its *anchor* (minimizer) is the short substring with the
smallest hash, which depends only on the window's content. Adjacent windows usually share an anchor, and together form a
*fragment*. Fragments are sharded by anchor hash; with the defaults, their total size is 3.6 times that of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dewline.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    keep_low_bytes,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from dewline.llm.blocks import TextBuffer

_WINDOWS_PER_BATCH = 1 << 16
_SHIFT_32 = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Fragmenter:
    """Encodes and decodes fragments.

    A fragment is a row of ``width`` bytes. Its text is zero-padded and aligned so that the anchor starts at column
    ``lead``. The last two bytes store the start columns of its first and last windows.

    Each window whose anchor is in ``hot_anchors`` becomes a separate fragment, routed by a hash of its full content.
    This avoids skew by spreading a frequent phrase across all shards. Longer anchors are less likely to be hot, but
    produce more fragments.
    """

    min_bytes: int = 50
    anchor_bytes: int = 14
    hot_anchors: bytes = b""

    def __post_init__(self) -> None:
        if self.anchor_bytes < 1 or not 0 <= self.lead < 256:
            raise ValueError(
                "an anchor must fit into a window, and be at most 255 bytes shorter"
            )

    @property
    def lead(self) -> int:
        """The maximum byte offset of an anchor within its window."""
        return self.min_bytes - self.anchor_bytes

    @property
    def width(self) -> int:
        """The row size in bytes, rounded up to a whole number of 64-bit words."""
        return (self.lead + self.min_bytes + 2 + 7) // 8 * 8

    def cut(
        self, texts: TextBuffer
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of fragments as (rows, routing hashes, first-window offsets in ``texts.data``)."""
        hot_hashes = np.frombuffer(self.hot_anchors, "<u4")
        for base in range(0, len(texts.data) - self.min_bytes + 1, _WINDOWS_PER_BATCH):
            data = texts.data[base : base + _WINDOWS_PER_BATCH + self.min_bytes - 1]
            anchors = self._anchors(data)
            ends = (
                texts.offsets[
                    slice(*np.searchsorted(texts.offsets, [base + 1, base + len(data)]))
                ]
                - base
            )
            is_start = run_start_mask(anchors)
            boundaries = np.concatenate((ends, ends - self.min_bytes + 1))
            is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
            starts = np.flatnonzero(is_start)
            counts = np.diff(starts, append=len(anchors))
            in_one_text = (
                np.append(ends, len(data))[np.searchsorted(ends, starts, "right")]
                >= starts + self.min_bytes
            )
            starts = starts[in_one_text]
            counts = counts[in_one_text]

            is_hot = _contains(
                hot_hashes, (anchors[starts] >> _SHIFT_32).astype(np.uint32)
            )
            hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
            starts = np.concatenate((hot_starts, starts[~is_hot]))
            counts = np.concatenate((np.ones_like(hot_starts), counts[~is_hot]))
            rows = self._rows(
                data, (anchors[starts] & _LOW_32_MASK).astype(np.int64), starts, counts
            )
            routing_hashes = anchors[starts] >> _SHIFT_32
            routing_hashes[: len(hot_starts)] = hash_rows(rows[: len(hot_starts)])
            yield rows, routing_hashes, base + starts

    def extents(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start column of each fragment's first window, and the fragment's window count."""
        first = rows[:, -2].astype(np.int64)
        last = rows[:, -1].astype(np.int64)
        return first, last - first + 1

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the fragments' windows, in order, as byte strings."""
        first, counts = self.extents(rows)
        return extract_substrings(
            rows, parent_indices(counts), concat_ranges(first, counts), self.min_bytes
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor as its hash (high 32 bits) and position (low 32 bits). Ties go to the leftmost."""
        words = sliding_uint64(data)
        count = len(data) - self.anchor_bytes + 1
        anchors = np.full(count, GOLDEN_RATIO_64)
        for offset in range(0, self.anchor_bytes, 8):
            anchors ^= anchors >> _SHIFT_32
            anchors ^= keep_low_bytes(
                words[offset : offset + count], self.anchor_bytes - offset
            )
            anchors *= GOLDEN_RATIO_64
        anchors &= ~_LOW_32_MASK
        anchors |= np.arange(count, dtype=np.uint64)
        span = 1
        while span <= self.lead:
            step = min(span, self.lead + 1 - span)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            span += step
        return anchors

    def _rows(
        self,
        data: np.ndarray,
        anchor_offsets: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        rows = sliding_window_view(np.pad(data, (self.lead, self.width)), self.width)[
            anchor_offsets
        ]
        first = starts - anchor_offsets + self.lead
        last = first + counts - 1
        distance = np.arange(self.width) - np.arange(self.lead + 1)[:, None]
        rows *= (distance >= 0).take(first, axis=0) & (distance < self.min_bytes).take(
            last, axis=0
        )
        rows[:, -2], rows[:, -1] = first, last
        return rows


def extract_substrings(
    rows: np.ndarray, row_indices: np.ndarray, start_cols: np.ndarray, length: int
) -> np.ndarray:
    """Extract ``length`` bytes at each (row, column) position, as byte strings that NumPy sorts lexicographically."""
    return to_byte_strings(
        sliding_window_view(rows, length, axis=1)[row_indices, start_cols]
    )


def to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert each row of a byte matrix to a byte string."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full fragment row."""
    words = rows.view("<u8")
    return (words ^ (words >> _SHIFT_32)) @ (
        mix64(np.arange(words.shape[1])) | np.uint64(1)
    )


def _contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_array, values) != np.searchsorted(
        sorted_array, values, "right"
    )

"""Tokenise a block of texts and compute 64-bit hashes of its words and word shingles."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dewline.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    find_true_runs,
)
from dewline.llm.blocks import TextBuffer


@dataclass(frozen=True)
class Words:
    """Each word's hash and byte range, in order, and the number of words in each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, word_mask: np.ndarray) -> Self:
        """Tokenise ``texts``, treating each maximal run of bytes selected by ``word_mask`` as a word."""
        starts, ends = find_true_runs(word_mask, texts.offsets)
        return cls(
            hash_slices(texts.data, starts, ends), starts, ends, texts.counts(starts)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle of ``width`` words, in order, and the number of shingles in each text.

        A text with at least one word but fewer than ``width`` produces a single shorter shingle.
        """
        # Zero-pad each text so that shingles do not cross into the next one.
        padded_offsets = lengths_to_offsets(self.counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes
        combined = padded[: padded_offsets[-1]].copy()
        for shift in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined += padded[shift : padded_offsets[-1] + shift]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return mix64(combined[concat_ranges(padded_offsets[:-1], counts)]), counts


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z, a-z or 0-9."""
    return ((data | 0x20) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)


def count_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct hashes, their frequencies in that text, and the distinct count per text."""
    sorted_hashes = hashes.copy()
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_hashes[start:stop].sort()
    run_starts = np.flatnonzero(run_start_mask(sorted_hashes, parent_indices(counts)))
    return (
        sorted_hashes[run_starts],
        np.diff(run_starts, append=len(sorted_hashes)),
        np.diff(np.searchsorted(run_starts, offsets)),
    )

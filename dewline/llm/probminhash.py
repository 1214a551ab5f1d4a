"""ProbMinHash signatures of weighted shingles, and the probability Jaccard similarity that they estimate.

See O. Ertl, "ProbMinHash" (2020), and R. Moulton and Y. Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018). If no shingle repeats, the similarity reduces to the standard Jaccard index.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    parent_indices,
    mix64,
)
from dewline.llm.blocks import TextBuffer, sanitize_utf8
from dewline.llm.words import Words, is_ascii_alphanumeric, count_hashes

_SHIFT_32 = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes for a batch of texts, sorted within each text and weighted by their frequency in it."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> Self:
        """Shingle lowercased texts, splitting words on ASCII whitespace, punctuation and control characters."""
        texts = TextBuffer.of(pc.utf8_lower(sanitize_utf8(column)))
        words = Words.of(
            texts, is_ascii_alphanumeric(texts.data) | (texts.data >= 0x80)
        )
        hashes, weights, counts = count_hashes(*words.shingles(width))
        return cls(hashes, weights.astype(np.float64), lengths_to_offsets(counts))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span(self, text_index: int) -> slice:
        """Return the slice that selects one text's shingles."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def similarity(self, left: int, right: int) -> float:
        """Return two texts' exact probability Jaccard: the sum over shared ``i`` of 1 / sum_j max(xj / xi, yj / yi)."""
        x_span, y_span = self.span(left), self.span(right)
        _, x_indices, y_indices = np.intersect1d(
            self.hashes[x_span], self.hashes[y_span], True, return_indices=True
        )
        x = self.weights[x_span][x_indices]
        y = self.weights[y_span][y_indices]
        # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.weights[x_span].sum() - np.cumsum(x)
        y_prefix_sum = self.weights[y_span].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute ``size`` registers per text. Two texts collide in a register with probability equal to their similarity.

    Each shingle is a Poisson process whose rate is its weight, and each arrival is assigned to a random register. A
    register stores the shingle with the earliest arrival. A process stops once it exceeds the maximum arrival time in
    its text's registers, so most shingles of a long text are sampled only once. A text without shingles gets zeros.
    """
    min_arrivals = np.full((len(shingles), size), np.inf)
    signatures = np.zeros((len(shingles), size), np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_ids = parent_indices(np.diff(shingles.offsets))
    elapsed, total_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        n_draws = max(1, total_draws // 2)
        bits = mix64(
            hashes
            + np.arange(total_draws, total_draws + n_draws, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        interarrival_times = -np.log(
            ((bits >> _SHIFT_32).astype(np.int64) + 0.5) / 2.0**32
        )
        times = elapsed + np.cumsum(interarrival_times, axis=0)
        arrivals = (times / weights).ravel()
        registers = (
            text_ids * size
            + ((bits & _LOW_32_MASK) * np.uint64(size) >> _SHIFT_32).astype(np.int64)
        ).ravel()
        np.minimum.at(min_arrivals.ravel(), registers, arrivals)
        min_indices = np.flatnonzero(min_arrivals.ravel()[registers] == arrivals)
        signatures.ravel()[registers[min_indices]] = hashes[min_indices % len(hashes)]
        active = np.flatnonzero(
            arrivals[-len(hashes) :] < min_arrivals.max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = times[-1, active]
        total_draws += n_draws
    return signatures


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split signatures into equal LSH bands and hash each, salted by position, to a signed 64-bit bucket id."""
    salted = mix64(signatures + mix64(np.arange(signatures.shape[1])))
    return salted.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)

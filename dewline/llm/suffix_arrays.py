"""Build, merge and merge-scan the suffix array of one shard's fragments to find long matches.

The array is sparse. Every window contains a long substring that starts or ends with its anchor, so at most two
suffixes per fragment are sorted, by a prefix of that length. Equal windows therefore lie in fragments with a matching
suffix, and only those fragments are compared window by window. Comparisons use bytes, never hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from dewline.llm.arrays import concat_ranges, run_start_mask
from dewline.llm.fragments import Fragmenter, to_byte_strings, extract_substrings


@dataclass(frozen=True)
class SuffixArray:
    """Fragment ``rows`` and their sampled ``suffixes`` in lexicographic order, each encoded as ``2 * row + side``."""

    cutter: Fragmenter
    rows: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def build(cls, fragmenter: Fragmenter, rows: np.ndarray) -> Self:
        """Build the array by sorting the sampled suffixes that fit within their fragment."""
        first, counts = fragmenter.extents(rows)
        columns, depth = _sampling_layout(fragmenter)
        ends = first + counts - 1 + fragmenter.min_bytes
        in_bounds = (columns >= first[:, None]) & (columns + depth <= ends[:, None])
        unsorted = cls(fragmenter, rows, np.flatnonzero(in_bounds))
        return replace(
            unsorted, suffixes=unsorted.suffixes[np.argsort(unsorted.prefixes())]
        )

    def prefixes(self) -> np.ndarray:
        """Return the leading bytes of each suffix, which form its sort key."""
        columns, depth = _sampling_layout(self.cutter)
        return extract_substrings(
            self.rows, self.suffixes >> 1, columns[self.suffixes & 1], depth
        )

    def restrict(self, mask: np.ndarray) -> Self:
        """Filter the array to the fragments selected by ``mask``, without re-sorting."""
        suffixes = self.suffixes[mask[self.suffixes >> 1]]
        new_indices = np.cumsum(mask) - 1
        return replace(
            self,
            rows=self.rows[mask],
            suffixes=2 * new_indices[suffixes >> 1] + (suffixes & 1),
        )

    def merge(self, other: Self) -> Self:
        """Merge two suffix arrays by interleaving their sorted suffixes."""
        positions = np.searchsorted(self.prefixes(), other.prefixes())
        suffixes = np.insert(
            self.suffixes, positions, other.suffixes + 2 * len(self.rows)
        )
        return replace(
            self, rows=np.concatenate((self.rows, other.rows)), suffixes=suffixes
        )

    def scan(self, levels: Sequence[Self]) -> tuple[np.ndarray, list[Self]]:
        """Merge-scan this array against each level.

        Returns a mask of this array's fragments that share a suffix with a level or with one another, and each level
        filtered to its matching fragments.
        """
        prefixes = self.prefixes()
        is_run_start = run_start_mask(prefixes)
        run_ids = np.cumsum(is_run_start) - 1
        distinct = prefixes[is_run_start]
        is_shared = np.bincount(run_ids) > 1
        matched_levels = []
        for level in levels:
            level_prefixes = level.prefixes()
            low = np.searchsorted(level_prefixes, distinct)
            hits = np.flatnonzero(low < len(level_prefixes))
            hits = hits[level_prefixes[low[hits]] == distinct[hits]]
            high = np.searchsorted(level_prefixes, distinct[hits], "right")
            is_shared[hits] = True
            matched_levels.append(
                level.restrict(
                    level._holding(concat_ranges(low[hits], high - low[hits]))
                )
            )
        return self._holding(is_shared[run_ids]), matched_levels

    def _holding(self, entries: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self.rows), bool)
        mask[self.suffixes[entries] >> 1] = True
        return mask


def find_repeats(
    batch: SuffixArray, doc_ids: np.ndarray, levels: Sequence[SuffixArray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the batch's windows that also occur in a level, or in a batch fragment with a smaller document id.

    Returns runs of windows as three arrays: fragment index, window offset within the fragment, and run length.
    """
    fragmenter = batch.cutter
    counts = batch.cutter.extents(batch.rows)[1]
    ranks = np.unique(doc_ids, return_inverse=True)[1]

    def concat_rows(arrays: Sequence[SuffixArray]) -> np.ndarray:
        return np.concatenate([batch.rows[:0], *(array.rows for array in arrays)])

    # The interior of a repeated passage is always fragmented the same way, so most matches are whole fragments.
    matched, levels = batch.scan(levels)
    candidates = np.flatnonzero(matched)
    full_matches = candidates[
        _duplicate_mask(
            to_byte_strings(concat_rows(levels)),
            to_byte_strings(batch.rows[candidates]),
            ranks[candidates],
        )
    ]
    matched[full_matches] = False

    still_matched, levels = batch.restrict(matched).scan(levels)
    candidates = np.flatnonzero(matched)[still_matched]
    fragment_ids = np.repeat(candidates, counts[candidates])
    offsets = concat_ranges(0, counts[candidates])
    is_duplicate = _duplicate_mask(
        fragmenter.windows(concat_rows(levels)),
        fragmenter.windows(batch.rows[candidates]),
        ranks[fragment_ids],
    )
    fragment_ids = fragment_ids[is_duplicate]
    offsets = offsets[is_duplicate]
    run_starts = np.flatnonzero(
        run_start_mask(fragment_ids, offsets - np.arange(len(offsets)))
    )
    return (
        np.concatenate((full_matches, fragment_ids[run_starts])),
        np.concatenate((np.zeros_like(full_matches), offsets[run_starts])),
        np.concatenate(
            (counts[full_matches], np.diff(run_starts, append=len(fragment_ids)))
        ),
    )


def _sampling_layout(fragmenter: Fragmenter) -> tuple[np.ndarray, int]:
    """Return the start columns of a fragment's two suffixes, and the maximum depth at which every window contains one."""
    depth = (fragmenter.min_bytes + fragmenter.anchor_bytes + 1) // 2
    return np.array([fragmenter.min_bytes - depth, fragmenter.lead]), depth


def _duplicate_mask(
    existing: np.ndarray, new: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return a mask of the new strings that equal an existing string or a new string of lower rank."""
    strings = np.concatenate((new, existing))
    ranks = np.concatenate((ranks, np.full(len(existing), -1)))
    order = np.argsort(strings)
    is_run_start = run_start_mask(strings[order])
    min_ranks = np.empty_like(ranks)
    min_ranks[order] = np.minimum.reduceat(ranks[order], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return (ranks > min_ranks)[: len(new)]

"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams against templates.

Two sets can reach a coefficient t only if the smaller is at least t / (2 - t) times the size of the larger. This bound
prunes templates that share too few bigrams with a document, and limits comparisons to passages of a similar size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get
from pyspark.sql.types import ArrayType

from dewline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from dewline.llm.blocks import TextBuffer, add_columns
from dewline.llm.license_templates import Template, standard_templates
from dewline.llm.words import Words, is_ascii_alphanumeric, count_hashes
from dewline.schemas import DOUBLE, INT, STRING, columns

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}

_MATCHES_SCHEMA = columns(
    license_matches=ArrayType(columns(license=STRING, dice=DOUBLE, start=INT, end=INT))
)


class _Match(NamedTuple):
    """A candidate match. Sorts best first, by the number of mismatched bigrams minus the number of shared bigrams."""

    errors_less_shared: int
    license: str
    first_word: int
    end_word: int
    dice: float


@dataclass(frozen=True)
class _Pattern:
    license: str
    bigrams: frozenset[int]
    required: bytes


class LicenseScanner:
    """Finds passages whose Dice coefficient with one of the ``templates`` is at least ``threshold``.

    A passage consists of consecutive whole sentences or lines. Matching ignores case, punctuation, comment markers,
    line breaks and non-ASCII characters, and normalises ``SPELLING_VARIANTS``. A template needs at least two words.
    """

    def __init__(
        self,
        templates: Sequence[Template] = standard_templates(),
        threshold: float = 0.8,
    ) -> None:
        words = _extract_normalized_words(
            TextBuffer.of(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        if words.counts.min(initial=2) < 2:
            raise ValueError("a template needs at least two words")
        required = _extract_normalized_words(
            TextBuffer.of(
                pa.array([template.required for template in templates], pa.string())
            )
        )
        bigrams, _, sizes = count_hashes(*words.shingles(2))
        required_phrases = np.split(required.hashes, np.cumsum(required.counts))
        parts = zip(templates, np.split(bigrams, np.cumsum(sizes)), required_phrases)
        self._patterns = [
            _Pattern(t.license, frozenset(hashes.tolist()), req.tobytes())
            for t, hashes, req in parts
        ]
        self._threshold = threshold
        self._size_ratio = threshold / (2 - threshold) - 1e-12
        self._least_shared = self._size_ratio * sizes
        # Inverted index from each distinct bigram to the templates that contain it.
        self._vocabulary, self._posting_counts = np.unique(bigrams, return_counts=True)
        self._postings = parent_indices(sizes)[np.argsort(bigrams)]

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``license_matches``, plus the ``license`` and ``dice`` of the best match (null if there is none).

        Each match has a licence, a Dice coefficient and a byte range. Matches are ranked by shared minus mismatched
        bigrams, so a full licence text comes before a notice. Ties are broken by licence name, then by position.
        Where matches overlap, only the highest ranked is kept. Null and empty texts have no matches. Each row is
        scanned independently.
        """
        scanned = add_columns(
            documents,
            "text",
            _MATCHES_SCHEMA,
            lambda texts: [self._scan_block(TextBuffer.of(texts))],
        )
        best_match = get("license_matches", 0)
        return scanned.withColumns(
            {"license": best_match["license"], "dice": best_match["dice"]}
        )

    def _scan_block(self, texts: TextBuffer) -> list[list[tuple]]:
        words = _extract_normalized_words(texts)
        bigrams, counts = words.shingles(2)
        word_offsets = lengths_to_offsets(words.counts)
        bigram_offsets = lengths_to_offsets(counts)
        candidates = self._shared_counts(bigrams, counts) >= self._least_shared
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(candidates.any(axis=1)):
            span = slice(*word_offsets[row : row + 2])
            base = texts.offsets[row]
            starts, ends, hash_bytes = (
                words.starts[span] - base,
                words.ends[span] - base,
                words.hashes[span].tobytes(),
            )
            sentences = _sentence_offsets(
                texts.data[base : texts.offsets[row + 1]], starts
            )
            row_bigrams = bigrams[slice(*bigram_offsets[row : row + 2])].tolist()
            patterns = [self._patterns[i] for i in np.flatnonzero(candidates[row])]
            patterns = [
                pattern for pattern in patterns if pattern.required in hash_bytes
            ]
            is_matched = np.zeros(len(starts), bool)
            for match in sorted(
                m
                for pattern in patterns
                for m in self._passages(pattern, row_bigrams, sentences)
            ):
                if not is_matched[match.first_word : match.end_word].any():
                    is_matched[match.first_word : match.end_word] = True
                    start = starts[match.first_word]
                    end = ends[match.end_word - 1]
                    results[row].append((match.license, match.dice, start, end))
        return results

    def _shared_counts(self, bigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Count the distinct bigrams that each text shares with each template."""
        vocab_ids = (
            pc.index_in(bigrams, pa.array(self._vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocab = vocab_ids >= 0
        size = len(self._vocabulary)
        rows, bigram_ids = np.divmod(
            np.unique(parent_indices(counts)[in_vocab] * size + vocab_ids[in_vocab]),
            size,
        )
        lengths = self._posting_counts[bigram_ids]
        template_ids = self._postings[
            concat_ranges(lengths_to_offsets(self._posting_counts)[bigram_ids], lengths)
        ]
        shape = (len(counts), len(self._patterns))
        return np.bincount(
            np.repeat(rows, lengths) * shape[1] + template_ids, minlength=np.prod(shape)
        ).reshape(shape)

    def _passages(
        self, pattern: _Pattern, bigrams: list[int], sentence_offsets: list[int]
    ) -> Iterator[_Match]:
        """Yield matching passages, extending from each sentence until mismatches make the threshold unreachable."""
        size = len(pattern.bigrams)
        max_unmatched = size / self._size_ratio - size
        for i, start in enumerate(sentence_offsets[:-1]):
            seen, n_shared, cursor = set(), 0, start
            for j in range(i + 1, len(sentence_offsets)):
                end = sentence_offsets[j]
                new_bigrams = set(bigrams[cursor : end - 1]) - seen
                seen |= new_bigrams
                n_shared = n_shared + len(new_bigrams & pattern.bigrams)
                cursor = end - 1
                # Repeated text adds words but no distinct bigrams, so cap the word count as well.
                if (
                    len(seen) - n_shared > max_unmatched
                    or end - start > 3 * size / self._size_ratio
                ):
                    break
                dice = 2 * n_shared / (len(seen) + size)
                if dice >= self._threshold:
                    yield _Match(
                        len(seen) + size - 3 * n_shared,
                        pattern.license,
                        start,
                        end,
                        dice,
                    )


def _extract_normalized_words(texts: TextBuffer) -> Words:
    words = Words.of(
        TextBuffer(texts.data | 0x20, texts.offsets), is_ascii_alphanumeric(texts.data)
    )
    spellings = TextBuffer.of(
        pa.array([word for pair in SPELLING_VARIANTS.items() for word in pair])
    )
    hashes = words.hashes.copy()
    for variant, canonical in Words.of(spellings, spellings.data > 0).hashes.reshape(
        -1, 2
    ):
        hashes[hashes == variant] = canonical
    return replace(words, hashes=hashes)


def _sentence_offsets(data: np.ndarray, word_starts: np.ndarray) -> list[int]:
    """Return the index of the first word of each line or sentence, followed by the total word count."""
    is_sentence_end = np.isin(data[:-1], list(b".!?;|")) & (data[1:] <= ord(" "))
    boundaries = np.flatnonzero(is_sentence_end | (data[:-1] == ord("\n")))
    return np.unique(
        [0, *np.searchsorted(word_starts, boundaries), len(word_starts)]
    ).tolist()

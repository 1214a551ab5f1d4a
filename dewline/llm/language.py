"""Label each word's language with a conditional random field (CRF) to segment mixed-language texts.

A word's features are its affixes, its character n-grams, and the languages whose lexicons contain it. Training needs
only document-level labels: runs of words from different documents are concatenated into code-switched sequences.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType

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
from dewline.llm.blocks import (
    TextBuffer,
    add_columns,
    to_list_array,
    to_record_batch,
    sanitize_utf8,
)
from dewline.llm.characters import LETTER, MARK, Characters, build_class_table
from dewline.llm.crf import LinearChainCRF, Features
from dewline.operators.joins import lookup_join
from dewline.schemas import DOUBLE, INT, STRING, columns
from dewline.session import materialize

UNDETERMINED = "und"

_SPAN_SCHEMA = columns(start=INT, end=INT, lang=STRING)
_RESULT_SCHEMA = columns(
    lang_pred=STRING, score=DOUBLE, lang_spans=ArrayType(_SPAN_SCHEMA)
)
_FEATURE_BITS = 16
_AFFIX_LENGTHS = (1, 3, 4)
_RUNS_PER_SEQUENCE = 3
# Budget for block size in bytes times the number of languages. Forward-backward memory is proportional to this product.
_BLOCK_BUDGET = 8 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model. ``lexicon`` holds the sorted hashes of frequent words; ``listings`` holds a feature for each."""

    languages: list[str]
    classes: np.ndarray
    lexicon: np.ndarray
    listings: np.ndarray
    chain: LinearChainCRF | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        texts_per_language: int = 1500,
        lexicon_size: int = 2000,
        max_run_words: int = 48,
    ) -> Self:
        """Train on ``text`` and ``lang``, hash-sampling up to ``texts_per_language`` distinct texts per language.

        Each language's lexicon holds the ``lexicon_size`` words with the highest document frequency in the sample.
        Each text also contributes one run of up to ``max_run_words`` words from a pseudorandom offset. Rows with a null
        language or no words are ignored. The model uses half a megabyte per language.
        """
        classes = build_class_table()
        schema = columns(words=ArrayType(STRING))
        sample = _sample_per_language(documents, texts_per_language)
        sample = add_columns(
            sample,
            "text",
            schema,
            lambda texts: [_extract_word_lists(texts, classes)],
            keep_source=False,
        )
        sample = materialize(sample.where(F.size("words") > 0))
        length = least(pmod(xxhash64("lot"), lit(max_run_words)) + 1, F.size("words"))
        run = F.slice(
            "words",
            (pmod("lot", F.size("words") - length + 1) + 1).cast("int"),
            length.cast("int"),
        )
        runs = (
            sample.select("lot", "lang", run.alias("run"))
            .toArrow()
            .sort_by("lot")
            .combine_chunks()
        )
        model = cls(
            sorted(set(runs["lang"].to_pylist())),
            classes,
            *_build_lexicon(sample, lexicon_size)
        )
        return (
            replace(model, chain=model._train(runs.to_batches()[0]))
            if len(runs)
            else model
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans``, using the full ``text`` and no other column.

        The prediction is the language with the highest expected share of words, and the score is that share. Spans are
        the character ranges of consecutive words with the same most likely language. Ties are broken alphabetically.
        Texts that are null or have no letters get ``und`` with score 0, as does every text if the model is untrained.
        """
        block_bytes = _BLOCK_BUDGET // max(len(self.languages), 4)
        return add_columns(documents, "text", _RESULT_SCHEMA, self._label, block_bytes)

    def features(self, words: pa.Array) -> Features:
        """Extract each word's features: lexicon membership, prefixes, suffixes, and one trigram per character."""
        texts = TextBuffer.of(words)
        characters = Characters.of(texts)
        starts = characters.offsets[:-1]
        ends = characters.offsets[1:]
        hashes = hash_slices(texts.data, texts.offsets[:-1], texts.offsets[1:])
        lexicon_indices = np.searchsorted(self.lexicon[:-1], hashes)
        word_features = [
            np.where(
                self.lexicon[lexicon_indices] == hashes,
                self.listings[lexicon_indices],
                0,
            )
        ]
        for length in _AFFIX_LENGTHS:
            for start, stop in (
                (starts, np.minimum(starts + length, ends)),
                (np.maximum(ends - length, starts), ends),
            ):
                affixes = hash_slices(
                    texts.data, characters.positions[start], characters.positions[stop]
                )
                word_features.append(affixes + np.uint64(len(word_features)))
        code_points = characters.points.astype(np.uint64)
        before = np.roll(code_points, 1)
        after = np.roll(code_points, -1)
        before[starts] = after[ends - 1] = 0
        counts = ends - starts + len(word_features)
        offsets = lengths_to_offsets(counts)[:-1]
        features = np.empty(counts.sum(), np.uint64)
        features[offsets + np.arange(len(word_features))[:, None]] = word_features
        features[concat_ranges(offsets + len(word_features), ends - starts)] = (
            before * GOLDEN_RATIO_64 + code_points
        ) * GOLDEN_RATIO_64 + after
        return Features(
            (mix64(features) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64), counts
        )

    def _train(self, runs: pa.RecordBatch) -> LinearChainCRF:
        run_lengths = pc.list_value_length(runs["run"]).to_numpy()
        labels = np.repeat(
            pc.index_in(runs["lang"], pa.array(self.languages)).to_numpy(), run_lengths
        )
        sequence_lengths = np.add.reduceat(
            run_lengths, np.arange(0, len(runs), _RUNS_PER_SEQUENCE)
        )
        shape = (1 << _FEATURE_BITS, len(self.languages))
        return LinearChainCRF.fit(
            shape, self.features(runs["run"].flatten()), labels, sequence_lengths
        )

    def _label(self, texts: pa.Array) -> list:
        if self.chain is None:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        words, starts, ends, counts = _find_words(texts, self.classes)
        encoded = words.dictionary_encode()
        text_ids = parent_indices(counts)
        emissions = self.chain.emissions(self.features(encoded.dictionary)).take(
            encoded.indices.to_numpy(), axis=0
        )
        marginals, _ = self.chain.marginals(emissions, counts)
        expected_counts = np.stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T], axis=1
        )
        scores = (expected_counts / np.maximum(counts, 1)[:, None]).round(9)
        langs = pa.array([*self.languages, UNDETERMINED])
        word_labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(run_start_mask(text_ids, word_labels))
        fields = [
            starts[span_starts],
            ends[np.append(span_starts, len(text_ids))[1:] - 1],
            langs.take(word_labels[span_starts]),
        ]
        spans = to_list_array(
            np.bincount(text_ids[span_starts], minlength=len(texts)),
            to_record_batch(_SPAN_SCHEMA, fields).to_struct_array(),
        )
        return [
            langs.take(
                np.where(counts > 0, scores.argmax(axis=1), len(self.languages))
            ),
            scores.max(axis=1),
            spans,
        ]


def _sample_per_language(documents: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` texts per language, with the sampling hash in ``lot``.

    Rows are downsampled using the per-language counts before any text is shuffled.
    """
    labeled_df = documents.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    with_counts = lookup_join(
        labeled_df, materialize(labeled_df.groupBy("lang").count()), ["lang"]
    )
    sampled_df = with_counts.withColumn("lot", xxhash64("text", "lang")).where(
        pmod("lot", col("count")) < size
    )
    return _top_n_per_language(
        sampled_df.select("lot", "lang", "text").distinct(), ["lot"], size
    ).repartition("lot")


def _build_lexicon(sample: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of frequent words and a hash of each word's language set. Both end with a sentinel."""
    counts = (
        sample.select("lang", explode(array_distinct("words")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequent_words = _top_n_per_language(
        counts.where(col("count") > 2), [desc("count"), "word"], size
    )
    entries = (
        frequent_words.groupBy("word")
        .agg(bit_xor(xxhash64("lang")).alias("listing"))
        .toArrow()
    )
    words = TextBuffer.of(entries["word"].combine_chunks())
    hashes = hash_slices(words.data, words.offsets[:-1], words.offsets[1:])
    order = np.argsort(hashes)
    sentinel = np.zeros(1, np.uint64)
    return np.append(hashes[order], sentinel), np.append(
        entries["listing"].to_numpy().view(np.uint64)[order], sentinel
    )


def _top_n_per_language(df: DataFrame, order_by: list, n: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n).drop("place")


def _find_words(
    column: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased words (runs of letters and their marks), their character ranges, and the count per text."""
    texts = TextBuffer.of(pc.utf8_lower(sanitize_utf8(column)))
    characters = Characters.of(texts)
    char_classes = classes.take(characters.points)
    starts, ends = find_true_runs(
        (char_classes == LETTER) | (char_classes == MARK), characters.offsets
    )
    has_letter = np.logical_or.reduceat(char_classes == LETTER, starts)
    starts = starts[has_letter]
    ends = ends[has_letter]
    # The offsets delimit alternating words and separators, so take every other slice.
    byte_offsets = np.append(
        characters.positions[np.stack((starts, ends), axis=1).ravel()], len(texts.data)
    )
    words = (
        TextBuffer(texts.data, byte_offsets)
        .to_arrow()
        .take(np.arange(0, 2 * len(starts), 2))
    )
    counts = np.diff(np.searchsorted(starts, characters.offsets))
    text_starts = np.repeat(characters.offsets[:-1], counts)
    return words, starts - text_starts, ends - text_starts, counts


def _extract_word_lists(column: pa.Array, classes: np.ndarray) -> pa.Array:
    words, _, _, counts = _find_words(column, classes)
    return to_list_array(counts, words)

"""Score document quality with a k-nearest-neighbours classifier in a latent semantic (LSA) space.

Each text is a bag of hashed terms: words, word shapes and repetition features. TF-IDF vectors are projected onto the
top singular vectors of the labelled examples and compared by exact cosine similarity.
"""

import uuid
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, broadcast, col, xxhash64
from pyspark.sql.types import ArrayType, FloatType

from dewline.llm.arrays import parent_indices, mix64
from dewline.llm.blocks import TextBuffer, add_columns, text_digest, to_list_array
from dewline.llm.words import Words, count_hashes
from dewline.schemas import DOUBLE, columns

_WORD_TERMS, _SHAPE_TERMS = 512, 512
# Each word n-gram size adds two features: the counts of distinct and repeated n-grams.
_NGRAM_SIZES = (2, 4)
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * len(_NGRAM_SIZES)

# Byte classes for word shapes: lowercase or non-ASCII, uppercase, and digit. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.int64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")

_ROWS_PER_MATMUL = 64
# Tolerance for tied similarities. Scores are rounded much more coarsely, so they do not depend on partitioning.
_TIE, _SCORE_DECIMALS = 1e-12, 9


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model holding the latent ``projection`` of term vectors and the unit vectors of labelled ``examples``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> Self:
        """Train on at most ``max_examples`` texts whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        The limit also bounds the broadcast size, at ``8 * dimensions`` bytes per example. Examples are sampled by hash.
        Null labels and texts without words are ignored. Duplicate texts become one example with their mean label.
        """
        sampled_labels = (
            labels.where(col("doc_id").isNotNull() & col("quality").isNotNull())
            .groupBy("doc_id")
            .agg(avg(col("quality").cast("double")).alias("label"))
            .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        labelled = documents.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        labelled = labelled.select(text_digest("text"), "label", "text")
        training_data = (
            add_columns(
                labelled,
                "text",
                columns(terms=ArrayType(FloatType())),
                _term_lists,
                keep_source=False,
            )
            .where(array_max("terms") > 0)
            .groupBy("digest")
            .agg(avg("label").alias("label"), F.first("terms").alias("terms"))
            .orderBy("digest")
            .limit(max_examples)
            .toArrow()
        )
        terms = (
            training_data["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_TERMS)
        )
        projection = _fit_latent_projection(terms, dimensions)
        examples = np.vstack(
            [_normalize_rows(chunk @ projection) for chunk in np.array_split(terms, 16)]
        )
        return cls(projection, examples, np.array(training_data["label"]), neighbours)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``, which is 1 if the score is at least 0.5. Only ``text`` is used.

        Null texts and texts without words score 0. Other texts score 0.5 if no example is similar or the classifier
        has no examples. All examples tied with the k-th nearest neighbour are included in the vote.
        """
        return self._with_score(documents, "score").withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )

    def filter(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the documents that score at least ``min_score``, with their columns unchanged."""
        score_col = f"score_{uuid.uuid4().hex}"
        return (
            self._with_score(documents, score_col)
            .where(col(score_col) >= min_score)
            .drop(score_col)
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit vector in the latent space, or a zero vector if it has no words."""
        return _normalize_rows(term_vectors(texts) @ self.projection)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's nearest neighbours, using only positive similarities."""
        terms = term_vectors(texts)
        vectors = _normalize_rows(terms @ self.projection)
        scores = np.where(terms.any(axis=1), 0.5, 0.0)
        k = min(self.neighbours, len(self.examples))
        for start in range(0, len(vectors) if k else 0, _ROWS_PER_MATMUL):
            block = slice(start, start + _ROWS_PER_MATMUL)
            cosines = vectors[block] @ self.examples.T
            cutoffs = np.maximum(
                np.partition(cosines, -k, axis=1)[:, [-k]] - _TIE, _TIE
            )
            text_ids, example_ids = np.divmod(
                np.flatnonzero(cosines >= cutoffs), len(self.examples)
            )
            weights = np.bincount(
                text_ids, cosines[text_ids, example_ids], len(cosines)
            )
            votes = np.bincount(
                text_ids,
                cosines[text_ids, example_ids] * self.labels[example_ids],
                len(cosines),
            )
            np.divide(votes, weights, out=scores[block], where=weights > 0)
        return scores.round(_SCORE_DECIMALS)

    def _with_score(self, documents: DataFrame, score_col: str) -> DataFrame:
        model = documents.sparkSession.sparkContext.broadcast(vars(self))
        schema = columns(**{score_col: DOUBLE})
        return add_columns(
            documents,
            "text",
            schema,
            lambda texts: [QualityClassifier(**model.value).vote(texts)],
        )


def term_vectors(column: pa.Array) -> np.ndarray:
    """Return square-root term counts for each full text, splitting words on ASCII whitespace and control characters."""
    texts = TextBuffer.of(column)
    words = Words.of(texts, texts.data > 0x20)
    text_ids = parent_indices(words.counts)
    is_repeat = np.zeros(len(text_ids), np.int64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    first, middle, last = (
        _BYTE_CLASSES[texts.data[pos]]
        for pos in (words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1)
    )
    log_length = np.frexp(words.ends - words.starts)[1]
    shapes = mix64(
        first
        | middle << 8
        | last << 16
        | is_repeat << 24
        | log_length.astype(np.int64) << 32
    )
    counts = [
        np.bincount(
            text_ids * size + (hashes % np.uint64(size)).astype(np.int64),
            minlength=len(texts) * size,
        )
        for hashes, size in ((words.hashes, _WORD_TERMS), (shapes, _SHAPE_TERMS))
    ]
    for width in _NGRAM_SIZES:
        ngrams, n_total = words.shingles(width)
        n_distinct = count_hashes(ngrams, n_total)[2]
        counts += [n_distinct, n_total - n_distinct]
    return np.sqrt(
        np.hstack([count.reshape(len(texts), -1) for count in counts], dtype=np.float32)
    )


def _fit_latent_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Fit a matrix that applies IDF weights and projects onto the top singular vectors of the normalised examples."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    gram = np.zeros((_NUM_TERMS, _NUM_TERMS))
    for chunk in np.array_split(terms, 16):
        tfidf = _normalize_rows(chunk * idf)
        gram += tfidf.T @ tfidf
    return (
        idf[:, None]
        * np.linalg.eigh(gram).eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    )


def _term_lists(texts: pa.Array) -> list[pa.Array]:
    return [to_list_array(np.full(len(texts), _NUM_TERMS), term_vectors(texts).ravel())]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

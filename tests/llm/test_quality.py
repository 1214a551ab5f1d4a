"""Test the nearest-neighbour quality classifier on synthetic high- and low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from dewline.llm.quality import QualityClassifier
from tests.llm.corpora import (
    to_multiset,
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_example(seed: int) -> tuple[str, int]:
    words = generate_words(seed, 30 + seed % 90)
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} " * len(words),
    ]
    return (
        (generate_prose(seed, len(words)), 1)
        if seed % 2
        else (low_quality_texts[seed % 3], 0)
    )


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    rows = [(i, make_labelled_example(i)[0]) for i in range(400)] + [
        (400, None),
        (1, make_labelled_example(1)[0]),
        (None, "no id"),
    ]
    labels = [(i, make_labelled_example(i)[1]) for i in range(401)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9999, 0),
    ]
    return QualityClassifier.fit(
        with_clashing_columns(table(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
        300,
    )


def test_limits_number_of_training_examples(classifier):
    assert 295 <= len(classifier.examples) <= 300


def test_classifies_held_out_texts(spark, classifier):
    actual = classifier.score(
        table(spark, [(i, make_labelled_example(i)[0]) for i in range(1000, 1200)])
    ).collect()
    assert (
        sum(row.predicted == make_labelled_example(row.doc_id)[1] for row in actual)
        >= 198
    )


def test_votes_match_brute_force_knn(classifier):
    texts = pa.array(
        [
            f"{make_labelled_example(i)[0]} {make_labelled_example(i + 1)[0]}"
            for i in range(2000, 2100)
        ]
    )
    similarities = classifier.embed(texts) @ classifier.examples.T
    weights = np.where(
        similarities >= np.sort(similarities)[:, [-classifier.neighbours]] - 1e-12,
        similarities,
        0,
    )
    assert classifier.vote(texts) == pytest.approx(
        weights @ classifier.labels / weights.sum(axis=1), abs=1e-8
    )


def test_handles_edge_case_rows(spark, classifier):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, generate_prose(1, 300_000)),
        (5, generate_prose(2, 50)),
        (5, generate_prose(2, 50)),
    ]
    documents_df = with_clashing_columns(table(spark, rows), "score")
    actual = classifier.score(documents_df).collect()
    assert to_multiset(actual, "doc_id", "predicted") == {
        (1, 0): 1,
        (2, 0): 1,
        (3, 0): 1,
        (None, 1): 1,
        (5, 1): 2,
    }
    assert preserves_clashing_columns(actual) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert to_multiset(
        classifier.filter(documents_df).collect(), "doc_id", "score"
    ) == {(None, "score"): 1, (5, "score"): 2}
    assert classifier.score(table(spark, [])).count() == 0


def test_vote_includes_all_tied_neighbours(spark):
    rows = [(1, "same words"), (2, "same  words")]
    model = QualityClassifier.fit(
        table(spark, rows), table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA), neighbours=1
    )
    assert model.vote(pa.array(["same words"])).tolist() == [0.5]


def test_untrained_classifier_accepts_text_containing_words(spark):
    untrained = QualityClassifier.fit(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert untrained.vote(pa.array(["words", ""])).tolist() == [0.5, 0.0]

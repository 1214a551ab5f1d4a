"""Test CRF inference against brute-force enumeration, and language identification on synthetic languages."""

import itertools

import numpy as np
import pytest

from dewline.llm.crf import LinearChainCRF
from dewline.llm.language import LanguageIdentifier
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (generate_prose(i, 60, language), language)
        for language in SYLLABLES
        for i in range(60)
    ]
    rows += [
        (None, "north"),
        ("123", "digits"),
        (generate_prose(1, 9), None),
        *[rows[0]] * 20,
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(table(spark, rows, LABELLED_SCHEMA)),
        texts_per_language=50,
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    crf = LinearChainCRF(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    emissions = rng.random((lengths.sum(), 3))
    expected_marginals = np.zeros_like(emissions)
    expected_transitions = np.zeros((3, 3))
    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        transition_weights = np.exp(crf.transitions)
        weights = [
            emissions[positions, path].prod()
            * transition_weights[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, weight in zip(paths, weights):
            expected_marginals[positions, path] += weight / sum(weights)
            np.add.at(
                expected_transitions, (path[:-1], path[1:]), weight / sum(weights)
            )
    actual = crf.marginals(emissions, lengths)
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_transitions)


def test_learned_transitions_favour_same_language(identifier):
    assert identifier.languages == sorted(SYLLABLES)
    assert identifier.chain.transitions.argmax(axis=1).tolist() == [0, 1, 2, 3]


def test_identifies_language_of_held_out_texts(spark, identifier):
    rows = [
        (generate_prose(-i, 6, language), language)
        for language in SYLLABLES
        for i in range(1, 50)
    ]
    assert all(
        row.lang_pred == row.lang
        for row in identifier.identify(table(spark, rows, LABELLED_SCHEMA)).collect()
    )


def test_splits_code_switched_text_into_language_spans(spark, identifier):
    segments = [
        (generate_prose(language, num_words, language), language)
        for language, num_words in (("east", 9), ("west", 27), ("south", 9))
    ]
    (row,) = identifier.identify(
        table(spark, [(1, " ".join(text for text, _ in segments))])
    ).collect()
    assert [
        (row.text[span.start : span.end] + ".", span.lang) for span in row.lang_spans
    ] == segments
    assert (row.lang_pred, row.score) == ("west", pytest.approx(0.6, abs=0.02))


def test_handles_edge_case_rows(spark, identifier):
    long_text = (
        f"{generate_prose(1, 20_000, 'north')} {generate_prose(2, 40_000, 'south')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ́ ?"),
        (None, long_text),
        (5, "Кость"),
        (5, "Кость"),
    ]
    actual = identifier.identify(
        with_clashing_columns(table(spark, rows, partitions=6), "score")
    ).collect()
    expected = {
        (1, "und"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
        (None, "south"): 1,
        (5, "east"): 2,
    }
    assert to_multiset(actual, "doc_id", "lang_pred") == expected
    assert preserves_clashing_columns(actual) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert (
        identifier.identify(table(spark, [(1, "中文")])).first().lang_pred in SYLLABLES
    )
    assert identifier.identify(table(spark, [(1, None)])).first().score == 0


def test_handles_empty_input_or_training_set(spark, identifier):
    assert identifier.identify(table(spark, [])).count() == 0
    untrained = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert untrained.identify(table(spark, [(1, "words")])).first().lang_pred == "und"

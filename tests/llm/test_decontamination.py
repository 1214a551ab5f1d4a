"""Test the prefix-filtered join against a brute-force n-gram lookup over every document."""

import re
from collections import Counter, defaultdict

import pytest

from dewline.llm.decontamination import Decontaminator
from tests.llm.corpora import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    """Return the expected multiset of ``(doc_id, n_words, n_hit, item_ids, contaminated)`` tuples."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = {len(ngram) for ngram in ngram_index}
    results = Counter()
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = split(text), set(), set()
        for start, length in (
            (start, length)
            for length in ngram_lengths
            for start in range(len(words) - length + 1)
        ):
            if words[start : start + length] in ngram_index:
                matched_positions.update(range(start, start + length))
                matched_item_ids |= ngram_index[words[start : start + length]] - {None}
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_item_ids)),
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        ] += 1
    return results


def summarize_results(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in rows
    )


@pytest.mark.parametrize("broadcasting", [True, False])
def test_handles_edge_case_rows(spark, request, broadcasting):
    if not broadcasting:
        request.getfixturevalue("at_scale")
    item_words = [f"q{i}" for i in range(30)]
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (2, "Élan vital"),
        (3, "solo"),
    ]
    items += [
        (4, None),
        (5, "?"),
        (None, "no id at all here"),
        (6, "la " * 14),
        (7, generate_prose("unused", 40)),
    ]
    rows = [
        (1, ", ".join(item_words).upper()),
        (2, " ".join(item_words[:12])),
        (3, " ".join([*generate_words(1, 247), *item_words[:13]])),
        (4, " ".join([*item_words[17:], *generate_words(2, 248)])),
        (5, " ".join([*item_words[:10], "gap", *item_words[10:22]])),
        (6, " ".join(reversed(item_words))),
        (7, "élan vital, ÉLAN VITAL"),
        (8, "Solo_solo solos"),
        (8, "Solo_solo solos"),
        (8, "No id at all here"),
        (None, "la " * 40),
        (9, None),
        (10, ""),
        (11, f"{generate_prose(3, 150_000)} {' '.join(item_words)}"),
    ]
    documents_df = with_clashing_columns(table(spark, rows), "n_hit")
    decontaminator = Decontaminator(table(spark, items, ITEMS_SCHEMA))
    actual = decontaminator.inspect(documents_df).collect()
    assert summarize_results(actual) == brute_force(rows, items)
    assert preserves_clashing_columns(actual)
    assert {row.doc_id for row in actual if not row.contaminated} == {
        2,
        4,
        5,
        6,
        9,
        10,
        11,
    }


def test_longer_prefix_matches_ngrams_with_one_substituted_word(spark):
    item_words = [f"q{i}" for i in range(13)]
    rows = [
        (1, " ".join([*item_words[:6], "x", *item_words[7:]])),
        (2, " ".join([*item_words[:4], "x", *item_words[5:8], "y", *item_words[9:]])),
    ]
    decontaminator = Decontaminator(
        table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA), missing_shingles=4
    )
    assert [
        row.doc_id for row in decontaminator.decontaminate(table(spark, rows)).collect()
    ] == [2]


def test_handles_empty_benchmark_or_corpus(spark):
    rows = [(1, generate_prose(1, 20))]
    actual = (
        Decontaminator(table(spark, [], ITEMS_SCHEMA))
        .inspect(table(spark, rows))
        .collect()
    )
    assert summarize_results(actual) == brute_force(rows, [])
    assert (
        Decontaminator(table(spark, rows, ITEMS_SCHEMA))
        .inspect(table(spark, []))
        .count()
        == 0
    )

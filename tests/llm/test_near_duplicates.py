"""Test ProbMinHash and near-duplicate clustering against a brute-force, all-pairs reference implementation."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.components import connected_components
from dewline.llm.near_duplicates import MinHashDeduplicator
from dewline.llm.probminhash import Shingles, compute_signatures
from dewline.session import configured
from tests.llm.corpora import (
    to_multiset,
    find_connected_components,
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
    generate_words,
)


def shingles(text: str | None, width: int = 5) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similarity(x: Counter, y: Counter) -> Fraction:
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(
            n * max(Fraction(c, a), Fraction(d, b))
            for (c, d), n in weight_pair_counts.items()
        )
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``(doc_id, class_id, class_size)`` for each row."""
    shingle_counts = [shingles(text) for _, text in rows]

    def is_duplicate_pair(i: int, j: int) -> bool:
        is_similar = not shingle_counts[i].keys().isdisjoint(
            shingle_counts[j]
        ) and similarity(shingle_counts[i], shingle_counts[j]) >= Fraction(4, 5)
        return is_similar or (rows[i][1] or "") == (rows[j][1] or "")

    roots = find_connected_components(
        len(rows),
        (
            pair
            for pair in itertools.combinations(range(len(rows)), 2)
            if is_duplicate_pair(*pair)
        ),
    )
    member_ids_per_row = [
        [row[0] for row, row_root in zip(rows, roots) if row_root == root]
        for root in roots
    ]
    return [
        (row[0], min(set(member_ids) - {None}, default=None), len(member_ids))
        for row, member_ids in zip(rows, member_ids_per_row)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"new{rng.randrange(10**6)}"
    return " ".join(edited_words)


@settings(deadline=None)
@given(
    st.lists(st.text("abÉ ,", max_size=40), min_size=2, max_size=2), st.integers(1, 3)
)
def test_similarity_matches_reference_implementation(texts, width):
    expected = similarity(*(shingles(text, width) for text in texts))
    assert Shingles.of(pa.array(texts), width).similarity(0, 1) == pytest.approx(
        float(expected)
    )


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 9 + "b c", "a b " + "c " * 5 + "d"],
        [generate_prose(1, 3000), generate_prose(1, 2000)],
    ],
)
def test_signature_collision_rate_approximates_similarity(texts):
    weighted_shingles = Shingles.of(pa.array(texts), 1)
    left_signature, right_signature = compute_signatures(weighted_shingles, 8192)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weighted_shingles.similarity(0, 1), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single, batched = (
        compute_signatures(
            Shingles.of(pa.array([generate_prose(1, 50), *extra_texts]), 5), 64
        )
        for extra_texts in ([], ["x", None])
    )
    assert np.array_equal(single[0], batched[0])


def test_clustering_near_threshold_matches_brute_force_across_tiles(spark, at_scale):
    base_words = generate_words("base", 120)
    chain_words = generate_words("chain", 400)
    texts = [apply_random_edits(base_words, seed, 1 + seed % 3) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)]
    rows = list(enumerate(random.Random(0).sample(texts * 2, len(texts) + 20)))
    actual = (
        MinHashDeduplicator(block_bytes=20_000).classify(table(spark, rows)).collect()
    )
    assert to_multiset(actual, "doc_id", "class_id", "class_size") == Counter(
        brute_force(rows)
    )


def test_handles_edge_case_rows(spark):
    long_text_words = generate_words("long", 200_000)
    numbered_words = [f"w{i}" for i in range(14)]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS"),
        (7, generate_prose(1, 80)),
        (7, generate_prose(1, 80)),
        (7, generate_prose(1, 81)),
        (7, generate_prose(2, 80)),
        (None, generate_prose(2, 80)),
        (None, generate_prose(3, 80)),
        (None, generate_prose(3, 80)),
        (9, " ".join(long_text_words)),
        (8, apply_random_edits(long_text_words, 1, 50)),
        (10, " ".join(numbered_words)),
        (11, " ".join(numbered_words[:12])),
    ]
    documents_df = with_clashing_columns(table(spark, rows), "class_id")
    actual = MinHashDeduplicator().classify(documents_df).collect()
    deduplicated_df = MinHashDeduplicator().deduplicate(documents_df)
    assert to_multiset(actual, "doc_id", "class_id", "class_size") == Counter(
        brute_force(rows)
    )
    assert (
        preserves_clashing_columns(actual)
        and deduplicated_df.columns == documents_df.columns
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 7, 7, None, 8, 10]
    )


def test_handles_empty_input(spark):
    assert MinHashDeduplicator().classify(table(spark, [])).count() == 0


def test_connected_components_of_long_chain_and_large_star_across_partitions(spark):
    chain_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain_nodes),
        *((999, leaf) for leaf in range(400, 700)),
        (5, 5),
        (800, 801),
        (801, 800),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            table(spark, edges, "node long, root long")
        ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(find_connected_components(1000, edges))
        if node != root
    ]

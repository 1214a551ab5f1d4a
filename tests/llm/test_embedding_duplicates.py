"""Test embedding deduplication against connected components from the full cosine similarity matrix."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from dewline.llm.embedding_duplicates import (
    EmbeddingDeduplicator,
    compute_principal_axes,
    find_similar_pairs,
)
from tests.llm.corpora import (
    to_multiset,
    find_connected_components,
    preserves_clashing_columns,
    table,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force(rows: list[tuple]) -> Counter:
    """Compute expected results by comparing all pairs. Assumes ascending IDs and valid vectors of equal dimension."""
    unit_vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    roots = find_connected_components(len(rows), zip(*np.nonzero(adjacency)))
    return Counter(
        (row[0], adjacency[i].sum(), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    )


def test_pruning_preserves_all_similar_pairs():
    vectors = np.random.default_rng(0).normal(size=(300, 9)) * 0.5 ** np.arange(9)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right, similarities = find_similar_pairs(vectors[:100], vectors[100:], 0.93)
    similarity_matrix = vectors[:100] @ vectors[100:].T
    assert [*zip(left, right)] == [*zip(*np.nonzero(similarity_matrix >= 0.93))]
    assert similarities == pytest.approx(similarity_matrix[left, right])


def test_principal_axes_are_ordered_by_descending_energy(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 3)) * [1, 9, 3]
    axes = compute_principal_axes(
        table(
            spark, [(vector.tolist(),) for vector in vectors], "embedding array<double>"
        )
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]


@pytest.mark.parametrize("block_vectors", [150, 2048])
def test_skewed_label_with_duplicates_matches_brute_force(
    spark, at_scale, block_vectors
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1600, 8)) * [3, 2, 1, 1, 1, 1, 1, 1]
    vectors[rng.choice(1600, 200)] = vectors[0]
    rows = [
        (i, vector.tolist(), 0 if i % 10 else 1) for i, vector in enumerate(vectors)
    ]
    actual = (
        EmbeddingDeduplicator(block_vectors=block_vectors)
        .group(table(spark, rows, VECTORS_SCHEMA))
        .collect()
    )
    assert to_multiset(actual, *RESULT_COLUMNS) == brute_force(rows)


def test_handles_edge_case_rows(spark):
    above_threshold, below_threshold = (
        [math.cos(angle), math.sin(angle)]
        for angle in (math.acos(0.93) - 1e-10, -math.acos(0.93) - 1e-10)
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singleton_rows = [
        (20 + i, vector, 1)
        for i, vector in enumerate(itertools.chain(invalid_vectors, invalid_vectors))
    ]
    singleton_rows += [
        (40, [1.0, 0.0], None),
        (41, [1.0, 0.0], None),
        (42, [1.0, 0.0], 2),
        (43, below_threshold, 1),
    ]
    duplicate_rows = [
        (3, [1.0, 0.0], 1),
        (2, above_threshold, 1),
        (5, [1e300, 0.0, 0.0], 1),
        (6, [1e-300, 0.0, 0.0], 1),
    ]
    duplicate_rows += [(7, [0.0, 1.0], 1), (7, [0.0, 1.0], 1), (None, [0.0, 2.0], 1)]
    vectors_df = with_clashing_columns(
        table(spark, singleton_rows + duplicate_rows, VECTORS_SCHEMA), "kept"
    )
    actual = EmbeddingDeduplicator().group(vectors_df).collect()
    expected = [
        (3, 1, 2, False),
        (2, 1, 2, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (None, 2, 7, False),
    ]
    expected += [(7, 2, 7, True)] * 2 + [
        (row[0], 0, row[0], True) for row in singleton_rows
    ]
    assert to_multiset(actual, *RESULT_COLUMNS) == Counter(expected)
    assert preserves_clashing_columns(actual)


def test_handles_empty_input(spark):
    assert EmbeddingDeduplicator().group(table(spark, [], VECTORS_SCHEMA)).count() == 0

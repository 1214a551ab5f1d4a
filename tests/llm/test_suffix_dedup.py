"""Test suffix-array deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.blocks import TextBuffer
from dewline.llm.fragments import Fragmenter
from dewline.llm.suffix_arrays import SuffixArray
from dewline.llm.suffix_dedup import remove_repeated_spans, remove_repeats
from dewline.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)


def brute_force(rows: list[tuple], min_bytes: int = 50) -> Counter:
    """Return the expected (doc ID, kept bytes, removed span count) of each row, as a multiset."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            min_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
    results = Counter()
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - min_bytes + 1):
            if min_id_by_window[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        results[
            doc_id,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
            (b"\0" + removal_mask).count(b"\0\1"),
        ] += 1
    return results


def summarize_results(rows: list) -> Counter:
    return Counter(
        (row.doc_id, bytes(row.kept_bytes), len(row.removed_spans)) for row in rows
    )


def extract_fragments(fragmenter: Fragmenter, texts: list[bytes]) -> np.ndarray:
    fragment_batches = fragmenter.cut(TextBuffer.of(pa.array(texts, pa.binary())))
    return np.concatenate(
        [
            np.zeros((0, fragmenter.width), np.uint8),
            *(rows for rows, _, _ in fragment_batches),
        ]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=40), max_size=5),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_fragments_contain_each_window_exactly_once(texts, anchor_bytes, extra_bytes):
    fragmenter, texts = Fragmenter(anchor_bytes + extra_bytes, anchor_bytes), [
        text.encode() for text in texts
    ]
    expected = [
        text[i : i + fragmenter.min_bytes]
        for text in texts
        for i in range(len(text) - fragmenter.min_bytes + 1)
    ]
    actual = [
        window.ljust(fragmenter.min_bytes, b"\0")
        for window in fragmenter.windows(extract_fragments(fragmenter, texts)).tolist()
    ]
    assert sorted(actual) == sorted(expected)


def test_merged_suffix_array_matches_sorted_combined_prefixes():
    left, right = (
        SuffixArray.build(
            Fragmenter(),
            extract_fragments(Fragmenter(), [generate_prose(seed, 300).encode()]),
        )
        for seed in "ab"
    )
    merged = left.merge(right)
    assert merged.prefixes().tolist() == sorted(
        [*left.prefixes().tolist(), *right.prefixes().tolist()]
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_prose("passage", 60, "south")
    long_text = generate_prose("long", 250_000)
    rows = [
        (9, f"{generate_prose(1, 30)} {passage} {generate_prose(2, 30)}"),
        (-4, passage),
        (10, passage[:49] + "#"),
        (11, "x" * 49),
        (12, "x" * 49),
        (13, "y" * 50),
        (14, "y" * 5000 + generate_prose(3, 20) + "y" * 50),
        (15, generate_prose(4, 40) * 3),
        (16, generate_prose(5, 40)),
        (16, generate_prose(5, 40)),
        (16, generate_prose(5, 40) + passage),
        (17, None),
        (18, ""),
        (None, passage),
        (None, generate_prose(6, 40)),
        (19, generate_prose(6, 40)),
        (20, long_text),
        (21, long_text[65_400:65_700] + long_text[-50:]),
        (2**63 - 1, long_text[1000:] + generate_prose(7, 30)),
    ]
    actual = remove_repeats(
        with_clashing_columns(table(spark, rows), "kept_text"), shard_bytes=1 << 19
    ).collect()
    assert summarize_results(actual) == brute_force(rows)
    assert preserves_clashing_columns(actual)


@pytest.mark.parametrize(
    ("cutter", "batches"), [(Fragmenter(14, 3), 6), (Fragmenter(15, 15), 1)]
)
def test_dense_overlaps_with_hot_anchors(spark, cutter, batches):
    rng = random.Random(0)
    rows = [
        (rng.randrange(150), "".join(rng.choices("ab", k=rng.randrange(120))))
        for _ in range(200)
    ]
    actual = remove_repeats(
        table(spark, rows), cutter, batches, shard_bytes=1000
    ).collect()
    assert summarize_results(actual) == brute_force(rows, cutter.min_bytes)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    rows = [(1, "z" * 50 + "é"), (2, "keep " + "z" * 50 + "è end")]
    (row,) = remove_repeats(table(spark, rows), batches=1).where("doc_id = 2").collect()
    assert (row.kept_bytes, row.kept_text, row.removed_spans) == (
        b"keep \xa8 end",
        "keep  end",
        [(5, 56)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_frequent_phrase_does_not_skew_shards(spark, folder):
    rows = [
        (
            i,
            f"{generate_prose(i, 5)} all rights reserved worldwide {generate_prose(-i, 5)}",
        )
        for i in range(1, 3000)
    ]
    sharding = SuffixIndex.create(folder, table(spark, rows), shard_bytes=8000).sharding
    input_batch = pa.record_batch(
        {
            "doc_id": [i for i, _ in rows],
            "variant": [0] * len(rows),
            "text": [t for _, t in rows],
        }
    )
    sizes = [
        len(chunk)
        for batch in sharding.deal([input_batch])
        for chunk in batch["rows"].to_pylist()
        if chunk
    ]
    assert sharding.cutter.hot_anchors
    assert max(sizes) < 2 * sum(sizes) / sharding.shards


def test_persisted_index_merges_equal_size_levels_and_resumes(spark, folder):
    rows = [
        (i, f"{generate_prose(i, 30)} {generate_prose(i // 2, 30)}")
        for i in range(1, 15)
    ]
    index = SuffixIndex.create(folder, table(spark, rows[:2]), growth=7)
    batch_results, level_sizes = [], []
    for batch_id in range(7):
        index = SuffixIndex.open(folder) if batch_id == 3 else index
        batch_results.append(
            index.add(batch_id, table(spark, rows[2 * batch_id : 2 * batch_id + 2]))
        )
        level_sizes.append(list(index.levels().values()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4], [2, 4], [1, 2, 4]]
    stored_batch_ids = [
        batch_id
        for batch_id in range(7)
        if (folder / f"batch={batch_id}" / "kind=level").exists()
    ]
    assert stored_batch_ids == [1, 2, 3, 5, 6]
    repeats_df = index.add(6, table(spark, []))
    for batch_df in batch_results[:-1]:
        repeats_df = repeats_df.union(batch_df)
    assert summarize_results(
        remove_repeated_spans(table(spark, rows), repeats_df, 50).collect()
    ) == brute_force(rows)
    with pytest.raises(ValueError, match="not yet received"):
        index.add(9, table(spark, rows))

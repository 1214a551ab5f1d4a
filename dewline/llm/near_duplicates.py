"""Cluster near-duplicate documents by weighted word shingles, using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one *node*. Each bucket's members are compared with its leader, which resolves
near-duplicate clusters in linear time. Members of a bucket that remain in different components are then compared in
tiles, so no candidate pair is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from dewline.llm.blocks import add_columns, text_digest, pack_row
from dewline.llm.components import EDGE_SCHEMA, connected_components, with_roots
from dewline.llm.probminhash import Shingles, band_hashes, compute_signatures
from dewline.llm.tiles import TILE_KEYS, sort_tile_members, assign_tiles
from dewline.operators.joins import lookup_join
from dewline.schemas import BIGINT, columns
from dewline.session import materialize

# Floating-point tolerance, so that a similarity equal to the threshold always passes.
_TOLERANCE = 1e-9
_MAX_TEXTS_PER_BLOCK = 1024


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Links texts whose probability Jaccard similarity over ``width``-word shingles is at least ``threshold``.

    The false negative rate at similarity s is ``(1 - s ** band_size) ** bands``: by default 6e-5 at 0.8 and 3e-11 at
    0.9. Pairs below the threshold are never linked. Each task compares two blocks of ``block_bytes`` of text.

    Null text is treated as empty. Identical texts always share a class. A text without words is similar to no other
    text, and one with fewer than ``width`` words is a single shingle. Rows with duplicate ids are counted separately.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 2 << 20

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``class_id`` and ``class_size``: the smallest ``doc_id`` and row count of each connected component.

        The class id is null only if all ids in the class are null.
        """
        packed = documents.select(
            pack_row(documents, "class_id", "class_size"), text_digest("text")
        )
        return lookup_join(packed, self._classes(documents), ["digest"], "left").select(
            "row.*",
            coalesce("class_id", "row.doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per class, choosing one with the smallest ``doc_id``."""
        packed = documents.select(pack_row(documents), text_digest("text"))
        packed = lookup_join(packed, self._classes(documents), ["digest"], "left")
        singletons = packed.where(col("class_size").isNull())
        representatives = packed.where(
            col("is_first_text") & col("row.doc_id").eqNullSafe(col("class_id"))
        )
        return singletons.select("row.*").union(
            representatives.dropDuplicates(["digest"]).select("row.*")
        )

    def _classes(self, documents: DataFrame) -> DataFrame:
        """Return class assignments keyed by text ``digest``, omitting single-row classes."""
        texts = self._distinct_texts(documents)
        members = _find_candidate_buckets(texts)
        candidates = materialize(
            texts.select("digest", "node").join(
                members.select("node").distinct(), "node"
            )
        )
        candidate_texts = lookup_join(
            documents.select(text_digest("text"), "text"), candidates, ["digest"]
        )
        candidate_texts = materialize(
            candidate_texts.select("node", "text").dropDuplicates(["node"])
        )

        components = connected_components(
            self._verify(_group_by_leader(members), candidate_texts)
        )
        extra_edges = materialize(
            self._verify(_group_unmerged_buckets(members, components), candidate_texts)
        )
        if extra_edges.count():
            components = connected_components(components.union(extra_edges))

        assignments = materialize(with_roots(texts.drop("buckets"), components))
        summaries = assignments.groupBy("root").agg(
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min(struct(isnull("first_id"), "first_id", "digest"))["digest"].alias(
                "first_text"
            ),
        )
        classes = lookup_join(
            assignments, materialize(summaries.where(col("class_size") > 1)), ["root"]
        )
        is_first_text = (col("digest") == col("first_text")).alias("is_first_text")
        return materialize(
            classes.select("digest", "class_id", "class_size", is_first_text)
        )

    def _distinct_texts(self, documents: DataFrame) -> DataFrame:
        """Assign a ``node`` id and LSH buckets to each distinct text, without shuffling the text column."""
        hashed = documents.select(
            "doc_id", text_digest("text"), octet_length("text").alias("size"), "text"
        )
        bucketed = add_columns(
            hashed,
            "text",
            columns(buckets=ArrayType(BIGINT)),
            self._buckets,
            keep_source=False,
        )
        texts = bucketed.groupBy(
            "digest", coalesce("size", lit(0)).alias("size"), "buckets"
        ).agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        # The lowest id becomes the bucket leader. Prefer texts with exact duplicates, the most likely cluster centres.
        id_offset = when(col("copies") > 1, 0).otherwise(1 << 62)
        return materialize(
            texts.withColumn("node", monotonically_increasing_id() + id_offset)
        )

    def _buckets(self, texts: pa.Array) -> list[pa.Array]:
        shingles = Shingles.of(texts, self.width)
        buckets = band_hashes(
            compute_signatures(shingles, self.bands * self.band_size), self.bands
        )
        is_empty = pa.array(np.diff(shingles.offsets) == 0)
        return [
            pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), self.bands, mask=is_empty
            )
        ]

    def _verify(self, members: DataFrame, candidate_texts: DataFrame) -> DataFrame:
        """Return enough edges between ``root`` values to connect all similar members of each ``group``."""
        weighted = members.withColumn(
            "weight", greatest("size", lit(self.block_bytes // _MAX_TEXTS_PER_BLOCK))
        )
        tiles = assign_tiles(weighted, ["group"], self.block_bytes).join(
            candidate_texts.hint("merge"), "node"
        )
        return tiles.groupBy("group", *TILE_KEYS).applyInArrow(
            lambda tile: self._link(tile), EDGE_SCHEMA
        )

    def _link(self, tile: pa.Table) -> pa.Table:
        """Link a tile's similar members, skipping pairs that are already connected or pruned by an upper bound."""
        members, n_probes, target_start = sort_tile_members(tile)
        shingles = Shingles.of(members["text"], self.width)
        codes = (
            pa.array(shingles.hashes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        total_weights = np.add.reduceat(shingles.weights, shingles.offsets[:-1])
        initial_roots = members["root"].to_numpy()
        roots = initial_roots.copy()
        probe_weights = np.zeros(len(codes))
        for probe in range(n_probes):
            first = max(target_start, probe + 1)
            if np.all(roots[first:] == roots[probe]):
                continue
            probe_span = shingles.span(probe)
            target_span = slice(shingles.offsets[first], None)
            probe_weights[codes[probe_span]] = shingles.weights[probe_span]
            shared_weights = probe_weights[codes[target_span]]
            starts = shingles.offsets[first:-1] - target_span.start
            probe_weights[codes[probe_span]] = 0
            # Similarity is at most ab / (a + b - ab), where a and b are the texts' weight fractions on shared shingles.
            a = np.add.reduceat(shared_weights, starts) / total_weights[probe]
            b = (
                np.add.reduceat(
                    shingles.weights[target_span] * (shared_weights > 0), starts
                )
                / total_weights[first:]
            )
            is_candidate = (a > 0) & (
                a * b >= (self.threshold - _TOLERANCE) * (a + b - a * b)
            )
            for target in first + np.flatnonzero(
                is_candidate & (roots[first:] != roots[probe])
            ):
                if (
                    roots[target] != roots[probe]
                    and shingles.similarity(probe, target)
                    >= self.threshold - _TOLERANCE
                ):
                    roots[roots == roots[target]] = roots[probe]
        changed = roots != initial_roots
        return pa.table({"node": initial_roots[changed], "root": roots[changed]})


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of each bucket that contains multiple texts, along with the bucket's ``leader``."""
    members = texts.select("node", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    candidate_buckets = materialize(buckets.where(col("members") > 1).drop("members"))
    return materialize(lookup_join(members, candidate_buckets, ["bucket"]))


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one comparison group per leader from the members of all its buckets, with the leader as the probe."""
    groups = members.select(col("leader").alias("group"), "node", "size").distinct()
    return materialize(
        groups.withColumns(
            {"root": col("node"), "probing": col("node") == col("group")}
        )
    )


def _group_unmerged_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build one group per bucket whose non-leaders span multiple components. Nodes outside the largest are probes."""
    non_leaders = materialize(
        with_roots(members.where(col("node") != col("leader")), components)
    )
    unmerged_buckets = (
        non_leaders.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            count("*").alias("components"),
        )
        .where(col("components") > 1)
    )
    is_probe = (col("root") != col("largest")).alias("probing")
    groups = lookup_join(non_leaders, materialize(unmerged_buckets), ["bucket"])
    return groups.select(col("bucket").alias("group"), "node", "size", "root", is_probe)

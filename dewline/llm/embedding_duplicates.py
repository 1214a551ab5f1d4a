"""Group embeddings by exact cosine similarity, using tiled comparisons that prune dissimilar pairs early.

Vectors are projected onto their principal axes, so the leading dimensions account for most of each dot product. The
contribution of the remaining dimensions is bounded by the product of their norms (Cauchy-Schwarz).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
)

from dewline.llm.blocks import add_columns, text_digest, iter_blocks, pack_row
from dewline.llm.components import connected_components, union_edges, with_roots
from dewline.llm.tiles import TILE_KEYS, sort_tile_members, assign_tiles
from dewline.operators.joins import lookup_join
from dewline.schemas import BIGINT, columns
from dewline.session import materialize

# Far above the rounding error of a unit-vector dot product. Pairs this close to the threshold are recomputed directly.
_TOLERANCE = 1e-9
_TILE_SIZE = 512
_PRUNING_STEPS = 4
_OUTPUT_COLUMNS = ("n_links", "component_id", "kept")


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Similarity is computed in double precision, with no false negatives. Each task compares two blocks of
    ``block_vectors`` vectors. A row is never linked if its label is null, or if its vector is null, empty or zero or
    contains a null, NaN or infinity. Vectors of different dimensions are never linked. Rows with a duplicate
    ``vec_id`` are treated as separate vectors.
    """

    threshold: float = 0.93
    block_vectors: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")

    def group(self, vectors: DataFrame) -> DataFrame:
        """Add ``n_links``, ``component_id`` (the smallest ``vec_id`` in the connected component) and ``kept``.

        A row is kept if its ``vec_id`` equals ``component_id``. Rows with a null id are never kept.
        """
        packed_df = vectors.select(
            pack_row(vectors, *_OUTPUT_COLUMNS), _embedding_digest()
        )
        component_id = coalesce("component_id", col("row.vec_id").cast("long"))
        return lookup_join(packed_df, self._linked(vectors), ["digest"], "left").select(
            "row.*",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("row.vec_id") == component_id, lit(False)).alias("kept"),
        )

    def _linked(self, vectors: DataFrame) -> DataFrame:
        """Return the link count and component id of each linked vector, keyed by ``digest``."""
        nodes = materialize(
            vectors.where(_is_valid_embedding())
            .groupBy(_embedding_digest(), "label", "embedding")
            .agg(
                F.min("vec_id").cast("long").alias("first_id"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        matches = materialize(
            self._compare_all(nodes.select("node", "copies", "label", "embedding"))
        )
        components = connected_components(
            matches.where(col("node") != col("root")).select("node", "root")
        )
        degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        linked_nodes = materialize(
            with_roots(
                nodes.select("node", "digest", "first_id", "copies").join(
                    degrees, "node", "left"
                ),
                components,
            )
            .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
            .where(col("n_links") > 0)
        )
        component_ids = materialize(
            linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        return lookup_join(linked_nodes, component_ids, ["root"]).select(
            "digest", "n_links", "component_id"
        )

    def _compare_all(self, nodes: DataFrame) -> DataFrame:
        """Return, per tile and linked node, the number of linked rows and the tile-local component ``root``.

        Unit vectors are bucketed along the first axis (``slab``). Linked vectors differ by at most one bucket width,
        so each bucket is compared only with itself and the next.
        """
        axes = compute_principal_axes(nodes.select("embedding"))
        width = math.sqrt(2 * (1 - self.threshold + _TOLERANCE))
        group_keys = ["label", "length", "cell"]
        bucketed_df = (
            add_columns(
                nodes,
                "embedding",
                columns(slab=BIGINT),
                lambda block: [_split_dimensions(block, axes, width)],
            )
            .withColumn("cell", explode(array(col("slab"), col("slab") - 1)))
            .withColumns(
                {
                    "length": size("embedding"),
                    "probing": col("cell") == col("slab"),
                    "weight": lit(1),
                }
            )
        )
        tiles = assign_tiles(bucketed_df, group_keys, self.block_vectors).groupBy(
            *group_keys, *TILE_KEYS
        )
        return tiles.applyInArrow(
            lambda tile: self._compare(tile, axes),
            "node long, root long, partners long",
        )

    def _compare(self, tile: pa.Table, axes: np.ndarray) -> pa.Table:
        members, n_probes, target_start = sort_tile_members(tile)
        nodes = members["node"].to_numpy()
        row_counts = members["copies"].to_numpy()
        vectors = _to_scaled_matrix(members["embedding"])
        projected = _project_onto_axes(vectors, axes)
        roots = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for i in range(0, n_probes, _TILE_SIZE):
            for j in range(max(target_start, i), len(nodes), _TILE_SIZE):
                probes = projected[i : min(i + _TILE_SIZE, n_probes)]
                targets = projected[j : j + _TILE_SIZE]
                left, right, cosines = find_similar_pairs(
                    probes, targets, self.threshold - _TOLERANCE
                )
                left, right = left + i, right + j
                for pair in np.flatnonzero(cosines < self.threshold + _TOLERANCE):
                    u, v = vectors[left[pair]], vectors[right[pair]]
                    cosines[pair] = u @ v / (math.sqrt(u @ u) * math.sqrt(v @ v))
                is_link = (left < right) & (cosines >= self.threshold)
                left, right = left[is_link], right[is_link]
                np.add.at(degrees, left, row_counts[right])
                np.add.at(degrees, right, row_counts[left])
                union_edges(roots, left, right)
        has_links = degrees > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "partners": degrees[has_links],
            }
        )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and dot products of the row pairs whose dot product is at least ``threshold``.

    Dot products are accumulated a few dimensions at a time. After each step, rows that can no longer reach the
    threshold in any pair are pruned.
    """
    rows = np.arange(len(left))
    cols = np.arange(len(right))
    products = np.zeros((len(left), len(right)))
    step = math.ceil(left.shape[1] / _PRUNING_STEPS)
    while products.size and left.shape[1]:
        products += left[:, :step] @ right[:, :step].T
        left, right = left[:, step:], right[:, step:]
        is_candidate = (
            products
            + np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
            >= threshold
        )
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        left = left[row_mask]
        cols = cols[col_mask]
        right = right[col_mask]
        products = products[row_mask][:, col_mask]
    i, j = np.nonzero(products >= threshold)
    return rows[i], cols[j], products[i, j]


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return an orthonormal basis for the unit vectors of the most common dimension, as columns by decreasing energy."""
    mode_row = (
        vectors.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if mode_row is None:
        return np.zeros((0, 0))
    dim = mode_row["length"]

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for block in iter_blocks(batches, "embedding"):
            unit_vectors = _normalize_rows(_to_scaled_matrix(block["embedding"]))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial_sums = vectors.where(size("embedding") == dim).mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    moments = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        np.linalg.eigh(moments["moment"].to_numpy().reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _embedding_digest() -> Column:
    """Return a digest of ``label`` and ``embedding`` that identifies exact duplicates."""
    return text_digest(to_json(struct("label", "embedding")))


def _is_valid_embedding() -> Column:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each losslessly by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the rows and project them onto the principal axes.

    Vectors of a different dimension are normalized but not projected, which only makes pruning less effective.
    """
    return (
        _normalize_rows(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _normalize_rows(matrix)
    )


def _split_dimensions(vectors: pa.Array, axes: np.ndarray, width: float) -> np.ndarray:
    dims = pc.list_value_length(vectors).to_numpy()
    buckets = np.zeros(len(vectors), np.int64)
    for dim in np.unique(dims):
        mask = dims == dim
        buckets[mask] = np.floor(
            _project_onto_axes(_to_scaled_matrix(vectors.filter(mask)), axes[:, :1])[
                :, 0
            ]
            / width
        )
    return buckets

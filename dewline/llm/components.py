"""Distributed connected components for graphs of any size, without collecting the edges on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from dewline.operators.joins import lookup_join
from dewline.session import materialize

EDGE_SCHEMA = "node long, root long"

# Number of edges a task buffers before contracting them.
_EDGES_PER_BATCH = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each node with its component's smallest node as ``root``.

    Roots have no row of their own. Iterations alternate between partition-local edge contraction and pointer jumping,
    so long chains shrink geometrically. The edges of high-degree nodes are spread across tasks to handle skew.
    """
    while True:
        oriented_df = edges_df.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        edges_df = materialize(
            oriented_df.hint("rebalance", "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = materialize(
            edges_df.groupBy(col("node").alias("root")).agg(
                F.min("root").alias("above")
            )
        )
        edges_df = lookup_join(edges_df, parents_df, ["root"], "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def with_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. A node not connected to any smaller node is its own root."""
    return df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots`` maps each index to the smallest index in its tree."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_edges(roots, *np.split(endpoint_indices, 2))
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return degrees_df.where((col("is_leaf") == 1) & (col("links") > 1)).count() == 0

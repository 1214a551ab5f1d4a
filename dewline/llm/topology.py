"""Compute the topological levels of a directed graph of any size."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from dewline.llm.blocks import to_record_batch
from dewline.schemas import BIGINT, columns
from dewline.session import materialize

_STATE_SCHEMA = columns(
    node=BIGINT, depth=BIGINT, after=BIGINT, needs=ArrayType(BIGINT)
)


def topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``depth`` and ``after``, given ``edges`` from a ``node`` to its dependency ``need``.

    ``depth`` is the length of the node's longest dependency chain, and ``after`` is the largest id among the node and
    its transitive dependencies. Nodes in or downstream of a cycle are omitted.

    Each iteration runs Kahn's algorithm on ranges of consecutive nodes, then joins the resolved nodes to the unresolved
    ones. A chain therefore costs one iteration per range that it crosses, not one per edge.
    """
    dependencies = edges.groupBy("node").agg(collect_set("need").alias("needs"))
    pending = nodes.join(dependencies, "node", "left").select(
        "node", lit(0).cast("long").alias("depth"), col("node").alias("after"), "needs"
    )
    levels = pending.drop("needs").limit(0)
    while True:
        state = materialize(
            pending.orderBy("node").mapInArrow(_resolve_batches, _STATE_SCHEMA)
        )
        resolved = state.where(size("needs") == 0).drop("needs")
        unresolved = state.where(size("needs") > 0)
        levels = levels.union(resolved)
        pending_edges = unresolved.withColumn("need", explode("needs")).drop("needs")
        pending_edges = pending_edges.join(
            resolved.toDF("need", "need_depth", "need_after"), "need", "left"
        )
        if (
            unresolved.count() == 0
            or pending_edges.where(col("need_depth").isNotNull()).count() == 0
        ):
            return levels
        pending = pending_edges.groupBy("node").agg(
            F.max(greatest("depth", col("need_depth") + 1)).alias("depth"),
            F.max(greatest("after", "need_after")).alias("after"),
            collect_set(when(isnull("need_depth"), col("need"))).alias("needs"),
        )


def resolve_dependencies(
    nodes: Sequence[int],
    depths: list[int],
    max_reachable: list[int],
    pending_deps: list[set[int]],
) -> None:
    """Run Kahn's algorithm in place. Nodes left with ``pending_deps`` depend on a cycle or a node outside ``nodes``."""
    dependants = defaultdict(list)
    for row, deps in enumerate(pending_deps):
        for dep in deps:
            dependants[dep].append(row)
    ready = [row for row, deps in enumerate(pending_deps) if not deps]
    for row in ready:
        for child in dependants.get(nodes[row], ()):
            depths[child], max_reachable[child] = max(
                depths[child], depths[row] + 1
            ), max(max_reachable[child], max_reachable[row])
            pending_deps[child].remove(nodes[row])
            if not pending_deps[child]:
                ready.append(child)


def _resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, depths, max_reachable, pending_deps = (
            batch[name].to_pylist() for name in _STATE_SCHEMA.names
        )
        pending_deps = [set(deps or ()) for deps in pending_deps]
        resolve_dependencies(nodes, depths, max_reachable, pending_deps)
        yield to_record_batch(
            _STATE_SCHEMA,
            [nodes, depths, max_reachable, [list(deps) for deps in pending_deps]],
        )

"""Tile pairwise comparisons within groups of any size into bounded tasks, without materializing a row per pair."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dewline.operators.joins import lookup_join
from dewline.session import materialize

TILE_KEYS = ("low_block", "high_block")


def assign_tiles(
    members: DataFrame, group_keys: Sequence[str], capacity: int
) -> DataFrame:
    """Replicate members into tiles, so that each pair in a group with at least one ``probing`` member shares one tile.

    Each member has a ``node`` that is unique in its group, and a ``weight``. A group whose total weight is at most
    ``capacity`` forms one tile. Larger groups are split into blocks of about that weight, with one or two blocks per
    tile. Adds the member's ``block`` and the ``TILE_KEYS`` columns, which identify a tile within its group.
    """
    probing = col("probing")
    block_counts = {
        name: ceil(F.sum(when(condition, col("weight")).otherwise(0)) / capacity)
        for name, condition in (("probing_blocks", probing), ("other_blocks", ~probing))
    }
    oversized_groups = (
        members.groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("total"),
            *(count.alias(name) for name, count in block_counts.items())
        )
        .where(col("total") > capacity)
        .drop("total")
    )
    probing_blocks = col("probing_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block = when(probing, pmod(node_hash, probing_blocks)).otherwise(
        probing_blocks + pmod(node_hash, other_blocks)
    )
    last_partner = (
        when(probing, probing_blocks + other_blocks).otherwise(probing_blocks) - 1
    )
    return (
        lookup_join(members, materialize(oversized_groups), group_keys, "left")
        .withColumn("block", coalesce(block, lit(0)))
        .withColumn(
            "partner",
            explode(sequence(lit(0).cast("long"), coalesce(last_partner, lit(0)))),
        )
        .withColumns(
            dict(
                zip(
                    TILE_KEYS, (least("block", "partner"), greatest("block", "partner"))
                )
            )
        )
        .drop("partner", "weight", *block_counts)
    )


def sort_tile_members(tile: pa.Table) -> tuple[pa.RecordBatch, int, int]:
    """Sort a tile's members and return them with the index bounds ``probes`` and ``targets``.

    The pairs to compare are ``(i, j)`` with ``i < probes``, ``j >= targets`` and ``j > i``.
    """
    sort_keys = [
        ("block", "ascending"),
        ("probing", "descending"),
        ("node", "ascending"),
    ]
    (members,) = tile.sort_by(sort_keys).combine_chunks().to_batches()
    low, high = (members[name][0].as_py() for name in TILE_KEYS)
    blocks = members["block"].to_numpy()
    probing = members["probing"].to_numpy(zero_copy_only=False)
    return members, int(np.sum(probing & (blocks == low))), int(np.sum(blocks < high))

"""Link tool calls in conversations too large for one task, using joins instead of grouping by conversation."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from dewline.llm.blocks import iter_blocks, map_batches, to_record_batch
from dewline.llm.chat_parts import (
    CALL,
    EVENT_KEYS,
    PART_SCHEMA,
    RESULT,
    ToolSchemas,
    split_turn,
    turn_order,
)
from dewline.llm.topology import topological_levels
from dewline.operators.ordered import in_order, sum_before
from dewline.operators.skew import measure_skew
from dewline.session import materialize

_CALL_KEYS = ["conversation", "call_id"]


def link_distributed(turns: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return the events described in ``ToolCallLinker.link``. The text of each turn must be valid and non-null."""
    events = _parse_events(turns.distinct(), tools)
    is_deferred = col("after") > col("node")
    order = {
        "anchor": coalesce("after", "node"),
        "delay": when(is_deferred, col("depth")).otherwise(0),
    }
    output_cols = ["turn", "kind", "call_id", "depth", "problems", "json"]
    linked = (
        _linked(events)
        .withColumns({**order, "json": _serialise_event()})
        .select("conv_id", *order, "node", *output_cols)
    )
    ordered = in_order(
        linked, ["conv_id"], [*order, "node"], measure_skew(events, ["conv_id"])
    )
    return (
        ordered.scan(step=sum_before(lit(1)))
        .to_frame()
        .select("conv_id", "step", *output_cols)
    )


def _parse_events(turns: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Split turns into events and assign ``node`` ids that increase monotonically within each conversation."""
    schema = StructType([turns.schema["conv_id"], turns.schema["turn"], *PART_SCHEMA])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            indexed_turns = enumerate(
                zip(block["role"].to_pylist(), block["text"].to_pylist())
            )
            row_indices, *fields = zip(
                *(
                    (i, *part)
                    for i, turn in indexed_turns
                    for part in split_turn(*turn, tools)
                )
            )
            yield to_record_batch(
                schema,
                [
                    *block.select(["conv_id", "turn"]).take(list(row_indices)).columns,
                    *fields,
                ],
            )

    events = map_batches(
        turns.repartitionByRange(*turn_order()).sortWithinPartitions(*turn_order()),
        parse,
        schema,
    )
    # Wrap the id in a struct to make the join key null-safe.
    keys = {"node": monotonically_increasing_id(), "conversation": struct("conv_id")}
    return materialize(events.withColumns(keys))


def _linked(events: DataFrame) -> DataFrame:
    """Add each call's ``result`` and dependency depth, flag linking problems and drop the matched result events."""
    calls, results = (events.where(col("kind") == kind) for kind in (CALL, RESULT))
    first_results = _first_node_by_call_id(results, "answer").hint("shuffle_hash")
    pairs = materialize(
        _first_node_by_call_id(calls, "call").join(first_results, _CALL_KEYS, "left")
    )
    matched_results = pairs.join(
        results.select(col("node").alias("answer"), col("body").alias("result")),
        "answer",
    )

    dependencies = calls.select(
        "node", "conversation", explode("needs").alias("call_id")
    )
    dependencies = materialize(
        dependencies.join(pairs, _CALL_KEYS, "left").select(
            "node", col("call").alias("need")
        )
    )
    levels = topological_levels(
        calls.select("node"), dependencies.where(col("need").isNotNull())
    )
    dangling = (
        dependencies.where(isnull("need"))
        .select("node", lit(True).alias("dangling"))
        .distinct()
    )

    # Prose and other events without a call id bypass the joins: they cannot match, and their null key would cause skew.
    return (
        events.where(col("call_id").isNotNull())
        .join(pairs, _CALL_KEYS, "left")
        .where(~col("node").eqNullSafe(col("answer")))
        .join(
            matched_results.select(col("call").alias("node"), "result"), "node", "left"
        )
        .join(levels, "node", "left")
        .join(dangling, "node", "left")
        .withColumn("problems", _collect_problems())
        .unionByName(events.where(isnull("call_id")), allowMissingColumns=True)
    )


def _first_node_by_call_id(events: DataFrame, output_col: str) -> DataFrame:
    return (
        events.where(col("call_id").isNotNull())
        .groupBy(*_CALL_KEYS)
        .agg(F.min("node").alias(output_col))
    )


def _collect_problems() -> Column:
    is_call = col("kind") == CALL
    is_first = col("node") == col("call")
    conditions = {
        "duplicate_id": is_call & ~is_first,
        "missing_result": is_first & isnull("answer"),
        "result_before_call": is_first & (col("answer") < col("node")),
        "unknown_dependency": col("dangling"),
        "cyclic_dependency": is_call & isnull("depth"),
        "orphan_result": ~is_call & isnull("call"),
        "duplicate_result": ~is_call & col("call").isNotNull(),
    }
    link_problems = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return sort_array(concat("problems", link_problems))


def _serialise_event() -> Column:
    def to_json_object(kind: str) -> Column:
        members = (
            concat(lit(f'"{key}":'), field) for key, field in EVENT_KEYS[kind].items()
        )
        return concat(
            lit("{"), concat_ws(",", *members, lit(f'"type":"{kind}"')), lit("}")
        )

    return coalesce(
        *(when(col("kind") == kind, to_json_object(kind)) for kind in EVENT_KEYS)
    )

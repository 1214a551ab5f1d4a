"""Convert chat transcripts with tool use into ordered, validated events in canonical JSON.

Assistant turns contain calls, and ``tool`` turns contain results, in any order::

    <tool_call>{"id": "b", "name": "translate", "arguments": {"text": {"$result": "a"}}}</tool_call>
    <tool_response>{"id": "b", "content": "Hallo"}</tool_response>

``arguments`` is an object, or a string that encodes one. ``{"$result": id}`` references the result of another call in
the conversation, and creates a dependency on that call.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from dewline.llm import json_values
from dewline.llm.blocks import BLOCK_BYTES, iter_blocks, map_batches, to_record_batch
from dewline.llm.chat_parts import (
    CALL,
    EVENT_KEYS,
    RESULT,
    STRING_ARRAY,
    Part,
    ToolSchemas,
    split_turn,
    turn_order,
)
from dewline.llm.long_conversations import link_distributed
from dewline.llm.topology import resolve_dependencies
from dewline.operators.joins import lookup_join
from dewline.schemas import BIGINT, STRING, columns
from dewline.session import materialize

# Fixed size added to each turn's text, so that empty turns also count towards a conversation's size.
_TURN_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class ToolCallLinker:
    """Links and validates calls to ``tools``, which maps each name to the JSON Schema of its arguments.

    A conversation whose measured size is at most ``task_bytes`` is shuffled once and linked within one task. Longer
    ones are distributed across tasks, with the same result, so a conversation may be of any length.
    """

    tools: ToolSchemas
    task_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        for schema in self.tools.values():
            json_values.check_schema(schema)

    def link(self, turns: DataFrame) -> DataFrame:
        """Return one row per event in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

        An event is a text segment, a call together with its result, or an unmatched result. The output columns are
        ``conv_id``, ``step``, ``turn``, ``kind``, ``call_id``, ``depth``, ``problems`` (sorted) and ``json``.

        Steps are zero-based and follow turn order, except that a call comes after all its dependencies; ``depth`` is
        the length of that dependency chain. A call in or downstream of a cycle has a null depth and keeps its position.
        The first call with a given id is matched to the first result with that id. Invalid events are kept, but
        duplicate rows are removed. Null conversation ids form one conversation, null turns sort first, ties between
        turns are broken by content, and null text is treated as an empty message.
        """
        utf8_columns = {
            name: make_valid_utf8(col(name).cast("string")) for name in ("role", "text")
        }
        turns = (
            turns.select("conv_id", "turn", *utf8_columns)
            .withColumns(utf8_columns)
            .fillna({"text": ""})
        )
        # Use the id's hash as the join key because it is never null. A collision only adds conversation sizes together.
        keyed = turns.withColumn("conversation", xxhash64("conv_id"))
        size = F.sum(
            octet_length("text")
            + coalesce(octet_length("role"), lit(0))
            + _TURN_OVERHEAD_BYTES
        )
        oversized = (
            keyed.groupBy("conversation")
            .agg((size > self.task_bytes).alias("is_long"))
            .where("is_long")
        )
        oversized = materialize(oversized)
        if oversized.isEmpty():
            return self._link_within_tasks(turns)
        flagged = lookup_join(keyed, oversized, ["conversation"], "left")
        short_convs, long_convs = (
            flagged.where(condition).select(*turns.columns)
            for condition in (isnull("is_long"), col("is_long"))
        )
        return self._link_within_tasks(short_convs).unionByName(
            link_distributed(long_convs, self.tools)
        )

    def _link_within_tasks(self, turns: DataFrame) -> DataFrame:
        tools = self.tools
        types = {field.name: field.dataType for field in turns.schema}
        position_fields = {
            "conv_id": types["conv_id"],
            "step": BIGINT,
            "turn": types["turn"],
        }
        schema = columns(
            **position_fields,
            kind=STRING,
            call_id=STRING,
            depth=BIGINT,
            problems=STRING_ARRAY,
            json=STRING,
        )

        def link_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            events, size = [], 0
            for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
                turn_parts = [
                    (turn, part)
                    for _, turn, *message in dict.fromkeys(rows)
                    for part in split_turn(*message, tools)
                ]
                for step, event in enumerate(_iter_ordered_events(*zip(*turn_parts))):
                    events.append((conv_id, step, *event))
                    size += len(event[-1])
                if size >= BLOCK_BYTES:
                    yield to_record_batch(schema, list(zip(*events)))
                    events, size = [], 0
            if events:
                yield to_record_batch(schema, list(zip(*events)))

        return map_batches(
            turns.repartition("conv_id").sortWithinPartitions(*turn_order()),
            link_partition,
            schema,
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block in iter_blocks(batches, "text"):
        yield from zip(*(column.to_pylist() for column in block.columns))


def _iter_ordered_events(turns: Sequence, parts: Sequence[Part]) -> Iterator[tuple]:
    """Yield one conversation's events (columns ``turn`` to ``json``). A *node* is a part's index in the conversation."""
    nodes = range(len(parts))
    call_nodes = _first_node_by_call_id(parts, CALL)
    result_nodes = _first_node_by_call_id(parts, RESULT)
    depths = [0] * len(parts)
    max_reachable = list(nodes)
    pending_deps = [
        {call_nodes[dep] for dep in part.needs if dep in call_nodes} for part in parts
    ]
    resolve_dependencies(nodes, depths, max_reachable, pending_deps)

    def sort_key(node: int) -> tuple[int, int]:
        return (
            (max_reachable[node], depths[node])
            if max_reachable[node] > node and not pending_deps[node]
            else (node, 0)
        )

    for node in sorted(nodes, key=sort_key):
        part, depth, result, problem_flags = parts[node], None, None, {}
        call_node = call_nodes.get(part.call_id)
        result_node = result_nodes.get(part.call_id)
        if part.kind == CALL and call_node is not None:
            has_result = node == call_node and result_node is not None
            depth = None if pending_deps[node] else depths[node]
            result = parts[result_node].body if has_result else None
            problem_flags = {
                "duplicate_id": node != call_node,
                "missing_result": node == call_node and result_node is None,
                "result_before_call": has_result and result_node < node,
                "unknown_dependency": any(dep not in call_nodes for dep in part.needs),
                "cyclic_dependency": depth is None,
            }
        elif part.kind == RESULT and result_node is not None:
            if node == result_node and call_node is not None:
                continue
            problem_flags = {
                "orphan_result": call_node is None,
                "duplicate_result": call_node is not None,
            }
        problems = sorted([*part.problems, *filter(problem_flags.get, problem_flags)])
        yield turns[node], part.kind, part.call_id, depth, problems, _serialise_event(
            part, result
        )


def _first_node_by_call_id(parts: Sequence[Part], kind: str) -> dict[str, int]:
    first_nodes = {}
    for node, part in enumerate(parts):
        if part.kind == kind and part.call_id is not None:
            first_nodes.setdefault(part.call_id, node)
    return first_nodes


def _serialise_event(part: Part, result: str | None) -> str:
    """Serialise an event as JSON with sorted keys. The field values are already canonical and are inserted as is."""
    fields = part._asdict() | {"result": result}
    members = [
        f'"{key}":{fields[field]},'
        for key, field in EVENT_KEYS[part.kind].items()
        if fields[field]
    ]
    return f'{{{"".join(members)}"type":"{part.kind}"}}'

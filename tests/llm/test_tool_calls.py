"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dewline.llm import json_values
from dewline.llm.tool_calls import ToolCallLinker
from dewline.llm.topology import topological_levels
from dewline.session import configured
from tests.llm.corpora import table, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "x": {"type": "integer", "minimum": 0},
        "tags": {"items": {"enum": ["a", 1]}, "maxItems": 2},
    },
    "required": ["x"],
    "additionalProperties": False,
}
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
)


def make_tool_call(call_id: str, x: object = 1, name: str = "add") -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': {'x': x}})}</tool_call>"


def result(call_id: str, content: object = "done") -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def link(spark, rows: list[tuple], task_bytes: int = 0) -> list:
    """Return the linked events, asserting that distributing conversations over ``task_bytes`` does not change them."""
    turns_df = with_clashing_columns(
        table(spark, rows, TURNS_SCHEMA), "kind", "json", "conversation", "is_long"
    )
    single_task_events, distributed_events = (
        ToolCallLinker({"add": ADD_TOOL_SCHEMA}, limit)
        .link(turns_df)
        .orderBy("conv_id", "step")
        .collect()
        for limit in (1 << 30, task_bytes)
    )
    assert single_task_events == distributed_events
    return single_task_events


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"x": 2.0, "tags": ["a", 1e0]}', []),
        ('{"x": true}', ["$.x: type"]),
        ('{"x": -1, "y z": 0}', ["$.x: minimum", '$["y z"]: not allowed']),
        (
            '{"tags": [true, "a", "a"]}',
            ["$.x: required", "$.tags: maxItems", "$.tags[0]: enum"],
        ),
    ],
)
def test_reports_schema_violations(text, expected):
    assert (
        list(json_values.find_violations(json_values.parse(text), ADD_TOOL_SCHEMA))
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", "[" * 200 + "]" * 200, "[" * 100_000, "{'a': 1}"],
    ids=range(5),
)
def test_rejects_nonstandard_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        ToolCallLinker({"add": {"properties": {"x": {"oneOf": []}}}})


@given(JSON_VALUES)
def test_equivalent_serializations_share_canonical_form(value):
    serializations = [
        json.dumps(value, indent=2),
        json.dumps(value, sort_keys=True, ensure_ascii=False),
    ]
    (canonical_json,) = {
        json_values.canonical(json_values.parse(text)) for text in serializations
    }
    assert json.loads(canonical_json) == value


def test_calls_are_ordered_by_dependency_and_linked_to_results(spark):
    rows = [
        (1, 0, "user", "Add é"),
        (
            1,
            1,
            "assistant",
            f"Sure. {make_tool_call('c', {'$result': 'b'})}{make_tool_call('a', 2.0)} Wait.",
        ),
        (1, 2, "assistant", make_tool_call("b", {"$result": "a"})),
        (
            1,
            3,
            "tool",
            result("c", {"z": 1, "a": [None]}) + result("a", 2) + result("b", None),
        ),
        (2, 0, "tool", result("a", "elsewhere")),
    ]
    assert [
        (row.step, row.depth, row.problems, row.json) for row in link(spark, rows)
    ] == [
        (0, None, [], '{"content":"Add é","role":"user","type":"message"}'),
        (1, None, [], '{"content":"Sure.","role":"assistant","type":"message"}'),
        (
            2,
            0,
            [],
            '{"arguments":{"x":2},"id":"a","name":"add","result":2,"type":"tool_call"}',
        ),
        (3, None, [], '{"content":"Wait.","role":"assistant","type":"message"}'),
        (
            4,
            1,
            [],
            '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add","result":null,"type":"tool_call"}',
        ),
        (
            5,
            2,
            [],
            '{"arguments":{"x":{"$result":"b"}},"id":"c","name":"add","result":{"a":[null],"z":1},"type":"tool_call"}',
        ),
        (
            0,
            None,
            ["orphan_result"],
            '{"content":"elsewhere","id":"a","type":"tool_result"}',
        ),
    ]


def test_edge_cases_report_every_problem_type(spark):
    calls = [
        make_tool_call("a"),
        make_tool_call("a", -1),
        make_tool_call("b", name="sub"),
        make_tool_call("c", {"$result": "c"}),
        make_tool_call("d", {"$result": "z"}),
    ]
    rows = [
        (None, None, None, None),
        (None, 1, "tool", result("b")),
        *[(None, 2, "assistant", "".join(calls) + '<tool_call>{"id": "e')] * 2,
        (
            None,
            3,
            "tool",
            result("a")
            + result("a")
            + result("c")
            + "<tool_response>[]</tool_response>",
        ),
        (None, 4, "user", make_tool_call("quoted") + "x" * 2_000_000),
        (None, 4, "user", ""),
    ]
    events = link(spark, rows)
    assert [(row.call_id, row.problems) for row in events] == [
        (None, []),
        ("a", []),
        ("a", ["$.x: minimum", "duplicate_id"]),
        ("b", ["result_before_call", "unknown_tool"]),
        ("c", ["cyclic_dependency"]),
        ("d", ["missing_result", "unknown_dependency"]),
        (None, ["malformed"]),
        ("a", ["duplicate_result"]),
        (None, ["malformed"]),
        (None, []),
        (None, []),
    ]
    assert all(
        row.json == json_values.canonical(json.loads(row.json)) for row in events
    )


def test_links_conversation_distributed_across_tasks(spark, at_scale):
    rows = [
        (7, turn, "assistant", make_tool_call(f"c{turn}", {"$result": f"c{turn + 1}"}))
        for turn in range(600)
    ]
    events = link(spark, rows)
    assert [(row.step, row.turn, row.depth) for row in events] == [
        (step, 599 - step, step) for step in range(600)
    ]


def test_random_conversations_above_and_below_task_size_limit(spark):
    rng = random.Random(5)

    def generate_turn() -> tuple[str, str]:
        ids = rng.choices("abcdefghijkl", k=4)
        calls = (
            make_tool_call(
                ids[0], [{"$result": dep_id} for dep_id in ids[2 : rng.randint(2, 4)]]
            )
            + " so "
            + make_tool_call(ids[1])
        )
        return rng.choice(
            [
                ("assistant", calls),
                ("tool", result(ids[0], ids[1]) + result(ids[2])),
                ("user", ids[0]),
            ]
        )

    turn_counts = {None: 40, **{conv_id: conv_id + 1 for conv_id in range(30)}}
    rows = [
        (conv_id, rng.randrange(n_turns), *generate_turn())
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]
    events = link(spark, rows, task_bytes=1500)
    assert {row.conv_id for row in events} == turn_counts.keys()
    assert max(row.depth or 0 for row in events) > 1


def test_small_conversations_require_one_shuffle(spark, capsys):
    turns_df = table(
        spark,
        [(1, 0, "assistant", make_tool_call("a")), (1, 1, "tool", result("a"))],
        TURNS_SCHEMA,
    ).checkpoint()
    ToolCallLinker({"add": ADD_TOOL_SCHEMA}).link(turns_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert link(spark, []) == []


def test_topological_levels_of_random_graph_with_small_arrow_batches(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(55)] + [
        (1, 2),
        (2, 1),
    ]
    expected = {}
    for node in [*range(60)] * 60:
        dependency_rows = [expected.get(dst) for src, dst in edges if src == node]
        if None not in dependency_rows:
            expected[node] = (
                node,
                max([0, *(row[1] + 1 for row in dependency_rows)]),
                max([node, *(row[2] for row in dependency_rows)]),
            )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = topological_levels(
            spark.range(60).toDF("node"), table(spark, edges, "node long, need long")
        ).collect()
    assert sorted(actual) == sorted(expected.values())

"""Parse a chat turn into messages, tool calls and tool results, each with canonical JSON and its validation errors."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import ArrayType

from dewline.llm import json_values
from dewline.schemas import STRING, columns

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"
REFERENCE_KEY = "$result"

STRING_ARRAY = ArrayType(STRING)
PART_SCHEMA = columns(
    kind=STRING,
    body=STRING,
    problems=STRING_ARRAY,
    call_id=STRING,
    id_json=STRING,
    name_json=STRING,
    needs=STRING_ARRAY,
)
# For each event kind, the JSON keys that precede ``type``, in canonical order, mapped to their source fields.
EVENT_KEYS = {
    MESSAGE: {"content": "body", "role": "name_json"},
    CALL: {
        "arguments": "body",
        "id": "id_json",
        "name": "name_json",
        "result": "result",
    },
    RESULT: {"content": "body", "id": "id_json"},
}

_TAG_PATTERNS = {
    role: re.compile(rf"<{tag}>(.*?)(?:</{tag}>|\Z)", re.DOTALL)
    for role, tag in (("assistant", "tool_call"), ("tool", "tool_response"))
}

ToolSchemas = Mapping[str, Mapping]


class Part(NamedTuple):
    """A parsed segment of a chat turn.

    ``body`` holds the arguments or content as JSON. ``name_json`` holds the tool name or message role as JSON.
    """

    kind: str
    body: str
    problems: Sequence[str] = ()
    call_id: str | None = None
    id_json: str | None = None
    name_json: str | None = None
    needs: Sequence[str] = ()


def turn_order() -> list[Column]:
    """Return the sort keys for turns: conversation ID, turn number, and a content hash as the tiebreaker."""
    return [col("conv_id"), col("turn"), xxhash64("role", "text")]


def split_turn(role: str | None, text: str, tools: ToolSchemas) -> list[Part]:
    """Parse a turn's alternating plain-text and tagged segments. An unclosed tag extends to the end of the turn."""
    segments = _TAG_PATTERNS[role].split(text) if role in _TAG_PATTERNS else [text]
    if len(segments) == 1:
        return [_make_message_part(role, text)]
    parts = []
    for index, segment in enumerate(segments):
        if index % 2:
            parts.append(
                _parse_call(segment, tools)
                if role == "assistant"
                else _parse_result(segment)
            )
        elif message := segment.strip():
            parts.append(_make_message_part(role, message))
    return parts


def _make_message_part(role: str | None, text: str) -> Part:
    return Part(
        MESSAGE, json_values.canonical(text), name_json=json_values.canonical(role)
    )


def _parse_call(text: str, tools: ToolSchemas) -> Part:
    call = _parse_json_object(text)
    call_id = _label(call.get("id"))
    name = _label(call.get("name"))
    arguments = call.get("arguments", {})
    if call_id is None or name is None:
        return _make_malformed_part(CALL, text)
    if isinstance(arguments, str):
        arguments = _parse_json_object(arguments, otherwise=arguments)
    references = dict(_find_references(arguments, "$"))
    if name not in tools:
        problems = ["unknown_tool"]
    elif not isinstance(arguments, dict):
        problems = ["$: type"]
    else:
        problems = json_values.find_violations(
            arguments, tools[name], unchecked=references.keys()
        )
    part = _make_part_with_id(CALL, call_id, arguments, problems)
    return part._replace(
        name_json=json_values.canonical(name), needs=sorted(set(references.values()))
    )


def _parse_result(text: str) -> Part:
    result = _parse_json_object(text)
    call_id = _label(result.get("id"))
    return (
        _make_malformed_part(RESULT, text)
        if call_id is None
        else _make_part_with_id(RESULT, call_id, result.get("content"))
    )


def _make_part_with_id(
    kind: str, call_id: str, body: object, problems: Iterable[str] = ()
) -> Part:
    return Part(
        kind,
        json_values.canonical(body),
        sorted(problems),
        call_id,
        json_values.canonical(call_id),
    )


def _make_malformed_part(kind: str, text: str) -> Part:
    return Part(kind, json_values.canonical(text), ["malformed"])


def _parse_json_object(text: str, otherwise: object = None) -> object:
    """Parse ``text`` as a JSON object, falling back to ``otherwise`` or an empty dict."""
    try:
        value = json_values.parse(text)
    except ValueError:
        value = None
    return value if isinstance(value, dict) else otherwise or {}


def _label(value: object) -> str | None:
    """Normalise a string or integer ID or name to a string. Return None for any other type."""
    return (
        str(value).encode(errors="backslashreplace").decode()
        if type(value) in (str, int)
        else None
    )


def _find_references(value: object, path: str) -> Iterator[tuple[str, str]]:
    """Yield the JSON path and call ID of each result reference in ``value``."""
    if (
        isinstance(value, dict)
        and value.keys() == {REFERENCE_KEY}
        and _label(value[REFERENCE_KEY]) is not None
    ):
        yield path, _label(value[REFERENCE_KEY])
    else:
        for _, child_path, child in json_values.get_children(value, path):
            yield from _find_references(child, child_path)

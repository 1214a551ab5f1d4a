"""Strict parsing, schema validation and canonical serialization of tool-call JSON."""

import json
import math
import operator
import re
from collections.abc import Container, Iterator, Mapping

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema keywords that bound a value or its length, mapped to (applicable type, comparison operator).
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_ENCODER = json.JSONEncoder(sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse(text: str) -> object:
    """Parse standard JSON, or raise ``ValueError``. Whole numbers are parsed as integers regardless of notation."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if text.count("[") + text.count("{") > MAX_DEPTH and _exceeds_depth(
        value, MAX_DEPTH
    ):
        raise ValueError("nested too deeply")
    return value


def canonical(value: object) -> str:
    """Serialize a value as canonical JSON: keys sorted by code point, no whitespace, and minimal escaping."""
    return _ENCODER.encode(value).encode(errors="backslashreplace").decode()


def check_schema(schema: Mapping | bool) -> None:
    """Reject a schema with keywords that ``find_violations`` does not support, so arguments never pass unvalidated."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _BOUNDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        check_schema(subschema)


def get_children(value: object, path: str) -> list[tuple[int | str, str, object]]:
    """Return (index or key, path, value) for each direct child of the array or object at ``path``."""
    if isinstance(value, list):
        return [(index, f"{path}[{index}]", item) for index, item in enumerate(value)]
    if isinstance(value, dict):
        path_segments = {
            name: f".{name}" if name.isidentifier() else f"[{canonical(name)}]"
            for name in value
        }
        return [
            (name, path + path_segments[name], item) for name, item in value.items()
        ]
    return []


def find_violations(
    value: object,
    schema: Mapping | bool,
    path: str = "$",
    unchecked: Container[str] = (),
) -> Iterator[str]:
    """Yield a parsed value's JSON Schema violations as ``path: keyword``. Paths in ``unchecked`` accept any value."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or path in unchecked:
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies(value, keyword, rule)
    )
    if all(
        any(find_violations(value, subschema, path, unchecked))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path}: anyOf"
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
    default_schema = schema.get(
        "items" if isinstance(value, list) else "additionalProperties", True
    )
    for key, child_path, child in get_children(value, path):
        yield from find_violations(
            child,
            schema.get("properties", {}).get(key, default_schema),
            child_path,
            unchecked,
        )


def _satisfies(value: object, keyword: str, rule: object) -> bool:
    if keyword in _BOUNDS:
        json_type, compare = _BOUNDS[keyword]
        return type(value) not in _TYPES[json_type] or compare(
            value if json_type == "number" else len(value), rule
        )
    match keyword:
        case "type":
            return any(
                type(value) in _TYPES[name]
                for name in ([rule] if isinstance(rule, str) else rule)
            )
        case "enum" | "const":
            allowed_values = parse(canonical(rule if keyword == "enum" else [rule]))
            return canonical(value) in map(canonical, allowed_values)
        case "pattern":
            return not isinstance(value, str) or re.search(rule, value) is not None
    return True


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() else value


def _exceeds_depth(value: object, max_depth: int) -> bool:
    return max_depth < 0 or any(
        _exceeds_depth(child, max_depth - 1) for _, _, child in get_children(value, "")
    )

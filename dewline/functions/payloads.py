"""Strict parsing and serialization of the sensors' JSON payloads.

``from_json`` alone is too permissive: it ignores text after the first value, and once a field is read as a string the
number ``7`` and the string ``"7"`` are indistinguishable. Two preprocessing steps address this:

* a space is inserted after every quote, which never affects JSON validity but makes every string start
  with a space;
* the payload is wrapped in an array and followed by a sentinel, which the parser only reaches without trailing text.

Each field value is then returned as a *token*: null, a string with a leading space, or the JSON text of any other
value.

The parser's limits apply: a payload with a number of over 1,000 digits, a field name of over 50,000 characters or over
1,000 levels of nesting does not count as a JSON object.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_values,
    replace,
    struct,
    substring_index,
    to_json,
    when,
)

from dewline.functions.clock import parse_time, format_time
from dewline.functions.numbers import finite

FIELDS = ("id", "event_time", "temperature", "humidity")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d{{1,20}})?"
# Matches dates that are valid in every year; February 29 falls back to the JSON parser.
_MONTH_DAY_PATTERN = r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIMESTAMP_PATTERN = (
    rf"[1-9]\d{{3}}-{_MONTH_DAY_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_PLAIN_PAYLOAD_PATTERN = rf'\A\{{"id": ?{_INTEGER_PATTERN}, ?"event_time": ?"{_TIMESTAMP_PATTERN}", ?"temperature": ?{_DECIMAL_PATTERN}, ?"humidity": ?{_DECIMAL_PATTERN}\}}\z'


def is_blank(payload: Column) -> Column:
    """Check whether the payload is null, empty or only JSON whitespace."""
    return payload.isNull() | payload.rlike(r"\A[ \t\r\n]*\z")


def is_plain(payload: Column) -> Column:
    """Check whether the payload is valid and in the layout nearly all sensors use, so it can skip the JSON parser."""
    return coalesce(payload.rlike(_PLAIN_PAYLOAD_PATTERN), lit(False))


def extract_plain_values(payload: Column) -> dict[str, Column]:
    """Extract the fields of a plain payload by delimiter position."""

    def extract_between(
        start_delimiter: str, end_delimiter: str, occurrence: int
    ) -> Column:
        return substring_index(
            substring_index(payload, end_delimiter, occurrence), start_delimiter, -1
        )

    return {
        "id": extract_between(":", ",", 1).cast("bigint"),
        "event_time": concat(extract_between('"', '"', 6), lit("Z")).cast("timestamp"),
        "temperature": extract_between(":", ",", 3).cast("double"),
        "humidity": extract_between(":", "}", 1).cast("double"),
    }


def parse_fields(payload: Column) -> Column:
    """Parse the declared fields only; ``extract_field_tokens`` unpacks the result."""
    fields_ddl = ", ".join(f"` {name}`: string" for name in FIELDS)
    return _parse(payload, f"struct<{fields_ddl}, end: string>")


def extract_field_tokens(parsed: Column) -> Column:
    """Return a struct of each declared field's last token, or null if the payload is not a single JSON object."""
    record = get(parsed["body"], 0)
    return when(
        _is_object(parsed), struct(*(record[f" {name}"].alias(name) for name in FIELDS))
    )


def parse_all_fields(payload: Column) -> Column:
    """Parse every top-level field; ``extract_all_tokens`` unpacks the result."""
    return _parse(payload, "map<string, string>")


def extract_all_tokens(parsed: Column) -> Column:
    """Return all top-level tokens in payload order, including duplicate keys, or null if not a single JSON object."""
    return when(_is_object(parsed), map_values(get(parsed["body"], 0)))


def json_type(token: Column) -> Column:
    """Return the token's JSON type: 'null', 'string', 'object', 'array', 'boolean' or 'number'."""
    return (
        when(token.isNull(), "null")
        .when(token.startswith(" "), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_integer(token: Column) -> Column:
    """Parse a numeric token with no fraction or exponent as a 64-bit integer; otherwise return null."""
    return when(~token.startswith(" "), token.try_cast("bigint"))


def as_number(token: Column) -> Column:
    """Parse a numeric token as a finite double; otherwise return null."""
    return when(~token.startswith(" "), finite(token.try_cast("double")))


def as_time(token: Column, allow_fraction: bool) -> Column:
    """Parse a string token as a timestamp; otherwise return null."""
    return when(
        token.startswith(" "),
        parse_time(token.substr(lit(2), length(token)), allow_fraction),
    )


def to_json_message(*fields: Column | str) -> Column:
    """Serialize the given fields as one line of JSON, including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"})


def encode_reading() -> Column:
    """Serialize the reading in the current row as a sensor payload."""
    return to_json_message(
        "id", format_time("event_time").alias("event_time"), "temperature", "humidity"
    )


def _parse(payload: Column, element_type: str) -> Column:
    marked = replace(payload, lit('"'), lit('" '))
    wrapped = concat(lit('{"body":['), marked, lit(',{"end":"end"}]}'))
    return from_json(
        wrapped, f"body array<{element_type}>, malformed string", _STRICT_JSON_OPTIONS
    )


def _is_object(parsed: Column) -> Column:
    body = parsed["body"]
    return (
        parsed["malformed"].isNull()
        & get(body, 0).isNotNull()
        & get(body, 1)["end"].isNotNull()
    )

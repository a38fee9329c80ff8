"""Parse JSON stored in string columns.

The two parsers are not interchangeable. ``parse_object`` is typed (``"5"`` is not an integer) and
uses the last occurrence of a duplicate key. ``extract_json_path`` returns the value at a path as a
string and uses the first occurrence. Both match keys case-sensitively and accept single quotes.
"""

import functools
import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_from_entries,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from crewledger.functions.basic import evaluate_once

_CORRUPT_RECORD_COLUMN = "_rejected"
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The string "5" and the number 5 are indistinguishable once parsed as strings. Prefixing every
# string (including keys) with a tag before parsing preserves the distinction.
_STRING_TAG = "~"
_STRING_PATTERN = r"""(?s)(["'])((?<=")(?:[^"\\]++|\\.)*+"?|(?:[^'\\]++|\\.)*+'?)"""

# A Unicode escape can hide a duplicate key.
_CONTROL_OR_ESCAPE_PATTERN = r"[\x00-\x1f]|\\u"


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_PATTERN, f"$1{_STRING_TAG}$2")


def _parse_members(text: Column) -> Column:
    """Parse an object into a string map, keeping order and duplicate keys; null for other input."""
    return from_json(text, "map<string,string>", _JSON_OPTIONS)


def _parse_array(text: Column) -> Column:
    return from_json(text, "array<string>", _JSON_OPTIONS)


def _get_last_member(text: Column, key: str) -> Column:
    matches = F.filter(
        map_entries(_parse_members(text)), lambda member: member["key"] == key
    )
    return try_element_at(matches, lit(-1))["value"]


def _parse_single_field(text: Column, field: StructField) -> Column:
    """Parse the last occurrence of ``field`` in isolation from the rest of the object."""
    value = _get_last_member(text, field.name)
    is_string = _get_last_member(
        _tag_strings(text), _STRING_TAG + field.name
    ).startswith(_STRING_TAG)
    field_json = when(is_string, to_json(struct(value.alias("value")))).otherwise(
        concat(lit('{"value":'), value, lit("}"))
    )
    return from_json(
        field_json, StructType([StructField("value", field.dataType)]), _JSON_OPTIONS
    )["value"]


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct of ``schema``.

    Null or blank input returns a null struct. Malformed or non-object JSON returns a struct of
    nulls. A type mismatch nulls only the affected field.

    ``from_json`` is the fast path. On a parse error it may return partial results, even for
    malformed input, so the few corrupt records are reparsed field by field.
    """

    def reparse_if_corrupt(parsed: Column) -> Column:
        fallback = struct(
            *(_parse_single_field(text, field).alias(field.name) for field in schema)
        )
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ).otherwise(fallback)

    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return evaluate_once(
        from_json(text, parse_schema, _JSON_OPTIONS), reparse_if_corrupt
    )


def extract_json_path(text: Column, *segments: str | int) -> Column:
    """Extract the value at a path of keys and array indexes as an unquoted string or compact JSON.

    Returns null for a JSON null, a missing path or malformed input.

    ``get_json_object`` extracts the value, but it returns the string ``null`` for a null array
    element, falls through to a later duplicate key when the first has no match, and accepts control
    characters in strings. Rows that may be affected are validated by traversing each path segment.
    """
    path = "$"
    node = _tag_strings(text)
    edge_cases = []
    for segment in segments:
        if isinstance(segment, int):
            path += f"[{segment}]"
            node = get(_parse_array(node), segment)
            edge_cases.append(text.contains("null"))
        else:
            path += f"['{segment}']"
            node = _parse_members(node)[_STRING_TAG + segment]
            edge_cases.append(regexp_count(text, lit(re.escape(segment))) > 1)
    needs_validation = functools.reduce(
        operator.or_, edge_cases, text.rlike(_CONTROL_OR_ESCAPE_PATTERN)
    )
    return when(~needs_validation | node.isNotNull(), get_json_object(text, path))


def _value_type(tagged_value: Column) -> Column:
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("fraction")
    )


def member_types(text: Column) -> Column:
    """Map each top-level key of a JSON object to the type of its last value.

    The types are null, boolean, integer, fraction, string, array and object. Returns null if the
    input is not a complete JSON object.
    """

    def to_type_entry(member: Column) -> Column:
        return struct(
            substr(member["key"], lit(len(_STRING_TAG) + 1)),
            _value_type(member["value"]),
        )

    def deduplicate_keys(reversed_members: Column) -> Column:
        keys = reversed_members["key"]
        deduplicated = F.filter(
            reversed_members,
            lambda member, index: array_position(keys, member["key"]) == index + 1,
        )
        all_distinct = size(array_distinct(keys)) == size(reversed_members)
        return when(all_distinct, reversed_members).otherwise(deduplicated)

    members = reverse(map_entries(_parse_members(_tag_strings(text))))
    return map_from_entries(
        transform(evaluate_once(members, deduplicate_keys), to_type_entry)
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is a single complete JSON value of any type."""
    return size(_parse_array(concat(lit("["), text, lit(",0]")))).eqNullSafe(2)

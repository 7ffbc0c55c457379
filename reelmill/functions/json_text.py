"""Parse the top-level members of a JSON object stored in a column.

Wraps ``from_json`` with two changes. Trailing text after the closing brace, which Spark would ignore, makes the
object invalid. Non-string values keep their original text, since Spark would convert ``12345678.0`` to
``1.2345678E7`` and corrupt an id or vote count.

Nearly all objects are flat and contain no values that Spark would reformat, so a single regex provides a fast
path. Only the remaining objects are validated further and have their values quoted before parsing.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    concat,
    element_at,
    exists,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelmill.functions.arrays import evaluate_once
from reelmill.functions.text import find_all

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_PLAIN_NUMBER = r"(?:0|-?[1-9][0-9]{0,6})\.[0-9]|0|-?[1-9][0-9]{0,17}"
_PLAIN_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_PLAIN_NUMBER}|true|false|null){_SPACE}"
_PLAIN_OBJECT = rf"\A{_SPACE}\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}{_SPACE}\z"
_OBJECT_WITH_VALID_STRINGS = rf"""\A{_SPACE}\{{(?:{_STRING}|[^"']++)*+\z"""
_INSIDE_BRACES = r"(?s)\{(.*)\}"
_UP_TO_COMMA = rf'(?:{_STRING}|[^",]++)++'
_UNQUOTED_MEMBER = rf'(?s)\A(\s*+{_STRING}\s*+:)\s*+(?!"|null)(.*\S)'


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object."""
    return text.rlike(_PLAIN_OBJECT) | _is_any_object(text)


def json_keys(text: Column) -> Column:
    """Return the top-level keys, or null if the text is not exactly one JSON object."""
    return when(is_json_object(text), json_object_keys(text))


def json_members(text: Column) -> Column:
    """Return the top-level members as a map, or null if the text is not exactly one JSON object.

    Strings are decoded and JSON null becomes SQL null. All other values keep their original text.
    """
    return from_json(_normalize_json_object(text), "map<string,string>")


def parse_json_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Return the ``json_members`` with these exact names as a struct. For duplicate keys, the last value is used."""
    return from_json(
        _normalize_json_object(text),
        StructType([StructField(name, StringType()) for name in field_names]),
    )


def is_string_member(text: Column, name: str) -> Column:
    """Return whether the last top-level member with this name is a JSON string."""
    return schema_of_variant(from_json(text, f"`{name}` variant")[name]).eqNullSafe(
        "STRING"
    )


def _normalize_json_object(text: Column) -> Column:
    return when(text.rlike(_PLAIN_OBJECT), text).when(
        _is_any_object(text), _quote_values(text)
    )


def _is_any_object(text: Column) -> Column:
    """Validate an arbitrary JSON object. Only a single value parses when wrapped in an array and also in an object."""
    return (
        text.rlike(_OBJECT_WITH_VALID_STRINGS)
        & json_array_length(concat(lit("["), text, lit("]"))).eqNullSafe(1)
        & json_object_keys(concat(lit('{"":'), text, lit("}"))).isNotNull()
    )


def _quote_values(text: Column) -> Column:
    """Convert every non-null top-level value of a valid JSON object to a JSON string."""

    def quote_member(member: Column) -> Column:
        key_prefix, raw_value = (
            regexp_extract(member, _UNQUOTED_MEMBER, group) for group in (1, 2)
        )
        quoted_value = btrim(to_json(array(raw_value)), lit("[]"))
        return when(
            member.rlike(_UNQUOTED_MEMBER), concat(key_prefix, quoted_value)
        ).otherwise(member)

    members = evaluate_once(
        find_all(regexp_extract(text, _INSIDE_BRACES, 1), _UP_TO_COMMA), _rejoin_nested
    )
    return concat(lit("{"), array_join(transform(members, quote_member), ","), lit("}"))


def _rejoin_nested(pieces: Column) -> Column:
    """Rejoin fragments split on commas inside nested values. A member ends when the nesting depth returns to zero."""

    def update_state(state: Column, position: Column) -> Column:
        without_strings = regexp_replace(element_at(pieces, position), _STRING, "")
        depth_delta = regexp_count(without_strings, lit(r"[\[{]")) - regexp_count(
            without_strings, lit(r"[\]}]")
        )
        starts = when(state["depth"] == 0, array_append(state["starts"], position))
        return struct(
            (state["depth"] + depth_delta).alias("depth"),
            starts.otherwise(state["starts"]).alias("starts"),
        )

    def build_members(state: Column) -> Column:
        starts = state["starts"]
        ends = array_append(F.slice(starts, 2, size(starts)), size(pieces) + 1)
        return zip_with(
            starts,
            ends,
            lambda start, end: array_join(F.slice(pieces, start, end - start), ","),
        )

    initial_state = struct(
        lit(0).alias("depth"), array().cast("array<int>").alias("starts")
    )
    members = aggregate(
        sequence(lit(1), size(pieces)), initial_state, update_state, build_members
    )
    return when(exists(pieces, lambda piece: piece.rlike(r"[\[{]")), members).otherwise(
        pieces
    )

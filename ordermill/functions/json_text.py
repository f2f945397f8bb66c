"""Strict JSON parsing built on Spark's variant parser and evaluated entirely in the JVM.

Two parser behaviors need workarounds. It ignores trailing content after the first value, so the input is
parsed wrapped in both an array and an object: no trailing content is valid in both. It also reformats
numbers ('1.0' becomes '1'), but feed values must keep their original text, so numbers are encoded as
tagged strings before parsing. Input that the parser rejects falls back to `json_tokens`.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    lit,
    parse_json,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from ordermill.functions import json_tokens
from ordermill.functions.logic import first_matching_label

# Group 1 captures everything before the next number outside a string; group 2 captures the number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one RFC 8259 value of any type, size and depth; false for null."""
    return _parse_wrapped_in_array(text).isNotNull() & _parse_wrapped_in_object(
        text
    ).isNotNull() | json_tokens.follows_grammar(text)


def normalize_json(text: Column) -> Column:
    """Round-trip the text through Spark's JSON parser; null if it does not parse as exactly one value."""
    return when(
        _parse_wrapped_in_object(text).isNotNull(),
        regexp_extract(to_json(_parse_wrapped_in_array(text)), r"(?s)\[(.*)]", 1),
    )


def json_fields(text: Column, json_keys: Sequence[str] = ()) -> Column:
    """Parse a JSON object into a map of string values; null for any other input.

    Numbers keep their original formatting, nested values remain JSON, and a JSON null becomes a map entry
    with a null value. Strings are unquoted, except under `json_keys`, whose values also remain JSON.
    """
    tag = _generate_tag()
    members = try_variant_get(
        _parse_wrapped_in_object(_tag_numbers(text, tag)),
        "$.value",
        "map<string,variant>",
    )
    return when(
        _parse_wrapped_in_array(text).isNotNull(),
        _stringify_values(members, json_keys, tag),
    ).when(
        json_tokens.follows_grammar(text), _extract_fields_from_tokens(text, json_keys)
    )


def json_field_lists(text: Column, json_keys: Sequence[str] = ()) -> Column:
    """Parse a valid JSON array into one `json_fields` map per element; null if the value is not an array."""
    tag = _generate_tag()
    elements = try_variant_get(
        try_parse_json(_tag_numbers(text, tag)), "$", "array<map<string,variant>>"
    )
    return coalesce(
        transform(elements, lambda members: _stringify_values(members, json_keys, tag)),
        transform(
            json_tokens.elements(text),
            lambda element: _extract_fields_from_tokens(element, json_keys),
        ),
    )


def json_member_types(text: Column) -> Column:
    """Map each key of a valid JSON object to its value's JSON type, such as 'number'; null for non-objects."""

    def infer_variant_type(_: Column, value: Column) -> Column:
        # A number that overflows a double would be serialized as a string.
        return when(schema_of_variant(value) == "DOUBLE", "number").otherwise(
            _infer_json_type(to_json(value))
        )

    return coalesce(
        transform_values(
            try_variant_get(try_parse_json(text), "$", "map<string,variant>"),
            infer_variant_type,
        ),
        transform_values(
            json_tokens.members(text), lambda _, value: _infer_json_type(value)
        ),
    )


def get_json_string(text: Column, key: str) -> Column:
    """Extract the string value of a top-level key from valid JSON; null if it is missing or not a string."""
    single_key_json = concat(
        lit(f'{{"{key}":'), json_tokens.members(text)[key], lit("}")
    )
    parsed = coalesce(try_parse_json(text), try_parse_json(single_key_json))
    value = try_variant_get(parsed, f'$["{key}"]', "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def build_json_object(*cols: Column | str) -> Column:
    """Serialize columns as a compact JSON object, preserving column order and null fields."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})


def _infer_json_type(text: Column) -> Column:
    first_chars_by_type = {
        "object": "{",
        "array": "[",
        "null": "n",
        "boolean": "tf",
        "string": '"',
    }
    conditions = {
        json_type: substring(text, 1, 1).isin(*chars)
        for json_type, chars in first_chars_by_type.items()
    }
    return first_matching_label(conditions, otherwise="number")


def _parse_wrapped_in_array(text: Column) -> Column:
    return try_parse_json(concat(lit("["), text, lit("]")))


def _parse_wrapped_in_object(text: Column) -> Column:
    return try_parse_json(concat(lit('{"value":'), text, lit("}")))


def _generate_tag() -> str:
    """Generate a random prefix that is unlikely to collide with any string in the data, even adversarial input."""
    return f"#{secrets.token_hex(8)}:"


def _tag_numbers(text: Column, tag: str) -> Column:
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{tag}$2"')


def _stringify_values(members: Column, json_keys: Sequence[str], tag: str) -> Column:
    def stringify(key: Column, value: Column) -> Column:
        keep_as_json = key.isin(list(json_keys)) & ~is_variant_null(value)
        return when(keep_as_json, to_json(value)).otherwise(value.cast("string"))

    def strip_tags(_: Column, text: Column) -> Column:
        return when(
            text.contains(tag), regexp_replace(text, rf'"{tag}([^"]*)"|\A{tag}', "$1")
        ).otherwise(text)

    return transform_values(transform_values(members, stringify), strip_tags)


def _extract_fields_from_tokens(text: Column, json_keys: Sequence[str]) -> Column:
    def stringify(key: Column, value: Column) -> Column:
        should_unquote = value.startswith('"') & ~key.isin(list(json_keys))
        return when(should_unquote, parse_json(value).cast("string")).when(
            value != "null", value
        )

    return transform_values(json_tokens.members(text), stringify)

"""Conform incoming rows to a table's types and defaults, and apply row-level validation.

Rows arrive either as ordinary columns or as a `fields` map parsed from a JSON object. Both paths add a
`fault` column: the first of 'malformed', 'type', 'not_null' and 'check' that applies, or null. A value that
cannot be cast to its type becomes null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_contains_key,
    to_json,
    when,
)

from ordermill.functions.ids import generate_uuid
from ordermill.functions.json_text import json_fields
from ordermill.functions.logic import any_of, first_matching_label
from ordermill.functions.parsing import parse
from ordermill.operators.constraints import value_constraint_error
from ordermill.schema import TABLES, Field, GeneratedDefault, FieldType

# Columns of these types accept any value from a JSON body.
FREE_FORM_KINDS = (FieldType.TEXT, FieldType.JSON)

JSON_COLUMNS = tuple(
    field.name
    for table in TABLES
    for field in table.fields
    if field.kind is FieldType.JSON
)


def default_value(field: Field, now: Column) -> Column:
    """Return the value to store when a write omits the field. A generated id depends on the row's `seq`."""
    match field.default:
        case GeneratedDefault.ID:
            return generate_uuid("seq")
        case GeneratedDefault.NOW:
            return now
        case constant:
            return lit(constant).cast(field.data_type)


def conform_columns(rows: DataFrame, fields: Sequence[Field], now: Column) -> DataFrame:
    """Fill missing fields with their defaults, cast the others to their declared types, and add `fault`."""
    input_types = dict(rows.dtypes)

    def conform_value(field: Field) -> Column:
        if field.name not in input_types:
            return default_value(field, now)
        column = col(field.name)
        input_type = input_types[field.name]
        if field.kind is FieldType.JSON and input_type.startswith(
            ("struct", "map", "array", "variant")
        ):
            return to_json(column, {"ignoreNullFields": "false"})
        if field.kind is FieldType.JSON or input_type == "string":
            return parse(column.cast("string"), field.kind)
        converted = column.try_cast(field.data_type)
        if field.kind in (FieldType.INT, FieldType.BIGINT) and input_type.startswith(
            ("float", "double", "decimal")
        ):
            # Reject fractional values, which the cast would silently truncate.
            return when(converted == column, converted)
        return converted

    values = {field.name: conform_value(field) for field in fields}
    has_type_error = any_of(
        col(name).isNotNull() & values[name].isNull()
        for name in values
        if name in input_types
    )
    typed = rows.withColumns({**values, "fault": when(has_type_error, "type")})
    return typed.withColumn("fault", coalesce("fault", value_constraint_error(fields)))


def parse_json_body(
    records: DataFrame, json_keys: Sequence[str] = JSON_COLUMNS
) -> DataFrame:
    """Parse each record's JSON `body` into the map `fields`, which is null if the body is malformed."""
    # A generator keeps the optimizer from inlining the parse into every later filter on `fields`.
    return records.withColumn(
        "fields", explode(array(json_fields(col("body"), json_keys)))
    )


def get_raw_value(name: str) -> Column:
    """Return the record's raw string for this key, or null if the key is omitted or is a JSON null."""
    return col("fields")[name]


def is_omitted(field: Field) -> Column:
    """Return whether the field's key is absent from the record, as opposed to explicitly null."""
    return ~map_contains_key("fields", field.name)


def get_typed_value(field: Field) -> Column:
    """Return the record's value parsed as the field's type, or null if it is missing or invalid."""
    raw_value = get_raw_value(field.name)
    return raw_value if field.kind in FREE_FORM_KINDS else parse(raw_value, field.kind)


def get_value_or_default(field: Field, now: Column) -> Column:
    """Return the record's typed value, or the field's default if the key is omitted."""
    if field.default is None:
        return get_typed_value(field)
    return when(is_omitted(field), default_value(field, now)).otherwise(
        get_typed_value(field)
    )


def conform_fields(
    records: DataFrame, fields: Sequence[Field], now: Column
) -> DataFrame:
    """Extract a typed column for each field from the map `fields`, and add `fault`."""
    has_type_error = any_of(
        get_raw_value(field.name).isNotNull() & col(field.name).isNull()
        for field in fields
        if field.kind not in FREE_FORM_KINDS
    )
    parse_error = first_matching_label(
        {"malformed": col("fields").isNull(), "type": has_type_error}
    )
    typed = records.withColumns(
        {field.name: get_value_or_default(field, now) for field in fields}
    )
    return typed.withColumn(
        "fault", coalesce(parse_error, value_constraint_error(fields))
    )

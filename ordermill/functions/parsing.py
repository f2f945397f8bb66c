"""Strict parsers for string columns. Each returns null for malformed input.

Spark's casts are more lenient than the feed formats: they accept 'yes' as a boolean and a bare year
as a timestamp. Every cast is therefore guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from ordermill.functions.json_text import is_valid_json
from ordermill.schema import SPARK_TYPES, FieldType

MONEY_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
INT_PATTERN = r"\A[+-]?[0-9]+\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_money(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to cents; null if malformed or it overflows the money type."""
    # The decimal cast expands all digits first, which fails or is very slow for values like '1e-999999999'.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    number = when(is_near_zero, "0").otherwise(text)
    return when(
        text.rlike(MONEY_PATTERN), number.try_cast(SPARK_TYPES[FieldType.MONEY])
    )


def parse(text: Column, field_type: FieldType) -> Column:
    """Parse `text` as a value of the given field type."""
    match field_type:
        case FieldType.TEXT:
            return text
        case FieldType.MONEY:
            return parse_money(text)
        case FieldType.JSON:
            is_valid = is_valid_json(text)
        case FieldType.INT | FieldType.BIGINT:
            is_valid = text.rlike(INT_PATTERN)
        case FieldType.BOOLEAN:
            is_valid = text.isin("true", "false")
        case FieldType.TIMESTAMP:
            is_valid = text.rlike(TIMESTAMP_PATTERN)
    return when(is_valid, text.try_cast(SPARK_TYPES[field_type]))

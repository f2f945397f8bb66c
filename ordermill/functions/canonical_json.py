"""JSON canonicalization, so that equivalent specs can be compared, grouped and joined as strings."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from ordermill.functions.json_text import normalize_json, is_valid_json
from ordermill.functions.json_tokens import TOKEN_PATTERN

# Maximum number of digits the shop's database supports before and after the decimal point.
MAX_INTEGER_DIGITS = 131_072
MAX_FRACTION_DIGITS = 16_383

# Spark serializes a variant in canonical form unless the input matches one of these patterns.
_VARIANT_UNSUPPORTED_PATTERN = "|".join(
    [
        r"[0-9][eE][+-]?[0-9]",  # scientific notation, which is parsed as a double
        r"[0-9.]{38}",  # numbers that exceed the maximum decimal precision
        r"[\x{10000}-\x{10FFFF}]|\\u[dD]",  # characters whose UTF-16 sort order differs from code point order
        r"\\u00[01]",  # control characters, which Spark escapes with uppercase hex digits
        r"\A(?s:.{1000})",  # input long enough to hit one of the parser's limits
    ]
)


def with_canonical_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Set `output_col` to the canonical form of the JSON string in `input_col`.

    The canonical form has no whitespace outside strings, keys sorted by code point (the last duplicate key
    wins), numbers as exact plain decimals without trailing zeros, and only the escapes that JSON requires.
    The result is null if the input is null, is invalid JSON, or has a number beyond the database's digit limits.
    Nearly all rows are processed in the JVM; only those Spark cannot canonicalize fall back to a Python UDF.
    """
    text = col(input_col)
    needs_udf = coalesce(text.rlike(_VARIANT_UNSUPPORTED_PATTERN), lit(False))
    fallback_df = df.filter(needs_udf).withColumn(
        output_col, _canonicalize_with_udf(when(is_valid_json(text), text))
    )
    return (
        df.filter(~needs_udf)
        .withColumn(output_col, normalize_json(text))
        .unionByName(fallback_df)
    )


def _canonicalize_with_udf(valid_json: Column) -> Column:
    # The helpers are nested so that they are serialized with the task and executors do not need to import them.
    def normalize_number(token: str) -> str | None:
        sign, integer, fraction, exp_sign, exp_digits = re.fullmatch(
            r"(-?)(\d+)\.?(\d*)[eE]?([+-]?)0*(\d*)", token
        ).groups()
        significand = (integer + fraction).lstrip("0")
        if not (digits := significand.rstrip("0")):
            return "0"
        # Truncating is safe: a 20-digit exponent is already out of range, regardless of the significand.
        point_pos = (
            len(significand) - len(fraction) + int(f"{exp_sign}0{exp_digits[:20]}")
        )
        if (
            point_pos > MAX_INTEGER_DIGITS
            or len(digits) - point_pos > MAX_FRACTION_DIGITS
        ):
            return None
        if point_pos <= 0:
            return f"{sign}0.{'0' * -point_pos}{digits}"
        return f"{sign}{digits[:point_pos].ljust(point_pos, '0')}.{digits[point_pos:]}".rstrip(
            "."
        )

    def normalize_string(token: str) -> str:
        # Unpaired surrogates cannot be encoded as UTF-8, so they stay escaped.
        serialized = json.dumps(json.loads(token), ensure_ascii=False)
        return re.sub(
            r"[\ud800-\udfff]",
            lambda surrogate: f"\\u{ord(surrogate[0]):x}",
            serialized,
        )

    def canonicalize(text: str) -> str | None:
        stack: list[list[str]] = [[]]
        for token in re.findall(TOKEN_PATTERN, text):
            match token[0]:
                case "," | ":":
                    continue
                case "[" | "{":
                    stack.append([])
                    continue
                case "]":
                    value = f"[{','.join(stack.pop())}]"
                case "}":
                    items = stack.pop()
                    members = dict(zip(items[::2], items[1::2], strict=True))
                    value = (
                        "{"
                        + ",".join(
                            f"{key}:{members[key]}"
                            for key in sorted(members, key=json.loads)
                        )
                        + "}"
                    )
                case '"':
                    value = normalize_string(token)
                case _:
                    value = token if token.isalpha() else normalize_number(token)
            if value is None:
                return None
            stack[-1].append(value)
        return stack[0][0]

    @arrow_udf("string")
    def canonicalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and canonicalize(text) for text in texts.to_pylist()], pa.string()
        )

    return canonicalize_batch(valid_json)

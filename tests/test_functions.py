"""Tests for text and JSON parsing, ID generation and date arithmetic. Malformed inputs are synthetic."""

import json
import re
from decimal import Decimal
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ordermill.functions import times
from ordermill.functions.canonical_json import with_canonical_json
from ordermill.functions.ids import generate_uuid
from ordermill.functions.json_text import (
    is_valid_json,
    json_field_lists,
    json_fields,
    json_member_types,
    get_json_string,
)
from ordermill.functions.json_tokens import follows_grammar
from ordermill.functions.parsing import parse
from ordermill.functions.text import folded, phone_digits, trigrams
from ordermill.functions.times import utc
from ordermill.schema import FieldType
from ordermill.sources.tables import create_literal_df
from tests.row_by_row import INVALID, canonical, load_json
from tests.support import assert_valid_uuids, collect_tuples, collect_sorted_values

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)
JSON_STRINGS = st.builds(
    json.dumps,
    JSON_VALUES,
    ensure_ascii=st.booleans(),
    indent=st.sampled_from([None, 1]),
)
JSON_LIKE_STRINGS = st.lists(
    st.sampled_from([*'{}[],:" \\-.e01', '"a"', "null"]), max_size=6
).map("".join)


def evaluate_expression(spark, expression, texts):
    """Apply a column expression to each string and return a dict of input to result."""
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_tuples(df.withColumn("result", expression(col("text")))))


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            FieldType.MONEY,
            {
                **{
                    "1.005": Decimal("1.01"),
                    "-1.005": Decimal("-1.01"),
                    "0.004": 0,
                    " +.5 ": Decimal("0.5"),
                },
                **{
                    "2.": 2,
                    "1E2": 100,
                    "99999999.994": Decimal("99999999.99"),
                    "0" * 50 + "7": 7,
                },
                **{"0.00" + "4" + "9" * 50: 0, "1e-999999999": 0, "0e999999999": 0},
            },
            [
                None,
                "",
                ".",
                "ten",
                "1,5",
                "$1",
                "1\n",
                "\t1",
                "١",
                "NaN",
                "1d",
                "99999999.995",
                "1e999999999",
            ],
        ),
        (
            FieldType.INT,
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e2", " 1", "1\n", ""],
        ),
        (
            FieldType.BOOLEAN,
            {"true": True, "false": False},
            ["TRUE", "yes", "1", " true"],
        ),
        (
            FieldType.TIMESTAMP,
            {
                "2024-02-29T23:59:59.999999+05:30": utc("2024-02-29 18:29:59.999999"),
                "2025-01-01T00:00:00Z": utc("2025-01-01"),
            },
            [
                *[
                    "2025-02-29T00:00:00Z",
                    "2025-01-01T24:00:00Z",
                    "2025-01-01T23:59:60Z",
                    "2025-01-01",
                ],
                *[
                    "2025-01-01T00:00:00",
                    "2025-01-01 00:00:00Z",
                    "2025-01-01T00:00:00.1234567Z",
                ],
                "2025-01-01T00:00:00+25:00",
            ],
        ),
    ],
)
def test_text_is_parsed_strictly(spark, kind, readable, unreadable):
    expected = {**readable, **dict.fromkeys(unreadable)}
    assert (
        evaluate_expression(spark, lambda text: parse(text, kind), expected) == expected
    )


def test_is_valid_json_requires_exactly_one_value(spark):
    valid = [
        "{}",
        " [1] ",
        "null",
        '"a"',
        "-0.5e+3",
        '{"a":1,"a":2}',
        '"' + "\\n" * 50_000 + '"',
    ]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "1 2",
        "1,2",
        "1]",
        "1}",
        '1,"a":2',
        "{'a':1}",
        "[1,]",
        "01",
        "NaN",
        '"\t"',
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate_expression(spark, is_valid_json, expected) == expected


def test_json_fields_preserves_number_format_and_distinguishes_null_from_missing(spark):
    long_text = "1\n" * 50_000
    expected = {
        '{"a": 1.50, "b": -1E2, "c": null, "d": "x\\"1"}': {
            "a": "1.50",
            "b": "-1E2",
            "c": None,
            "d": 'x"1',
        },
        '{"a": 1, "a": 2, "n": {"w": [1.0, "2"]}}': {"a": "2", "n": '{"w":[1.0,"2"]}'},
        '{"specs": "text"}': {"specs": '"text"'},
        '{"specs": null}': {"specs": None},
        json.dumps({"a": long_text, "b": 1}): {"a": long_text, "b": "1"},
        **dict.fromkeys(
            ["[]", "null", '"{}"', "{1: 2}", '{"a": 01}', '{}, "b": 1', None]
        ),
    }
    assert (
        evaluate_expression(spark, lambda text: json_fields(text, ["specs"]), expected)
        == expected
    )


def test_json_fields_preserves_string_prefixed_with_previous_number_tag(spark):
    (tag,) = set(re.findall(r"#[0-9a-f]{16}:", str(json_fields(col("text")))))
    expected = {json.dumps({"a": f"{tag}12", "b": 12}): {"a": f"{tag}12", "b": "12"}}
    assert evaluate_expression(spark, json_fields, expected) == expected


def test_get_json_string_extracts_only_top_level_strings(spark):
    expected = {
        '{"k":"a","k":"b"}': "b",
        **dict.fromkeys(['{"k":1}', '{"K":"a"}', '[{"k":"a"}]', '"k"', None]),
    }
    assert (
        evaluate_expression(spark, lambda text: get_json_string(text, "k"), expected)
        == expected
    )


def canonicalize_json_strings(spark, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_tuples(with_canonical_json(df, "text", "result")))


def test_parses_json_exceeding_parser_limits(spark):
    nested = "[" * 1500 + "{}" + "]" * 1500
    digits = "7" * 1001
    long_key = "k" * 50_001
    expected = {
        f'{{"a": 0, "specs": {nested}, "a": "x\\"1", "b": null}}': {
            "specs": nested,
            "a": 'x"1',
            "b": None,
        },
        f' {{"n": {digits}, "specs": "text"}} ': {"n": digits, "specs": '"text"'},
        f'{{"{long_key}": [1, 2]}}': {long_key: "[1,2]"},
    }
    malformed = [nested[:-1], nested + "]", "0" + digits, f'{{"{long_key}" 1}}']
    expected_validity = {
        **dict.fromkeys([*expected, nested, digits], True),
        **dict.fromkeys(malformed, False),
    }
    assert (
        evaluate_expression(spark, is_valid_json, expected_validity)
        == expected_validity
    )
    expected |= dict.fromkeys([nested, *malformed])
    assert (
        evaluate_expression(spark, lambda text: json_fields(text, ["specs"]), expected)
        == expected
    )
    expected_lists = {f'[{{"specs": {nested}}}, {{}}]': [{"specs": nested}, {}]}
    assert (
        evaluate_expression(spark, json_field_lists, expected_lists) == expected_lists
    )
    text = f'{{"k": "pet", "n": {digits}, "d": {nested}}}'
    expected_types = {
        text: {"k": "string", "n": "number", "d": "array"},
        '{"n": 1e999}': {"n": "number"},
        nested: None,
    }
    assert (
        evaluate_expression(spark, json_member_types, expected_types) == expected_types
    )
    assert evaluate_expression(
        spark, lambda column: get_json_string(column, "k"), [text]
    ) == {text: "pet"}


def test_json_grammar_check_matches_python(spark):
    rng = Random(1)
    fragments = [
        *'{}[]{}[],:" \\-.e01\t',
        '"a"',
        '"a":',
        "null",
        "tru",
        '"\\u12"',
        '"\\u12aF"',
        "\n",
    ]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(60_000)
    }
    expected = {text: load_json(text) is not INVALID for text in texts}
    assert evaluate_expression(spark, follows_grammar, expected) == expected


def test_canonical_json(spark):
    expected = {
        ' {"b": 18.0, "a": null, "b": [2.50, "\\u00e9\\/"]} ': '{"a":null,"b":[2.5,"é/"]}',
        "[1e2, 1.5E-7, -0.0, 100]": "[100,0.00000015,0,100]",
        "0." + "1" * 60 + "0": "0." + "1" * 60,
        '{"😀":1,"Ａ":2}': '{"Ａ":2,"😀":1}',
        '"\\u001F\\u000a\\ud800"': '"\\u001f\\n\\ud800"',
        **dict.fromkeys(
            ["1e100000", "10e99999", "1" + "0" * 100_000], "1" + "0" * 100_000
        ),
        **{
            "1e131071": "1" + "0" * 131_071,
            "-10e-16384": "-0." + "0" * 16_382 + "1",
            "0e" + "9" * 5000: "0",
        },
        **dict.fromkeys(
            ["1e131072", "1e-16384", "1e999999999", '{"a": 1e999999999, "a": 1}']
        ),
        "[" * 5000 + " 1.0 " + "]" * 5000: "[" * 5000 + "1" + "]" * 5000,
        '{"a":' * 990 + "1e1" + "}" * 990: '{"a":' * 990 + "10" + "}" * 990,
        **dict.fromkeys([None, "", "{bad", "1e2 x"]),
    }
    assert canonicalize_json_strings(spark, expected) == expected


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(JSON_STRINGS | JSON_LIKE_STRINGS, min_size=40, max_size=80))
def test_canonical_json_matches_python_and_is_idempotent(spark, texts):
    expected = {text: canonical(text) for text in texts}
    expected |= {normalized: normalized for normalized in expected.values()}
    assert canonicalize_json_strings(spark, expected) == expected


def test_text_normalization(spark):
    assert evaluate_expression(spark, folded, [" ÉTÉ\t "]) == {" ÉTÉ\t ": "été\t"}
    phones = {
        "(555) 01-00": "5550100",
        **dict.fromkeys(["555010", "000-0000-000", "n/a", None]),
    }
    assert evaluate_expression(spark, phone_digits, phones) == phones
    names = {"aaaa": ["aaa"], "a😀\nb": ["a😀\n", "😀\nb"], "😀😀": []}
    assert evaluate_expression(spark, trigrams, names) == names


def test_generated_uuids_are_independent_of_partitioning_and_unique_across_calls(spark):
    df = spark.range(2000)
    new_id = generate_uuid("id").alias("new_id")
    ids = collect_sorted_values(df.select(new_id), "new_id")
    assert collect_sorted_values(df.repartition(7).select(new_id), "new_id") == ids
    assert_valid_uuids(
        ids
        + collect_sorted_values(
            df.select(generate_uuid("id").alias("new_id")), "new_id"
        )
    )


def test_month_arithmetic_preserves_time_of_day_and_clamps_to_month_end(spark):
    shifted_df = spark.range(1).select(
        times.timestamp_literal(utc("2024-03-31 12:30")) - times.months(1)
    )
    assert collect_tuples(shifted_df) == [(utc("2024-02-29 12:30"),)]

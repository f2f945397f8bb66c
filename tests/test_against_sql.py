"""Verify that each predefined query with an equivalent SQL statement returns the same rows as DuckDB."""

from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction

import pytest

from ordermill.presets import equivalent_sql
from tests.support import query_duckdb, assert_records_equal, collect_dicts, without

MODULES = [
    *[
        f"ordermill.{package}.queries"
        for package in ("reports", "workflows", "plans", "streaming", "mining")
    ],
    *[
        f"ordermill.listings.{module}"
        for module in ("tables", "lookups", "values", "edits", "audits")
    ],
]
QUERIES = [
    query
    for module in MODULES
    for name, query in getmembers(import_module(module), isfunction)
    if query.__module__ == module and not name.startswith("_")
]


def sql_without_ids(query):
    path = (
        files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}_without_ids.sql"
    )
    return path.read_text(encoding="utf-8") if path.is_file() else None


@pytest.mark.parametrize("query", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_sql(spark, data_dir, query):
    statement = equivalent_sql(query)
    expected = query_duckdb(data_dir, statement)
    result_df = query(spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_records_equal(
        collect_dicts(result_df), expected, ordered="\nORDER BY" in statement
    )


@pytest.mark.parametrize("query", list(filter(sql_without_ids, QUERIES)))
def test_query_matches_sql_ignoring_generated_ids(spark, data_dir, query):
    expected = query_duckdb(data_dir, sql_without_ids(query))
    actual = collect_dicts(query(spark, data_dir))
    (id_column,) = actual[0].keys() - expected[0].keys()
    written_records = [
        record for record in actual if record.get("outcome", "recorded") == "recorded"
    ]
    assert [
        record for record in actual if record[id_column] is not None
    ] == written_records
    assert len({record[id_column] for record in written_records}) == len(
        written_records
    )
    assert_records_equal(without(actual, id_column), expected)

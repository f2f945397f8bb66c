"""Workflows that insert raw JSON rows into any of the five tables, per row or atomically per statement."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ordermill.operators.claims import with_key_errors, with_strict_key_errors
from ordermill.operators.conform import conform_fields, parse_json_body
from ordermill.operators.keyed import flag_matches, union_by_name
from ordermill.operators.writes import WriteResult, filter_accepted, rejected
from ordermill.schema import INSERT_REQUESTS, LOAD_LEVELS, TABLES, TABLES_BY_NAME, Table
from ordermill.session import run_concurrently
from ordermill.shop import Change, Shop
from ordermill.sources.scratch import materialize
from ordermill.workflows.workflow import Workflow

# Error code for a valid row that is rejected because another row in its statement is invalid.
STATEMENT_FAILED = "statement_failed"

KeyCheck = Callable[[Shop, Table, DataFrame], DataFrame]


def insert_rows(shop: Shop, requests: DataFrame) -> WriteResult:
    """Insert every row that satisfies all constraints, and return each request's `outcome` and inserted `row_id`.

    A rejected row does not reserve its id or email and cannot be referenced by a foreign key.
    """
    changes, validated = _load_in_dependency_order(shop, requests, check_rows)
    is_known_table = coalesce(col("table_name").isin(*TABLES_BY_NAME), lit(False))
    validated = union_by_name(
        [
            validated,
            requests.filter(~is_known_table).withColumn("fault", lit("unknown_table")),
        ]
    )
    outcome = coalesce("fault", lit("inserted"))
    row_id = when(col("fault").isNull(), col("row_id"))
    outcomes = validated.select(
        "seq", "table_name", outcome.alias("outcome"), row_id.alias("row_id")
    )
    return WriteResult(changes, outcomes, rejected(validated, requests.columns))


def insert_statements(shop: Shop, requests: DataFrame) -> WriteResult:
    """Atomically insert the rows that share a `statement_id` and table. Returns one row per statement.

    A statement covers only its rows in this batch; INSERT_STATEMENTS rejects rows that arrive in a later run.
    Requests for unknown tables are ignored.
    """
    changes, validated = _load_in_dependency_order(shop, requests, _validate_statements)
    statements = (
        validated.groupBy("statement_id", "table_name")
        .agg(
            count("*").alias("row_count"),
            count_if(col("fault") != STATEMENT_FAILED).alias("faulty_rows"),
        )
        .withColumn("committed", col("faulty_rows") == 0)
    )
    return WriteResult(changes, statements, rejected(validated, requests.columns))


def typed_rows(requests: DataFrame, table: Table) -> DataFrame:
    """Parse one table's requests into typed columns with defaults and `fault`, materialized to avoid reparsing."""
    records = parse_json_body(requests.filter(col("table_name") == table.name))
    return materialize(
        conform_fields(records, table.fields, now=col("requested_at")).drop("fields")
    )


def check_rows(shop: Shop, table: Table, rows: DataFrame) -> DataFrame:
    """Validate the output of `typed_rows` against the table's unique and foreign key constraints, row by row."""
    return with_key_errors(shop, table, rows, table.unique_columns, table.links)


def _validate_statements(shop: Shop, table: Table, rows: DataFrame) -> DataFrame:
    validated = with_strict_key_errors(shop, table, rows)
    failed_statements = materialize(
        validated.dropna(subset=["fault"]).select("statement_id").distinct()
    )
    flagged = flag_matches(validated, failed_statements, "statement_id", "_failed")
    return flagged.withColumn(
        "fault", coalesce("fault", when(col("_failed"), STATEMENT_FAILED))
    )


def _load_in_dependency_order(
    shop: Shop, requests: DataFrame, check_keys: KeyCheck
) -> tuple[dict[str, Change], DataFrame]:
    """Return the inserts for each table, and the requests for known tables with their `fault` and `row_id`."""
    spark = requests.sparkSession
    rows_by_table = dict(
        zip(
            TABLES,
            run_concurrently(spark, partial(typed_rows, requests), TABLES),
            strict=True,
        )
    )
    changes: dict[str, Change] = {}
    validated_requests = []
    for level in LOAD_LEVELS:
        validated_dfs = run_concurrently(
            spark,
            lambda table: check_keys(shop.after(changes), table, rows_by_table[table]),
            level,
        )
        for table, table_rows in zip(level, validated_dfs, strict=True):
            changes[table.name] = Change(
                added=filter_accepted(table_rows).select(table.columns)
            )
            validated_requests.append(
                table_rows.select(
                    *requests.columns, "fault", col(table.key).alias("row_id")
                )
            )
    return changes, union_by_name(validated_requests)


INSERT_ROWS = Workflow("insert_rows", INSERT_REQUESTS, insert_rows)
INSERT_STATEMENTS = Workflow(
    "insert_statements",
    INSERT_REQUESTS,
    insert_statements,
    decided_per=("statement_id", "table_name"),
)

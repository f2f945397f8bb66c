"""Tests for the full-table audit: scan counts and consistency with the individual constraint checks.

All personal data and invalid rows are synthetic.
"""

from collections import Counter

import pytest
from pyspark.sql.functions import udf

from ordermill.operators.constraints import (
    audit,
    find_unique_violations,
    find_orphans,
    find_value_violations,
)
from ordermill.operators.keyed import union_by_name
from ordermill.schema import LINES, ORDERS, PAYMENTS, PRODUCTS, TABLES
from ordermill.shop import Shop
from tests.support import (
    SMALL_SHOP,
    customer,
    create_df,
    line,
    order,
    payment,
    product,
    make_small_shop,
    collect_tuples,
)

EDGE_CASE_ROWS = {
    "null keys": dict(
        customers=[
            customer(None, "A", "idle@post.example"),
            customer(None, "B", None),
            customer("c5", "C", None),
        ],
        orders=[order(None), order(None, "gone"), order("o4", None)],
        lines=[line(None, None, None, None, "1.00")],
    ),
    "repeated rows": dict(
        products=SMALL_SHOP[PRODUCTS],
        orders=[order("o1", "gone"), order("o1")],
        lines=[line("l1", "gone", "gone", 0, "-1.00")] * 2,
        payments=[payment("y4", "gone", "1.00")],
    ),
    "empty ids and ids of other tables": dict(
        customers=[customer("", "", ""), customer("o1", "A", "c1")],
        orders=[order("p1", "")],
        lines=[line("y1", "", "o1", 1, "1.00"), line("", "p1", "p1", 1, "1.00")],
    ),
    "values only": dict(
        products=[product("p5", None, "-0.01")], payments=[payment("y4", "o1", "0.00")]
    ),
}


def assert_audit_matches_individual_checks(shop):
    value_violations = [find_value_violations(shop[table], table) for table in TABLES]
    unique_violations = [
        find_unique_violations(shop[table], table, column)
        for table in TABLES
        for column in table.unique_columns
    ]
    assert Counter(collect_tuples(audit(shop))) == Counter(
        collect_tuples(
            union_by_name([*value_violations, *unique_violations, find_orphans(shop)])
        )
    )


def count_audit_scans(spark, shop):
    """Return the number of times an audit scans each table."""
    rows_read = {table: spark.sparkContext.accumulator(0) for table in TABLES}

    def read_with_row_counter(table):
        counter = rows_read[table]
        return shop[table].filter(
            udf(lambda: counter.add(1) is None, "boolean").asNondeterministic()()
        )

    audit(Shop(read_with_row_counter)).collect()
    return {
        table.name: rows_read[table].value / shop[table].count() for table in TABLES
    }


def test_valid_tables_are_scanned_once_plus_once_for_foreign_keys(spark):
    assert count_audit_scans(spark, make_small_shop(spark)) == {
        table.name: 1 + bool(table.links) for table in TABLES
    }


@pytest.mark.parametrize(
    ("order_id", "again"),
    [("o1", (PAYMENTS, ORDERS)), ("gone", (PAYMENTS, ORDERS, LINES))],
)
def test_audit_rescans_only_tables_affected_by_violations(spark, order_id, again):
    scan_counts = count_audit_scans(
        spark, make_small_shop(spark, payments=[payment("y1", order_id, "0.00")])
    )
    assert scan_counts == {
        table.name: 1 + bool(table.links) + (table in again) for table in TABLES
    }


@pytest.mark.parametrize("case", EDGE_CASE_ROWS)
def test_audit_matches_individual_checks_on_edge_cases(spark, case):
    assert_audit_matches_individual_checks(
        make_small_shop(spark, **EDGE_CASE_ROWS[case])
    )


@pytest.mark.parametrize("empty", [TABLES, (ORDERS, LINES)], ids=["all", "some"])
def test_audit_matches_individual_checks_on_empty_tables(spark, empty):
    assert_audit_matches_individual_checks(
        make_small_shop(spark).replacing(
            {table: create_df(spark, table, []) for table in empty}
        )
    )

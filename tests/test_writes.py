"""Tests for constraint enforcement on insert, upsert, update and delete, and for full-table audits."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from ordermill.listings.edits import settle_shipped_orders
from ordermill.operators import writes
from ordermill.operators.constraints import ConstraintViolationError, audit
from ordermill.operators.keyed import deduplicate_requests
from ordermill.reports.health import rule_summary
from ordermill.reports.orders import compute_order_totals
from ordermill.reports.queries import audit_store
from ordermill.schema import (
    CUSTOMERS,
    LINES,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from ordermill.sources.tables import (
    SchemaMismatchError,
    create_requests_df,
    create_literal_df,
    table_path,
)
from ordermill.workflows.customers import merge_accounts
from ordermill.workflows.orders import place_orders
from tests.support import (
    NOW,
    SMALL_SHOP,
    assert_valid_uuids,
    customer,
    line,
    order,
    payment,
    make_small_shop,
    collect_tuples,
    collect_sorted_values,
    write_records,
)


def test_insert_applies_defaults_and_returns_generated_ids_for_child_rows(spark):
    shop = make_small_shop(spark)
    orders_result = writes.insert(
        shop,
        ORDERS,
        create_literal_df(spark, [("c1",), ("c1",)], "customer_id string"),
        NOW,
    )
    assert (
        collect_tuples(orders_result.returned, "order_date", "status", "notes")
        == [(NOW, "PENDING", None)] * 2
    )
    assert_valid_uuids(collect_sorted_values(orders_result.returned, "order_id"))

    shop = shop.after(orders_result.changes)
    line_columns = {
        "product_id": lit("p1"),
        "quantity": lit(1),
        "unit_price": lit("1.005"),
    }
    lines_result = writes.insert(
        shop, LINES, orders_result.returned.select("order_id").withColumns(line_columns)
    ).or_raise()
    assert (
        collect_tuples(lines_result.returned, "unit_price", "specs")
        == [(Decimal("1.01"), "{}")] * 2
    )
    assert audit(shop.after(lines_result.changes)).isEmpty()


@pytest.mark.parametrize("header", [["customer_id"], ["customer_id", "seq"]])
def test_all_lines_derived_from_returned_order_are_inserted(spark, header):
    shop = make_small_shop(spark)
    orders_result = writes.insert(
        shop,
        ORDERS,
        create_literal_df(spark, [("c1", 5)], "customer_id string, seq long")[header],
    )
    assert set(orders_result.returned.columns) == {*ORDERS.columns, *header}
    item_rows = [("c1", product_id, 1, "2") for product_id in ("p1", "p2", "p2")]
    items_df = create_literal_df(
        spark,
        item_rows,
        "customer_id string, product_id string, quantity int, unit_price string",
    )
    lines_result = writes.insert(
        shop.after(orders_result.changes),
        LINES,
        orders_result.returned.join(items_df, "customer_id"),
    ).or_raise()
    assert collect_sorted_values(
        lines_result.changes[LINES.name].added, "product_id"
    ) == ["p1", "p2", "p2"]
    assert_valid_uuids(collect_sorted_values(lines_result.returned, "order_item_id"))


def test_insert_rejects_non_integer_quantity(spark):
    rows = [("o1", "p1", quantity, "1") for quantity in (1.9, 2.0, float("inf"))]
    batch = create_literal_df(
        spark,
        rows,
        "order_id string, product_id string, quantity double, unit_price string",
    )
    result = writes.insert(make_small_shop(spark), LINES, batch)
    assert (
        collect_sorted_values(result.returned, "quantity"),
        collect_sorted_values(result.rejected, "reason"),
    ) == ([2], ["type", "type"])


def test_settlement_reports_balance_that_overflows_payment_amount(spark, tmp_path):
    tables = {
        **SMALL_SHOP,
        LINES: [*SMALL_SHOP[LINES], line("l9", "o2", "p1", 3, "40000000.00")],
    }
    for table, records in tables.items():
        write_records(table_path(tmp_path, table), table, records)
    settlements_df = settle_shipped_orders(spark, str(tmp_path))
    assert collect_tuples(settlements_df, "order_id", "amount", "outcome") == [
        ("o2", 120_000_000, "type")
    ]


def test_insert_reports_first_violation_per_row(spark):
    rows = [
        (1, "n1", "o1", 1, "0", None),
        (2, "n2", "o1", 1, "100000000", None),
        (3, "n3", "o1", 1, "1", "{bad"),
        (4, None, "o1", 1, "1", None),
        (5, "n5", "o1", 0, "1", None),
        (6, "l1", "gone", 1, "1", None),
        (7, "n7", "gone", 1, "1", None),
        (8, "n7", "o1", 1, "1", "[]"),
        (9, "n7", "gone", 1, "1", None),
    ]
    schema_ddl = "seq long, order_item_id string, order_id string, quantity int, unit_price string, specs string"
    batch = deduplicate_requests(
        create_literal_df(spark, rows + rows, schema_ddl)
    ).withColumn("product_id", lit("p1"))
    result = writes.insert(make_small_shop(spark), LINES, batch)
    assert sorted(collect_tuples(result.returned, "seq", "specs")) == [
        (1, None),
        (8, "[]"),
    ]
    expected_reasons = [
        "type",
        "type",
        "not_null",
        "check",
        "primary_key",
        "foreign_key",
        "primary_key",
    ]
    assert [
        reason for _, reason in sorted(collect_tuples(result.rejected, "seq", "reason"))
    ] == expected_reasons
    with pytest.raises(ConstraintViolationError):
        result.or_raise()


def test_struct_specs_are_stored_as_json(spark):
    shop = make_small_shop(spark)
    specs = expr("named_struct('width_cm', 18, 'finish', 'oiled', 'rush', NULL)")
    result = writes.insert(
        shop, LINES, shop.lines.drop(LINES.key).withColumn("specs", specs)
    )
    assert set(collect_sorted_values(result.returned, "specs")) == {
        '{"width_cm":18,"finish":"oiled","rush":null}'
    }


def test_rejected_rows_preserve_input_values(spark):
    batch = create_literal_df(
        spark, [("o1", "ten", "card")], "order_id string, amount string, method string"
    )
    assert collect_tuples(
        writes.insert(make_small_shop(spark), PAYMENTS, batch).rejected
    ) == [("o1", "ten", "card", "type")]


def test_upsert_preserves_primary_key_overwrites_with_null_and_is_idempotent(spark):
    rows = [
        (2, "Tomo R.", "tomo@post.example"),
        (1, "T", "tomo@post.example"),
        (3, "Tomo", "TOMO@post.example"),
    ]
    batch = create_literal_df(spark, rows, "seq long, name string, email string")

    def apply_upsert(shop):
        return shop.after(
            writes.upsert(shop, CUSTOMERS, batch, "email", ["name", "phone"]).changes
        )

    shop = apply_upsert(make_small_shop(spark))
    customers = sorted(collect_tuples(shop.customers))
    assert len(customers) == 5
    assert ("c2", "Tomo R.", "tomo@post.example", None, NOW) in customers
    assert sorted(collect_tuples(apply_upsert(shop).customers)) == customers


def test_update_validates_new_values_and_ignores_unknown_keys(spark):
    rows = [("o1", "c2"), ("o2", "gone"), ("o3", None), ("gone", "c2"), (None, "c2")]
    batch = create_literal_df(spark, rows, "order_id string, customer_id string")
    result = writes.update(make_small_shop(spark), ORDERS, batch, ["customer_id"])
    assert collect_tuples(result.returned, "order_id", "previous.customer_id") == [
        ("o1", "c1")
    ]
    assert dict(collect_tuples(result.rejected, "order_id", "reason")) == {
        "o2": "foreign_key",
        "o3": "not_null",
    }
    order_customers = collect_tuples(
        make_small_shop(spark).after(result.changes).orders, "order_id", "customer_id"
    )
    assert sorted(order_customers) == [("o1", "c2"), ("o2", "c2"), ("o3", "c3")]


def test_list_price_update_does_not_affect_existing_lines(spark):
    shop = make_small_shop(spark)
    result = writes.update_where(
        shop, PRODUCTS, col("base_price") < 20, {"base_price": col("base_price") - 5}
    )
    assert collect_tuples(result.returned, "product_id", "base_price") == [
        ("p2", Decimal("7.50"))
    ]
    assert collect_tuples(result.rejected, "product_id", "reason") == [("p3", "check")]
    assert collect_sorted_values(
        compute_order_totals(shop.after(result.changes).lines), "order_total"
    ) == [38, 48, 50]


def test_order_request_from_dict_is_placed_at_list_price(spark):
    request = {"email": "idle@post.example", "product_name": "Sundial", "quantity": 2}
    result = place_orders(
        make_small_shop(spark), create_requests_df(spark, ORDER_REQUESTS, request)
    ).or_raise()
    assert collect_tuples(result.returned, "outcome", "customer_id", "unit_price") == [
        ("placed", "c4", 90)
    ]
    with pytest.raises(SchemaMismatchError, match="qty"):
        create_requests_df(spark, ORDER_REQUESTS, {"qty": 2})


def test_unique_columns_cannot_be_updated_and_upsert_key_must_be_unique(spark):
    shop = make_small_shop(spark)
    with pytest.raises(ValueError, match="email"):
        writes.update(shop, CUSTOMERS, shop.customers, ["email"])
    with pytest.raises(ValueError, match="not unique"):
        writes.upsert(shop, PRODUCTS, shop.products, "name", ["material"])


def test_deleting_customer_with_orders_is_restricted(spark):
    shop = make_small_shop(spark)
    keys_df = create_literal_df(
        spark, [("c1",), ("c4",), ("c4",), ("gone",), (None,)], "customer_id string"
    )
    result = writes.delete(shop, CUSTOMERS, keys_df)
    assert collect_sorted_values(result.returned, "customer_id") == ["c4"]
    assert collect_tuples(result.rejected, "customer_id", "reason") == [
        ("c1", "restricted")
    ]
    assert collect_sorted_values(
        shop.after(result.changes).customers, "customer_id"
    ) == ["c1", "c2", "c3"]


def test_merge_accounts_reassigns_orders_and_rejects_unknown_master(spark):
    shop = make_small_shop(spark)
    pairs = [("c1", "c1"), ("c2", "c1"), ("c3", "gone")]
    result = merge_accounts(
        shop, create_literal_df(spark, pairs, "customer_id string, master_id string")
    )
    assert collect_tuples(result.returned, "customer_id", "master_id") == [("c2", "c1")]
    assert collect_sorted_values(result.rejected, "customer_id") == ["c3"]
    assert collect_sorted_values(shop.after(result.changes).orders, "customer_id") == [
        "c1",
        "c1",
        "c3",
    ]


def test_order_delete_cascades_and_null_predicate_matches_no_rows(spark):
    shop = make_small_shop(spark)
    after = shop.after(
        writes.delete_where(
            shop, ORDERS, expr("order_id = 'o1' OR notes = 'x'")
        ).changes
    )
    assert [
        collect_sorted_values(after[table], "order_id")
        for table in (ORDERS, LINES, PAYMENTS)
    ] == [["o2", "o3"]] * 3


def test_audit_reports_exact_constraint_violations(spark):
    shop = make_small_shop(
        spark,
        customers=[
            customer("c5", None, "idle@post.example"),
            customer("c6", "A", None),
            customer("c7", "B", None),
        ],
        orders=[order("o2")],
        lines=[line("l5", "o1", "gone", 0, "1.00")],
        payments=[payment("y4", "gone", "1.00"), payment("y5", None, "1.00")],
    )
    assert sorted(collect_tuples(audit(shop), "row_key", "rule", "column_name")) == [
        ("c4", "unique", "email"),
        ("c5", "not_null", "name"),
        ("c5", "unique", "email"),
        ("c6", "not_null", "email"),
        ("c7", "not_null", "email"),
        ("l5", "check", "quantity"),
        ("l5", "foreign_key", "product_id"),
        ("o2", "primary_key", "order_id"),
        ("o2", "primary_key", "order_id"),
        ("y4", "foreign_key", "order_id"),
        ("y5", "not_null", "order_id"),
    ]
    assert [
        count
        for count in collect_sorted_values(rule_summary(shop), "violations")
        if count
    ] == [1, 1, 1, 1, 1, 2, 2, 2]


def test_audit_of_valid_tables_lists_every_constraint_with_zero_violations(
    spark, data_dir
):
    assert collect_sorted_values(audit_store(spark, data_dir), "violations") == [0] * 38

"""Verify that the jobs that parse JSON match a row-by-row Python reference implementation."""

import json
from collections import Counter, defaultdict

from ordermill import read_table, schema
from ordermill.listings.values import line_specs
from ordermill.operators.constraints import audit
from ordermill.plans import queries as plans
from ordermill.plans.differences import diff_table
from ordermill.presets import SNAPSHOT_AT
from ordermill.reports.queries import normalize_specs
from ordermill.schema import (
    CUSTOMERS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    GeneratedDefault,
)
from ordermill.streaming.queries import stream_place_orders
from ordermill.workflows import queries as workflows
from ordermill.workflows.imports import build_sales_import_workflow
from ordermill.workflows.inserts import INSERT_ROWS
from tests.row_by_row import (
    InMemoryDatabase,
    canonical,
    decode,
    load_json,
    money,
    read_sorted_requests,
)
from tests.support import (
    UUID_PATTERN,
    assert_valid_uuids,
    assert_records_equal,
    read_records,
    collect_dicts,
    collect_tuples,
    without,
)


def insert_requests(data_dir):
    """Yield (request, table, parsed body, decoded row) for each insert into a known table, parent tables first."""
    for table in TABLES:
        for request in read_sorted_requests(
            data_dir, schema.INSERT_REQUESTS, table_name=table.name
        ):
            body = load_json(request["body"])
            yield request, table, body, decode(
                body, table.fields, request["requested_at"]
            )[0]


def iter_request_fields(data_dir):
    """Yield ((seq, table name, column), field, body, decoded value) for each column of each well-formed request."""
    for request, table, body, row in insert_requests(data_dir):
        for field in table.fields if row else ():
            yield (request["seq"], table.name, field.name), field, body, row[field.name]


def mask_generated_ids(records, column, generated_id_seqs):
    """Validate generated UUIDs and replace them with a placeholder so the records can be compared."""
    assert_valid_uuids(
        [
            r[column]
            for r in records
            if r["seq"] in generated_id_seqs and r[column] is not None
        ]
    )
    return [
        {**r, column: r[column] and "fresh"} if r["seq"] in generated_id_seqs else r
        for r in records
    ]


def assert_tuples_equal(df, expected):
    assert expected
    assert Counter(collect_tuples(df)) == Counter(expected)


def assert_tables_equal(shop, database):
    """Assert that the written tables satisfy all constraints and contain the expected rows, ignoring UUID values."""

    def normalize_row(row):
        normalized = {**row, "specs": canonical(row.get("specs"))}
        return tuple(
            "uuid" if UUID_PATTERN.fullmatch(str(value)) else value
            for value in normalized.values()
        )

    assert audit(shop).isEmpty()
    for table in TABLES:
        actual = Counter(map(normalize_row, collect_dicts(shop[table])))
        assert actual == Counter(map(normalize_row, database.rows[table.name]))


def test_insert_rows(spark, data_dir, store):
    database = InMemoryDatabase(data_dir)
    errors = {
        request["seq"]: database.insert(table, request)[1]
        for request, table, *_ in insert_requests(data_dir)
    }
    expected = [
        (
            r["seq"],
            r["table_name"],
            errors.get(r["seq"], "unknown_table") or "inserted",
            r["body"],
        )
        for r in read_sorted_requests(data_dir, schema.INSERT_REQUESTS)
    ]
    store.adopt(data_dir)
    version = INSERT_ROWS.run(
        store, read_table(spark, data_dir, schema.INSERT_REQUESTS)
    )

    results_df = INSERT_ROWS.results(version)
    assert_tuples_equal(results_df.drop("row_id"), [row[:3] for row in expected])
    inserted_keys = [
        (t.name, key)
        for t in TABLES
        for key, *_ in collect_tuples(diff_table(store.version(1), version, t))
    ]
    assert_tuples_equal(
        results_df.select("table_name", "row_id").dropna(), inserted_keys
    )
    quarantine_df = INSERT_ROWS.quarantine(version).select(
        "seq", "table_name", "reason", "body"
    )
    assert_tuples_equal(
        quarantine_df, [row for row in expected if row[2] != "inserted"]
    )
    assert_tables_equal(version.shop, database)


def test_insert_statements_atomic(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    expected = []
    for table in TABLES:
        statements, seen_keys = defaultdict(list), set()
        for request in read_sorted_requests(
            data_dir, schema.INSERT_REQUESTS, table_name=table.name
        ):
            row, error = decode(
                load_json(request["body"]), table.fields, request["requested_at"]
            )
            unique_keys = {(column, row.get(column)) for column in table.unique_columns}
            is_invalid = bool(
                error or unique_keys & seen_keys or database.key_fault(table, row)
            )
            statements[request["statement_id"]].append((row, is_invalid))
            seen_keys |= unique_keys
        for statement_id, rows in statements.items():
            invalid_count = sum(is_invalid for _, is_invalid in rows)
            expected.append(
                (statement_id, table.name, len(rows), invalid_count, invalid_count == 0)
            )
            for row, _ in () if invalid_count else rows:
                database.add(table, row)
    assert_tuples_equal(workflows.insert_statements_atomic(spark, data_dir), expected)


def test_add_products(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    expected = []
    generated_id_seqs = set()
    for request in read_sorted_requests(
        data_dir, schema.INSERT_REQUESTS, table_name=PRODUCTS.name
    ):
        row, error = database.insert(PRODUCTS, request)
        expected.append(
            {
                "seq": request["seq"],
                "added": not error,
                **(row or dict.fromkeys(PRODUCTS.columns)),
            }
        )
        if row and "product_id" not in load_json(request["body"]):
            generated_id_seqs.add(request["seq"])
    actual = collect_dicts(workflows.add_products(spark, data_dir))
    assert_records_equal(
        *(
            mask_generated_ids(records, "product_id", generated_id_seqs)
            for records in (actual, expected)
        )
    )


def test_apply_defaults(spark, data_dir):
    expected, generated_id_seqs = [], set()
    for request, table, body, row in insert_requests(data_dir):
        if not row:
            continue
        defaulted_columns = [
            f.name for f in table.fields if f.default is not None and f.name not in body
        ]
        if table.key in defaulted_columns:
            generated_id_seqs.add(request["seq"])
        expected.append(
            {
                "seq": request["seq"],
                "table_name": table.name,
                "defaulted": ",".join(defaulted_columns),
                "row_id": row[table.key],
                "row_time": next(
                    (
                        row[f.name]
                        for f in table.fields
                        if f.default is GeneratedDefault.NOW
                    ),
                    None,
                ),
                **{
                    column: row.get(column)
                    for column in ("status", "is_customizable", "specs")
                },
            }
        )
    actual = collect_dicts(workflows.apply_defaults(spark, data_dir))
    assert_records_equal(
        *(
            mask_generated_ids(records, "row_id", generated_id_seqs)
            for records in (actual, expected)
        )
    )


def test_check_column_types(spark, data_dir):
    malformed = [
        (r["seq"], table.name, "body", "object")
        for r, table, _, row in insert_requests(data_dir)
        if not row
    ]
    type_mismatches = [
        (*location, field.kind.value)
        for location, field, body, value in iter_request_fields(data_dir)
        if value is None and body.get(field.name) is not None
    ]
    assert_tuples_equal(
        workflows.check_column_types(spark, data_dir), malformed + type_mismatches
    )


def test_check_not_null(spark, data_dir):
    expected = [
        (*location, "explicit_null" if field.name in body else "omitted")
        for location, field, body, value in iter_request_fields(data_dir)
        if field.required and value is None and body.get(field.name) is None
    ]
    assert_tuples_equal(workflows.check_not_null(spark, data_dir), expected)


def test_check_value_rules(spark, data_dir):
    expected = [
        (*location, value)
        for location, field, _, value in iter_request_fields(data_dir)
        if field.minimum is not None and value is not None and value < field.minimum
    ]
    assert_tuples_equal(workflows.check_value_rules(spark, data_dir), expected)


def test_check_unique_keys(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    seqs_by_key = defaultdict(list)
    expected = []
    for (seq, table_name, column), field, _, value in iter_request_fields(data_dir):
        if field.unique and value is not None:
            seqs_by_key[table_name, column, value].append(seq)
    for (table_name, column, value), seqs in seqs_by_key.items():
        existing_count = len(
            database.find(schema.TABLES_BY_NAME[table_name], column, value)
        )
        if existing_count + len(seqs) > 1:
            expected.append(
                (table_name, column, value, existing_count, len(seqs), min(seqs))
            )
    assert_tuples_equal(workflows.check_unique_keys(spark, data_dir), expected)


def test_check_foreign_keys(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    for _, table, _, row in insert_requests(data_dir):
        database.add(table, row)
    expected = [
        (*location, value)
        for location, field, _, value in iter_request_fields(data_dir)
        if field.parent
        and value is not None
        and not database.find(field.parent, field.name, value)
    ]
    assert_tuples_equal(workflows.check_foreign_keys(spark, data_dir), expected)


def test_normalize_specs(spark, data_dir):
    requests = read_sorted_requests(data_dir, schema.ORDER_REQUESTS)
    specs = [(r["seq"], r["specs"], canonical(r["specs"])) for r in requests]
    expected = [
        (seq, raw is None or normalized is not None, normalized)
        for seq, raw, normalized in specs
    ]
    assert_tuples_equal(normalize_specs(spark, data_dir), expected)


def test_line_specs(spark, data_dir):
    expected = {
        row["order_item_id"]: (
            canonical(row["specs"]),
            [(key, row[key]) for key in ("color", "font", "quantity")],
        )
        for row in read_records(data_dir, LINES)
    }
    actual = collect_tuples(line_specs(spark, data_dir))
    assert len(actual) == len(expected)
    assert {
        key: (specs, list(json.loads(attributes_json).items()))
        for key, specs, attributes_json in actual
    } == expected


def test_place_orders(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    requests = read_sorted_requests(data_dir, schema.ORDER_REQUESTS, kind="new")
    result_df = workflows.place_orders(spark, data_dir)
    expected = []
    for request in requests:
        order, error = database.place_order(request)
        values = {**(order or {}), "seq": request["seq"], "outcome": error or "placed"}
        expected.append({column: values.get(column) for column in result_df.columns})
    generated_id_seqs = {
        request["seq"] for request in requests if request["order_id"] is None
    }
    assert_records_equal(
        *(
            mask_generated_ids(records, "order_id", generated_id_seqs)
            for records in (collect_dicts(result_df), expected)
        )
    )


def test_stream_place_orders(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    result_df = stream_place_orders(spark, data_dir)
    expected = []
    for request in read_sorted_requests(data_dir, schema.ORDER_REQUESTS, kind="new"):
        if order := database.place_order({**request, "order_id": None})[0]:
            expected.append(
                {column: (request | order)[column] for column in result_df.columns}
            )
    actual = collect_dicts(result_df)
    assert_valid_uuids([record["order_id"] for record in actual])
    assert_records_equal(without(actual, "order_id"), without(expected, "order_id"))


def test_add_items_to_latest_order(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    expected = []
    for request in read_sorted_requests(data_dir, schema.ORDER_REQUESTS, kind="append"):
        customers = database.find(CUSTOMERS, "email", request["email"])
        orders = customers and database.find(
            ORDERS, "customer_id", customers[0]["customer_id"]
        )
        if orders and not database.line_fault(request):
            _, latest_order_id = max(
                (order["order_date"], order["order_id"]) for order in orders
            )
            customizations = [
                request[column] for column in ("custom_text", "font", "color")
            ]
            expected += [
                (
                    request["seq"],
                    product["product_id"],
                    latest_order_id,
                    request["quantity"],
                    product["base_price"],
                    *customizations,
                )
                for product in database.find(PRODUCTS, "name", request["product_name"])
            ]
    result_df = workflows.add_items_to_latest_order(spark, data_dir)
    assert_valid_uuids(
        [item_id for (item_id,) in collect_tuples(result_df, "order_item_id")]
    )
    assert_tuples_equal(result_df.drop("order_item_id"), expected)


def test_order_lifecycle_run(spark, data_dir):
    database = InMemoryDatabase(data_dir)
    for request in read_sorted_requests(data_dir, schema.CUSTOMER_REQUESTS):
        if request["name"] is not None and request["email"] is not None:
            (customer,) = database.find(CUSTOMERS, "email", request["email"]) or [
                database.add(CUSTOMERS, request)
            ]
            customer["name"] = request["name"]
    requests = read_sorted_requests(data_dir, schema.ORDER_REQUESTS, kind="new")
    orders_by_seq = {
        request["seq"]: order
        for request in requests
        if (order := database.place_order(request)[0])
    }
    status_requests = read_sorted_requests(data_dir, schema.STATUS_REQUESTS)
    statuses = {
        r["order_id"]: r["new_status"]
        for r in status_requests
        if r["new_status"] is not None
    }
    for request in read_sorted_requests(
        data_dir, schema.PAYMENT_REQUESTS, kind="order"
    ):
        if (money(request["amount"]) or 0) > 0:
            database.add(PAYMENTS, {**request, "amount": money(request["amount"])})
    expected = [
        {
            "seq": seq,
            "order_id": order["order_id"],
            "name": database.find(CUSTOMERS, "customer_id", order["customer_id"])[0][
                "name"
            ],
            "status": statuses.get(order["order_id"], "PENDING"),
            "order_total": database.billed(order),
            "paid_total": database.paid(order),
            "balance_due": database.billed(order) - database.paid(order),
        }
        for seq, order in orders_by_seq.items()
    ]
    generated_id_seqs = {
        request["seq"] for request in requests if request["order_id"] is None
    }
    actual = collect_dicts(plans.order_lifecycle_run(spark, data_dir))
    assert_records_equal(
        *(
            mask_generated_ids(records, "order_id", generated_id_seqs)
            for records in (actual, expected)
        )
    )


def test_load_sales(spark, data_dir):
    database = InMemoryDatabase()
    records = read_sorted_requests(data_dir, schema.IMPORT_RECORDS)
    expected = []
    loaded = database.load(records, SNAPSHOT_AT)
    for seq in (record["seq"] for record in records):
        order, details = loaded.get(seq, {}), [None] * 6
        if "order_id" in order:
            (customer,) = database.find(CUSTOMERS, "customer_id", order["customer_id"])
            totals = [
                len(database.find(LINES, "order_id", order["order_id"])),
                database.billed(order),
            ]
            details = [
                customer["name"],
                order["order_date"],
                order["status"],
                *totals,
                database.paid(order),
            ]
        expected.append((seq, seq in loaded, *details))
    assert_tuples_equal(plans.load_sales(spark, data_dir), expected)


def test_load_sales_into_store(spark, data_dir, store):
    database = InMemoryDatabase(data_dir)
    expected = []
    loaded = database.load(
        read_sorted_requests(data_dir, schema.IMPORT_RECORDS), SNAPSHOT_AT
    ).values()
    new_order_counts = Counter(
        row["customer_id"] for row in loaded if "order_id" in row
    )
    for customer in database.rows[CUSTOMERS.name]:
        orders = database.find(ORDERS, "customer_id", customer["customer_id"])
        added_count = new_order_counts[customer["customer_id"]]
        if added_count or customer in loaded:
            totals = [
                len(orders),
                sum(map(database.billed, orders)),
                sum(map(database.paid, orders)),
            ]
            expected.append(
                (
                    customer["email"],
                    customer["name"],
                    customer in loaded,
                    added_count,
                    *totals,
                )
            )
    assert_tuples_equal(plans.load_sales_into_store(spark, data_dir), expected)

    store.adopt(data_dir)
    version = build_sales_import_workflow("north", SNAPSHOT_AT).run(
        store, read_table(spark, data_dir, schema.IMPORT_RECORDS)
    )
    assert_tables_equal(version.shop, database)

"""Tests that jobs process each request exactly once across reruns and failures."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import concat_ws, explode, lit, sequence, size

from ordermill import read_table, schema
from ordermill.functions.times import utc
from ordermill.operators.constraints import ConstraintViolationError, audit
from ordermill.plans import (
    documents,
    lifecycle,
    maintenance,
    publishing,
    reporting,
    summaries,
)
from ordermill.sources.tables import create_literal_df, read_shop
from ordermill.workflows.customers import UPSERT_CUSTOMERS
from ordermill.workflows.imports import build_sales_import_workflow
from ordermill.workflows.inserts import INSERT_STATEMENTS
from ordermill.workflows.orders import PLACE_ORDERS, SET_ORDER_STATUS
from ordermill.workflows.registry import WORKFLOWS
from tests.support import (
    NOW,
    assert_records_equal,
    feed,
    populate_store,
    order,
    payment,
    collect_dicts,
    make_small_shop,
    collect_tuples,
    collect_sorted_values,
)


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


@pytest.mark.parametrize(
    "workflow",
    [*WORKFLOWS.values(), build_sales_import_workflow("north")],
    ids=lambda workflow: workflow.name,
)
def test_workflow_satisfies_constraints_and_is_idempotent(
    spark, awkward_dir, store, workflow
):
    before = store.adopt(awkward_dir)
    requests = read_table(spark, awkward_dir, workflow.feed)
    after = workflow.run(store, requests)
    assert any(after.tables[name] != files for name, files in before.tables.items())
    assert audit(after.shop).isEmpty()
    assert workflow.run(store, requests).number == after.number == 2


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("place_orders", schema.ORDERS),
        ("add_items_to_latest_order", schema.LINES),
        ("record_payments", schema.PAYMENTS),
        ("pay_latest_order", schema.PAYMENTS),
        ("add_products", schema.PRODUCTS),
    ],
)
def test_every_request_is_written_as_returned_or_quarantined(
    spark, awkward_dir, store, name, table
):
    workflow = WORKFLOWS[name]
    before = store.adopt(awkward_dir)
    requests = workflow.requests_in(read_table(spark, awkward_dir, workflow.feed))
    after = workflow.run(store, requests)
    returned_df = workflow.results(after).dropna(subset=[table.key])
    common_columns = [
        column for column in table.columns if column in returned_df.columns
    ]
    written_df = after.shop[table].exceptAll(before.shop[table])
    assert_records_equal(
        collect_dicts(written_df.select(common_columns)),
        collect_dicts(returned_df.select(common_columns)),
    )
    assert before.shop[table].exceptAll(after.shop[table]).isEmpty()
    rejected_df = requests.join(returned_df, "seq", "left_anti")
    assert_records_equal(
        collect_dicts(workflow.quarantine(after).drop("reason")),
        collect_dicts(rejected_df),
    )


def test_appended_line_preserves_specs(spark, store):
    populate_store(store, make_small_shop(spark))
    request = dict(
        kind="append",
        email="ilsa@post.example",
        product_name="Sundial",
        quantity=1,
        specs='{"w": 1.50}',
    )
    version = WORKFLOWS["add_items_to_latest_order"].run(
        store, feed(spark, schema.ORDER_REQUESTS, request)
    )
    assert collect_tuples(
        version.shop.lines.filter("product_id = 'p4'"), "order_id", "specs"
    ) == [("o1", '{"w": 1.50}')]


def test_rerun_processes_only_new_requests(spark, store):
    populate_store(store, make_small_shop(spark))
    request = dict(
        kind="new",
        email="ilsa@post.example",
        product_name="Coaster",
        quantity=2,
        specs='{"a": 1}',
    )
    requests = [request, {**request, "quantity": 0}, request]
    PLACE_ORDERS.run(store, feed(spark, schema.ORDER_REQUESTS, *requests[:2]))
    version = PLACE_ORDERS.run(store, feed(spark, schema.ORDER_REQUESTS, *requests))
    assert version.shop.orders.count() == 5
    assert (
        PLACE_ORDERS.run(store, feed(spark, schema.ORDER_REQUESTS)).number
        == version.number
    )
    assert (
        collect_tuples(
            version.shop.lines.dropna(subset=["specs"]), "unit_price", "specs"
        )
        == [(4, '{"a": 1}')] * 2
    )
    assert collect_tuples(
        PLACE_ORDERS.quarantine(version), "seq", "quantity", "reason"
    ) == [(2, 0, "bad_quantity")]


def test_late_request_does_not_overwrite_newer_value_from_previous_run(spark, store):
    populate_store(store, make_small_shop(spark))
    for seq, value in ((5, "newer"), (9, None), (2, "older")):
        SET_ORDER_STATUS.run(
            store,
            feed(
                spark,
                schema.STATUS_REQUESTS,
                dict(seq=seq, order_id="o1", new_status=value),
            ),
        )
        request = dict(seq=seq, email="ilsa@post.example", name=value)
        version = UPSERT_CUSTOMERS.run(
            store, feed(spark, schema.CUSTOMER_REQUESTS, request)
        )
    assert (
        dict(collect_tuples(version.shop.orders, "order_id", "status"))["o1"] == "newer"
    )
    assert (
        dict(collect_tuples(version.shop.customers, "customer_id", "name"))["c1"]
        == "newer"
    )
    for workflow in (SET_ORDER_STATUS, UPSERT_CUSTOMERS):
        assert collect_tuples(workflow.quarantine(version), "seq", "reason") == [
            (9, "not_null")
        ]


def test_failed_lifecycle_publishes_nothing_and_resumes_with_same_ids(
    spark, store, tmp_path, monkeypatch
):
    populate_store(store, make_small_shop(spark))
    order_request = dict(
        kind="new", email="new@post.example", product_name="Cake Topper", quantity=2
    )
    requests = {
        schema.CUSTOMER_REQUESTS: [dict(name="Noor", email="new@post.example")],
        schema.ORDER_REQUESTS: [{**order_request, "order_id": "o9"}, order_request],
        schema.STATUS_REQUESTS: [dict(order_id="o9", new_status="IN_PRODUCTION")],
        schema.PAYMENT_REQUESTS: [dict(kind="order", order_id="o9", amount="10")],
    }
    run = partial(
        lifecycle.run_lifecycle,
        store,
        lambda table: feed(spark, table, *requests[table]),
        str(tmp_path),
    )
    ids_at_failure = []

    def capture_ids_and_fail(shop, _):
        ids_at_failure.extend(collect_sorted_values(shop.orders, "order_id"))
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        *earlier_stages, last_stage = lifecycle.STAGES
        patch.setattr(
            lifecycle,
            "STAGES",
            (*earlier_stages, replace(last_stage, write=capture_ids_and_fail)),
        )
        run(NOW)
    assert store.latest().number == 1

    version = run(NOW)
    assert version.number == run(NOW).number == 2
    assert collect_sorted_values(version.shop.orders, "order_id") == ids_at_failure
    assert min(collect_tuples(lifecycle.get_placed_orders(version))) == (
        1,
        "o9",
        "Noor",
        "IN_PRODUCTION",
        25,
        10,
        15,
    )
    reports = reporting.get_report_store(spark, str(tmp_path), NOW).latest()
    assert max(collect_tuples(reports.read("revenue"))) == (utc("2025-10-01"), 78, 2)
    assert ("Cake Topper", 8, 1) in collect_tuples(reports.read("top_products"))
    assert run(NOW + timedelta(days=1)).shop.orders.count() == 5


def test_resumed_maintenance_skips_completed_steps(spark, store, monkeypatch):
    populate_store(store, make_small_shop(spark))
    products = create_literal_df(
        spark,
        [("Coaster", "cork", "3")],
        "name string, material string, base_price string",
    )
    deletes = feed(
        spark,
        schema.DELETE_REQUESTS,
        *[dict(kind="customer", target=customer_id) for customer_id in ("c1", "c4")],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(maintenance, "start_latest_order", stop)
        maintenance.run_maintenance(store, products, deletes, NOW)
    monkeypatch.setattr(maintenance, "insert", stop)
    for _ in range(2):
        version = maintenance.run_maintenance(store, products, deletes, NOW)
        assert (
            version.number,
            version.shop.products.count(),
            version.shop.customers.count(),
        ) == (2, 5, 3)
    assert collect_sorted_values(
        maintenance.DELETE_CUSTOMERS.quarantine(version), "customer_id"
    ) == ["c1"]


def test_summaries_refresh_incrementally_without_reading_lines_or_stored_payments(
    spark, store, tmp_path
):
    populate_store(store, make_small_shop(spark))
    summaries.save_summary(store, summaries.ORDER_BALANCES)
    before = summaries.save_summary(store, summaries.MONTHLY_REVENUE)
    for table in (schema.LINES, schema.PAYMENTS):
        for file in (tmp_path / "store" / table.name).rglob("*.parquet"):
            file.write_text("Made unreadable for this test.")
    payment_dates = utc("2025-09-02"), utc("2024-01-09")
    backdated_payments = [
        dict(kind="order", order_id="o3", amount="5", paid_at=paid_at)
        for paid_at in payment_dates
    ]
    requests = feed(spark, schema.PAYMENT_REQUESTS, *backdated_payments)

    after = summaries.record_and_refresh(store, requests)
    assert summaries.record_and_refresh(store, requests).number == after.number
    assert max(collect_tuples(after.read(summaries.ORDER_BALANCES))) == (
        "o3",
        50,
        30,
        20,
        2,
    )
    assert sorted(collect_tuples(summaries.revenue_restatement(before, after))) == [
        (utc("2024-01-01"), 0, 1, 5, 5),
        (utc("2025-09-01"), 38, 1, 5, 43),
        (utc("2025-10-01"), 68, 0, 0, 68),
    ]
    old_files, new_files = (
        set(version.read(summaries.MONTHLY_REVENUE).inputFiles())
        for version in (before, after)
    )
    assert [
        file.split("/")[-2]
        for file in sorted(new_files - old_files)
        if "_removed" not in file
    ] == [
        "year_month=2024-01",
        "year_month=2025-09",
    ]


@pytest.mark.parametrize("compacted", [False, True])
def test_stale_summary_is_recomputed(spark, store, compacted):
    populate_store(store, make_small_shop(spark))
    summaries.save_summary(store, summaries.ORDER_BALANCES)
    order_request = dict(
        kind="new",
        order_id="o9",
        email="idle@post.example",
        product_name="Sundial",
        quantity=1,
    )
    PLACE_ORDERS.run(store, feed(spark, schema.ORDER_REQUESTS, order_request))
    if compacted:
        publishing.compact(store)
    payment_requests = feed(
        spark, schema.PAYMENT_REQUESTS, dict(kind="order", order_id="o9", amount="30")
    )
    balances = summaries.record_and_refresh(store, payment_requests).read(
        summaries.ORDER_BALANCES
    )
    assert max(collect_tuples(balances, "order_id", "balance_due")) == ("o9", 60)


def test_rerun_overwrites_reports_and_exports(spark, store, tmp_path):
    for shop in (
        make_small_shop(spark),
        make_small_shop(
            spark, orders=[order("o4")], payments=[payment("y4", "o3", "5.00")]
        ),
    ):
        reporting.run_reports(spark, shop, str(tmp_path), NOW)
        exported_df = documents.export_documents(store, shop)
    backlog = (
        reporting.get_report_store(spark, str(tmp_path), NOW).latest().read("backlog")
    )
    assert collect_tuples(backlog) == [("o3", "Wren Okafor", 50, 25, 25, 1)]
    assert collect_sorted_values(exported_df, "order_id") == ["o1", "o2", "o3", "o4"]
    assert {file.split("/")[-2] for file in exported_df.inputFiles()} == {
        "year_month=2025-09",
        "year_month=2025-10",
    }
    recursive_reader = spark.read.option("recursiveFileLookup", True)
    assert (
        recursive_reader.json(f"{store.root}/{documents.ORDER_DOCUMENTS}").count() == 4
    )
    assert (
        recursive_reader.parquet(
            f"{reporting.get_report_store(spark, str(tmp_path), NOW).root}/backlog"
        ).count()
        == 1
    )


def test_large_order_is_exported_as_single_document(spark):
    shop = make_small_shop(spark, payments=[payment("y0", "o1", "1.00")])
    replicated_df = shop.lines.filter("order_id = 'o1'").withColumn(
        "copy", explode(sequence(lit(1), lit(60_000)))
    )
    lines = replicated_df.withColumn(
        "order_item_id", concat_ws("-", "order_item_id", "copy")
    ).drop("copy")
    exported_df = documents.order_documents(shop.replacing({schema.LINES: lines}))
    assert sorted(
        collect_tuples(exported_df, "order_id", size("lines"), "payments.payment_id")
    ) == [
        ("o1", 120_000, ["y0", "y1"]),
        ("o2", 0, ["y2"]),
        ("o3", 0, ["y3"]),
    ]


def test_late_row_for_already_processed_statement_is_rejected(spark, store):
    def make_insert_request(statement_id, price):
        body = json.dumps({"name": "Trivet", "material": "slate", "base_price": price})
        return dict(
            statement_id=statement_id, table_name=schema.PRODUCTS.name, body=body
        )

    requests = [
        make_insert_request(7, -1),
        make_insert_request(7, 5),
        make_insert_request(8, 6),
    ]
    INSERT_STATEMENTS.run(store, feed(spark, schema.INSERT_REQUESTS, *requests[:1]))
    version = INSERT_STATEMENTS.run(
        store, feed(spark, schema.INSERT_REQUESTS, *requests)
    )
    assert sorted(
        collect_tuples(INSERT_STATEMENTS.results(version), "statement_id", "committed")
    ) == [(7, False), (8, True)]
    assert dict(
        collect_tuples(INSERT_STATEMENTS.quarantine(version), "seq", "reason")
    ) == {1: "check", 2: "already_decided"}
    assert collect_sorted_values(version.shop.products, "base_price") == [6]


def test_compaction_preserves_rows_and_processed_request_state(spark, store):
    populate_store(store, make_small_shop(spark))
    summaries.save_summary(store, summaries.MONTHLY_REVENUE)
    for seq in (1, 2):
        requests = feed(
            spark,
            schema.PAYMENT_REQUESTS,
            dict(seq=seq, kind="order", order_id="o3", amount="5"),
        )
        before = summaries.record_and_refresh(store, requests)
    after = publishing.compact(store)
    for name, files in after.tables.items():
        assert (len(files.paths), files.by_month) == (1, before.tables[name].by_month)
        assert sorted(collect_tuples(after.read(name))) == sorted(
            collect_tuples(before.read(name))
        )
    assert summaries.record_and_refresh(store, requests).number == after.number


def test_publish_reports_violations_or_raises_in_strict_mode(spark, store):
    shop = make_small_shop(spark, payments=[payment("y4", "gone", "1.00")])
    with pytest.raises(ConstraintViolationError, match="y4"):
        publishing.publish_shop(store, shop, strict=True)
    version = publishing.publish_shop(store, shop)
    assert (version.number, version.shop.payments.count()) == (1, 4)
    assert collect_tuples(version.read(publishing.VIOLATIONS)) == [
        ("shop_payments", "foreign_key", "order_id", "y4")
    ]


def test_customer_sample_includes_all_related_rows_and_ignores_row_order(
    spark, data_root, store
):
    shop = read_shop(spark, str(data_root / "sf0.01"))
    sample = publishing.publish_sample(store, shop, 0.1).shop
    sampled_ids = collect_sorted_values(sample.customers, "customer_id")
    customer_count = shop.customers.count()
    assert abs(len(sampled_ids) - 0.1 * customer_count) <= 1.2 * customer_count**0.5
    order_ids = {
        row["order_id"]
        for row in collect_dicts(shop.orders)
        if row["customer_id"] in sampled_ids
    }
    for table in (schema.ORDERS, schema.LINES, schema.PAYMENTS):
        expected = [
            row[table.key]
            for row in collect_dicts(shop[table])
            if row["order_id"] in order_ids
        ]
        assert collect_sorted_values(sample[table], table.key) == sorted(expected)
    assert sample.products.count() == shop.products.count()
    shuffled_shop = shop.replacing({schema.CUSTOMERS: shop.customers.repartition(5)})
    assert (
        collect_sorted_values(
            publishing.publish_sample(store, shuffled_shop, 0.1).shop.customers,
            "customer_id",
        )
        == sampled_ids
    )

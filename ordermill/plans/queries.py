"""Preset queries that run the multi-step jobs on a data directory. Each returns the data it wrote."""

from decimal import Decimal
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, struct

from ordermill.functions.money import TOTAL_TYPE
from ordermill.functions.times import utc
from ordermill.mining.accounts import identity_groups
from ordermill.operators.keyed import union_by_name
from ordermill.plans import (
    differences,
    documents,
    lifecycle,
    loading,
    lookups,
    maintenance,
    mart,
    publishing,
    reporting,
    summaries,
)
from ordermill.presets import (
    SNAPSHOT_AT,
    WALK_IN_EMAIL,
    create_empty_store,
    create_seeded_store,
)
from ordermill.reports.customers import compute_account_totals
from ordermill.reports.orders import (
    compute_order_totals,
    compute_paid_totals,
    reconcile_balances,
)
from ordermill.schema import (
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    DELETE_REQUESTS,
    IMPORT_RECORDS,
    LINES,
    ORDERS,
    PAYMENT_REQUESTS,
    PAYMENTS,
    STATUS_REQUESTS,
)
from ordermill.shop import Shop
from ordermill.sources import csv_dump
from ordermill.sources.catalog import save_bucketed
from ordermill.sources.scratch import new_output_path
from ordermill.sources.store import Store
from ordermill.sources.tables import (
    read_feed_batches,
    create_literal_df,
    read_shop,
    read_table,
    read_verified_table,
)
from ordermill.workflows import arrivals
from ordermill.workflows.customers import UPSERT_CUSTOMERS, merge_accounts
from ordermill.workflows.imports import build_sales_import_workflow
from ordermill.workflows.orders import DELETE_ORDERS, SET_ORDER_STATUS

NEW_PRODUCT = ("Tidewick Trivet 20cm", "slate", Decimal("21.50"))
LOOKUP_PRODUCT_NAME = "Pebblet Gift Tag 5cm"
FEED_BATCHES = 3


def publish_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish the five shop tables, and return a profile of each published column."""
    shop = Shop(partial(read_verified_table, spark, data_dir))
    return publishing.profile_columns(
        publishing.publish_shop(create_empty_store(spark, "published"), shop).shop
    )


def customer_orders_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders by customer and date, then look up the walk-in account's orders for the snapshot year."""
    version = create_seeded_store(spark, data_dir, "orders_by_customer").latest()
    shop = version.commit(
        publishing.build_clustered_rewrites(version.shop, [ORDERS])
    ).shop
    return lookups.get_customer_orders(
        shop, WALK_IN_EMAIL, utc("2025-01-01"), utc("2025-10-31")
    )


def order_details_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lines and payments by order, then look up the latest order and the one with the largest payment."""
    version = create_seeded_store(spark, data_dir, "details_by_order").latest()
    shop = version.commit(
        publishing.build_clustered_rewrites(version.shop, [LINES, PAYMENTS])
    ).shop
    (latest_order_id,) = shop.orders.agg(
        F.max(struct("order_date", "order_id"))["order_id"]
    ).first()
    (max_payment_order_id,) = shop.payments.agg(
        F.max(struct("amount", "order_id"))["order_id"]
    ).first()
    return lookups.get_order_details(shop, [latest_order_id, max_payment_order_id])


def product_lines_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the order lines clustered by product, then use it to look up one product name."""
    version = lookups.save_lines_by_product(
        create_seeded_store(spark, data_dir, "lines_by_product")
    )
    return lookups.get_product_lines(version, LOOKUP_PRODUCT_NAME)


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return both fact tables joined to their dimensions."""
    return mart.join_facts_to_dimensions(
        mart.build_mart(create_empty_store(spark, "mart"), read_shop(spark, data_dir))
    )


def diff_store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer upserts, status changes and order deletes, and return the row-level change log."""
    store = create_seeded_store(spark, data_dir, "edited")
    before = store.latest()
    for workflow in (UPSERT_CUSTOMERS, SET_ORDER_STATUS, DELETE_ORDERS):
        workflow.run(store, read_table(spark, data_dir, workflow.feed))
    return differences.build_change_log(
        differences.write_version_diff(
            before, store.latest(), create_empty_store(spark, "changes")
        )
    )


def apply_feed_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer and status feeds in three batches, in arrival order. Return the final customers and orders."""
    store = create_seeded_store(spark, data_dir, "batches")
    feeds = [
        read_feed_batches(spark, data_dir, feed, FEED_BATCHES)
        for feed in (CUSTOMER_REQUESTS, STATUS_REQUESTS)
    ]
    for customer_requests, status_requests in zip(*feeds, strict=True):
        arrivals.apply_incremental_batch(store, customer_requests, status_requests)
    final_version = store.latest()
    customers = arrivals.customers_with_seqs(final_version).withColumnRenamed(
        "email", "row_key"
    )
    orders = arrivals.orders_with_seqs(final_version).withColumnRenamed(
        "order_id", "row_key"
    )
    tables = [
        df.withColumn("table_name", lit(t.name))
        for t, df in ((CUSTOMERS, customers), (ORDERS, orders))
    ]
    value_cols = ["customer_id", "name", "phone", "created_at", "status"]
    return union_by_name(tables).select(
        "table_name", "row_key", *value_cols, "last_seq"
    )


def bucketed_order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save orders and their totals as catalog tables bucketed by order, then compute balances without a shuffle."""
    shop = read_shop(spark, data_dir)
    database = f"shop_{uuid4().hex}"
    path = new_output_path(spark, "bucketed")
    tables = {
        "orders": shop.orders,
        "billed": compute_order_totals(shop.lines),
        "paid": compute_paid_totals(shop.payments),
    }
    return reconcile_balances(*save_bucketed(spark, tables, ORDERS.key, database, path))


def sample_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 10% sample of customers with all their data, and return per-customer totals from the sample."""
    sample = publishing.publish_sample(
        create_empty_store(spark, "sample"), read_shop(spark, data_dir), fraction=0.1
    )
    return compute_account_totals(sample.shop).select(
        "customer_id", "order_count", "line_count", "payment_count", "paid_total"
    )


def csv_dump_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the five shop tables through CSV and return the restored order lines."""
    return csv_dump.dump(
        spark, read_shop(spark, data_dir), new_output_path(spark, "csv_dump")
    ).lines


def export_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every order as a JSON document, then read the documents back and summarize each."""
    exported = documents.export_documents(
        create_empty_store(spark, "documents"), read_shop(spark, data_dir)
    )
    return documents.summarize_documents(exported)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import another branch's sales records into an empty store and return each record's load status."""
    return loading.get_record_load_status(
        *_run_import(create_empty_store(spark, "loaded"), data_dir)
    )


def load_sales_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge another branch's sales records into the existing tables and return the affected customers."""
    return loading.get_affected_customers(
        *_run_import(create_seeded_store(spark, data_dir, "merged"), data_dir)
    )


def _run_import(store: Store, data_dir: str) -> tuple[Shop, DataFrame]:
    workflow = build_sales_import_workflow("branch", loaded_at=SNAPSHOT_AT)
    version = workflow.run(store, read_table(store.spark, data_dir, IMPORT_RECORDS))
    return version.shop, workflow.results(version)


def refresh_order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all order balances, merge in the payment feed month by month, and return the final table."""
    store = create_seeded_store(spark, data_dir, "balances")
    summaries.save_summary(store, summaries.ORDER_BALANCES)
    version = summaries.record_payments_by_month(
        store, read_table(spark, data_dir, PAYMENT_REQUESTS)
    )
    return version.read(summaries.ORDER_BALANCES)


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly revenue, restate it for backdated payments, and return each month's revenue before and after."""
    store = create_seeded_store(spark, data_dir, "restated")
    before = summaries.save_summary(store, summaries.MONTHLY_REVENUE)
    backdated = read_table(spark, data_dir, PAYMENT_REQUESTS).dropna(subset=["paid_at"])
    return summaries.revenue_restatement(
        before, summaries.record_and_refresh(store, backdated)
    )


def merge_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's duplicate accounts into their oldest account and return the reassigned orders."""
    before = create_seeded_store(spark, data_dir, "merged_accounts").latest()
    after = before.commit(
        merge_accounts(before.shop, identity_groups(before.shop)).or_raise().changes
    )
    return differences.diff_table(before, after, ORDERS).select(
        "order_id",
        col("before.customer_id").alias("customer_id"),
        col("after.customer_id").alias("master_id"),
    )


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three standard reports and return the label, main metric and position of each row."""
    version = reporting.run_reports(
        spark,
        read_shop(spark, data_dir),
        new_output_path(spark, "reports"),
        SNAPSHOT_AT,
    )

    def read_report(report_name: str, label: Column, value_col: str) -> DataFrame:
        return version.read(report_name).select(
            lit(report_name).alias("report"),
            label.alias("label"),
            col(value_col).cast(TOTAL_TYPE).alias("value"),
            "position",
        )

    return union_by_name(
        [
            read_report("revenue", date_format("month", "yyyy-MM"), "revenue"),
            read_report("top_products", col("name"), "qty_sold"),
            read_report("backlog", col("order_id"), "balance_due"),
        ]
    )


def maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the maintenance job and return the output rows of every step."""
    version = maintenance.run_maintenance(
        create_seeded_store(spark, data_dir, "maintenance"),
        create_literal_df(
            spark,
            [NEW_PRODUCT],
            "name string, material string, base_price decimal(10,2)",
        ),
        read_table(spark, data_dir, DELETE_REQUESTS),
        SNAPSHOT_AT,
    )
    return maintenance.build_maintenance_log(version)


def order_lifecycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer, order, status and payment feeds in sequence and return the placed orders' final state."""
    store = create_seeded_store(spark, data_dir, "lifecycle")
    read_feed = partial(read_table, spark, data_dir)
    version = lifecycle.run_lifecycle(
        store, read_feed, new_output_path(spark, "reports"), SNAPSHOT_AT
    )
    return lifecycle.get_placed_orders(version)

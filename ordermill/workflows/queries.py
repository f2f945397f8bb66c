"""Query entry points that run the write workflows and preflight checks against a data directory.

Each write seeds a new store from the directory's tables, applies one feed to it and publishes the next
version together with its quarantine table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.presets import create_seeded_store
from ordermill.schema import INSERT_REQUESTS
from ordermill.sources.store import Version
from ordermill.sources.tables import read_shop, read_table
from ordermill.workflows import (
    customers,
    inserts,
    orders,
    payments,
    preflight,
    products,
)
from ordermill.workflows.workflow import Workflow


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer feed and return the customer table with the `action` taken on each row."""
    version = _run_workflow(spark, data_dir, customers.UPSERT_CUSTOMERS)
    actions = customers.UPSERT_CUSTOMERS.results(version).select(
        "customer_id", "action"
    )
    return (
        version.shop.customers.join(actions, "customer_id", "left")
        .select("email", "customer_id", "name", "phone", "created_at", "action")
        .fillna({"action": "untouched"})
    )


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers who have no orders and return one outcome per target."""
    return _results(spark, data_dir, customers.DELETE_CUSTOMERS)


def purge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers with all their data and return the deleted totals per customer."""
    return _results(spark, data_dir, customers.PURGE_CUSTOMERS)


def add_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested products and return one row per request."""
    return _results(spark, data_dir, products.ADD_PRODUCTS)


def delete_products_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products by id if they were never ordered, and return one outcome per target."""
    return _results(spark, data_dir, products.DELETE_PRODUCTS)


def delete_unused_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products by name if they were never ordered, and return the deleted rows."""
    return _results(spark, data_dir, products.DELETE_UNUSED_PRODUCTS)


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the requested orders and return one outcome per request."""
    return _results(spark, data_dir, orders.PLACE_ORDERS)


def add_items_to_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the requested items to each customer's latest order and return the inserted lines."""
    return _results(spark, data_dir, orders.ADD_ITEMS_TO_LATEST_ORDER)


def set_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status feed and return the order table with an `updated` flag on each row."""
    version = _run_workflow(spark, data_dir, orders.SET_ORDER_STATUS)
    updated = orders.SET_ORDER_STATUS.results(version).select(
        "order_id", lit(True).alias("updated")
    )
    return version.shop.orders.join(updated, "order_id", "left").fillna(
        {"updated": False}
    )


def start_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the latest order to `IN_PRODUCTION` and return it."""
    version = create_seeded_store(spark, data_dir, "start_latest_order").latest()
    result = orders.start_latest_order(version.shop)
    version.commit(result.changes)
    return result.returned


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested orders, cascading to lines and payments, and return every deleted row."""
    return _results(spark, data_dir, orders.DELETE_ORDERS)


def record_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the payments requested by order id and return one outcome per request."""
    return _results(spark, data_dir, payments.RECORD_PAYMENTS)


def pay_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the payments requested by email and return one outcome per request."""
    return _results(spark, data_dir, payments.PAY_LATEST_ORDER)


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw rows into all tables and return one outcome per request."""
    return _results(spark, data_dir, inserts.INSERT_ROWS).drop("row_id")


def insert_statements_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert raw rows atomically per statement and return one row per statement."""
    return _results(spark, data_dir, inserts.INSERT_STATEMENTS)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defaults that would be applied to the raw rows."""
    return preflight.get_applied_defaults(read_table(spark, data_dir, INSERT_REQUESTS))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the raw rows that cannot be cast to their column type."""
    return preflight.find_type_mismatches(read_table(spark, data_dir, INSERT_REQUESTS))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns that the raw rows leave null."""
    return preflight.find_missing_values(read_table(spark, data_dir, INSERT_REQUESTS))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range values in the raw rows."""
    return preflight.find_out_of_range_values(
        read_table(spark, data_dir, INSERT_REQUESTS)
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and emails that the raw rows would duplicate."""
    return preflight.find_duplicate_keys(
        read_shop(spark, data_dir), read_table(spark, data_dir, INSERT_REQUESTS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the raw rows that have no matching parent row."""
    return preflight.find_foreign_key_violations(
        read_shop(spark, data_dir), read_table(spark, data_dir, INSERT_REQUESTS)
    )


def _run_workflow(spark: SparkSession, data_dir: str, workflow: Workflow) -> Version:
    store = create_seeded_store(spark, data_dir, workflow.name)
    return workflow.run(store, read_table(spark, data_dir, workflow.feed))


def _results(spark: SparkSession, data_dir: str, workflow: Workflow) -> DataFrame:
    return workflow.results(_run_workflow(spark, data_dir, workflow))

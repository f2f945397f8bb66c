"""Routine maintenance job: add products, list open orders, start the latest order and delete customers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.money import TOTAL_TYPE
from ordermill.functions.times import format_path_timestamp
from ordermill.operators.keyed import union_by_name
from ordermill.operators.writes import insert
from ordermill.plans.stages import run_stages
from ordermill.reports.orders import open_orders
from ordermill.schema import CUSTOMERS, PRODUCTS
from ordermill.sources.store import Changes, Rewrite, Store, Version
from ordermill.workflows.customers import DELETE_CUSTOMERS
from ordermill.workflows.orders import start_latest_order

ADDED_PRODUCTS = "maintenance_added_products"
OPEN_ORDERS = "maintenance_open_orders"
STARTED_ORDER = "maintenance_started_order"
DELETED_CUSTOMERS = "maintenance_deleted_customers"


def run_maintenance(
    store: Store, products: DataFrame, delete_requests: DataFrame, as_of: datetime
) -> Version:
    """Run the four steps in order and publish their changes and outputs as one version.

    An invalid product fails the run. Rejected deletes go to the DELETE_CUSTOMERS quarantine. `as_of`
    identifies the run, so retrying an interrupted run does not insert duplicate products.
    """

    def add_products(version: Version) -> Changes:
        result = insert(version.shop, PRODUCTS, products, now=as_of).or_raise()
        return {
            **result.changes,
            ADDED_PRODUCTS: Rewrite(result.returned.select(PRODUCTS.columns)),
        }

    def list_open_orders(version: Version) -> Changes:
        return {OPEN_ORDERS: Rewrite(open_orders(version.shop))}

    def start_order(version: Version) -> Changes:
        result = start_latest_order(version.shop)
        return {**result.changes, STARTED_ORDER: Rewrite(result.returned)}

    def delete_customers(version: Version) -> Changes:
        changes = DELETE_CUSTOMERS.changes(version, delete_requests)
        customers = version.shop.customers
        deleted_keys = (
            changes[CUSTOMERS.name].removed if changes else customers.limit(0)
        )
        return {
            **changes,
            DELETED_CUSTOMERS: Rewrite(
                customers.join(deleted_keys, "customer_id", "left_semi")
            ),
        }

    stages = [add_products, list_open_orders, start_order, delete_customers]
    return run_stages(store, f"maintenance-{format_path_timestamp(as_of)}", stages)


def build_maintenance_log(version: Version) -> DataFrame:
    """Union the step outputs of the latest run into one log with `step`, `row_key`, `label` and `amount` columns."""

    def read_step_log(
        step: str, table_name: str, key_col: str, label_col: str, amount: Column
    ) -> DataFrame:
        return version.read(table_name).select(
            lit(step).alias("step"),
            col(key_col).alias("row_key"),
            col(label_col).alias("label"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        )

    return union_by_name(
        [
            read_step_log(
                "add_product", ADDED_PRODUCTS, "name", "material", col("base_price")
            ),
            read_step_log(
                "open_order", OPEN_ORDERS, "order_id", "customer", col("order_total")
            ),
            read_step_log(
                "start_order", STARTED_ORDER, "order_id", "status", lit(None)
            ),
            read_step_log(
                "delete_customer", DELETED_CUSTOMERS, "customer_id", "email", lit(None)
            ),
        ]
    )

"""Individual constraint checks on the typed feeds. A violation's `row_key` is the `seq` of its request."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.constraints import (
    find_unique_violations,
    find_foreign_key_violations,
    find_value_violations,
)
from ordermill.operators.keyed import deduplicate_requests
from ordermill.schema import (
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    LINES,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENT_REQUESTS,
    PAYMENTS,
)
from ordermill.sources.tables import read_shop, read_table
from ordermill.workflows.orders import PLACE_ORDERS
from ordermill.workflows.payments import RECORD_PAYMENTS


def invalid_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new-order requests whose `order_id` is not a valid primary key because it is null or duplicated."""
    ids_df = PLACE_ORDERS.requests_in(
        read_table(spark, data_dir, ORDER_REQUESTS)
    ).select("seq", "order_id")
    return find_value_violations(ids_df, ORDERS, "seq").unionByName(
        find_unique_violations(ids_df, ORDERS, "order_id", "seq")
    )


def duplicate_request_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer requests with duplicate emails."""
    return find_unique_violations(
        deduplicate_requests(read_table(spark, data_dir, CUSTOMER_REQUESTS)),
        CUSTOMERS,
        "email",
        "seq",
    )


def invalid_request_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order requests whose quantity is null or not positive."""
    quantities_df = deduplicate_requests(
        read_table(spark, data_dir, ORDER_REQUESTS)
    ).select("seq", "quantity")
    return find_value_violations(quantities_df, LINES, "seq")


def payments_for_unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment requests that reference a nonexistent order."""
    requests_df = RECORD_PAYMENTS.requests_in(
        read_table(spark, data_dir, PAYMENT_REQUESTS)
    )
    (foreign_key,) = PAYMENTS.links
    return find_foreign_key_violations(
        requests_df, PAYMENTS, foreign_key, read_shop(spark, data_dir), "seq"
    )

"""Reading and writing data: scans, literal DataFrames, type casts, table writes and parameterized SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ordermill.functions.times import utc
from ordermill.operators.conform import conform_columns
from ordermill.operators.keyed import deduplicate_requests
from ordermill.presets import create_empty_store, save_and_reload
from ordermill.schema import (
    CANCELLED,
    CUSTOMERS,
    IN_PRODUCTION,
    LINES,
    ORDERS,
    PAYMENT_REQUESTS,
    PAYMENTS,
    PENDING,
    SHIPPED,
)
from ordermill.shop import Change
from ordermill.sources.tables import (
    cluster_by_range,
    create_literal_df,
    read_shop,
    read_table,
    read_verified_table,
)
from ordermill.sources.views import run_sql

STATUS_TO_STAGE = {
    PENDING: "open",
    IN_PRODUCTION: "open",
    SHIPPED: "closed",
    CANCELLED: "closed",
}

ORDERS_WITH_NOTE_SQL = """
    SELECT order_id, email, order_date, status
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE notes = :note AND array_contains(:statuses, status) AND order_date BETWEEN :start AND :end
"""

BILLED_AND_PAID_PER_STATUS_SQL = """
    WITH entries AS (
        SELECT order_id, quantity * unit_price AS billed, 0 AS paid FROM shop_order_items
        UNION ALL
        SELECT order_id, 0, amount FROM shop_payments
    ),
    per_order AS (SELECT order_id, sum(billed) AS billed, sum(paid) AS paid FROM entries GROUP BY order_id)
    SELECT status, sum(billed)::decimal(38, 2) AS billed_total, sum(paid)::decimal(38, 2) AS paid_total
    FROM shop_orders JOIN per_order USING (order_id)
    GROUP BY status
"""


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers after validating their files against the declared schema."""
    return read_verified_table(spark, data_dir, ORDERS)


def orders_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per stage using an inline lookup table. Unmapped statuses get the stage 'unclear'."""
    stage_lookup = create_literal_df(
        spark, STATUS_TO_STAGE.items(), "status string, stage string"
    )
    orders = (
        read_table(spark, data_dir, ORDERS)
        .join(stage_lookup, "status", "left")
        .fillna({"stage": "unclear"})
    )
    return orders.groupBy("stage").agg(count("*").alias("order_count"))


def typed_payment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the payment feed's amount and method to the payments schema, reporting validation errors in `fault`."""
    requests = deduplicate_requests(read_table(spark, data_dir, PAYMENT_REQUESTS))
    conformed = conform_columns(
        requests, PAYMENTS.pick("amount", "method"), now=col("requested_at")
    )
    return conformed.select("seq", "amount", "method", "fault")


def appended_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all payments to an empty store, and read them back."""
    change = Change(added=read_table(spark, data_dir, PAYMENTS))
    return (
        create_empty_store(spark, "payments")
        .latest()
        .commit({PAYMENTS.name: change})
        .shop.payments
    )


def lines_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the order lines clustered by product to enable data skipping, and read it back."""
    return save_and_reload(
        cluster_by_range(read_table(spark, data_dir, LINES), LINES, by=["product_id"]),
        "lines_by_product",
    )


def orders_with_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending and shipped orders with a workshop delivery note, using parameterized SQL."""
    params = {
        "note": "Livraison à l'atelier",
        "statuses": [PENDING, SHIPPED],
        "start": utc("2023-06-01"),
        "end": utc("2025-10-31"),
    }
    return run_sql(
        spark,
        read_shop(spark, data_dir),
        ORDERS_WITH_NOTE_SQL,
        params,
        [CUSTOMERS, ORDERS],
    )


def billed_and_paid_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed and paid totals per order status, using SQL with common table expressions (CTEs)."""
    shop = read_shop(spark, data_dir)
    return run_sql(
        spark, shop, BILLED_AND_PAID_PER_STATUS_SQL, tables=[ORDERS, LINES, PAYMENTS]
    )

"""Filter, join, aggregation and sort queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, date_trunc, desc, struct

from ordermill.functions import times
from ordermill.functions.money import TOTAL_TYPE, line_total
from ordermill.functions.orders import is_open
from ordermill.operators.keyed import get_latest_per_key
from ordermill.presets import SNAPSHOT_AT
from ordermill.reports.orders import (
    latest_order_id,
    compute_order_totals,
    compute_paid_totals,
    with_balances,
)
from ordermill.reports.revenue import monthly_revenue
from ordermill.schema import CUSTOMERS, LINES, ORDERS, PAYMENTS, PRODUCTS
from ordermill.sources.tables import read_shop, read_table


def line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of each order line."""
    lines = read_table(spark, data_dir, LINES)
    return lines.select(
        "order_item_id", "order_id", line_total().cast(TOTAL_TYPE).alias("line_total")
    )


def cash_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose method is exactly 'cash'."""
    return read_table(spark, data_dir, PAYMENTS).filter(col("method") == "cash")


def open_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders, including those without lines."""
    return read_table(spark, data_dir, ORDERS).filter(is_open())


def recent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made no earlier than 30 days before the snapshot time."""
    cutoff = times.timestamp_literal(SNAPSHOT_AT) - times.days(30)
    return read_table(spark, data_dir, PAYMENTS).filter(col("paid_at") >= cutoff)


def year_to_date_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from the start of the year through the snapshot time."""
    as_of = times.timestamp_literal(SNAPSHOT_AT)
    return read_table(spark, data_dir, ORDERS).filter(
        col("order_date").between(date_trunc("year", as_of), as_of)
    )


def overpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments exceed their total, with the amount to refund."""
    shop = read_shop(spark, data_dir)
    overpaid = with_balances(shop.orders, shop.lines, shop.payments).filter(
        col("balance_due") < 0
    )
    return overpaid.select("order_id", (-col("balance_due")).alias("refund"))


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order across all customers."""
    orders = read_table(spark, data_dir, ORDERS)
    return orders.filter(col("order_id") == latest_order_id(orders))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's name and email."""
    shop = read_shop(spark, data_dir)
    return shop.orders.join(shop.customers, "customer_id").select(
        "order_id", "order_date", "name", "email"
    )


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its order date, product name and customer name."""
    shop = read_shop(spark, data_dir)
    return (
        shop.orders.join(
            shop.customers.withColumnRenamed("name", "customer"), "customer_id"
        )
        .join(shop.lines, "order_id")
        .join(shop.products.withColumnRenamed("name", "product"), "product_id")
        .select("order_item_id", "order_date", "customer", "product", "quantity")
    )


def orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to payments, giving one row per payment, or one row with nulls for an order with none."""
    shop = read_shop(spark, data_dir)
    return shop.orders.join(shop.payments, "order_id", "left").select(
        "order_id", "status", "payment_id", "amount"
    )


def billed_and_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and counts for orders that have both lines and payments."""
    shop = read_shop(spark, data_dir)
    return compute_order_totals(shop.lines).join(
        compute_paid_totals(shop.payments), "order_id"
    )


def offers_for_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the latest order with each customizable product at list price.

    The order ID comes from a scalar subquery, so no cross join is needed.
    """
    shop = read_shop(spark, data_dir)
    offers = shop.products.filter("is_customizable").withColumn(
        "order_id", latest_order_id(shop.orders)
    )
    return offers.select(
        "order_id", "product_id", col("base_price").alias("unit_price")
    ).dropna()


def never_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that no order line references."""
    shop = read_shop(spark, data_dir)
    return shop.products.join(
        shop.lines.select("product_id").distinct(), "product_id", "left_anti"
    )


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units sold per product."""
    return (
        read_table(spark, data_dir, LINES)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("qty_sold"))
    )


def totals_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and line count of each order that has at least one line."""
    return compute_order_totals(read_table(spark, data_dir, LINES))


def all_time_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash received per month over the full payment history."""
    return monthly_revenue(read_table(spark, data_dir, PAYMENTS))


def customers_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers sorted by phone number, nulls last."""
    customers = read_table(spark, data_dir, CUSTOMERS).select(
        "phone", "customer_id", "name"
    )
    return customers.orderBy(asc_nulls_last("phone"), "customer_id")


def products_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sorted by descending price, then by name."""
    products = read_table(spark, data_dir, PRODUCTS).select(
        "product_id", "name", "base_price"
    )
    return products.orderBy(desc("base_price"), "name", "product_id")


def largest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 payments by amount."""
    return (
        read_table(spark, data_dir, PAYMENTS)
        .orderBy(desc("amount"), "payment_id")
        .limit(100)
    )


def latest_payment_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment for each order that has one."""
    return get_latest_per_key(
        read_table(spark, data_dir, PAYMENTS),
        "order_id",
        struct("paid_at", "payment_id"),
    )

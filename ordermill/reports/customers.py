"""Customer reports: account totals, cohort retention and RFM scores."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, months_between

from ordermill.functions import times
from ordermill.functions.money import amount_or_zero, total
from ordermill.functions.orders import is_open
from ordermill.operators.grades import with_quantile_scores
from ordermill.reports.orders import with_balances, with_totals
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize


def compute_account_totals(shop: Shop) -> DataFrame:
    """Return every customer with their order, line and payment counts and totals, defaulting to 0."""
    order_stats = (
        with_balances(shop.orders, shop.lines, shop.payments)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            count_if(is_open()).alias("open_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("order_total").alias("billed_total"),
            F.sum("paid_total").alias("paid_total"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    return (
        shop.customers.join(order_stats, "customer_id", "left")
        .fillna(0, ["order_count", "open_count", "line_count", "payment_count"])
        .withColumns(
            {
                "billed_total": amount_or_zero("billed_total"),
                "paid_total": amount_or_zero("paid_total"),
            }
        )
    )


def customer_totals(shop: Shop) -> DataFrame:
    """Return order counts and billed and paid totals per customer, including customers with no orders."""
    return compute_account_totals(shop).select(
        "customer_id",
        "name",
        "order_count",
        "open_count",
        "billed_total",
        "paid_total",
        "first_order_at",
        "last_order_at",
    )


def customer_cohorts(shop: Shop) -> DataFrame:
    """Return monthly retention and sales per cohort, grouping customers by the month of their first order."""
    # Aggregate to one row per customer and active month, regardless of order count.
    active_months = (
        with_totals(shop.orders, shop.lines)
        .groupBy("customer_id", times.truncate_to_month("order_date").alias("month"))
        .agg(F.sum("order_total").alias("sales_value"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        active_months.groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            total("sales_value").alias("sales_value"),
        )
        .select(
            "cohort",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "sales_value",
        )
    )


def compute_rfm(shop: Shop, as_of: datetime | None = None) -> DataFrame:
    """Compute `recency_days`, `order_count` and `spend` per customer from orders placed at or before `as_of`."""
    as_of_ts = times.timestamp_literal(as_of)
    return (
        with_totals(shop.orders.filter(col("order_date") <= as_of_ts), shop.lines)
        .groupBy("customer_id")
        .agg(
            datediff(as_of_ts, F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            total("order_total").alias("spend"),
        )
    )


def customer_rfm(shop: Shop, as_of: datetime | None = None) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend, using exact quintiles."""
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    return with_quantile_scores(
        materialize(compute_rfm(shop, as_of)), metrics, grades=5
    )

"""Data quality reports: constraint violations and anomalies that no constraint covers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
)

from ordermill.functions.logic import count_or_zero
from ordermill.functions.times import timestamp_literal
from ordermill.operators.constraints import audit, iter_constraints
from ordermill.schema import CANCELLED, OPEN_STATUSES, SHIPPED
from ordermill.shop import Shop
from ordermill.sources.tables import create_literal_df


def rule_summary(shop: Shop) -> DataFrame:
    """Return the violation count for every declared constraint, including those with no violations."""
    violations = audit(shop)
    constraints = create_literal_df(
        violations.sparkSession, iter_constraints(), violations.drop("row_key").schema
    )
    counts = violations.groupBy(constraints.columns).agg(count("*").alias("violations"))
    return constraints.join(counts, constraints.columns, "left").withColumn(
        "violations", count_or_zero("violations")
    )


def order_warnings(shop: Shop, as_of: datetime | None = None) -> DataFrame:
    """Return one row per order and applicable `warning`. These orders are valid but can distort reports."""
    first_payments = shop.payments.groupBy("order_id").agg(
        F.min("paid_at").alias("first_paid_at")
    )
    orders_with_lines = shop.lines.select(
        "order_id", lit(True).alias("has_lines")
    ).distinct()
    checks: dict[str, Column] = {
        "unknown_status": ~col("status").isin(*OPEN_STATUSES, SHIPPED, CANCELLED),
        "no_lines": col("has_lines").isNull(),
        "post_dated": col("order_date") > timestamp_literal(as_of),
        "older_than_customer": col("order_date") < col("created_at"),
        "paid_before_ordered": col("first_paid_at") < col("order_date"),
        "cancelled_but_paid": (col("status") == CANCELLED)
        & col("first_paid_at").isNotNull(),
    }
    triggered_warnings = array_compact(
        array([when(condition, name) for name, condition in checks.items()])
    )
    return (
        shop.orders.join(shop.customers, "customer_id")
        .join(orders_with_lines, "order_id", "left")
        .join(first_payments, "order_id", "left")
        .select("order_id", explode(triggered_warnings).alias("warning"))
    )


def namesake_products(shop: Shop) -> DataFrame:
    """Return duplicate product names with their price range and the product that a new order resolves to."""
    return (
        shop.products.groupBy("name")
        .agg(
            count("*").alias("product_count"),
            F.min("product_id").alias("chosen_id"),
            min_by("base_price", "product_id").alias("chosen_price"),
            F.min("base_price").alias("min_price"),
            F.max("base_price").alias("max_price"),
        )
        .filter(col("product_count") > 1)
    )

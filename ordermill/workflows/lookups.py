"""Lookups that resolve the natural keys in requests. Strings must match exactly, and null keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ordermill.operators.keyed import join_aggregate, filter_by_batch_keys
from ordermill.reports.orders import get_latest_orders
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize


def with_customer_id(shop: Shop, requests: DataFrame) -> DataFrame:
    """Add the `customer_id` for each request's `email`, or null if there is no match."""
    return join_aggregate(requests, _lookup_customers_by_email(shop, requests), "email")


def with_latest_order(shop: Shop, requests: DataFrame) -> DataFrame:
    """Add the `customer_id` for each request's `email`, and that customer's latest order id as `target_id`."""
    customers = materialize(_lookup_customers_by_email(shop, requests))
    orders = shop.orders.join(customers, "customer_id", "left_semi")
    latest_orders = get_latest_orders(orders).select(
        "customer_id", col("order_id").alias("target_id")
    )
    return join_aggregate(
        requests, customers.join(latest_orders, "customer_id", "left"), "email"
    )


def get_current_prices(shop: Shop) -> DataFrame:
    """Return `product_name`, `product_id` and the current `unit_price` per product. Names are not unique."""
    return shop.products.select(
        col("name").alias("product_name"),
        "product_id",
        col("base_price").alias("unit_price"),
    )


def with_product_id_and_price(shop: Shop, requests: DataFrame) -> DataFrame:
    """Add the lowest `product_id` matching each request's `product_name` and its `unit_price`, or nulls."""
    min_id_product = F.min(struct("product_id", "unit_price")).alias("product")
    products = (
        get_current_prices(shop)
        .groupBy("product_name")
        .agg(min_id_product)
        .select("product_name", "product.*")
    )
    return join_aggregate(requests, products, "product_name")


def _lookup_customers_by_email(shop: Shop, requests: DataFrame) -> DataFrame:
    return filter_by_batch_keys(shop.customers, requests, "email").select(
        "email", "customer_id"
    )

"""Point lookups by customer, order or product that avoid full table scans.

Sorted files take the place of indexes. Each lookup pushes its IDs down to the Parquet scan as literals, so row groups
can be skipped based on their statistics. Unclustered tables return the same results, only more slowly.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.money import TOTAL_TYPE, line_total
from ordermill.functions.times import timestamp_literal
from ordermill.operators.keyed import union_by_name
from ordermill.schema import LINES, PAYMENTS
from ordermill.shop import Shop
from ordermill.sources.store import Rewrite, Store, Version
from ordermill.sources.tables import cluster_by_range

LINES_BY_PRODUCT = "lines_by_product"


def get_customer_orders(
    shop: Shop, email: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a customer's orders from `start` to `end` inclusive, or no rows if the email is unknown."""
    customer_ids = [
        row[0]
        for row in shop.customers.filter(col("email") == email)
        .select("customer_id")
        .collect()
    ]
    in_period = col("order_date").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    return shop.orders.filter(col("customer_id").isin(customer_ids) & in_period)


def get_order_details(shop: Shop, order_ids: Iterable[str]) -> DataFrame:
    """Return the orders' lines and payments, each with its `value`. Duplicate and unknown IDs are ignored."""
    order_filter = col("order_id").isin(list(order_ids))
    details = union_by_name(
        shop[table]
        .filter(order_filter)
        .withColumns(
            {
                "table_name": lit(table.name),
                "row_id": col(table.key),
                "value": value.cast(TOTAL_TYPE),
            }
        )
        for table, value in ((LINES, line_total()), (PAYMENTS, col("amount")))
    )
    return details.select(
        "table_name", "row_id", "order_id", "product_id", "quantity", "paid_at", "value"
    )


def save_lines_by_product(store: Store) -> Version:
    """Save a copy of the order lines clustered by product, since the base table is clustered by order."""

    def save(version: Version) -> Version:
        return version.commit(
            {
                LINES_BY_PRODUCT: Rewrite(
                    cluster_by_range(version.shop.lines, LINES, by=["product_id"])
                )
            }
        )

    return store.advance(save)


def get_product_lines(version: Version, product_name: str) -> DataFrame:
    """Return the order lines for all products with this exact name, using the clustered copy if it is up to date."""
    shop = version.shop
    product_ids = [
        row[0]
        for row in shop.products.filter(col("name") == product_name)
        .select("product_id")
        .collect()
    ]
    lines = (
        version.read(LINES_BY_PRODUCT)
        if version.is_current(LINES_BY_PRODUCT, [LINES])
        else shop.lines
    )
    return lines.filter(col("product_id").isin(product_ids))

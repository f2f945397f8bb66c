"""Report the results of a bulk import of external sales records, based on the written tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ordermill.functions.logic import count_or_zero
from ordermill.reports.customers import compute_account_totals
from ordermill.reports.orders import with_balances
from ordermill.shop import Shop


def get_record_load_status(shop: Shop, results: DataFrame) -> DataFrame:
    """Return a `loaded` flag for each record in `results`, with details of the resulting order for sales."""
    sales = (
        with_balances(
            shop.orders.join(_select_row_ids(results, "order_id"), "order_id"),
            shop.lines,
            shop.payments,
        )
        .join(
            shop.customers.select("customer_id", col("name").alias("customer")),
            "customer_id",
        )
        .select(
            "seq",
            "customer",
            "order_date",
            "status",
            "line_count",
            "order_total",
            "paid_total",
        )
    )
    return results.select("seq", (col("outcome") == "loaded").alias("loaded")).join(
        sales, "seq", "left"
    )


def get_affected_customers(shop: Shop, results: DataFrame) -> DataFrame:
    """Return the customers the load inserted or added orders for, with their post-load totals."""
    new_order_counts = (
        shop.orders.join(_select_row_ids(results, "order_id"), "order_id", "left_semi")
        .groupBy("customer_id")
        .agg(count("*").alias("orders_added"))
    )
    return (
        compute_account_totals(shop)
        .join(_select_row_ids(results, "customer_id"), "customer_id", "left")
        .join(new_order_counts, "customer_id", "left")
        .withColumns(
            {
                "is_new": col("seq").isNotNull(),
                "orders_added": count_or_zero("orders_added"),
            }
        )
        .filter(col("is_new") | (col("orders_added") > 0))
        .select(
            "email",
            "name",
            "is_new",
            "orders_added",
            "order_count",
            "billed_total",
            "paid_total",
        )
    )


def _select_row_ids(results: DataFrame, key_col: str) -> DataFrame:
    return results.select("seq", col("row_id").alias(key_col)).dropna()

"""Live tables: streaming aggregations whose updated rows are upserted into the store after each micro-batch.

Each job writes to the table of the same name. All aggregates are sums, minima or maxima, so they support
partial aggregation before the shuffle, keep one small state row per key, and do not depend on arrival order.
The `shop` passed to a job is a static snapshot: later changes to its tables do not reach the live table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.functions.money import line_total, total
from ordermill.functions.orders import is_open
from ordermill.functions.times import truncate_to_month
from ordermill.operators.keyed import (
    get_latest_per_key,
    deduplicate_requests,
    union_by_name,
)
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize
from ordermill.streaming.job import StreamJob, upsert_into

LIVE_REVENUE = "live_revenue"
LIVE_DEMAND = "live_demand"
LIVE_BACKLOG = "live_backlog"
STATUS_BOARD = "status_board"


def live_revenue(payments: DataFrame) -> StreamJob:
    """Build a job that aggregates revenue by payment month and method."""
    revenue_df = payments.groupBy(
        truncate_to_month("paid_at").alias("month"), "method"
    ).agg(count("*").alias("payment_count"), total("amount").alias("revenue"))
    return StreamJob(
        LIVE_REVENUE, revenue_df, upsert_into(LIVE_REVENUE, ["month", "method"])
    )


def live_demand(
    shop: Shop, order_requests: DataFrame, window_days: int = 7
) -> StreamJob:
    """Build a job that totals requests and units per known product name, in windows that slide daily at midnight."""
    product_names_df = shop.products.select(
        col("name").alias("product_name")
    ).distinct()
    window = F.window("requested_at", f"{window_days} days", "1 day")
    demand_df = (
        deduplicate_requests(order_requests.filter(col("quantity") > 0))
        .groupBy(window, "product_name")
        .agg(
            count("*").alias("request_count"), F.sum("quantity").alias("qty_requested")
        )
        .select(
            col("window.start").alias("window_start"),
            "product_name",
            "request_count",
            "qty_requested",
        )
    )
    return StreamJob(
        LIVE_DEMAND,
        demand_df,
        upsert_into(LIVE_DEMAND, ["window_start", "product_name"], product_names_df),
    )


def live_backlog(shop: Shop, lines: DataFrame, payments: DataFrame) -> StreamJob:
    """Build a job that tracks outstanding balances of open orders from the order line and payment streams."""
    entries_df = union_by_name(
        [
            lines.select("order_id", line_total().alias("billed")),
            payments.select("order_id", "amount"),
        ]
    )
    open_orders_df = materialize(shop.orders.filter(is_open()).select("order_id"))
    balances_df = (
        # Filter before aggregating to keep closed orders out of the state store.
        entries_df.join(open_orders_df, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(total("billed").alias("order_total"), total("amount").alias("paid_total"))
        .withColumn("balance_due", col("order_total") - col("paid_total"))
    )
    upsert = upsert_into(LIVE_BACKLOG, ["order_id"], keep=col("balance_due") > 0)
    return StreamJob(LIVE_BACKLOG, balances_df, upsert)


def status_board(shop: Shop, status_requests: DataFrame) -> StreamJob:
    """Build a job that tracks open orders, using each order's highest-`seq` request or else its stored status."""
    updates_df = status_requests.dropna(subset=["order_id", "new_status"]).select(
        "order_id",
        col("new_status").alias("status"),
        col("seq").alias("last_seq"),
        col("requested_at").alias("changed_at"),
    )
    initial_df = (
        shop.orders.filter(is_open()).select("order_id", "status").to(updates_df.schema)
    )
    upsert = upsert_into(
        STATUS_BOARD, ["order_id"], among=shop.orders.select("order_id"), keep=is_open()
    )
    return StreamJob(
        STATUS_BOARD,
        get_latest_per_key(updates_df, "order_id", "last_seq"),
        upsert,
        {STATUS_BOARD: initial_df},
    )

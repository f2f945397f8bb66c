"""Order totals, balances and the reports built on them.

Lines and payments are each aggregated per order before any join. This prevents join fan-out, reduces
a very large order to one row before the shuffle, and lets all join inputs share one partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, lit, pmod

from ordermill.functions.logic import count_or_zero, first_matching_label
from ordermill.functions.money import line_total, amount_or_zero, total
from ordermill.functions.orders import is_open, recency_key
from ordermill.operators.keyed import get_latest_per_key
from ordermill.shop import Shop


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Return `order_total` and `line_count` for every order that has lines."""
    return lines.groupBy("order_id").agg(
        total(line_total()).alias("order_total"), count("*").alias("line_count")
    )


def compute_paid_totals(payments: DataFrame) -> DataFrame:
    """Return `paid_total` and `payment_count` for every order that has payments."""
    return payments.groupBy("order_id").agg(
        total("amount").alias("paid_total"), count("*").alias("payment_count")
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `order_total` and `line_count` to `orders`, defaulting to 0 for orders without lines."""
    return _join_order_totals(orders, compute_order_totals(lines))


def with_balances(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the `with_totals` columns, `paid_total`, `payment_count` and `balance_due` (negative if overpaid)."""
    return _join_paid_totals(with_totals(orders, lines), compute_paid_totals(payments))


def _join_order_totals(orders: DataFrame, order_totals: DataFrame) -> DataFrame:
    return orders.join(order_totals, "order_id", "left").withColumns(
        {
            "order_total": amount_or_zero("order_total"),
            "line_count": count_or_zero("line_count"),
        }
    )


def _join_paid_totals(orders: DataFrame, paid_totals: DataFrame) -> DataFrame:
    return (
        orders.join(paid_totals, "order_id", "left")
        .withColumns(
            {
                "paid_total": amount_or_zero("paid_total"),
                "payment_count": count_or_zero("payment_count"),
            }
        )
        .withColumn("balance_due", col("order_total") - col("paid_total"))
    )


def open_orders(shop: Shop) -> DataFrame:
    """Return open orders that have lines, with customer name and order total, sorted by ascending id."""
    return (
        shop.orders.filter(is_open())
        .join(compute_order_totals(shop.lines), "order_id")
        .join(shop.customers, "customer_id")
        .select("order_id", "status", col("name").alias("customer"), "order_total")
        .orderBy("order_id")
    )


def order_summary(shop: Shop, limit: int | None = 5) -> DataFrame:
    """Return totals for the `limit` highest-id orders that have lines, or for all of them if `limit` is None."""
    is_candidate = (
        col("order_id") >= _top_ids_lower_bound(shop.lines, limit)
        if limit
        else lit(True)
    )
    summary = (
        shop.orders.filter(is_candidate)
        .join(compute_order_totals(shop.lines.filter(is_candidate)), "order_id")
        .join(shop.customers, "customer_id")
        .select("order_id", "status", "name", "order_total")
        .orderBy(desc("order_id"))
    )
    return summary if limit is None else summary.limit(limit)


def _top_ids_lower_bound(lines: DataFrame, top_n: int) -> str:
    """Return a lower bound for the `top_n` highest order ids in `lines` that excludes most other ids.

    The maxima of different hash buckets are distinct orders, so the `top_n`-th largest is a valid bound.
    Computing it shuffles one row per bucket and task, and the resulting literal can be pushed down to the scans.
    """
    bucket = pmod(F.hash("order_id"), lit(4 * top_n))
    bucket_maxima = lines.groupBy(bucket).agg(F.max("order_id").alias("order_id"))
    bound_row = bucket_maxima.orderBy(desc("order_id")).offset(top_n - 1).first()
    return bound_row.order_id if bound_row else ""


def open_order_backlog(shop: Shop, fill_unpaid: bool = False) -> DataFrame:
    """Return open orders whose total exceeds their payments, largest balance first.

    Orders without payments have a null `paid_total` and `balance_due`, so they sort first.
    With `fill_unpaid`, they show 0 paid and the full order total due instead.
    """
    paid_total = amount_or_zero("paid_total") if fill_unpaid else col("paid_total")
    return (
        shop.orders.filter(is_open())
        .join(compute_order_totals(shop.lines), "order_id")
        .join(compute_paid_totals(shop.payments), "order_id", "left")
        .filter(col("order_total") > amount_or_zero("paid_total"))
        .join(shop.customers, "customer_id")
        .select(
            "order_id",
            "name",
            "order_total",
            paid_total.alias("paid_total"),
            (col("order_total") - paid_total).alias("balance_due"),
        )
        .orderBy(desc_nulls_first("balance_due"), "order_id")
    )


def order_balances(shop: Shop) -> DataFrame:
    """Reconcile every order with its payments and classify it as unpaid, part paid, settled or overpaid."""
    return reconcile_balances(
        shop.orders,
        compute_order_totals(shop.lines),
        compute_paid_totals(shop.payments),
    )


def reconcile_balances(
    orders: DataFrame, order_totals: DataFrame, paid_totals: DataFrame
) -> DataFrame:
    """Build `order_balances` from precomputed `compute_order_totals` and `compute_paid_totals` results."""
    payment_state = first_matching_label(
        {
            "overpaid": col("balance_due") < 0,
            "settled": col("balance_due") == 0,
            "unpaid": col("payment_count") == 0,
        },
        otherwise="part_paid",
    )
    return (
        _join_paid_totals(_join_order_totals(orders, order_totals), paid_totals)
        .select(
            "order_id",
            "status",
            "order_total",
            "payment_count",
            "paid_total",
            "balance_due",
        )
        .withColumn("payment_state", payment_state)
    )


def latest_order_id(orders: DataFrame) -> Column:
    """Return the latest order's id as a scalar subquery, which is null if `orders` is empty."""
    return orders.orderBy(recency_key().desc()).limit(1).select("order_id").scalar()


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the id, date and status of each customer's latest order."""
    headers = orders.select("customer_id", "order_id", "order_date", "status")
    return get_latest_per_key(headers, "customer_id", recency_key())


def latest_order_per_customer(shop: Shop) -> DataFrame:
    """Return the email and latest order, regardless of status, for each customer who has orders."""
    return shop.customers.select("customer_id", "email").join(
        get_latest_orders(shop.orders), "customer_id"
    )

"""Accounts receivable reports: aging, statements, settlement and payment allocation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    col,
    count,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from ordermill.functions import times
from ordermill.functions.logic import count_or_zero
from ordermill.functions.money import (
    TOTAL_TYPE,
    line_total,
    amount_or_zero,
    to_cents,
    total,
)
from ordermill.functions.orders import is_billable
from ordermill.operators.calendar import fill_missing_periods
from ordermill.operators.keyed import join_aggregate, union_by_name
from ordermill.operators.running import with_running_metrics
from ordermill.reports.orders import (
    compute_order_totals,
    compute_paid_totals,
    with_balances,
    with_totals,
)
from ordermill.schema import CENT
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize


def receivables_aging(shop: Shop, as_of: datetime | None = None) -> DataFrame:
    """Return each customer's outstanding balance at `as_of`, bucketed by order age in calendar days.

    Only positive balances are included: an overpayment on one order does not offset another.
    """
    as_of_ts = times.timestamp_literal(as_of)
    orders = shop.orders.filter(is_billable() & (col("order_date") <= as_of_ts))
    payments = shop.payments.filter(col("paid_at") <= as_of_ts)
    age_days = datediff(as_of_ts, "order_date")

    def sum_balance_due(in_bucket: Column) -> Column:
        return total(when(in_bucket, col("balance_due")))

    return (
        with_balances(orders, shop.lines, payments)
        .filter(col("balance_due") > 0)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            sum_balance_due(age_days <= 30).alias("due_0_30"),
            sum_balance_due(age_days.between(31, 60)).alias("due_31_60"),
            sum_balance_due(age_days.between(61, 90)).alias("due_61_90"),
            sum_balance_due(age_days > 90).alias("due_over_90"),
            total("balance_due").alias("due_total"),
            F.max(age_days).alias("oldest_days"),
        )
    )


def customer_statement(shop: Shop) -> DataFrame:
    """Return each customer's orders and payments, numbered chronologically, with a running balance."""
    charges = with_totals(shop.orders, shop.lines).select(
        "customer_id",
        lit("order").alias("entry_type"),
        col("order_id").alias("entry_id"),
        col("order_date").alias("entry_at"),
        col("order_total").alias("amount"),
    )
    credits = shop.payments.join(shop.orders, "order_id").select(
        "customer_id",
        lit("payment").alias("entry_type"),
        col("payment_id").alias("entry_id"),
        col("paid_at").alias("entry_at"),
        (-col("amount")).cast(TOTAL_TYPE).alias("amount"),
    )
    return with_running_metrics(
        materialize(charges.unionByName(credits)),
        keys=["customer_id"],
        order=["entry_at", "entry_type", "entry_id"],
        number="entry_no",
        sums={"balance": col("amount")},
    ).select(
        "customer_id",
        "entry_no",
        "entry_type",
        "entry_id",
        "entry_at",
        "amount",
        "balance",
    )


def month_end_receivables(shop: Shop) -> DataFrame:
    """Return monthly bookings and collections, with the order count and amount outstanding at month end.

    An order's balance only changes in months in which it is placed or paid. Those deltas are aggregated
    per month and then summed cumulatively, which avoids exploding each order into a row for every month.
    """
    deltas = _monthly_debt_changes(shop).groupBy("month")
    monthly = deltas.agg(
        *[
            F.sum(c).alias(c)
            for c in ("booked", "collected", "owing_change", "owed_change")
        ]
    )
    cumulative_window = Window.orderBy("month")
    return fill_missing_periods(monthly, "month", times.months(1)).select(
        "month",
        amount_or_zero("booked").alias("booked"),
        amount_or_zero("collected").alias("collected"),
        count_or_zero(F.sum("owing_change").over(cumulative_window)).alias(
            "owing_orders"
        ),
        amount_or_zero(F.sum("owed_change").over(cumulative_window)).alias("owed"),
    )


def _monthly_debt_changes(shop: Shop) -> DataFrame:
    """Return balance deltas, with one row per billable order and month in which it was placed or paid."""
    bookings = with_totals(shop.orders.filter(is_billable()), shop.lines).select(
        "order_id",
        times.truncate_to_month("order_date").alias("month"),
        col("order_total").alias("booked"),
    )
    receipts = shop.payments.select(
        "order_id", times.truncate_to_month("paid_at").alias("month"), "amount"
    )
    order_window = Window.partitionBy("order_id")
    cumulative_window = order_window.orderBy("month")
    # Before the month the order was placed, nothing is booked, so the balance is null and `owed` is 0.
    balance = F.sum("booked").over(cumulative_window) - F.sum("collected").over(
        cumulative_window
    )
    owed = col("owed")
    previous_owed = amount_or_zero(lag("owed").over(cumulative_window))
    return (
        union_by_name([bookings, receipts])
        .groupBy("order_id", "month")
        .agg(F.sum("booked").alias("booked"), total("amount").alias("collected"))
        .withColumn("billable", count("booked").over(order_window) > 0)
        .withColumn("owed", greatest(balance, lit(0)))
        .withColumn("owed_change", owed - previous_owed)
        .withColumn(
            "owing_change", (owed > 0).cast("int") - (previous_owed > 0).cast("int")
        )
        .filter("billable")
    )


def compute_settlements(shop: Shop) -> DataFrame:
    """Return orders with a positive total, along with the payment that settled each one, if any.

    Adds `order_total`, `payment_id`, `settled_at` and `payments_needed` to the order columns.
    """
    totals = (
        compute_order_totals(shop.lines)
        .filter(col("order_total") > 0)
        .select("order_id", "order_total")
    )
    # The order total row has a null `paid_at`, so it sorts first and is forward-filled to the order's payments.
    entries = with_running_metrics(
        union_by_name(
            [
                totals,
                shop.payments.select("order_id", "payment_id", "paid_at", "amount"),
            ]
        ),
        keys=["order_id"],
        order=[asc_nulls_first("paid_at"), "payment_id"],
        sums={
            "paid": amount_or_zero("amount"),
            "payments_needed": col("payment_id").isNotNull().cast("int"),
        },
        previous={"due": col("order_total")},
    )
    payment = struct(
        "payments_needed", "payment_id", col("paid_at").alias("settled_at")
    )
    per_order = entries.groupBy("order_id").agg(
        F.max("order_total").alias("order_total"),
        F.min(when(col("paid") >= col("due"), payment)).alias("settling"),
    )
    settlements = per_order.filter(col("order_total").isNotNull()).select(
        "order_id", "order_total", "settling.*"
    )
    return shop.orders.join(settlements, "order_id")


def order_settlement(shop: Shop) -> DataFrame:
    """Return when each order was paid in full, and how many payments and calendar days it took."""
    return compute_settlements(shop).select(
        "order_id",
        "order_total",
        "payment_id",
        "settled_at",
        "payments_needed",
        datediff("settled_at", "order_date").alias("days_to_settle"),
    )


def allocate_payments(shop: Shop) -> DataFrame:
    """Allocate each order's payments to its lines pro rata by value, using the largest remainder method.

    Shares are rounded down and the leftover cents go to the lines with the largest remainders, so an
    order's allocations sum to exactly the amount paid. All arithmetic uses integer cents.
    """
    totals = compute_order_totals(shop.lines).filter(col("order_total") > 0)
    orders = totals.join(compute_paid_totals(shop.payments), "order_id").select(
        "order_id", "order_total", "paid_total"
    )
    lines = shop.lines.select(
        "order_item_id", "order_id", "product_id", line_total().alias("line_total")
    )
    divisor = to_cents(col("order_total"))
    dividend = to_cents(col("paid_total")) * to_cents(col("line_total"))
    ranked_lines = with_running_metrics(
        materialize(join_aggregate(lines, orders, "order_id", "inner")).withColumn(
            "remainder", dividend % divisor
        ),
        keys=["order_id"],
        order=[desc("remainder"), "order_item_id"],
        number="place",
        totals={"remainders": col("remainder")},
    )
    # An order's remainders sum to the divisor times the number of leftover cents.
    gets_extra_cent = col("place") * divisor <= col("remainders")
    allocated_cents = call_function("div", dividend, divisor) + gets_extra_cent.cast(
        "int"
    )
    return ranked_lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        col("line_total").cast(TOTAL_TYPE),
        (allocated_cents * CENT).cast(TOTAL_TYPE).alias("allocated"),
    )


def revenue_by_product(shop: Shop) -> DataFrame:
    """Return each product's `billed` value on orders with payments and its `revenue` from `allocate_payments`."""
    return (
        allocate_payments(shop)
        .groupBy("product_id")
        .agg(total("line_total").alias("billed"), total("allocated").alias("revenue"))
        .join(shop.products, "product_id")
        .select("product_id", "name", "billed", "revenue")
    )

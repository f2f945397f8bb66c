"""Materialized order balances and monthly revenue, updated incrementally as payments arrive."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit

from ordermill.functions.logic import count_or_zero
from ordermill.functions.money import amount_or_zero, total
from ordermill.functions.times import timestamp_literal, truncate_to_month, months, utc
from ordermill.reports.orders import compute_paid_totals, with_balances
from ordermill.schema import LINES, ORDERS, PAYMENTS, Table
from ordermill.shop import Change, Shop
from ordermill.sources.store import Rewrite, Store, Version
from ordermill.workflows.payments import RECORD_PAYMENTS

ORDER_BALANCES = "order_balances"
MONTHLY_REVENUE = "monthly_revenue"


def save_summary(store: Store, name: str) -> Version:
    """Compute the ORDER_BALANCES or MONTHLY_REVENUE summary from scratch and save it to the store."""
    return store.advance(
        lambda version: version.commit({name: _SUMMARIES[name].compute(version.shop)})
    )


def record_and_refresh(store: Store, payment_requests: DataFrame) -> Version:
    """Record a batch of payments and merge them into any saved summaries, as one version.

    The merge does not scan order lines or existing payments, and writes only the summary rows that
    change. A summary made stale by other writes is fully recomputed instead.
    Previously processed requests are skipped, so replaying a batch is a no-op.
    """

    def apply_batch(version: Version) -> Version:
        changes = RECORD_PAYMENTS.changes(version, payment_requests)
        if not changes:
            return version
        summary_changes = {
            name: (
                summary.merge(version.read(name), changes[PAYMENTS.name].added)
                if version.is_current(name, summary.sources)
                else summary.compute(version.shop.after(changes))
            )
            for name, summary in _SUMMARIES.items()
            if name in version.tables
        }
        return version.commit(changes | summary_changes)

    return store.advance(apply_batch)


def record_payments_by_month(store: Store, payment_requests: DataFrame) -> Version:
    """Process a backlog of requests with `record_and_refresh` in monthly batches, oldest first."""
    requested_at = col("requested_at")
    for (first_day,) in sorted(
        payment_requests.select(date_format(requested_at, "yyyy-MM-01"))
        .distinct()
        .collect()
    ):
        # Filter on literal bounds so predicate pushdown can skip the other months.
        start = timestamp_literal(utc(first_day))
        record_and_refresh(
            store,
            payment_requests.filter(
                (requested_at >= start) & (requested_at < start + months(1))
            ),
        )
    return store.latest()


def revenue_restatement(before: Version, after: Version) -> DataFrame:
    """Compare the saved monthly revenue between two versions."""
    previous_revenue = before.read(MONTHLY_REVENUE).toDF(
        "month", "count_before", "revenue_before"
    )
    return (
        after.read(MONTHLY_REVENUE)
        .join(previous_revenue, "month", "left")
        .select(
            "month",
            amount_or_zero("revenue_before").alias("revenue_before"),
            (col("payment_count") - count_or_zero("count_before")).alias(
                "added_payments"
            ),
            (col("revenue") - amount_or_zero("revenue_before")).alias("added_amount"),
            col("revenue").alias("revenue_after"),
        )
    )


def _compute_balances(shop: Shop) -> Rewrite:
    """Compute every order's balance. `new_payments` starts at 0 and counts payments merged in later."""
    balances = with_balances(shop.orders, shop.lines, shop.payments)
    new_payment_count = lit(0).cast("bigint").alias("new_payments")
    return Rewrite(
        balances.select(
            "order_id", "order_total", "paid_total", "balance_due", new_payment_count
        )
    )


def _merge_balances(existing: DataFrame, payments: DataFrame) -> Change:
    increments = compute_paid_totals(payments).withColumnRenamed("paid_total", "amount")
    merged = existing.join(increments, "order_id").withColumns(
        {
            "paid_total": col("paid_total") + col("amount"),
            "balance_due": col("balance_due") - col("amount"),
            "new_payments": col("new_payments") + col("payment_count"),
        }
    )
    return Change(
        added=merged.select(existing.columns), removed=increments.select("order_id")
    )


def _aggregate_payments_by_month(payments: DataFrame) -> DataFrame:
    return payments.groupBy(truncate_to_month("paid_at").alias("month")).agg(
        count("*").alias("payment_count"), total("amount").alias("revenue")
    )


def _compute_revenue(shop: Shop) -> Rewrite:
    return Rewrite(_aggregate_payments_by_month(shop.payments), by_month="month")


def _merge_revenue(existing: DataFrame, payments: DataFrame) -> Change:
    increments = _aggregate_payments_by_month(payments)
    merged = (
        increments.unionByName(existing.join(increments, "month", "left_semi"))
        .groupBy("month")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("revenue").alias("revenue"),
        )
    )
    return Change(added=merged, removed=increments.select("month"))


class _Summary(NamedTuple):
    sources: tuple[Table, ...]
    compute: Callable[[Shop], Rewrite]
    merge: Callable[[DataFrame, DataFrame], Change]


_SUMMARIES = {
    ORDER_BALANCES: _Summary(
        (ORDERS, LINES, PAYMENTS), _compute_balances, _merge_balances
    ),
    MONTHLY_REVENUE: _Summary((PAYMENTS,), _compute_revenue, _merge_revenue),
}

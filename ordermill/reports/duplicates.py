"""Reports that detect likely duplicate orders and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from ordermill.functions import times
from ordermill.functions.money import line_total, total
from ordermill.functions.text import folded
from ordermill.operators.running import with_running_metrics
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize


def duplicate_payments(shop: Shop, within_minutes: int = 10) -> DataFrame:
    """Return payments made within `within_minutes` of the previous one with the same order, amount and method.

    `original_id` is the first payment in each run of duplicates.
    """
    dedup_keys = ["order_id", "amount", "method"]
    sort_keys = ["paid_at", "payment_id"]
    payments = shop.payments.withColumn("method", folded("method"))
    lagged = with_running_metrics(
        payments, dedup_keys, sort_keys, previous={"last_paid_at": col("paid_at")}
    )
    is_duplicate = (
        times.micros_between("last_paid_at", "paid_at")
        <= within_minutes * times.MICROS_PER_MINUTE
    )
    run_start_id = when(is_duplicate, None).otherwise(col("payment_id"))
    return (
        with_running_metrics(
            lagged, dedup_keys, sort_keys, previous={"original_id": run_start_id}
        )
        .filter(is_duplicate)
        .select("payment_id", "order_id", "amount", "paid_at", "original_id")
    )


def duplicate_orders(shop: Shop, within_minutes: int = 10) -> DataFrame:
    """Return orders placed within `within_minutes` of a matching order from the same customer.

    Orders match when their lines have the same products, quantities and custom text.
    """
    fingerprints = shop.lines.groupBy("order_id").agg(
        _contents_fingerprint().alias("contents"),
        total(line_total()).alias("order_total"),
    )
    return (
        with_running_metrics(
            materialize(
                shop.orders.select("order_id", "customer_id", "order_date").join(
                    fingerprints, "order_id"
                )
            ),
            keys=["customer_id", "contents"],
            order=["order_date", "order_id"],
            previous={
                "previous_id": col("order_id"),
                "previous_date": col("order_date"),
            },
        )
        .filter(
            times.micros_between("previous_date", "order_date")
            <= within_minutes * times.MICROS_PER_MINUTE
        )
        .select("order_id", "customer_id", "order_date", "previous_id", "order_total")
    )


def _contents_fingerprint() -> Column:
    """Return an aggregate that fingerprints an order as two sums of independent 64-bit line hashes.

    A sum is independent of line order but still reflects repeated lines. It also has a fixed size, so
    orders of any length can be compared without collecting their lines.
    """
    hash_cols = ["product_id", "quantity", col("custom_text").isNull(), "custom_text"]
    return struct(
        [
            F.sum(xxhash64(lit(seed), *hash_cols).cast("decimal(20,0)"))
            for seed in (1, 2)
        ]
    )

"""Match the order and payment streams to find orders with no on-time payment.

A stream-stream join would keep every payment for an order in a single task's state. Instead, time is
bucketed into slots of the same length as the payment window. A window then spans the end of one slot
and the start of the next, so the state only needs the first and last payment per order and slot:
the window contains a payment if and only if it contains one of those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    pmod,
    unix_micros,
)

from ordermill.functions import times
from ordermill.functions.orders import is_billable
from ordermill.operators.keyed import union_by_name
from ordermill.shop import Change
from ordermill.sources.store import Changes, Version
from ordermill.streaming.job import StreamJob

REMINDERS = "reminders"


def live_reminders(
    orders: DataFrame, payments: DataFrame, early_hours: int = 24, due_hours: int = 168
) -> StreamJob:
    """Build a job that tracks billable orders with no payment in their payment window.

    The window runs from `early_hours` before the order date through `due_hours` after it. An order is
    listed with its `due_at` time as soon as it arrives, and removed once a payment in the window arrives.
    """

    def get_slot_start(timestamp: Column) -> Column:
        micros = unix_micros(timestamp)
        return micros - pmod(
            micros, lit((early_hours + due_hours) * times.MICROS_PER_HOUR)
        )

    window_start = col("order_date") - times.hours_interval(early_hours)
    order_slots_df = (
        orders.filter(is_billable())
        .select("order_id", "customer_id", "order_date")
        .withColumn("due_at", col("order_date") + times.hours_interval(due_hours))
        .withColumn(
            "slot",
            explode(array(get_slot_start(window_start), get_slot_start(col("due_at")))),
        )
    )
    payment_slots_df = payments.select(
        "order_id", "paid_at", get_slot_start(col("paid_at")).alias("slot")
    )
    slots_df = (
        union_by_name([order_slots_df, payment_slots_df])
        .groupBy("order_id", "slot")
        .agg(
            *[
                F.max(column).alias(column)
                for column in ("customer_id", "order_date", "due_at")
            ],
            array(F.min("paid_at"), F.max("paid_at")).alias("paid_at"),
        )
        .filter(col("order_date").isNotNull())
        .withColumn(
            "timely",
            exists(
                "paid_at", lambda paid_at: paid_at.between(window_start, col("due_at"))
            ),
        )
    )
    return StreamJob(REMINDERS, slots_df, _merge_reminders)


def _merge_reminders(_: Version, updated_slots_df: DataFrame) -> Changes:
    # A new order updates both of its slots. A single updated slot with no on-time payment can be ignored.
    payment_status_df = (
        updated_slots_df.groupBy("order_id", "customer_id", "order_date", "due_at")
        .agg((count_if("timely") > 0).alias("paid"), count("*").alias("slots"))
        .filter(col("paid") | (col("slots") == 2))
    )
    unpaid_df = payment_status_df.filter(~col("paid")).drop("paid", "slots")
    return {
        REMINDERS: Change(added=unpaid_df, removed=payment_status_df.select("order_id"))
    }

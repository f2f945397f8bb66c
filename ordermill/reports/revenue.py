"""Cash-basis revenue reports: each payment is recognized on its payment date, regardless of order status."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    date_format,
    explode,
    from_utc_timestamp,
    inline,
    lag,
    lit,
    struct,
    substring_index,
    to_date,
    trunc,
    when,
)

from ordermill.functions import times
from ordermill.functions.logic import count_or_zero
from ordermill.functions.money import amount_or_zero, total
from ordermill.functions.text import folded
from ordermill.operators.calendar import fill_missing_periods
from ordermill.operators.keyed import union_by_name
from ordermill.shop import Shop

# 52 weeks, so year-over-year comparisons use the same weekday.
YOY_OFFSET_DAYS = 364


class TrailingPeriod(NamedTuple):
    """A lookback period measured from a reference timestamp."""

    length: int
    unit: Literal["days", "months"]

    def start(self, as_of_ts: Column) -> Column:
        return as_of_ts - {"days": times.days, "months": times.months}[self.unit](
            self.length
        )


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate `revenue` by `month`, omitting months with no payments."""
    return payments.groupBy(times.truncate_to_month("paid_at").alias("month")).agg(
        total("amount").alias("revenue")
    )


def compute_daily_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate `revenue` by `day` from the first payment to the last, filling missing days with 0."""
    daily = payments.groupBy(to_date("paid_at").alias("day")).agg(
        F.sum("amount").alias("revenue")
    )
    return fill_missing_periods(daily, "day", times.days(1)).withColumn(
        "revenue", amount_or_zero("revenue")
    )


def revenue_by_month(
    shop: Shop, months: int = 6, as_of: datetime | None = None
) -> DataFrame:
    """Return monthly revenue starting `months` months before `as_of`, oldest first.

    `as_of` overrides the current time but is not an upper bound: post-dated payments are included.
    """
    start_ts = TrailingPeriod(months, "months").start(times.timestamp_literal(as_of))
    return monthly_revenue(shop.payments.filter(col("paid_at") >= start_ts)).orderBy(
        "month"
    )


def daily_revenue_trend(shop: Shop) -> DataFrame:
    """Return daily revenue with rolling 7- and 28-day totals, month-to-date, and revenue 52 weeks earlier."""
    daily_window = Window.orderBy("day")
    month_to_date_window = Window.partitionBy(trunc("day", "month")).orderBy("day")
    return compute_daily_revenue(shop.payments).select(
        "day",
        "revenue",
        F.sum("revenue").over(daily_window.rowsBetween(-6, 0)).alias("trailing_7"),
        F.sum("revenue").over(daily_window.rowsBetween(-27, 0)).alias("trailing_28"),
        F.sum("revenue").over(month_to_date_window).alias("month_to_date"),
        lag("revenue", YOY_OFFSET_DAYS).over(daily_window).alias("revenue_year_ago"),
    )


def revenue_rollup(shop: Shop, time_zone: str = "UTC") -> DataFrame:
    """Roll up revenue, payment count and distinct order count by payment method and month in `time_zone`.

    Subtotal rows use a year or 'all' as the period and 'ALL' as the method; actual methods are lowercase.
    """
    local_time = from_utc_timestamp("paid_at", time_zone)
    per_order = shop.payments.groupBy(
        "order_id",
        date_format(local_time, "yyyy-MM").alias("month"),
        folded("method").alias("method"),
    ).agg(count("*").alias("payment_count"), F.sum("amount").alias("revenue"))
    # Each row explodes into six (period, method) groups. Repartitioning by order_id first lets the distinct
    # counts avoid shuffling the exploded rows, which grouping sets would require.
    exploded = (
        per_order.repartition("order_id")
        .withColumn(
            "period",
            explode(array("month", substring_index("month", "-", 1), lit("all"))),
        )
        .withColumn("method", explode(array("method", lit("ALL"))))
    )
    payment_count = F.sum("payment_count").alias("payment_count")
    revenue = total("revenue").alias("revenue")
    return (
        exploded.groupBy("order_id", "period", "method")
        .agg(payment_count, revenue)
        .groupBy("period", "method")
        .agg(payment_count, count("*").alias("order_count"), revenue)
    )


def trailing_period_totals(
    shop: Shop, periods: Sequence[TrailingPeriod], as_of: datetime | None = None
) -> DataFrame:
    """Compute revenue, order count and units sold since the start of each period, scanning each table once."""
    if not periods:
        raise ValueError("Give at least one period")
    as_of_ts = times.timestamp_literal(as_of)
    period_starts = {period: period.start(as_of_ts) for period in periods}
    earliest_start = array_min(array(*period_starts.values()))
    units_per_order = shop.lines.groupBy("order_id").agg(
        F.sum("quantity").alias("units")
    )
    orders = shop.orders.filter(col("order_date") >= earliest_start).join(
        units_per_order, "order_id", "left"
    )
    payments = shop.payments.filter(col("paid_at") >= earliest_start)
    events = union_by_name(
        [orders.select("order_date", "units"), payments.select("paid_at", "amount")]
    )

    def aggregate_period(period: TrailingPeriod, start: Column) -> Column:
        ordered_in_period = col("order_date") >= start
        return struct(
            lit(period.unit).alias("period_unit"),
            lit(period.length).alias("period_length"),
            start.alias("starts_at"),
            total(when(col("paid_at") >= start, col("amount"))).alias("revenue"),
            count_if(ordered_in_period).alias("order_count"),
            count_or_zero(F.sum(when(ordered_in_period, col("units")))).alias(
                "qty_sold"
            ),
        )

    period_totals = array(
        [aggregate_period(period, start) for period, start in period_starts.items()]
    )
    return events.agg(period_totals.alias("periods")).select(inline("periods"))

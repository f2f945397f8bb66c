"""Query wrappers for the streaming jobs. Each replays its input in micro-batches and returns the output table."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.presets import create_empty_store, create_seeded_store
from ordermill.schema import (
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    LINES,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENT_REQUESTS,
    PAYMENTS,
    PRODUCTS,
    STATUS_REQUESTS,
)
from ordermill.sources.tables import read_shop
from ordermill.streaming import boards, writes
from ordermill.streaming.files import replay_as_stream
from ordermill.streaming.job import StreamJob
from ordermill.streaming.reminders import live_reminders
from ordermill.streaming.visits import live_sessions
from ordermill.workflows.arrivals import customers_with_seqs


def stream_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by month and method from the payment stream."""
    return _run_and_read_table(
        spark, boards.live_revenue(replay_as_stream(spark, data_dir, PAYMENTS))
    )


def stream_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units requested per product and sliding 7-day window from the order request stream."""
    requests = replay_as_stream(spark, data_dir, ORDER_REQUESTS)
    return _run_and_read_table(
        spark, boards.live_demand(read_shop(spark, data_dir), requests)
    )


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outstanding balances of open orders from the order line and payment streams."""
    lines = replay_as_stream(spark, data_dir, LINES)
    payments = replay_as_stream(spark, data_dir, PAYMENTS)
    return _run_and_read_table(
        spark, boards.live_backlog(read_shop(spark, data_dir), lines, payments)
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest status of open orders from the status request stream."""
    requests = replay_as_stream(spark, data_dir, STATUS_REQUESTS)
    return _run_and_read_table(
        spark, boards.status_board(read_shop(spark, data_dir), requests)
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order request stream by email."""
    return _run_and_read_table(
        spark, live_sessions(replay_as_stream(spark, data_dir, ORDER_REQUESTS))
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no payment within a week, using the order and payment streams."""
    orders = replay_as_stream(spark, data_dir, ORDERS)
    payments = replay_as_stream(spark, data_dir, PAYMENTS)
    return _run_and_read_table(spark, live_reminders(orders, payments))


def stream_record_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the payment request stream and return the recorded payments."""
    job = writes.payment_stream(replay_as_stream(spark, data_dir, PAYMENT_REQUESTS))
    version = job.catch_up(
        create_seeded_store(spark, data_dir, job.name, [CUSTOMERS, ORDERS])
    )
    return writes.get_streamed_payments(version).select("seq", *PAYMENTS.columns)


def stream_place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order request stream and return the new orders with their lines."""
    job = writes.order_stream(replay_as_stream(spark, data_dir, ORDER_REQUESTS))
    version = job.catch_up(
        create_seeded_store(spark, data_dir, job.name, [CUSTOMERS, PRODUCTS])
    )
    return writes.get_streamed_orders(version).select(
        "seq",
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "product_id",
        "quantity",
        "unit_price",
    )


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the customer request stream and return the updated customer table."""
    job = writes.customer_stream(replay_as_stream(spark, data_dir, CUSTOMER_REQUESTS))
    version = job.catch_up(create_seeded_store(spark, data_dir, job.name, [CUSTOMERS]))
    return customers_with_seqs(version).select(
        "email", "customer_id", "name", "phone", "created_at", "last_seq"
    )


def _run_and_read_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    return job.catch_up(create_empty_store(spark, job.name)).read(job.name)

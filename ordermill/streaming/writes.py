"""Streaming jobs that apply requests to the shop tables exactly once.

Requests are deduplicated by `seq`, with every `seq` retained in the streaming state. Each micro-batch is
then validated like a batch write, against the store's latest version. Accepted rows are written to the
shop tables and rejected rows to `<job>_rejected`, in the same commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.operators.keyed import deduplicate_requests
from ordermill.operators.writes import WriteResult
from ordermill.shop import Change, Shop
from ordermill.sources.store import Changes, Version
from ordermill.streaming.job import StreamJob
from ordermill.workflows.arrivals import merge_customers
from ordermill.workflows.orders import PLACE_ORDERS, place_orders
from ordermill.workflows.payments import pay_by_kind

PAYMENT_STREAM = "payment_stream"
ORDER_STREAM = "order_stream"
CUSTOMER_STREAM = "customer_stream"


def payment_stream(requests: DataFrame) -> StreamJob:
    """Build a job that records incoming payments by order ID or email."""
    return _build_append_job(
        PAYMENT_STREAM, deduplicate_requests(requests), pay_by_kind
    )


def get_streamed_payments(version: Version) -> DataFrame:
    """Return the payments written by `payment_stream`, each with its request's `seq`."""
    return _read_written_ids(version, PAYMENT_STREAM, "payment_id").join(
        version.shop.payments, "payment_id"
    )


def order_stream(requests: DataFrame) -> StreamJob:
    """Build a job that places incoming orders, each with a newly generated ID and its order line."""
    return _build_append_job(
        ORDER_STREAM, PLACE_ORDERS.requests_in(requests.drop("order_id")), place_orders
    )


def get_streamed_orders(version: Version) -> DataFrame:
    """Return the orders written by `order_stream`, each with its order line and its request's `seq`."""
    order_ids_df = _read_written_ids(version, ORDER_STREAM, "order_id")
    return order_ids_df.join(version.shop.orders, "order_id").join(
        version.shop.lines, "order_id"
    )


def customer_stream(requests: DataFrame) -> StreamJob:
    """Build a job that upserts customers by email, as if the requests were applied in `seq` order."""

    def build_changes(version: Version, batch_df: DataFrame) -> Changes:
        result = merge_customers(version, batch_df)
        return {
            **result.changes,
            f"{CUSTOMER_STREAM}_rejected": Change(added=result.rejected),
        }

    return StreamJob(CUSTOMER_STREAM, deduplicate_requests(requests), build_changes)


def _build_append_job(
    name: str,
    requests: DataFrame,
    process_batch: Callable[[Shop, DataFrame], WriteResult],
) -> StreamJob:
    def build_changes(version: Version, batch_df: DataFrame) -> Changes:
        result = process_batch(version.shop, batch_df)
        return {
            **result.changes,
            f"{name}_results": Change(added=result.returned),
            f"{name}_rejected": Change(added=result.rejected),
        }

    return StreamJob(name, requests, build_changes)


def _read_written_ids(version: Version, job_name: str, id_column: str) -> DataFrame:
    return version.read(f"{job_name}_results").select("seq", id_column)

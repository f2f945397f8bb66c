"""Process a batch of feeds through the order lifecycle, from customer sign-up to payment."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ordermill.functions.times import format_path_timestamp
from ordermill.plans.reporting import run_sales_reports
from ordermill.plans.stages import run_stages
from ordermill.reports.orders import with_balances
from ordermill.schema import Table
from ordermill.sources.store import Store, Version
from ordermill.workflows.customers import UPSERT_CUSTOMERS
from ordermill.workflows.orders import PLACE_ORDERS, SET_ORDER_STATUS
from ordermill.workflows.payments import RECORD_PAYMENTS

STAGES = (UPSERT_CUSTOMERS, PLACE_ORDERS, SET_ORDER_STATUS, RECORD_PAYMENTS)


def run_lifecycle(
    store: Store, read_feed: Callable[[Table], DataFrame], output: str, as_of: datetime
) -> Version:
    """Upsert customers, place orders, set statuses and record payments as one version, then write the sales reports.

    Each stage sees the changes from earlier stages, so a new customer can order and pay in the same run.
    `as_of` identifies the run: the same timestamp resumes it, and a later one applies any records
    added to the feeds since.
    """
    stages = [
        partial(workflow.changes, feed=read_feed(workflow.feed)) for workflow in STAGES
    ]
    version = run_stages(store, f"lifecycle-{format_path_timestamp(as_of)}", stages)
    run_sales_reports(store.spark, version.shop, output, as_of)
    return version


def get_placed_orders(version: Version) -> DataFrame:
    """Return the orders created from requests, with their customer name, status and balance in `version`."""
    shop = version.shop
    placed_orders = (
        PLACE_ORDERS.results(version)
        .select("seq", "order_id")
        .join(shop.orders, "order_id")
    )
    return (
        with_balances(placed_orders, shop.lines, shop.payments)
        .join(shop.customers, "customer_id")
        .select(
            "seq",
            "order_id",
            "name",
            "status",
            "order_total",
            "paid_total",
            "balance_due",
        )
    )

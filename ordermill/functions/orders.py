"""Shared predicates and sort keys for order headers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

from ordermill.schema import CANCELLED, OPEN_STATUSES


def is_open() -> Column:
    """Check whether an order has an open status. The match is case- and whitespace-sensitive."""
    return col("status").isin(*OPEN_STATUSES)


def is_billable() -> Column:
    """Check whether an order is billable, meaning it is not cancelled."""
    return col("status") != CANCELLED


def recency_key() -> Column:
    """Return a sort key that is greater for newer orders, with `order_id` as the tiebreaker."""
    return struct("order_date", "order_id")

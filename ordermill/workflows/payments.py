"""Workflows that record payments. Overpayments, payments on cancelled orders and backdating are all allowed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordermill.functions.ids import generate_uuid
from ordermill.functions.logic import first_matching_label
from ordermill.functions.parsing import parse_money
from ordermill.operators.keyed import (
    join_aggregate,
    filter_by_batch_keys,
    union_by_name,
)
from ordermill.operators.writes import WriteResult, filter_accepted, rejected
from ordermill.schema import CENT, DEFAULT_METHOD, PAYMENT_REQUESTS, PAYMENTS
from ordermill.shop import Change, Shop
from ordermill.sources.scratch import materialize
from ordermill.workflows.lookups import with_latest_order
from ordermill.workflows.workflow import Workflow, build_outcomes


def record_payments(shop: Shop, requests: DataFrame) -> WriteResult:
    """Record full or partial payments on the orders that the requests reference by id."""
    error_conditions = {
        "bad_amount": _has_invalid_amount(),
        "unknown_order": col("target_id").isNull(),
    }
    return _create_payments(
        requests, _with_target_order(shop, requests), error_conditions
    )


def pay_latest_order(shop: Shop, requests: DataFrame) -> WriteResult:
    """Record payments on the latest order for each request's email, regardless of its status or balance."""
    error_conditions = {
        "unknown_customer": col("customer_id").isNull(),
        "no_order": col("target_id").isNull(),
        "bad_amount": _has_invalid_amount(),
    }
    return _create_payments(
        requests, with_latest_order(shop, requests), error_conditions
    )


def pay_by_kind(shop: Shop, requests: DataFrame) -> WriteResult:
    """Record a mixed batch of payments: kind 'order' resolves the order by id, and kind 'latest' by email."""
    is_by_id = col("kind").eqNullSafe("order")
    is_by_email = col("kind").eqNullSafe("latest")
    resolved = union_by_name(
        [
            with_latest_order(shop, requests.filter(is_by_email)),
            _with_target_order(shop, requests.filter(~is_by_email)),
        ]
    )
    error_conditions = {
        "unknown_kind": ~is_by_id & ~is_by_email,
        "unknown_order": col("target_id").isNull(),
        "bad_amount": _has_invalid_amount(),
    }
    return _create_payments(requests, resolved, error_conditions)


def _with_target_order(shop: Shop, requests: DataFrame) -> DataFrame:
    """Add `target_id`: the request's `order_id` if that order exists, otherwise null."""
    matched_orders = filter_by_batch_keys(shop.orders, requests, "order_id").select(
        "order_id"
    )
    return join_aggregate(
        requests, matched_orders.withColumn("target_id", col("order_id")), "order_id"
    )


def _has_invalid_amount() -> Column:
    """Return whether the `amount` string is null, unparseable, too large or below one cent after rounding."""
    return coalesce(parse_money(col("amount")) < CENT, lit(True))


def _create_payments(
    requests: DataFrame, resolved: DataFrame, error_conditions: Mapping[str, Column]
) -> WriteResult:
    """Create a payment on order `target_id` for each `resolved` request that matches none of `error_conditions`."""
    error = first_matching_label(error_conditions).alias("fault")
    validated = materialize(resolved.select(*requests.columns, "target_id", error))
    payments = validated.withColumns(
        {
            "payment_id": generate_uuid("seq"),
            "order_id": col("target_id"),
            "amount": parse_money(col("amount")),
            "method": coalesce("method", lit(DEFAULT_METHOD)),
            "paid_at": coalesce("paid_at", "requested_at"),
        }
    )
    return WriteResult(
        {
            PAYMENTS.name: Change(
                added=filter_accepted(payments).select(PAYMENTS.columns)
            )
        },
        build_outcomes(payments, "recorded", PAYMENTS.columns),
        rejected(validated, requests.columns),
    )


RECORD_PAYMENTS = Workflow(
    "record_payments", PAYMENT_REQUESTS, record_payments, {"kind": "order"}
)
PAY_LATEST_ORDER = Workflow(
    "pay_latest_order", PAYMENT_REQUESTS, pay_latest_order, {"kind": "latest"}
)

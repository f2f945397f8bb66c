"""Workflows that place orders, add lines, update statuses and delete orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordermill.functions.ids import generate_uuid
from ordermill.functions.json_text import is_valid_json
from ordermill.functions.logic import first_matching_label
from ordermill.functions.money import TOTAL_TYPE, line_total
from ordermill.functions.orders import recency_key
from ordermill.operators import writes
from ordermill.operators.claims import with_key_errors
from ordermill.operators.constraints import value_constraint_error
from ordermill.operators.keyed import union_by_name
from ordermill.operators.writes import WriteResult, filter_accepted, rejected
from ordermill.schema import (
    DELETE_REQUESTS,
    IN_PRODUCTION,
    LINES,
    ORDER_REQUESTS,
    ORDERS,
    PAYMENTS,
    PENDING,
    STATUS_REQUESTS,
)
from ordermill.shop import Change, Shop
from ordermill.sources.scratch import materialize
from ordermill.workflows.lookups import (
    get_current_prices,
    with_customer_id,
    with_latest_order,
    with_product_id_and_price,
)
from ordermill.workflows.targets import get_delete_targets
from ordermill.workflows.workflow import Workflow, build_outcomes


def place_orders(shop: Shop, requests: DataFrame) -> WriteResult:
    """Create a pending order with one line at list price for each request, resolved by email and product name.

    Header and line are validated together, so an invalid quantity never creates an empty order. A request may
    supply its own `order_id`; if that is null, or the column is absent, a new id is generated.
    """
    resolved = with_product_id_and_price(shop, with_customer_id(shop, requests))
    error = first_matching_label(
        {"unknown_customer": col("customer_id").isNull(), **_line_error_conditions()}
    )
    validated = materialize(resolved.withColumn("fault", error))
    order_id = generate_uuid("seq")
    if "order_id" in requests.columns:
        validated = with_key_errors(
            shop, ORDERS, validated, unique=["order_id"], links=[]
        )
        validated = validated.replace("primary_key", "duplicate_order", "fault")
        order_id = coalesce("order_id", order_id)
    order_rows = validated.withColumns(
        {
            "order_id": order_id,
            "order_date": col("requested_at"),
            "status": lit(PENDING),
            "notes": lit(None).cast("string"),
            "order_item_id": generate_uuid("seq"),
        }
    )
    changes = {
        table.name: Change(added=filter_accepted(order_rows).select(table.columns))
        for table in (ORDERS, LINES)
    }
    output_columns = [
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
    ]
    return WriteResult(
        changes,
        build_outcomes(order_rows, "placed", output_columns),
        rejected(validated, requests.columns),
    )


def add_items_to_latest_order(shop: Shop, requests: DataFrame) -> WriteResult:
    """Add lines at list price to the latest order for each request's email, one per product matching the name."""
    resolved = with_product_id_and_price(shop, with_latest_order(shop, requests))
    error = first_matching_label(
        {
            "unknown_customer": col("customer_id").isNull(),
            "no_order": col("target_id").isNull(),
            **_line_error_conditions(),
        }
    )
    validated = materialize(
        resolved.select(*requests.columns, "target_id", error.alias("fault"))
    )
    lines = (
        filter_accepted(validated)
        .join(get_current_prices(shop), "product_name")
        .withColumns(
            {
                "order_item_id": generate_uuid("seq", "product_id"),
                "order_id": col("target_id"),
            }
        )
    )
    output_columns = [
        column for column in LINES.columns if column not in ("product_id", "specs")
    ]
    return WriteResult(
        {LINES.name: Change(added=lines.select(LINES.columns))},
        lines.select("seq", "product_id", *output_columns),
        rejected(validated, requests.columns),
    )


def _line_error_conditions() -> dict[str, Column]:
    return {
        "unknown_product": col("product_id").isNull(),
        "bad_quantity": value_constraint_error(LINES.pick("quantity")).isNotNull(),
        "bad_specs": col("specs").isNotNull() & ~is_valid_json(col("specs")),
    }


def set_order_status(shop: Shop, requests: DataFrame) -> WriteResult:
    """Update each order to its latest requested status. Any status string and any transition is allowed."""
    result = writes.update(
        shop,
        ORDERS,
        requests.withColumn("status", col("new_status")),
        ["status"],
        prepared=True,
    )
    return WriteResult(result.changes, result.returned, result.rejected.drop("status"))


def start_latest_order(shop: Shop) -> WriteResult:
    """Set the shop's latest order to `IN_PRODUCTION`, regardless of its current status, and return it."""
    latest_order_shop = shop.replacing(
        {ORDERS: shop.orders.orderBy(recency_key().desc()).limit(1)}
    )
    result = writes.update_where(
        latest_order_shop, ORDERS, lit(True), {"status": lit(IN_PRODUCTION)}
    )
    updated_order = result.returned.select(
        *ORDERS.columns, col("previous.status").alias("previous_status")
    )
    return WriteResult(result.changes, updated_order, result.rejected)


def delete_orders(shop: Shop, requests: DataFrame) -> WriteResult:
    """Delete orders by id, cascading to lines and payments. Returns every deleted row and its monetary value."""
    result = writes.delete(shop, ORDERS, get_delete_targets(requests, "order_id"))
    deleted_by_table = shop.narrowed_to(result.returned)
    deleted_rows = union_by_name(
        deleted_by_table[table].select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "order_id",
            value.cast(TOTAL_TYPE).alias("value"),
        )
        for table, value in (
            (ORDERS, lit(None)),
            (LINES, line_total()),
            (PAYMENTS, col("amount")),
        )
    )
    return WriteResult(result.changes, deleted_rows, result.rejected)


PLACE_ORDERS = Workflow("place_orders", ORDER_REQUESTS, place_orders, {"kind": "new"})
ADD_ITEMS_TO_LATEST_ORDER = Workflow(
    "add_items_to_latest_order",
    ORDER_REQUESTS,
    add_items_to_latest_order,
    {"kind": "append"},
)
SET_ORDER_STATUS = Workflow(
    "set_order_status", STATUS_REQUESTS, set_order_status, last_wins_per="order_id"
)
DELETE_ORDERS = Workflow(
    "delete_orders", DELETE_REQUESTS, delete_orders, {"kind": "order"}
)

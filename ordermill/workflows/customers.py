"""Workflows that upsert, merge, delete and purge customers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ordermill.operators import writes
from ordermill.operators.constraints import require_parents
from ordermill.operators.writes import WriteResult
from ordermill.reports.customers import compute_account_totals
from ordermill.schema import CUSTOMER_REQUESTS, CUSTOMERS, DELETE_REQUESTS, ORDERS
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize
from ordermill.workflows.targets import build_delete_outcomes, get_delete_targets
from ordermill.workflows.workflow import Workflow


def upsert_customers(shop: Shop, requests: DataFrame) -> WriteResult:
    """Insert new customers, or update name and phone where the email already exists.

    The latest request per email wins, so a null phone overwrites the stored number. Existing customers
    keep their id and `created_at`; new customers take `created_at` from their first request.
    """
    rows = requests.withColumn("created_at", col("requested_at"))
    result = writes.upsert(
        shop, CUSTOMERS, rows, on="email", overwrite=["name", "phone"], prepared=True
    )
    return WriteResult(
        result.changes, result.returned, result.rejected.drop("created_at")
    )


def delete_customers(shop: Shop, requests: DataFrame) -> WriteResult:
    """Delete customers by id, rejecting those who have orders. Returns one outcome per target."""
    targets = get_delete_targets(requests, "customer_id")
    result = writes.delete(
        shop, CUSTOMERS, targets, usage=[count("*").alias("order_count")]
    )
    outcomes = build_delete_outcomes(targets, result).select(
        "customer_id", "outcome", "email", "order_count"
    )
    return WriteResult(result.changes, outcomes, result.rejected)


def purge_customers(shop: Shop, requests: DataFrame) -> WriteResult:
    """Delete customers, cascading to orders, lines and payments. Returns the deleted totals per customer."""
    targets = get_delete_targets(requests, "customer_id")
    order_result = writes.delete(shop, ORDERS, targets)
    customer_result = writes.delete(
        shop.after(order_result.changes), CUSTOMERS, targets
    )
    changes = {**order_result.changes, **customer_result.changes}
    totals = compute_account_totals(
        shop.narrowed_to(order_result.returned).replacing(
            {CUSTOMERS: customer_result.returned}
        )
    ).select(
        "customer_id",
        col("order_count").alias("orders_deleted"),
        col("line_count").alias("lines_deleted"),
        col("payment_count").alias("payments_deleted"),
        col("paid_total").alias("amount_deleted"),
    )
    return WriteResult(changes, totals, customer_result.rejected)


def merge_accounts(shop: Shop, master_mapping: DataFrame) -> WriteResult:
    """Reassign the orders of each `customer_id` to its `master_id` and delete the duplicate account.

    `customer_id` must be unique in the mapping. Returns the deleted accounts with their `master_id`. An account
    is kept and rejected if it still has orders, either because its master is unknown or because it is a master itself.
    """
    duplicates = materialize(
        master_mapping.select("customer_id", "master_id").filter(
            "customer_id != master_id"
        )
    )
    order_updates = shop.orders.join(duplicates, "customer_id").select(
        "order_id", col("master_id").alias("customer_id")
    )
    updated = writes.update(shop, ORDERS, order_updates, ["customer_id"])
    deleted = writes.delete(
        shop.after(updated.changes), CUSTOMERS, duplicates.select("customer_id")
    )
    return WriteResult(
        {**updated.changes, **deleted.changes},
        deleted.returned.join(duplicates, "customer_id"),
        deleted.rejected,
    )


UPSERT_CUSTOMERS = Workflow(
    "upsert_customers", CUSTOMER_REQUESTS, upsert_customers, last_wins_per="email"
)
DELETE_CUSTOMERS = Workflow(
    "delete_customers", DELETE_REQUESTS, delete_customers, {"kind": "customer"}
)
PURGE_CUSTOMERS = Workflow(
    "purge_customers",
    DELETE_REQUESTS,
    purge_customers,
    {"kind": "customer"},
    validate=partial(require_parents, parents=(CUSTOMERS, ORDERS)),
)

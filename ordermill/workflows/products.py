"""Workflows that add products to the catalogue and delete them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from ordermill.operators import writes
from ordermill.operators.writes import WriteResult, filter_accepted, rejected
from ordermill.schema import DELETE_REQUESTS, INSERT_REQUESTS, PRODUCTS
from ordermill.shop import Change, Shop
from ordermill.workflows.inserts import check_rows, typed_rows
from ordermill.workflows.targets import build_delete_outcomes, get_delete_targets
from ordermill.workflows.workflow import Workflow, build_outcomes


def add_products(shop: Shop, requests: DataFrame) -> WriteResult:
    """Insert products from JSON bodies. Returns an `added` flag and the inserted row for each request."""
    validated = check_rows(shop, PRODUCTS, typed_rows(requests, PRODUCTS))
    outcomes = build_outcomes(validated, "added", PRODUCTS.columns).select(
        "seq", (col("outcome") == "added").alias("added"), *PRODUCTS.columns
    )
    change = Change(added=filter_accepted(validated).select(PRODUCTS.columns))
    return WriteResult(
        {PRODUCTS.name: change}, outcomes, rejected(validated, requests.columns)
    )


def delete_products(shop: Shop, requests: DataFrame) -> WriteResult:
    """Delete products by id, rejecting those referenced by an order line. Returns one outcome per target."""
    targets = get_delete_targets(requests, "product_id")
    usage_aggs = [
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
    ]
    result = writes.delete(shop, PRODUCTS, targets, usage_aggs)
    outcomes = build_delete_outcomes(targets, result).select(
        "product_id", "outcome", "line_count", "order_count"
    )
    return WriteResult(result.changes, outcomes, result.rejected)


def delete_unused_products(shop: Shop, requests: DataFrame) -> WriteResult:
    """Delete products by name if they were never ordered, and return the deleted rows."""
    return writes.delete(shop, PRODUCTS, get_delete_targets(requests, "name"))


ADD_PRODUCTS = Workflow(
    "add_products", INSERT_REQUESTS, add_products, {"table_name": PRODUCTS.name}
)
DELETE_PRODUCTS = Workflow(
    "delete_products", DELETE_REQUESTS, delete_products, {"kind": "product"}
)
DELETE_UNUSED_PRODUCTS = Workflow(
    "delete_unused_products",
    DELETE_REQUESTS,
    delete_unused_products,
    {"kind": "product_name"},
)

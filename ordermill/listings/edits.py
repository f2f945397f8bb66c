"""Single-statement writes. Each seeds a new store from the data directory and commits its next version.

Rejected rows are committed in the same version, to the quarantine table `<table>_rejected`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, translate, trim, upper

from ordermill.functions.money import TOTAL_TYPE
from ordermill.functions.times import utc
from ordermill.operators import writes
from ordermill.operators.keyed import deduplicate_requests, union_by_name
from ordermill.operators.writes import WriteResult
from ordermill.presets import SNAPSHOT_AT, create_seeded_store
from ordermill.reports.orders import with_balances, with_totals
from ordermill.schema import (
    CANCELLED,
    CUSTOMER_REQUESTS,
    CUSTOMERS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPED,
    Table,
)
from ordermill.shop import Change
from ordermill.sources.tables import read_table


def settle_shipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the balance due on shipped orders as paid on delivery, and return each payment with its outcome."""
    version = create_seeded_store(spark, data_dir, "settled").latest()
    shop = version.shop
    balances = with_balances(
        shop.orders.filter(col("status") == SHIPPED), shop.lines, shop.payments
    )
    payments = balances.filter(col("balance_due") > 0).select(
        "order_id",
        col("balance_due").alias("amount"),
        lit("on_delivery").alias("method"),
    )
    result = writes.insert(shop, PAYMENTS, payments, now=SNAPSHOT_AT)
    version.commit(_with_quarantine(result, PAYMENTS))
    return _collect_outcomes(result, "recorded").select(
        "order_id", col("amount").cast(TOTAL_TYPE), "method", "paid_at", "outcome"
    )


def register_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first request for each new email, and return the inserted rows with their generated values.

    Existing customers are never overwritten.
    """
    version = create_seeded_store(spark, data_dir, "registered").latest()
    requests = deduplicate_requests(read_table(spark, data_dir, CUSTOMER_REQUESTS))
    result = writes.insert(version.shop, CUSTOMERS, requests, now=SNAPSHOT_AT)
    version.commit(_with_quarantine(result, CUSTOMERS))
    return result.returned.select("seq", *CUSTOMERS.columns)


def upsert_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed, overwriting phone numbers but not names, and return the affected customers."""
    version = create_seeded_store(spark, data_dir, "phones").latest()
    requests = deduplicate_requests(read_table(spark, data_dir, CUSTOMER_REQUESTS))
    result = writes.upsert(
        version.shop,
        CUSTOMERS,
        requests,
        on="email",
        overwrite=["phone"],
        now=SNAPSHOT_AT,
    )
    version.commit(_with_quarantine(result, CUSTOMERS))
    return result.returned.select("email", "name", "phone", "created_at", "action")


def reorder_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each cancelled order and its lines under a new order ID, and return the new orders as committed.

    An order must not be placed with only some of its lines, so any rejected row fails the whole write.
    """
    version = create_seeded_store(spark, data_dir, "reordered").latest()
    shop = version.shop
    cancelled = shop.orders.filter(col("status") == CANCELLED).withColumnRenamed(
        "order_id", "cancelled_id"
    )
    headers = cancelled.select("cancelled_id", "customer_id", "notes")
    orders_result = writes.insert(shop, ORDERS, headers, now=SNAPSHOT_AT).or_raise()
    id_mapping = orders_result.returned.select("cancelled_id", "order_id")
    copied_lines = (
        shop.lines.drop(LINES.key)
        .withColumnRenamed("order_id", "cancelled_id")
        .join(id_mapping, "cancelled_id")
    )
    lines_result = writes.insert(
        shop.after(orders_result.changes), LINES, copied_lines
    ).or_raise()
    updated_shop = version.commit(
        {**orders_result.changes, **lines_result.changes}
    ).shop
    return with_totals(
        updated_shop.orders.join(id_mapping, "order_id"), updated_shop.lines
    ).select(
        "cancelled_id",
        "customer_id",
        "order_date",
        "status",
        "line_count",
        "order_total",
    )


def standardize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize statuses to upper snake case, and return the updated orders with their previous status."""
    version = create_seeded_store(spark, data_dir, "statuses").latest()
    normalized = translate(upper(trim("status")), " ", "_")
    result = writes.update_where(
        version.shop, ORDERS, col("status") != normalized, {"status": normalized}
    ).or_raise()
    version.commit(result.changes)
    return result.returned.select(
        "order_id", "status", col("previous.status").alias("previous_status")
    )


def delete_zero_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete order lines with a unit price of 0, and return the deleted rows."""
    version = create_seeded_store(spark, data_dir, "free_lines").latest()
    result = writes.delete_where(version.shop, LINES, col("unit_price") == 0)
    version.commit(result.changes)
    return result.returned


def delete_old_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products created before 2023 unless an order line references them, and return the outcome for each."""
    version = create_seeded_store(spark, data_dir, "retired").latest()
    result = writes.delete_where(
        version.shop, PRODUCTS, col("created_at") < utc("2023-01-01")
    )
    version.commit(_with_quarantine(result, PRODUCTS))
    return _collect_outcomes(result, "deleted").select("product_id", "name", "outcome")


def delete_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled orders, cascading to their lines and payments, and return each table's remaining row count."""
    version = create_seeded_store(spark, data_dir, "cancelled").latest()
    result = writes.delete_where(version.shop, ORDERS, col("status") == CANCELLED)
    new_version = version.commit(result.changes)
    return union_by_name(
        new_version.read(name).select(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in result.changes
    )


def _with_quarantine(result: WriteResult, table: Table) -> dict[str, Change]:
    return {**result.changes, f"{table.name}_rejected": Change(added=result.rejected)}


def _collect_outcomes(result: WriteResult, success_label: str) -> DataFrame:
    """Union the returned and rejected rows, setting `outcome` to `success_label` or the rejection reason."""
    rows = union_by_name(
        [result.returned.withColumn("reason", lit(success_label)), result.rejected]
    )
    return rows.withColumnRenamed("reason", "outcome")

"""Export orders as nested JSON documents for invoicing and downstream systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from ordermill.functions.money import TOTAL_TYPE
from ordermill.shop import Shop
from ordermill.sources.store import Rewrite, Store

ORDER_DOCUMENTS = "order_documents"

DOCUMENT_SCHEMA = """
    order_id string, order_date timestamp, status string, notes string,
    customer struct<customer_id string, name string, email string, phone string, created_at timestamp>,
    lines array<struct<
        order_item_id string, product_id string, product_name string, quantity int, unit_price decimal(10,2),
        custom_text string, font string, color string, specs string>>,
    payments array<struct<paid_at timestamp, payment_id string, amount decimal(10,2), method string>>
"""


def order_documents(shop: Shop) -> DataFrame:
    """Build one DOCUMENT_SCHEMA document per order, nesting its customer, lines and payments.

    Lines are sorted by ID and payments by time. Each document is a single row, so the largest order
    must fit in memory, both in this job and in downstream consumers.
    """
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    customer = struct(*schema["customer"].dataType.names).alias("customer")
    documents = shop.orders.join(
        shop.customers.select("customer_id", customer), "customer_id", "left"
    )
    product_names = shop.products.select(
        "product_id", col("name").alias("product_name")
    )
    for name, df in {
        "lines": shop.lines.join(product_names, "product_id", "left"),
        "payments": shop.payments,
    }.items():
        # Structs sort by their leading fields, so the schema's field order sets each array's sort order.
        entries = sort_array(
            collect_list(struct(*schema[name].dataType.elementType.names))
        )
        documents = documents.join(
            df.groupBy("order_id").agg(entries.alias(name)), "order_id", "left"
        )
        documents = documents.withColumn(name, coalesce(name, array()))
    return documents.to(schema)


def export_documents(output_store: Store, shop: Shop) -> DataFrame:
    """Publish the documents as JSON Lines partitioned by order month, overwriting any previous export.

    Returns the documents read back from the exported files.
    """
    export = Rewrite(order_documents(shop), by_month="order_date", file_format="json")
    return output_store.replace_outputs({ORDER_DOCUMENTS: export}).read(ORDER_DOCUMENTS)


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Flatten each document to one row with its product names, payment IDs, order total and paid total."""

    def sum_array(amounts: Column) -> Column:
        return aggregate(
            amounts, lit(0).cast(TOTAL_TYPE), lambda acc, amount: acc + amount
        )

    return documents.select(
        "order_id",
        "order_date",
        "customer.email",
        col("lines.product_name").alias("product_names"),
        col("payments.payment_id").alias("payment_ids"),
        sum_array(
            transform("lines", lambda line: line.quantity * line.unit_price)
        ).alias("order_total"),
        sum_array(col("payments.amount")).alias("paid_total"),
    )

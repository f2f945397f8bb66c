"""Bulk import from an external system: JSON records of customers, products and sales, without ids.

Sales reference their customer by email and their products by name. Each record is loaded atomically.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when

from ordermill.functions.ids import generate_uuid
from ordermill.functions.json_text import json_field_lists
from ordermill.functions.times import timestamp_literal
from ordermill.operators.claims import with_key_errors
from ordermill.operators.conform import (
    JSON_COLUMNS,
    conform_fields,
    get_raw_value,
    parse_json_body,
)
from ordermill.operators.keyed import union_by_name
from ordermill.operators.writes import WriteResult, filter_accepted, rejected
from ordermill.schema import (
    CUSTOMERS,
    IMPORT_RECORDS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Field,
    Table,
)
from ordermill.session import run_concurrently
from ordermill.shop import Change, Shop
from ordermill.sources.scratch import materialize
from ordermill.workflows.lookups import (
    get_current_prices,
    with_customer_id,
    with_product_id_and_price,
)
from ordermill.workflows.workflow import Workflow, build_outcomes

RECORD_TYPES = {CUSTOMERS: "customer", PRODUCTS: "product", ORDERS: "sale"}
SALE_ARRAY_FIELDS = {LINES: "lines", PAYMENTS: "payments"}

# The JSON fields read for each table, from a record or an element of a sale's array. Other fields are ignored.
RECORD_FIELDS = {
    CUSTOMERS: CUSTOMERS.pick("name", "email", "phone"),
    PRODUCTS: PRODUCTS.pick("name", "base_price", "material", "is_customizable"),
    ORDERS: [Field("email"), *ORDERS.pick("order_date", "status", "notes")],
    LINES: [
        Field("product_name"),
        *LINES.pick("quantity", "custom_text", "font", "color", "specs"),
    ],
    PAYMENTS: PAYMENTS.pick("amount", "method", "paid_at"),
}


def build_sales_import_workflow(
    source: str, loaded_at: datetime | None = None
) -> Workflow:
    """Build the import workflow for one `source`. Each source has its own `seq` numbering."""
    return Workflow(
        f"import_{source}", IMPORT_RECORDS, partial(load_sales, loaded_at=loaded_at)
    )


def load_sales(
    shop: Shop, records: DataFrame, loaded_at: datetime | None = None
) -> WriteResult:
    """Append the records to the shop, customers and products first. Existing rows are never modified.

    Returns each record's `outcome` and the `row_id` of the customer, product or order created from it.
    """
    spark = records.sparkSession
    now = timestamp_literal(loaded_at)
    parsed = parse_json_body(records, json_keys=[*SALE_ARRAY_FIELDS.values()])
    # Sort by type so that each downstream read can skip the row groups of other types.
    parsed = materialize(
        parsed.withColumn("type", get_raw_value("type"))
        .drop("body")
        .sortWithinPartitions("type")
    )
    sales = _filter_by_record_type(parsed, ORDERS)

    def build_typed_rows(table: Table) -> DataFrame:
        return (
            _explode_sale_rows(sales, now, table)
            if table in SALE_ARRAY_FIELDS
            else _validate_entity_records(shop, parsed, now, table)
        )

    customers, products, lines, payments = run_concurrently(
        spark, build_typed_rows, [CUSTOMERS, PRODUCTS, LINES, PAYMENTS]
    )
    changes = {
        CUSTOMERS.name: Change(added=_to_table_rows(customers, CUSTOMERS)),
        PRODUCTS.name: Change(added=_to_table_rows(products, PRODUCTS)),
    }
    sales, sale_changes = _load_sale_records(
        shop.after(changes), sales, lines, payments, now
    )
    known_type_records = union_by_name(
        df.select("seq", "row_id", "fault") for df in (customers, products, sales)
    )
    validated = union_by_name([known_type_records, _get_unknown_type_records(parsed)])
    return WriteResult(
        {**changes, **sale_changes},
        build_outcomes(validated, "loaded", ["row_id"]),
        rejected(records.join(validated, "seq"), records.columns),
    )


def _validate_entity_records(
    shop: Shop, parsed: DataFrame, now: Column, table: Table
) -> DataFrame:
    """Validate customer or product records and return them as typed rows with `row_id` and `fault`."""
    conformed = conform_fields(
        _filter_by_record_type(parsed, table), RECORD_FIELDS[table], now
    ).drop("fields")
    rows = materialize(
        conformed.withColumns({"row_id": generate_uuid("seq"), "created_at": now})
    )
    natural_keys = [column for column in table.unique_columns if column != table.key]
    return with_key_errors(shop, table, rows, natural_keys, links=[])


def _load_sale_records(
    shop: Shop, sales: DataFrame, lines: DataFrame, payments: DataFrame, now: Column
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the sales with `row_id` and `fault`, and the order, line and payment inserts for the valid ones."""
    unknown_products = (
        with_product_id_and_price(shop, lines.select("seq", "product_name"))
        .filter(col("product_id").isNull())
        .withColumn("fault", lit("unknown_product"))
    )
    child_errors = (
        union_by_name(
            df.select("seq", "fault").dropna()
            for df in (lines, payments, unknown_products)
        )
        .groupBy("seq")
        .agg(F.min("fault").alias("list_fault"))
    )
    headers = with_customer_id(
        shop, conform_fields(sales, RECORD_FIELDS[ORDERS], now).drop("fields")
    )
    error = coalesce(
        "fault", "list_fault", when(col("customer_id").isNull(), "unknown_customer")
    )
    validated = materialize(
        headers.join(child_errors, "seq", "left").withColumns(
            {"fault": error, "row_id": generate_uuid("seq")}
        )
    )

    order_ids = filter_accepted(validated).select(
        "seq", col("row_id").alias("order_id")
    )
    new_lines = (
        lines.join(order_ids, "seq")
        .join(get_current_prices(shop), "product_name")
        .withColumn(LINES.key, generate_uuid("seq", "position", "product_id"))
    )
    new_payments = payments.join(order_ids, "seq").withColumn(
        PAYMENTS.key, generate_uuid("seq", "position")
    )
    return validated, {
        ORDERS.name: Change(added=_to_table_rows(validated, ORDERS)),
        LINES.name: Change(added=new_lines.select(LINES.columns)),
        PAYMENTS.name: Change(added=new_payments.select(PAYMENTS.columns)),
    }


def _explode_sale_rows(sales: DataFrame, now: Column, table: Table) -> DataFrame:
    """Explode each sale's line or payment array into typed rows with `position` and `fault`."""
    array_json = coalesce(get_raw_value(SALE_ARRAY_FIELDS[table]), lit("[]"))
    # Treat a non-array value as a single malformed element.
    elements = coalesce(json_field_lists(array_json, JSON_COLUMNS), array(lit(None)))
    exploded = sales.select("seq", posexplode(elements).alias("position", "fields"))
    return materialize(
        conform_fields(exploded, RECORD_FIELDS[table], now).drop("fields")
    )


def _get_unknown_type_records(parsed: DataFrame) -> DataFrame:
    """Return the records with a missing or unrecognized type, with their `fault`."""
    is_known_type = coalesce(col("type").isin(*RECORD_TYPES.values()), lit(False))
    error = when(col("fields").isNull(), "malformed").otherwise("unknown_type")
    return parsed.filter(~is_known_type).select("seq", error.alias("fault"))


def _filter_by_record_type(parsed: DataFrame, table: Table) -> DataFrame:
    return parsed.filter(col("type") == RECORD_TYPES[table])


def _to_table_rows(validated: DataFrame, table: Table) -> DataFrame:
    return (
        filter_accepted(validated)
        .withColumnRenamed("row_id", table.key)
        .select(table.columns)
    )

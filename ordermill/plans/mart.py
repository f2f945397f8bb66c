"""Star schema for reporting tools: sales and payment fact tables with customer, product and date dimensions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayname,
    explode,
    greatest,
    lit,
    month,
    quarter,
    sequence,
    to_date,
    year,
)
from pyspark.sql.types import StructType

from ordermill.functions.money import TOTAL_TYPE, line_total, total
from ordermill.operators.constraints import require_no_violations
from ordermill.operators.keyed import union_by_name
from ordermill.operators.running import with_row_number
from ordermill.schema import CUSTOMERS, PRODUCTS, Table
from ordermill.session import run_concurrently
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize, materialize_and_measure
from ordermill.sources.store import Rewrite, Store, Version

DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_DAY = "dim_day"
FACT_SALES = "fact_sales"
FACT_PAYMENTS = "fact_payments"

_KEYED_DIMENSIONS = [
    (DIM_CUSTOMER, CUSTOMERS, "customer_key"),
    (DIM_PRODUCT, PRODUCTS, "product_key"),
]


def build_mart(mart: Store, shop: Shop) -> Version:
    """Publish the dimensions and facts as one version, after reconciling fact row counts and amounts with the source.

    Customer and product surrogate keys are stable across builds, and the keys of deleted rows are never reused.
    Raises RuleViolation without publishing if an orphaned line or payment would be dropped.
    """

    def build(previous: Version) -> Version:
        dims = run_concurrently(
            mart.spark,
            lambda dim: _assign_surrogate_keys(previous, shop, *dim),
            _KEYED_DIMENSIONS,
        )
        (customers, max_customer_key), (products, max_product_key) = dims
        orders = shop.orders.join(customers, "customer_id").select(
            "order_id", "status", "order_date", "customer_key"
        )
        orders = materialize(orders)
        sales = shop.lines.join(orders, "order_id").join(products, "product_id")
        sales = sales.withColumns(
            {"day": to_date("order_date"), "amount": line_total().cast(TOTAL_TYPE)}
        )
        payments = shop.payments.join(orders, "order_id").withColumn(
            "day", to_date("paid_at")
        )
        common_cols = ["order_id", "status", "day", "customer_key", "amount"]
        staged_tables = previous.write(
            {
                DIM_CUSTOMER: Rewrite(customers),
                DIM_PRODUCT: Rewrite(products),
                DIM_DAY: Rewrite(_build_date_spine(shop)),
                FACT_SALES: Rewrite(
                    sales.select(
                        "order_item_id", *common_cols, "product_key", "quantity"
                    ),
                    by_month="day",
                ),
                FACT_PAYMENTS: Rewrite(
                    payments.select("payment_id", *common_cols, "method"),
                    by_month="day",
                ),
            }
        )
        _require_matching_totals(replace(previous, tables=staged_tables), shop)
        return previous.publish(
            staged_tables,
            {DIM_CUSTOMER: max_customer_key, DIM_PRODUCT: max_product_key},
        )

    return mart.advance(build)


def join_facts_to_dimensions(mart: Version) -> DataFrame:
    """Return the union of both fact tables, joined to their dimensions."""
    sales = mart.read(FACT_SALES).join(
        mart.read(DIM_PRODUCT).select("product_key", "product_id"), "product_key"
    )
    facts = [
        sales.withColumns({"fact": lit("sale"), "row_id": col("order_item_id")}),
        mart.read(FACT_PAYMENTS).withColumns(
            {"fact": lit("payment"), "row_id": col("payment_id")}
        ),
    ]
    key_cols = ["day", "customer_key", "customer_id", "product_key", "product_id"]
    joined = (
        union_by_name(facts)
        .join(mart.read(DIM_CUSTOMER), "customer_key")
        .join(mart.read(DIM_DAY), "day")
    )
    return joined.select(
        "fact", "row_id", "order_id", "status", *key_cols, "quantity", "amount"
    )


def _assign_surrogate_keys(
    previous: Version, shop: Shop, dim_name: str, table: Table, key_col: str
) -> tuple[DataFrame, int]:
    """Return the table's rows with surrogate keys, and the highest key ever assigned."""
    key_schema = StructType().add(table.key, "string").add(key_col, "long")
    df = shop[table].join(
        previous.read_or_empty(dim_name, key_schema).select(key_schema.names),
        table.key,
        "left",
    )
    max_key = previous.progress.get(dim_name, 0)
    new_rows = with_row_number(
        df.filter(col(key_col).isNull()).drop(key_col), [table.key], key_col
    ).withColumn(key_col, col(key_col) + max_key)
    dimension = union_by_name([df.filter(col(key_col).isNotNull()), new_rows]).select(
        key_col, *table.columns
    )
    materialized, metrics = materialize_and_measure(
        dimension, last=greatest(F.max(key_col), lit(max_key))
    )
    return materialized, metrics["last"]


def _build_date_spine(shop: Shop) -> DataFrame:
    """Return one row per day from the earliest to the latest order or payment date, inclusive."""
    days = shop.orders.select(to_date("order_date").alias("day")).union(
        shop.payments.select(to_date("paid_at"))
    )
    calendar = days.agg(sequence(F.min("day"), F.max("day")).alias("days")).select(
        explode("days").alias("day")
    )
    date_parts = {"year": year, "quarter": quarter, "month": month, "weekday": dayname}
    return calendar.withColumns(
        {name: extract("day") for name, extract in date_parts.items()}
    )


def _require_matching_totals(mart: Version, shop: Shop) -> None:
    def compute_totals(dfs_by_fact: dict[str, DataFrame]) -> DataFrame:
        return union_by_name(
            df.select(
                lit(name).alias("fact"),
                count("*").alias("row_count"),
                total("amount").alias("amount"),
            )
            for name, df in dfs_by_fact.items()
        )

    expected = compute_totals(
        {
            FACT_SALES: shop.lines.select(line_total().alias("amount")),
            FACT_PAYMENTS: shop.payments,
        }
    )
    actual = compute_totals(
        {name: mart.read(name) for name in (FACT_SALES, FACT_PAYMENTS)}
    )
    require_no_violations(
        expected.exceptAll(actual), "The facts do not reach the shop's totals"
    )

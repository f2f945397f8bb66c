"""Row-level derived columns: dates, amounts, specs and IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, least, lit

from ordermill.functions import times
from ordermill.functions.canonical_json import with_canonical_json
from ordermill.functions.ids import generate_uuid
from ordermill.functions.json_text import build_json_object
from ordermill.functions.money import TOTAL_TYPE, line_total, amount_or_zero
from ordermill.functions.parsing import parse_money
from ordermill.operators.keyed import deduplicate_requests
from ordermill.presets import SNAPSHOT_AT
from ordermill.reports.orders import compute_paid_totals, with_totals
from ordermill.schema import LINES, ORDERS, PAYMENT_REQUESTS
from ordermill.sources.tables import read_shop, read_table

MAX_LEAD_DAYS = 60


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounting month of each order."""
    return read_table(spark, data_dir, ORDERS).select(
        "order_id", times.truncate_to_month("order_date").alias("month")
    )


def order_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's age in calendar days as of the snapshot time, and whether it is dated after that time."""
    as_of = times.timestamp_literal(SNAPSHOT_AT)
    return read_table(spark, data_dir, ORDERS).select(
        "order_id",
        as_of.alias("as_of"),
        datediff(as_of, "order_date").alias("age_days"),
        (col("order_date") > as_of).alias("is_post_dated"),
    )


def order_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment deadline (14 days) and return deadline (one month)."""
    return read_table(spark, data_dir, ORDERS).select(
        "order_id",
        (col("order_date") + times.days(14)).alias("pay_by"),
        (col("order_date") + times.months(1)).alias("return_by"),
    )


def promised_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's ready-by date, with a lead time of one day per line, capped at `MAX_LEAD_DAYS`."""
    shop = read_shop(spark, data_dir)
    lead_time = times.days(least("line_count", lit(MAX_LEAD_DAYS)).cast("int"))
    orders = with_totals(shop.orders, shop.lines)
    return orders.select("order_id", (col("order_date") + lead_time).alias("ready_by"))


def line_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's discount against the current list price, which is negative if the line cost more."""
    shop = read_shop(spark, data_dir)
    discount = col("quantity") * col("base_price") - line_total()
    return shop.lines.join(shop.products, "product_id").select(
        "order_item_id", discount.cast(TOTAL_TYPE).alias("discount")
    )


def requested_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment request's raw and parsed amount. The parsed amount is null if the text is not valid."""
    requests = deduplicate_requests(read_table(spark, data_dir, PAYMENT_REQUESTS))
    return requests.select(
        "seq",
        col("amount").alias("amount_text"),
        parse_money(col("amount")).alias("amount"),
    )


def paid_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid per order, defaulting to 0 for orders without payments."""
    shop = read_shop(spark, data_dir)
    orders = shop.orders.join(compute_paid_totals(shop.payments), "order_id", "left")
    return orders.select("order_id", amount_or_zero("paid_total").alias("paid_total"))


def line_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's specs as canonical JSON, and a `look` JSON object of its color, font and quantity."""
    lines = with_canonical_json(read_table(spark, data_dir, LINES), "specs", "specs")
    return lines.select(
        "order_item_id",
        "specs",
        build_json_object("color", "font", "quantity").alias("look"),
    )


def generate_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a new UUID for each order line, as needed to copy the lines into another store."""
    lines = read_table(spark, data_dir, LINES)
    return lines.select("order_item_id", generate_uuid("order_item_id").alias("new_id"))

"""Product sales reports. All order statuses are included, and grouping by name merges products that share one."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    min_by,
    month,
    row_number,
    struct,
    try_divide,
    year,
)

from ordermill.functions import times
from ordermill.functions.logic import count_or_zero
from ordermill.functions.money import TOTAL_TYPE, line_total, total
from ordermill.shop import Shop


def top_products_in_range(
    shop: Shop,
    as_of: datetime | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return units sold per product name from `start` to `end` inclusive, best sellers first.

    By default the range starts on the first day of the month before `as_of` and ends at 00:00 on the
    last day of the month of `as_of`, which excludes the rest of that day.
    """
    month_start = times.truncate_to_month(times.timestamp_literal(as_of))
    lower_bound = (
        month_start - times.months(1)
        if start is None
        else times.timestamp_literal(start)
    )
    upper_bound = (
        month_start + times.months(1) - times.days(1)
        if end is None
        else times.timestamp_literal(end)
    )
    return _units_sold_by_product_name(
        shop, col("order_date").between(lower_bound, upper_bound)
    )


def top_products_since(
    shop: Shop, days: int = 90, as_of: datetime | None = None
) -> DataFrame:
    """Return units sold per product name since `days` days before `as_of`, best sellers first."""
    return _units_sold_by_product_name(
        shop, col("order_date") >= times.timestamp_literal(as_of) - times.days(days)
    )


def _units_sold_by_product_name(shop: Shop, date_filter: Column) -> DataFrame:
    # Pre-aggregate by product id so that names are joined to one row per product rather than to every line.
    return (
        shop.lines.join(shop.orders.filter(date_filter), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("qty_sold"))
        .join(shop.products, "product_id")
        .groupBy("name")
        .agg(F.sum("qty_sold").alias("qty_sold"))
        .orderBy(desc("qty_sold"), "name")
    )


def top_products_per_month(shop: Shop, places: int = 10) -> DataFrame:
    """Return each month's top `places` product names by units sold, with unit share and previous-month units."""
    monthly_sales = (
        shop.lines.join(shop.orders, "order_id")
        .groupBy(times.truncate_to_month("order_date").alias("month"), "product_id")
        .agg(
            F.sum("quantity").alias("qty_sold"),
            F.sum(line_total()).alias("sales_value"),
        )
        .join(shop.products, "product_id")
        .groupBy("month", "name")
        .agg(
            F.sum("qty_sold").alias("qty_sold"),
            total("sales_value").alias("sales_value"),
        )
    )
    # These window partitions hold one row per month or per product name, regardless of sales volume.
    name_window = Window.partitionBy("name").orderBy(
        year("month") * 12 + month("month")
    )
    month_window = Window.partitionBy("month")
    return monthly_sales.select(
        "month",
        row_number()
        .over(month_window.orderBy(desc("qty_sold"), "name"))
        .alias("place"),
        "name",
        "qty_sold",
        "sales_value",
        try_divide("qty_sold", F.sum("qty_sold").over(month_window)).alias(
            "unit_share"
        ),
        count_or_zero(F.sum("qty_sold").over(name_window.rangeBetween(-1, -1))).alias(
            "previous_qty"
        ),
    ).filter(col("place") <= places)


def price_vs_list(shop: Shop) -> DataFrame:
    """Return the prices charged per product and year, comparing sales value with the value at current list price."""
    sales_by_price = (
        shop.lines.join(shop.orders, "order_id")
        .groupBy("product_id", year("order_date").alias("order_year"), "unit_price")
        .agg(F.sum("quantity").alias("quantity"), count("*").alias("line_count"))
    )
    yearly_sales = sales_by_price.groupBy("product_id", "order_year").agg(
        F.sum("quantity").alias("qty_sold"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        min_by("unit_price", struct(-col("line_count"), "unit_price")).alias(
            "usual_price"
        ),
        total(line_total()).alias("sales_value"),
    )
    price_ratio = try_divide(
        col("sales_value").cast("double"), col("list_value").cast("double")
    )
    return (
        yearly_sales.join(shop.products, "product_id")
        .select(
            *yearly_sales.columns,
            (col("qty_sold") * col("base_price")).cast(TOTAL_TYPE).alias("list_value")
        )
        .withColumn("price_ratio", price_ratio)
    )

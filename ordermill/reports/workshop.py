"""Workshop reports: the production queue, work specifications and customization conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, trim, when

from ordermill.functions.json_text import build_json_object
from ordermill.functions.orders import is_open
from ordermill.functions.text import folded
from ordermill.operators.running import with_running_metrics
from ordermill.schema import IN_PRODUCTION
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize

CUSTOM_FIELDS = ("custom_text", "font", "color")


def get_open_lines(shop: Shop) -> DataFrame:
    """Return the lines of open orders, joined with their order and product."""
    return shop.lines.join(shop.orders.filter(is_open()), "order_id").join(
        shop.products, "product_id"
    )


def production_queue(shop: Shop) -> DataFrame:
    """Rank open lines per material and color, in-production orders first, with the units ahead of each line."""
    lines = get_open_lines(shop).select(
        "order_item_id",
        "order_id",
        "order_date",
        "quantity",
        (col("status") == IN_PRODUCTION).alias("started"),
        folded("material").alias("material"),
        folded(coalesce("color", lit(""))).alias("color"),
    )
    ranked = with_running_metrics(
        materialize(lines),
        keys=["material", "color"],
        order=[desc("started"), "order_date", "order_id", "order_item_id"],
        number="place",
        sums={"units": col("quantity")},
    )
    units_ahead = (col("units") - col("quantity")).alias("units_ahead")
    return ranked.select(
        "order_item_id",
        "order_id",
        "material",
        "color",
        "place",
        "quantity",
        units_ahead,
    )


def work_specs(shop: Shop) -> DataFrame:
    """Build a JSON work specification for each open line, preserving value types."""
    specs = build_json_object(
        "color", "custom_text", "is_customizable", "material", "quantity"
    )
    return get_open_lines(shop).select(
        "order_item_id", "order_id", specs.alias("work_specs")
    )


def customization_conflicts(shop: Shop) -> DataFrame:
    """Find lines that customize a non-customizable product. No constraint prevents this on write."""
    populated_fields = concat_ws(
        ",", *[when(trim(name) != "", name) for name in CUSTOM_FIELDS]
    )
    return (
        shop.lines.withColumn("set_fields", populated_fields)
        .filter(col("set_fields") != "")
        .join(shop.products.filter(~col("is_customizable")), "product_id", "left_semi")
        .join(shop.orders, "order_id")
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "set_fields",
            is_open().alias("is_open"),
        )
    )

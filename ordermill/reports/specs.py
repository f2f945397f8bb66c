"""Reports on the free-form JSON specs of order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
)

from ordermill.functions import times
from ordermill.functions.canonical_json import with_canonical_json
from ordermill.functions.json_text import json_member_types, get_json_string
from ordermill.functions.money import line_total, total
from ordermill.functions.text import folded
from ordermill.operators.keyed import deduplicate_requests
from ordermill.shop import Shop


def event_type() -> Column:
    """Extract the trimmed, lowercased `event_type` from a line's specs, or null if it is missing or blank."""
    return nullif(folded(get_json_string(col("specs"), "event_type")), lit(""))


def normalize_specs(order_requests: DataFrame) -> DataFrame:
    """Validate each request's specs and convert them to canonical JSON. Null specs are valid."""
    normalized = with_canonical_json(
        deduplicate_requests(order_requests), "specs", "canonical"
    )
    is_valid = col("specs").isNull() | col("canonical").isNotNull()
    return normalized.select(
        "seq", is_valid.alias("valid"), col("canonical").alias("specs")
    )


def specs_key_profile(shop: Shop) -> DataFrame:
    """Count order lines and distinct products for each top-level specs key and value type."""
    total_line_count = shop.lines.agg(count("*")).scalar()
    return (
        shop.lines.select(
            "product_id",
            explode(json_member_types(col("specs"))).alias("spec_key", "value_type"),
        )
        .groupBy("spec_key", "value_type")
        .agg(
            count("*").alias("line_count"),
            count_distinct("product_id").alias("product_count"),
        )
        .withColumn("line_share", col("line_count") / total_line_count)
    )


def sales_by_event_type(shop: Shop) -> DataFrame:
    """Aggregate orders, units and sales value by month and event type, using 'unknown' for a missing type."""
    lines = shop.lines.select(
        "order_id",
        "quantity",
        "unit_price",
        coalesce(event_type(), lit("unknown")).alias("event_type"),
    )
    return (
        lines.join(shop.orders, "order_id")
        .groupBy(times.truncate_to_month("order_date").alias("month"), "event_type")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("qty_sold"),
            total(line_total()).alias("sales_value"),
        )
    )

"""Approximate reports based on sketches: fixed-size summaries that are built per task and are cheap to merge."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_format,
    datediff,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lit,
    min_by,
    percentile_approx,
    pmod,
    spark_partition_id,
    to_date,
)

from ordermill.functions import times
from ordermill.functions.logic import count_or_zero
from ordermill.functions.text import folded
from ordermill.operators.calendar import fill_missing_periods
from ordermill.operators.keyed import join_aggregate
from ordermill.reports.orders import compute_order_totals
from ordermill.shop import Shop

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of 0.8% and takes at most 16 KiB.
SKETCH_BITS = 14

# The rank error of an approximate percentile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The count error of a frequent-items sketch with m counters is at most this factor times the row count, divided by m.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate merge tasks, so that no single task receives the sketches of all scan tasks.
_SKETCH_MERGE_TASKS = 512


def buyer_sketches(shop: Shop) -> DataFrame:
    """Return units sold and an HLL sketch of buyers per product and year, intended to be persisted."""
    return (
        shop.lines.join(shop.orders, "order_id")
        .groupBy("product_id", date_format("order_date", "yyyy").alias("period"))
        .agg(
            F.sum("quantity").alias("qty_sold"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers_per_product(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, by year and for 'all' years, using only `buyer_sketches` output."""
    all_years = sketches.groupBy("product_id", lit("all").alias("period")).agg(
        F.sum("qty_sold").alias("qty_sold"), hll_union_agg("buyers").alias("buyers")
    )
    return sketches.unionByName(all_years).withColumn(
        "buyers", hll_sketch_estimate("buyers")
    )


def active_customers(shop: Shop, spans: tuple[int, ...] = (30, 365)) -> DataFrame:
    """Return daily order counts and estimated distinct customers over trailing windows of `spans` days."""
    daily = shop.orders.groupBy(to_date("order_date").alias("day")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )
    series = fill_missing_periods(daily, "day", times.days(1)).withColumn(
        "order_count", count_or_zero("order_count")
    )
    for span in spans:
        series = _with_sliding_estimate(series, span)
    return series.drop("customers")


def _with_sliding_estimate(series: DataFrame, span: int) -> DataFrame:
    """Add the sliding-window distinct count `active_<span>`, using three sketch merges per day instead of `span`.

    The calendar is split into blocks of `span` days. Every window is then a suffix (`tail`) of one block
    followed by a prefix (`head`) of the next, and both can be computed as cumulative unions.
    """
    block_window = Window.partitionBy(floor(datediff("day", "first_day") / span))
    lagged_tail = lag("tail", span - 1).over(Window.orderBy("day"))
    merged_sketch = coalesce(hll_union("tail", "head", True), "tail", "head")
    return (
        series.withColumn("first_day", F.min("day").over(Window.orderBy("day")))
        .withColumn(
            "head", hll_union_agg("customers", True).over(block_window.orderBy("day"))
        )
        .withColumn(
            "tail",
            hll_union_agg("customers", True).over(block_window.orderBy(desc("day"))),
        )
        .withColumn("tail", lagged_tail)
        .select(
            *series.columns,
            count_or_zero(hll_sketch_estimate(merged_sketch)).alias(f"active_{span}"),
        )
    )


def order_value_quantiles(shop: Shop) -> DataFrame:
    """Return the monthly count, maximum total and approximate total percentiles of orders that have lines."""
    totals = shop.orders.join(compute_order_totals(shop.lines), "order_id").select(
        times.truncate_to_month("order_date").alias("month"), "order_total"
    )
    approx_percentiles = percentile_approx(
        "order_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = totals.groupBy("month").agg(approx_percentiles.alias("estimates"))
    # The sketch uses floating point, so replace each estimate with the nearest actual order total.
    nearest_totals = [
        min_by(
            "order_total", F.abs(col("order_total") - col("estimates")[index])
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        join_aggregate(totals, estimates, "month")
        .groupBy("month")
        .agg(
            count("*").alias("order_count"),
            F.max("order_total").alias("max_total"),
            *nearest_totals,
        )
    )


def frequent_wordings(
    shop: Shop, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return custom texts that make up at least `min_share` of all texts, ignoring case and surrounding spaces.

    There are no false negatives above `min_share` and no false positives below `min_share - tolerance`.
    The count error is less than `tolerance` times the number of texts. Only sketches are shuffled, which
    keeps the long tail of unique texts out of the shuffle.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must lie between 0 and min_share")
    max_items = math.ceil(1 / (min_share - tolerance))
    num_counters = max(max_items, math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))
    sketch = call_function("approx_top_k_accumulate", col("wording"), lit(num_counters))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(max_items))
    return (
        shop.lines.select(folded("custom_text").alias("wording"))
        .filter(col("wording") != "")
        .withColumn("merger", pmod(spark_partition_id(), lit(_SKETCH_MERGE_TASKS)))
        .groupBy("merger")
        .agg(count("*").alias("texts"), sketch.alias("sketch"))
        .groupBy(lit("all"))
        .agg(F.sum("texts").alias("texts"), top_k.alias("top"))
        .select("texts", inline("top").alias("wording", "line_count"))
        .filter(col("line_count") >= col("texts") * (min_share - tolerance / 2))
        .drop("texts")
    )

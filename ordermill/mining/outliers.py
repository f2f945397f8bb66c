"""Anomaly scoring for orders, to detect data entry errors and fraud."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    when,
)

from ordermill.functions.logic import count_or_zero
from ordermill.functions.money import line_total, amount_or_zero, total
from ordermill.operators.keyed import join_aggregate
from ordermill.operators.running import with_row_number
from ordermill.reports.orders import compute_paid_totals
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize

# A product's baseline price and quantity are its medians smoothed toward a prior (the list price and a
# quantity of 1). The prior has the weight of this many order lines.
PRIOR_LINES = 3

# Features are log-scaled and discretized into this many bins per unit. Each bin spans about 10%, and no feature
# has more than a thousand bins.
LEVELS_PER_UNIT = 10


def unusual_orders(shop: Shop) -> DataFrame:
    """Return all orders by descending anomaly `score`, with their rank (`place`) and top feature (`reason`).

    For each feature, an order's surprisal (the negative log of the fraction of orders at least as extreme) is
    weighted by its distance beyond the 90th percentile, so neither common patterns nor rare but small
    deviations score highly. The score is the L2 norm of the weighted surprisals; `reason` is null if it is 0.
    """
    features = {
        "quantity": col("quantity_excess"),
        "price": col("price_gap"),
        "overpayment": log1p("paid_total") - log1p("order_total"),
        **{
            name: log1p(name)
            for name in ("payment_count", "line_count", "free_lines", "order_total")
        },
    }
    bins = {
        name: greatest(floor(feature * LEVELS_PER_UNIT), lit(0)).cast("int")
        for name, feature in features.items()
    }
    orders = materialize(_build_order_features(shop))
    surprisals = array(
        [
            lit(table)[bins[name]]
            for name, table in _build_surprisal_tables(orders, bins).items()
        ]
    )
    top_feature_index = array_position("surprises", array_max("surprises")).cast("int")
    score = sqrt(aggregate("surprises", lit(0.0), lambda acc, x: acc + x * x))
    scored = orders.withColumn("surprises", surprisals).select(
        *[
            "order_id",
            "customer_id",
            "order_date",
            "line_count",
            "order_total",
            "payment_count",
            "paid_total",
        ],
        score.alias("score"),
        when(score > 0, element_at(lit(list(features)), top_feature_index)).alias(
            "reason"
        ),
    )
    return with_row_number(scored, [desc("score"), "order_id"], "place").orderBy(
        "place"
    )


def _build_surprisal_tables(
    orders: DataFrame, bins: dict[str, Column]
) -> dict[str, np.ndarray]:
    """Build a lookup table per feature with the weighted surprisal of each bin, from 0 to the highest observed."""
    binned = orders.select([bin_col.alias(name) for name, bin_col in bins.items()])
    histogram = (
        binned.unpivot([], list(bins), "signal", "level")
        .groupBy("signal", "level")
        .count()
        .collect()
    )

    def build_table(feature: str) -> np.ndarray:
        counts = {
            row.level: row["count"] for row in histogram if row.signal == feature
        } or {0: 1}
        tail_counts = np.bincount(list(counts), list(counts.values()))[::-1].cumsum()[
            ::-1
        ]
        tail_probs = tail_counts / tail_counts[0]
        return (
            np.abs(np.log(tail_probs)) * np.cumsum(tail_probs < 0.1) / LEVELS_PER_UNIT
        )

    return {feature: build_table(feature) for feature in bins}


def _build_order_features(shop: Shop) -> DataFrame:
    """Return each order with its totals and its largest price and quantity deviations from the product baselines."""

    def smooth_toward_prior(median: Column, prior: Column) -> Column:
        """Return a weighted geometric mean, since data entry errors are multiplicative."""
        sample_weight = col("lines") / (col("lines") + PRIOR_LINES)
        return expm1(sample_weight * log1p(median) + (1 - sample_weight) * log1p(prior))

    product_stats = shop.lines.groupBy("product_id").agg(
        count("*").alias("lines"),
        percentile_approx("unit_price", 0.5, accuracy=1000).alias("median_price"),
        percentile_approx("quantity", 0.5, accuracy=1000).alias("median_quantity"),
    )
    baselines = product_stats.join(shop.products, "product_id").select(
        "product_id",
        smooth_toward_prior(col("median_price"), col("base_price")).alias(
            "usual_price"
        ),
        smooth_toward_prior(col("median_quantity"), lit(1)).alias("usual_quantity"),
    )
    # A price of 0 is far more often a free gift than an entry error, so it is a separate, weaker feature.
    is_free_item = (col("unit_price") == 0) & (col("usual_price") > 0)
    line_features = (
        join_aggregate(shop.lines, baselines, "product_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            total(line_total()).alias("order_total"),
            F.max(log("quantity") - log("usual_quantity")).alias("quantity_excess"),
            F.max(
                when(~is_free_item, F.abs(log1p("unit_price") - log1p("usual_price")))
            ).alias("price_gap"),
            count_if(is_free_item).alias("free_lines"),
        )
    )
    return (
        shop.orders.select("order_id", "customer_id", "order_date")
        .join(line_features, "order_id", "left")
        .join(compute_paid_totals(shop.payments), "order_id", "left")
        .fillna(0.0, ["quantity_excess", "price_gap"])
        .withColumns(
            {
                name: count_or_zero(name)
                for name in ("line_count", "free_lines", "payment_count")
            }
        )
        .withColumns(
            {name: amount_or_zero(name) for name in ("order_total", "paid_total")}
        )
    )

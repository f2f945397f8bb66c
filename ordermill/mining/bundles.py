"""Frequent itemset mining to find small product bundles that are candidates for gift sets.

Bundles grow one product at a time, as in AprioriTid (Agrawal and Srikant, 1994): candidates are generated
by joining two frequent bundles in the same order that differ only in their last product. Rows are never
collected per order, and the candidates of a large order are distributed across tasks.
Spark's FP-growth has no maximum itemset size and would enumerate every subset of a repeated bulk order.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    count,
    size,
    struct,
)

from ordermill.operators.keyed import join_aggregate, union_by_name
from ordermill.operators.slices import salted_join
from ordermill.sources.scratch import materialize


def frequent_bundles(
    lines: DataFrame, largest: int = 4, one_in: int = 2000, at_least: int = 3
) -> DataFrame:
    """Return itemsets of 2 to `largest` products with support >= 1 / `one_in` and order count >= `at_least`."""
    if largest < 2:
        raise ValueError("A bundle has at least two products")
    num_orders = lines.select("order_id").distinct().count()
    min_count = max(at_least, math.ceil(num_orders / one_in))

    # A bundle is stored as its last product, `product_id`, plus a sorted array of the others, `prefix`.
    order_items = materialize(lines.select("order_id", "product_id").distinct())
    occurrences = order_items.withColumn("prefix", array().cast("array<string>"))
    frequent_by_size = [_find_frequent_bundles(occurrences, min_count)]
    while len(frequent_by_size) < largest:
        frequent_occurrences = materialize(
            occurrences.join(
                frequent_by_size[-1], ["prefix", "product_id"], "left_semi"
            )
        )
        occurrences = extend_candidates(frequent_occurrences)
        frequent_by_size.append(_find_frequent_bundles(occurrences, min_count))

    bundle = array_append("prefix", col("product_id"))
    return union_by_name(frequent_by_size[1:]).select(
        array_join(bundle, ",").alias("bundle"),
        size(bundle).alias("bundle_size"),
        "order_count",
        (col("order_count") / num_orders).alias("support"),
    )


def _find_frequent_bundles(occurrences: DataFrame, min_count: int) -> DataFrame:
    counts = occurrences.groupBy("prefix", "product_id").agg(
        count("*").alias("order_count")
    )
    return materialize(counts.filter(col("order_count") >= min_count))


def extend_candidates(occurrences: DataFrame) -> DataFrame:
    """Self-join occurrences of frequent k-item bundles to generate occurrences of (k + 1)-item candidates."""
    last_items = occurrences.select(
        struct("order_id", "prefix").alias("stem"), "product_id"
    )
    group_sizes = (
        last_items.groupBy("stem").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    joinable_items = materialize(
        join_aggregate(last_items, group_sizes, "stem", "inner")
    )
    pairs = salted_join(
        joinable_items.withColumnRenamed("product_id", "ending"),
        joinable_items,
        "stem",
        "size",
    )
    return pairs.filter(col("ending") < col("product_id")).select(
        "stem.order_id",
        array_append("stem.prefix", col("ending")).alias("prefix"),
        "product_id",
    )

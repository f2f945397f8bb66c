"""Market basket analysis. A basket is the set of distinct products in an order.

The number of pairs is quadratic in basket size, so a single bulk order could dominate the cost of a job.
Regular orders have a bounded number of pairs per line. Bulk orders are still counted in full, but are
stored separately so that each job can handle them with a suitable strategy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from ordermill.operators.keyed import join_aggregate, union_by_name
from ordermill.operators.slices import salted_join
from ordermill.sources.scratch import materialize, materialize_and_measure

MAX_REGULAR_ORDER_LINES = 32


@dataclass(frozen=True)
class Baskets:
    """The baskets of all orders, split into regular and bulk orders.

    Attributes:
        ordinary: one row per regular order, with its sorted `products`.
        bulk: one row per bulk order and product: `order_id`, `product_id` and the basket `size`.
        count: the total number of regular and bulk baskets.
    """

    ordinary: DataFrame
    bulk: DataFrame
    count: int

    @classmethod
    def of(
        cls, lines: DataFrame, most_ordinary_lines: int = MAX_REGULAR_ORDER_LINES
    ) -> Baskets:
        lines = lines.select("order_id", "product_id")
        large_orders = (
            lines.groupBy("order_id").count().filter(col("count") > most_ordinary_lines)
        )
        bulk_orders, bulk_stats = materialize_and_measure(
            large_orders, baskets=F.count("*")
        )
        regular, regular_stats = materialize_and_measure(
            lines.join(bulk_orders, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(sort_array(collect_set("product_id")).alias("products"))
            .drop("order_id"),
            baskets=F.count("*"),
        )
        bulk_items = lines.join(bulk_orders, "order_id", "left_semi").distinct()
        bulk = join_aggregate(
            bulk_items,
            bulk_items.groupBy("order_id").agg(F.count("*").alias("size")),
            "order_id",
        )
        return cls(
            regular, materialize(bulk), bulk_stats["baskets"] + regular_stats["baskets"]
        )

    @cached_property
    def product_counts(self) -> DataFrame:
        """The number of `baskets` that contain each `product_id`."""
        items = self.ordinary.select(explode("products")).union(
            self.bulk.select("product_id")
        )
        return materialize(
            items.toDF("product_id")
            .groupBy("product_id")
            .agg(F.count("*").alias("baskets"))
        )

    def ordinary_pair_counts(self) -> DataFrame:
        """Return the `order_count` of each pair `product_a` < `product_b`, counting regular orders only."""
        remaining_products = F.slice("products", col("place") + 2, size("products"))
        return _count_pairs_in_partition(
            self.ordinary.select(
                "products", posexplode("products").alias("place", "product_a")
            ).select("product_a", explode(remaining_products).alias("product_b"))
        )

    def pair_counts(self, at_least: int) -> DataFrame:
        """Return the exact `order_count` of each pair `product_a` < `product_b` in `at_least` baskets or more.

        A qualifying pair must also occur outside the `at_least - 1` largest baskets, so those are never
        expanded into pairs and only add to the counts of candidates from other baskets. The remaining
        bulk orders are pruned to products that meet the minimum support before the self-join.
        """
        bulk_sizes = self.bulk.select("order_id", "size").distinct()
        largest_orders = bulk_sizes.orderBy(desc("size"), "order_id").limit(
            at_least - 1
        )
        frequent_products = self.product_counts.filter(col("baskets") >= at_least)
        pruned_bulk = self.bulk.join(largest_orders, "order_id", "left_anti").join(
            frequent_products, "product_id", "left_semi"
        )
        left, right = (
            pruned_bulk.withColumnRenamed("product_id", f"product_{side}")
            for side in "ab"
        )
        bulk_pairs = salted_join(left, right, "order_id", "size").filter(
            col("product_a") < col("product_b")
        )
        largest_by_product = (
            self.bulk.join(largest_orders, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(collect_list("order_id"))
        )
        count_in_largest = coalesce(
            array_size(array_intersect("largest_a", "largest_b")), lit(0)
        )
        return (
            union_by_name(
                [self.ordinary_pair_counts(), _count_pairs_in_partition(bulk_pairs)]
            )
            .groupBy("product_a", "product_b")
            .agg(F.sum("order_count").alias("order_count"))
            .join(
                largest_by_product.toDF("product_a", "largest_a"), "product_a", "left"
            )
            .join(
                largest_by_product.toDF("product_b", "largest_b"), "product_b", "left"
            )
            .select(
                "product_a",
                "product_b",
                (col("order_count") + count_in_largest).alias("order_count"),
            )
            .filter(col("order_count") >= at_least)
        )


def _count_pairs_in_partition(pairs: DataFrame) -> DataFrame:
    """Count pairs with map-side partial aggregation, so each task shuffles only one row per distinct pair."""
    return pairs.groupBy("product_a", "product_b").agg(
        F.count("*").alias("order_count")
    )


def bought_together(baskets: Baskets, at_least: int = 3) -> DataFrame:
    """Return product pairs that co-occur in `at_least` orders or more, with confidence in both directions and lift."""
    product_counts = baskets.product_counts
    pair_count = col("order_count")
    return (
        baskets.pair_counts(at_least)
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "order_count",
            (pair_count / col("baskets_a")).alias("confidence_ab"),
            (pair_count / col("baskets_b")).alias("confidence_ba"),
            (
                pair_count * float(baskets.count) / col("baskets_a") / col("baskets_b")
            ).alias("lift"),
        )
    )

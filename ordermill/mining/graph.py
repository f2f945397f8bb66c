"""The product co-purchase graph, where an edge's weight is the number of orders containing both products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
)

from ordermill.mining.baskets import Baskets
from ordermill.operators.keyed import union_by_name
from ordermill.operators.running import with_row_number
from ordermill.operators.slices import salted_join
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class ProductGraph:
    """Co-purchase graph that stores bulk orders as clique memberships instead of expanding them into edges.

    Attributes:
        nodes: each connected `product_id` with a dense ID, `node`, and its weighted degree, `strength`.
        links: edges from regular orders as `node`, `neighbour` and `weight`, in both directions.
        cliques: `order_id`, `node` and the basket `size`. A bulk order adds 1 to each edge between its nodes.
            It contains each catalogue product at most once, regardless of its line count.
        size: the number of nodes.
        strength: the sum of all node strengths.
    """

    nodes: DataFrame
    links: DataFrame
    cliques: DataFrame
    size: int
    strength: int

    @classmethod
    def of(cls, baskets: Baskets) -> ProductGraph:
        pairs = materialize(baskets.ordinary_pair_counts())
        edges = pairs.union(pairs.select("product_b", "product_a", "order_count")).toDF(
            "product_id", "to", "weight"
        )
        cliques = baskets.bulk.filter(col("size") > 1)
        strengths = (
            union_by_name([edges, cliques.withColumn("weight", col("size") - 1)])
            .groupBy("product_id")
            .agg(F.sum("weight").alias("strength"))
        )
        nodes, totals = materialize_and_measure(
            with_row_number(strengths, ["product_id"], "node"),
            size=count("*"),
            strength=F.sum("strength"),
        )
        node_ids = nodes.select("product_id", "node")
        edges = edges.join(node_ids, "product_id").join(
            node_ids.toDF("to", "neighbour"), "to"
        )
        cliques = cliques.join(node_ids, "product_id")
        tables = [
            edges.select("node", "neighbour", "weight"),
            cliques.select("order_id", "node", "size"),
        ]
        edges, cliques = run_concurrently(nodes.sparkSession, materialize, tables)
        return cls(nodes, edges, cliques, totals["size"], totals["strength"] or 0)

    def neighbour_sums(self, values: DataFrame) -> DataFrame:
        """Given a `value` per `node`, return each node's `inflow`: the edge-weighted sum of its neighbours' values."""
        edge_contributions = self.links.join(
            values.toDF("neighbour", "value"), "neighbour"
        ).select("node", (col("weight") * col("value")).alias("inflow"))
        sum_excl_self = F.sum("value").over(Window.partitionBy("order_id")) - col(
            "value"
        )
        clique_contributions = self.cliques.join(values, "node").select(
            "node", sum_excl_self
        )
        return (
            edge_contributions.union(clique_contributions)
            .groupBy("node")
            .agg(F.sum("inflow").alias("inflow"))
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact degree (`neighbours`) of each `node`.

        Node sets are encoded as bitmaps split into 64-bit words, so a bulk order produces a few words
        per member rather than one row per pair of members.
        """

        def to_bitmap_columns(node_col: str) -> list[Column]:
            bit = call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                col(node_col).bitwiseAND(63).cast("int"),
            )
            return [shiftright(node_col, 6).alias("word"), bit.alias("bits")]

        bitmap_union = bit_or("bits").alias("bits")
        clique_words = (
            self.cliques.select("*", *to_bitmap_columns("node"))
            .groupBy("order_id", "size", "word")
            .agg(bitmap_union)
        )
        adjacency_bitmaps = [
            self.nodes.select("node", *to_bitmap_columns("node")),
            self.links.select("node", *to_bitmap_columns("neighbour")),
            salted_join(self.cliques, clique_words, "order_id", "size").select(
                "node", "word", "bits"
            ),
        ]
        words = (
            union_by_name(adjacency_bitmaps).groupBy("node", "word").agg(bitmap_union)
        )
        return words.groupBy("node").agg(
            (F.sum(bit_count("bits")) - 1).alias("neighbours")
        )

"""Product community detection using the Louvain method (Blondel et al., 2008) with synchronous updates.

Nodes repeatedly move to the neighbouring community with the highest modularity gain. Each community is
then collapsed into one node, and the process repeats on the coarsened graph. Weights are integers and ties
are broken by ID, so the result is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when, zeroifnull

from ordermill.mining.graph import ProductGraph
from ordermill.operators.keyed import join_aggregate, union_by_name
from ordermill.operators.slices import salted_join
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize, materialize_and_measure


def product_communities(graph: ProductGraph, tolerance: float = 0.005) -> DataFrame:
    """Return each connected product with its `community_id` (the lowest product ID in it) and `community_size`.

    The search stops when the estimated gain from moving nodes is below `tolerance` times the modularity gained so far.
    """
    cliques = graph.cliques.withColumn("share", lit(1))
    level = _CoarsenedGraph(
        graph.nodes.select("node", "strength"),
        graph.links,
        cliques,
        graph.strength,
        gained=0,
    )
    members = graph.nodes.select("product_id", "node")
    while True:
        assignments, gain = level.best_division(tolerance)
        if gain == 0:
            break
        members = _map_to_communities(members, assignments, "node")
        level = level.merged(assignments, gain)
    communities = members.groupBy("node").agg(
        F.min("product_id").alias("community_id"), count("*").alias("community_size")
    )
    return join_aggregate(members, communities, "node").drop("node")


@dataclass(frozen=True)
class _CoarsenedGraph:
    """A graph like ProductGraph in which each node represents a group of products.

    Attributes:
        cliques: includes `share`, the number of a bulk order's products that a node represents.
        total: the sum of all node strengths.
        gained: the modularity gain from previous levels. Like all gains, it is scaled by the square of `total`.
    """

    nodes: DataFrame
    links: DataFrame
    cliques: DataFrame
    total: int
    gained: int

    def best_division(self, tolerance: float) -> tuple[DataFrame, int]:
        """Move nodes until convergence; return the best `community` per `node` and the gain over singletons."""
        best_assignments = assignments = self.nodes.withColumn("community", col("node"))
        best_gains = [0]
        # Alternate between moves to lower and higher community IDs to keep two nodes from swapping communities.
        for move_up in cycle([False, True]):
            scored, metrics = materialize_and_measure(
                self._scored(assignments, move_up),
                gain=zeroifnull(F.sum("staying")),
                promise=zeroifnull(F.sum(col("best") - col("staying"))),
            )
            if metrics["gain"] > best_gains[-1]:
                best_assignments = scored
            best_gains.append(max(best_gains[-1], int(metrics["gain"])))
            min_improvement = tolerance * (self.gained + best_gains[-1])
            has_stalled = (
                len(best_gains) > 3
                and best_gains[-1] - best_gains[-3] <= min_improvement
            )
            if has_stalled or 2 * metrics["promise"] <= min_improvement:
                break
            assignments = scored.select(
                "node", "strength", col("choice").alias("community")
            )
        return best_assignments, best_gains[-1]

    def merged(self, assignments: DataFrame, gain: int) -> _CoarsenedGraph:
        """Collapse each community into one node, dropping the intra-community edges that are no longer needed."""
        edges = _map_to_communities(
            _map_to_communities(self.links, assignments, "node"),
            assignments,
            "neighbour",
        )
        tables = [
            _sum_by_keys(
                _map_to_communities(self.nodes, assignments, "node"),
                ["node"],
                "strength",
            ),
            _sum_by_keys(
                edges.filter(col("node") != col("neighbour")),
                ["node", "neighbour"],
                "weight",
            ),
            _sum_by_keys(
                _map_to_communities(self.cliques, assignments, "node"),
                ["order_id", "size", "node"],
                "share",
            ),
        ]
        return _CoarsenedGraph(
            *run_concurrently(assignments.sparkSession, materialize, tables),
            self.total,
            self.gained + gain,
        )

    def _scored(self, assignments: DataFrame, move_up: bool) -> DataFrame:
        """Compute each node's current gain (`staying`), maximum gain (`best`) and next community (`choice`).

        The gain is the edge weight to a community minus the weight expected by chance, scaled by `total` to stay integral.
        """
        candidate = col("option")
        strength = col("strength").cast("decimal(18,0)")
        is_current = candidate == col("community")
        community_strengths = _sum_by_keys(assignments, ["community"], "strength").toDF(
            "option", "option_strength"
        )
        strength_excl_self = col("option_strength") - when(
            is_current, col("strength")
        ).otherwise(0)
        gain = (
            col("weight").cast("decimal(18,0)") * self.total
            - strength * strength_excl_self
        )
        is_allowed = (
            candidate >= col("community") if move_up else candidate <= col("community")
        )
        # All nodes break ties the same way, so a uniformly connected group merges in one iteration.
        tie_breaker = candidate if move_up else -candidate
        return (
            self._weights_to_communities(assignments)
            .join(community_strengths, "option")
            .join(assignments, "node")
            .groupBy("node", "strength", "community")
            .agg(
                F.max(when(is_current, gain)).alias("staying"),
                F.max(gain).alias("best"),
                max_by(
                    candidate, when(is_allowed, struct(gain, is_current, tie_breaker))
                ).alias("choice"),
            )
        )

    def _weights_to_communities(self, assignments: DataFrame) -> DataFrame:
        """Return the exact `weight` from each `node` to its own and every adjacent community (`option`).

        Each bulk order's members are aggregated by community, and every member is joined to those totals.
        """
        members = self.cliques.join(assignments, "node")
        community_shares = _sum_by_keys(
            members, ["order_id", "size", "community"], "share"
        )
        community_shares = community_shares.withColumnsRenamed(
            {"community": "option", "share": "block"}
        )
        share_excl_self = col("block") - when(
            col("option") == col("community"), col("share")
        ).otherwise(0)
        weights = [
            assignments.select("node", "community", lit(0)),
            _map_to_communities(self.links, assignments, "neighbour").select(
                "node", "neighbour", "weight"
            ),
            salted_join(members, community_shares, "order_id", "size").select(
                "node", "option", col("share") * share_excl_self
            ),
        ]
        return _sum_by_keys(
            union_by_name(df.toDF("node", "option", "weight") for df in weights),
            ["node", "option"],
            "weight",
        )


def _map_to_communities(
    df: DataFrame, assignments: DataFrame, column: str
) -> DataFrame:
    """Replace each node ID in `column` with its community ID."""
    communities = assignments.select(col("node").alias(column), "community")
    return (
        df.join(communities, column)
        .withColumn(column, col("community"))
        .select(df.columns)
    )


def _sum_by_keys(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(column).alias(column))

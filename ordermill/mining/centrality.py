"""Weighted PageRank of products.

The graph is undirected, so with `rank = strength * x` PageRank is the symmetric, positive definite system
`(strengths - damping * weights) x = (1 - damping) / n`. The conjugate gradient method solves it in far fewer
iterations than power iteration. The variant of Chronopoulos and Gear (1989) computes both dot products
from the same rows, so each iteration is a single Spark job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermill.mining.graph import ProductGraph
from ordermill.sources.scratch import materialize_and_measure

MAX_ITERATIONS = 500


def product_centrality(
    graph: ProductGraph, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each connected product's degree (`neighbours`) and PageRank `score`, to a relative `tolerance`."""
    return (
        graph.nodes.join(graph.neighbour_counts(), "node")
        .join(_page_rank(graph, damping, tolerance), "node")
        .select("product_id", "neighbours", "score")
    )


def _page_rank(graph: ProductGraph, damping: float, tolerance: float) -> DataFrame:
    # The system is scaled to a right-hand side of 1. Its inverse has no negative entries, so the
    # maximum residual bounds the relative error of every score.
    zero, residual = lit(0.0), col("residual")
    state = graph.nodes.select("node", "strength").withColumns(
        {"x": zero, "residual": lit(1.0), "direction": zero, "effect": zero}
    )
    precond_residual = residual / col("strength")
    residual_matvec = residual - damping * col("inflow")
    prev_norm, prev_alpha = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_and_measure(
            state.join(
                graph.neighbour_sums(
                    state.select("node", precond_residual.alias("value"))
                ),
                "node",
            ),
            norm=F.sum(precond_residual * residual),
            curvature=F.sum(precond_residual * residual_matvec),
            error=F.max(F.abs(residual)),
        )
        if graph.size == 0 or metrics["error"] <= tolerance:
            score = col("x") * col("strength") * (1 - damping) / graph.size
            return state.select("node", score.alias("score"))
        beta = metrics["norm"] / prev_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / prev_alpha
        )
        direction = precond_residual + beta * col("direction")
        direction_matvec = residual_matvec + beta * col("effect")
        state = state.withColumns(
            {
                "x": col("x") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "effect": direction_matvec,
            }
        ).drop("inflow")
        prev_norm, prev_alpha = metrics["norm"], alpha
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_ITERATIONS} passes"
    )

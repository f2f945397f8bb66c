"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, a component of any size or shape needs only a few passes more than the logarithm of its size,
and no step collects a node's neighbours: each is a per-node minimum followed by a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ordermill.operators.keyed import join_aggregate
from ordermill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node id in its component.

    Root nodes have no row of their own.
    """
    endpoint_columns = edges.columns
    stars = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    stars = materialize(stars.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)).distinct())
    return stars


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * count("*")).alias("edges"))
        .filter("edges > 1")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_aggregate(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return join_aggregate(edges, min_neighbours, "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )

"""Query entry points that run the mining jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.mining import (
    accounts,
    baskets,
    bundles,
    centrality,
    communities,
    outliers,
)
from ordermill.mining.baskets import Baskets
from ordermill.mining.graph import ProductGraph
from ordermill.sources.tables import read_shop


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to the oldest account belonging to the same person."""
    return accounts.identity_groups(read_shop(spark, data_dir))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts with identical or near-duplicate names."""
    return accounts.similar_customers(read_shop(spark, data_dir), min_similarity=0.8)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders."""
    return baskets.bought_together(_load_baskets(spark, data_dir), at_least=3)


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return bundles.frequent_bundles(
        read_shop(spark, data_dir).lines, largest=4, one_in=2000, at_least=3
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of each product in the co-purchase graph."""
    return centrality.product_centrality(
        ProductGraph.of(_load_baskets(spark, data_dir))
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that are mostly ordered with each other."""
    return communities.product_communities(
        ProductGraph.of(_load_baskets(spark, data_dir))
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders sorted by descending anomaly score."""
    return outliers.unusual_orders(read_shop(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(read_shop(spark, data_dir).lines)

"""Product recommendations using item-based collaborative filtering on order co-occurrence."""

from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.times import timestamp_literal
from ordermill.mining.baskets import Baskets
from ordermill.models.runs import publish_run
from ordermill.operators.running import with_running_metrics
from ordermill.session import releasing_shuffles, get_shuffle_partitions
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.store import Store, Version

# A product's similarity to a neighbor is their co-occurrence count divided by the product's total co-occurrence
# count. This shrinkage term is added to the denominator to down-weight rarely sold products.
SIMILARITY_SHRINKAGE = 3
# Similarities are stored as fixed-point integers (millionths) so that sums do not depend on summation order.
SCORE_SCALE = 1_000_000

# Approximate workload a task scores at once. The tile count grows with the data; these sizes do not affect results.
PURCHASES_PER_TILE = 250_000
VOTES_PER_TILE = 2_000_000


def recommend_products(
    shop: Shop, cutoff: datetime, output: Store, places: int = 10
) -> Version:
    """Recommend the top `places` not-yet-purchased products to each customer with an order line before `cutoff`.

    A candidate's score is the sum of its similarities to the customer's products plus its share of all
    purchases, so popular products backfill the list when there are too few similar ones. The evaluation
    counts recommendations ordered on or after the cutoff, alongside the hits of a popularity baseline.
    """
    with scratch_scope(output.spark), releasing_shuffles(output.spark):
        sold_products = shop.lines.select("product_id").distinct()
        product_codes = materialize(
            sold_products.withColumn("code", monotonically_increasing_id())
        )
        encoded_orders = _encode_orders(shop, product_codes, cutoff)
        purchases = _get_distinct_purchases(encoded_orders)
        popularity = _compute_popularity(purchases.filter("is_training"), product_codes)
        customers = _build_customer_histories(purchases, popularity)
        similarities = _compute_item_similarities(
            encoded_orders.filter("is_training").select(
                "order_id", explode("codes").alias("product_id")
            )
        )
        top_candidates = _rank_top_candidates(
            customers, popularity, similarities, places
        )
        return publish_run(
            output,
            top_candidates,
            lambda df: _count_hits(df, customers, popularity, places),
        )


def _encode_orders(shop: Shop, product_codes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per order with its product `codes`. Surrogate keys replace IDs, which would dominate row size."""
    baskets = (
        shop.lines.join(product_codes, "product_id")
        .groupBy("order_id")
        .agg(collect_set("code").alias("codes"))
        .sortWithinPartitions(
            "order_id"
        )  # Keep the generated IDs deterministic across task retries.
        .withColumn("number", monotonically_increasing_id())
    )
    orders = shop.orders.withColumn(
        "is_training", col("order_date") < timestamp_literal(cutoff)
    )
    encoded_orders = baskets.join(orders, "order_id")
    return materialize(
        encoded_orders.select(
            col("number").alias("order_id"), "customer_id", "is_training", "codes"
        )
    )


def _get_distinct_purchases(encoded_orders: DataFrame) -> DataFrame:
    """Deduplicate on `customer_id`, `code` and `is_training`. Collecting sets first shuffles far fewer customer IDs."""
    return materialize(
        encoded_orders.withColumn("code", explode("codes"))
        .groupBy("customer_id")
        .agg(collect_set(struct("code", "is_training")).alias("purchases"))
        .select("customer_id", inline("purchases"))
    )


def _compute_popularity(purchases: DataFrame, product_codes: DataFrame) -> DataFrame:
    """Compute each product's `rank` by distinct buyers and its `share` of all purchases."""
    buyer_counts = (
        purchases.groupBy("code")
        .agg(count("*").alias("buyers"))
        .join(product_codes, "code")
    )
    ranked = with_running_metrics(
        buyer_counts,
        [],
        [desc("buyers"), "product_id"],
        number="rank",
        totals={"all": col("buyers")},
    )
    share = (col("buyers") / col("all")).alias("share")
    # Rebalance to avoid many small files, which would make a small catalog look too large to broadcast.
    return materialize(
        ranked.select("product_id", "code", col("rank").cast("int"), share).hint(
            "rebalance"
        )
    )


def _build_customer_histories(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Collect product ranks for the training (`owned`) and test (`later`) periods, per customer with training data."""
    is_training = col("is_training")
    rank = col("rank")
    train_ranks, test_ranks = (
        collect_list(when(in_period, rank)) for in_period in (is_training, ~is_training)
    )
    return materialize(
        purchases.join(popularity, "code")
        .groupBy("customer_id")
        .agg(train_ranks.alias("owned"), test_ranks.alias("later"))
        .filter(size("owned") > 0)
    )


def _compute_item_similarities(lines: DataFrame) -> DataFrame:
    """Compute the directed similarity (`vote`) from each product to each co-purchased product (`companion`)."""
    pairs = Baskets.of(lines).pair_counts(at_least=1)
    directions = [("product_a", "product_b"), ("product_b", "product_a")]
    edges = [
        struct(col(src).alias("product_id"), col(dst).alias("companion"))
        for src, dst in directions
    ]
    product_window = Window.partitionBy("product_id")
    similarity = col("order_count") / (
        F.sum("order_count").over(product_window) + SIMILARITY_SHRINKAGE
    )
    directed_pairs = pairs.select("order_count", inline(array(edges)))
    return materialize(
        directed_pairs.select(
            "product_id", "companion", ceil(similarity * SCORE_SCALE).alias("vote")
        )
    )


def _rank_top_candidates(
    customers: DataFrame, popularity: DataFrame, similarities: DataFrame, places: int
) -> DataFrame:
    """Return each customer's top `places` not-yet-purchased products, with `place` and `score`.

    Joining every purchase to all of its product's neighbors would produce far too many rows. Instead,
    customers are hash-partitioned into blocks and candidates are striped by rank. Each (block, stripe) tile
    receives the similarity vector of each product purchased in the block once, sums the scores in NumPy arrays
    and returns each customer's top-k for the stripe. The global top-k is then selected from those results.
    """
    num_products = popularity.count()
    num_blocks = customers.select(explode("owned")).count() // PURCHASES_PER_TILE + 1
    num_stripes = (similarities.count() + num_products) // VOTES_PER_TILE + 1
    # Safe to collect: products with equal buyer counts have the same share, so n purchases yield under sqrt(2n) rows.
    share_breakpoints = sorted(
        map(
            tuple,
            popularity.groupBy("share")
            .min("rank")
            .select("min(rank)", "share")
            .collect(),
        )
    )

    histories = customers.select(
        "customer_id",
        "owned",
        pmod(F.hash("customer_id"), lit(num_blocks)).alias("block"),
    )
    block_products = histories.select(
        "block", explode("owned").alias("voter")
    ).distinct()
    # An explicit partition count stops AQE from coalescing partitions whose input looks small.
    num_partitions = get_shuffle_partitions(customers.sparkSession)
    similarity_vectors = (
        _build_similarity_blocks(similarities, popularity, num_stripes)
        .repartition(num_partitions, "voter")
        .join(block_products, "voter")
    )
    histories = histories.withColumn(
        "stripe", explode(sequence(lit(0), lit(num_stripes - 1)))
    )
    tile_id = col("block") * num_stripes + col("stripe")
    histories_by_tile, vectors_by_tile = (
        df.withColumn("tile", tile_id)
        .drop("block")
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
        for df in (histories, similarity_vectors)
    )
    score_tile = _make_tile_scorer(num_products, num_stripes, share_breakpoints, places)
    return (
        histories_by_tile.cogroup(vectors_by_tile)
        .applyInArrow(score_tile, "customer_id string, rank int, score double")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("customer_id").orderBy(desc("score"), "rank")
            ),
        )
        .filter(col("place") <= places)
        .join(popularity, "rank")
        .select("customer_id", "place", "product_id", "score")
    )


def _build_similarity_blocks(
    similarities: DataFrame, popularity: DataFrame, num_stripes: int
) -> DataFrame:
    """Build a sparse vector of indices (`slots`) and similarities (`votes`) per `stripe` and source rank (`voter`)."""
    ranks = popularity.select("code", "rank")
    index = col("rank") - 1
    entry = struct(
        col("vote").cast("int").alias("votes"),
        floor(index / num_stripes).cast("int").alias("slots"),
    )
    return (
        similarities.join(ranks.toDF("companion", "rank"), "companion")
        .groupBy("product_id", (index % num_stripes).alias("stripe"))
        .agg(
            sort_array(collect_list(entry)).alias("ballot")
        )  # Sort because runs of equal values compress well.
        .join(ranks.toDF("product_id", "voter"), "product_id")
        .select("stripe", "voter", "ballot.slots", "ballot.votes")
    )


def _make_tile_scorer(
    products: int,
    num_stripes: int,
    share_breakpoints: list[tuple[int, float]],
    places: int,
) -> Callable:
    """Build the Arrow UDF that scores a tile. `share_breakpoints` is a sorted (first rank, share) list, one per share."""

    def select_top_k(
        indices: np.ndarray,
        weights: np.ndarray,
        purchased: np.ndarray,
        shares: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        # Dense scoring is fastest, unless the stripe is much larger than the customer's number of similarity entries.
        if len(shares) <= 8 * len(indices):
            candidates = np.arange(len(shares))
            positions = indices
        else:
            # After excluding n purchased products, the n + `places` most popular still leave `places` candidates.
            candidates = np.unique(
                np.concatenate(
                    [
                        indices,
                        purchased,
                        np.arange(min(len(purchased) + places, len(shares))),
                    ]
                )
            )
            positions = candidates.searchsorted(indices)
        scores = (
            np.bincount(positions, weights, len(candidates)) / SCORE_SCALE
            + shares[candidates]
        )
        scores[candidates.searchsorted(purchased)] = -np.inf
        k = min(places, len(candidates) - len(purchased))
        top_k = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if k
            else purchased[:0]
        )
        top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
        return candidates[top_k], scores[top_k]

    def to_numpy_arrays(list_column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
        return [row.values.to_numpy().astype(dtype) for row in list_column]

    def score_tile(customers: pa.Table, similarity_vectors: pa.Table) -> pa.Table:
        stripe = customers["stripe"][0].as_py()
        ranks = np.arange(stripe + 1, products + 1, num_stripes, dtype=np.int32)
        breakpoint_ranks, breakpoint_shares = map(
            np.array, zip(*share_breakpoints, strict=True)
        )
        shares = breakpoint_shares[breakpoint_ranks.searchsorted(ranks, "right") - 1]
        vectors = zip(
            to_numpy_arrays(similarity_vectors["slots"], int),
            to_numpy_arrays(similarity_vectors["votes"], float),
            strict=True,
        )
        vectors_by_rank = dict(
            zip(similarity_vectors["voter"].to_pylist(), vectors, strict=True)
        )
        empty_vector = (np.arange(0), np.zeros(0))
        results = []
        for purchased_ranks in to_numpy_arrays(customers["owned"], int):
            indices_and_weights = zip(
                *[
                    vectors_by_rank.get(rank, empty_vector)
                    for rank in purchased_ranks.tolist()
                ],
                strict=True,
            )
            purchased_indices, purchased_stripes = np.divmod(
                purchased_ranks - 1, num_stripes
            )
            results.append(
                select_top_k(
                    *map(np.concatenate, indices_and_weights),
                    purchased_indices[purchased_stripes == stripe],
                    shares,
                )
            )
        top_indices, scores = zip(*results, strict=True)
        customer_ids = customers["customer_id"].take(
            np.arange(len(results)).repeat(list(map(len, top_indices)))
        )
        return pa.table(
            {
                "customer_id": customer_ids,
                "rank": ranks[np.concatenate(top_indices)],
                "score": np.concatenate(scores),
            }
        )

    return score_tile


def _count_hits(
    recommendations: DataFrame, customers: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    """Count recommended products that were ordered in the test period, for the model and a popularity baseline."""
    recommended_ranks = (
        recommendations.join(popularity, "product_id")
        .groupBy("customer_id")
        .agg(collect_list("rank").alias("ranks"))
    )
    baseline_ranks = F.slice(
        array_except(sequence(lit(1), size("owned") + places), "owned"), 1, places
    )
    hit_counts = [
        zeroifnull(F.sum(size(array_intersect(ranks, "later")))).alias(name)
        for name, ranks in {
            "hits": "ranks",
            "hits_of_popularity": baseline_ranks,
        }.items()
    ]
    return (
        customers.filter(size("later") > 0)
        .join(recommended_ranks, "customer_id")
        .agg(*hit_counts)
    )

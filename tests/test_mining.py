"""Tests that compare the mining jobs with brute-force reference results."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, spark_partition_id

from ordermill.mining import accounts, queries
from ordermill.mining.accounts import identity_groups, similar_customers
from ordermill.mining.baskets import Baskets
from ordermill.mining.bundles import frequent_bundles, extend_candidates
from ordermill.mining.centrality import product_centrality
from ordermill.mining.communities import product_communities
from ordermill.mining.graph import ProductGraph
from ordermill.mining.outliers import unusual_orders
from ordermill.schema import CUSTOMERS, LINES, ORDERS
from ordermill.sources.tables import create_literal_df
from tests.support import (
    customer,
    line,
    order,
    payment,
    read_records,
    make_small_shop,
    collect_tuples,
)


def make_order_lines(spark, contents):
    rows = [
        (f"o{n}", product_id)
        for n, products in enumerate(contents)
        for product_id in products
    ]
    return create_literal_df(spark, rows, "order_id string, product_id string")


def make_baskets(spark, contents):
    return Baskets.of(make_order_lines(spark, contents), most_ordinary_lines=4)


def generate_basket_contents():
    rng = Random(5)
    products = [f"p{n:02}" for n in range(25)]
    sizes = [*rng.choices([1, 2, 3, 4], k=80), 6, 9, 9, 14, 20, 60]
    return [rng.choices(products, k=size) for size in sizes]


def build_adjacency_matrix(data_dir):
    """Return the sorted IDs of co-purchased products and their weighted adjacency matrix."""
    products_by_order = defaultdict(set)
    for line in read_records(data_dir, LINES):
        products_by_order[line["order_id"]].add(line["product_id"])
    baskets = [basket for basket in products_by_order.values() if len(basket) > 1]
    product_index = {
        product_id: n for n, product_id in enumerate(sorted(set().union(*baskets)))
    }
    weights = np.zeros((len(product_index), len(product_index)))
    for basket in baskets:
        indices = [product_index[product_id] for product_id in basket]
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    return list(product_index), weights


@pytest.mark.parametrize("at_least", [1, 3])
def test_pair_counts_include_all_pairs_from_bulk_orders(spark, at_least):
    counts = Counter(
        pair
        for basket in generate_basket_contents()
        for pair in combinations(sorted(set(basket)), 2)
    )
    actual = collect_tuples(
        make_baskets(spark, generate_basket_contents()).pair_counts(at_least)
    )
    assert sorted(actual) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= at_least
    )


def test_pair_counts_avoid_pair_explosion_on_large_orders(spark):
    # Enumerating the product pairs of any one of these orders would produce over a billion rows.
    large_orders_df = spark.range(150_000).selectExpr(
        "concat('g', id div 50000) AS order_id",
        "concat('p', if(id < 100000, pmod(id, 50000), id)) AS product_id",
    )
    baskets = Baskets.of(large_orders_df.union(make_order_lines(spark, [["p1", "p2"]])))
    assert collect_tuples(baskets.pair_counts(3)) == [("p1", "p2", 3)]


def test_frequent_bundles_returns_all_frequent_itemsets(spark):
    counts = Counter(
        ",".join(bundle)
        for basket in generate_basket_contents()
        for size in (2, 3, 4)
        for bundle in combinations(sorted(set(basket)), size)
    )
    actual = collect_tuples(
        frequent_bundles(make_order_lines(spark, generate_basket_contents())),
        "bundle",
        "order_count",
    )
    assert sorted(actual) == sorted(
        (bundle, count) for bundle, count in counts.items() if count >= 3
    )
    assert {bundle.count(",") for bundle, _ in actual} == {1, 2, 3}


def test_centrality_matches_exact_pagerank(spark, data_dir):
    products, weights = build_adjacency_matrix(data_dir)
    num_nodes = len(products)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    rows = sorted(collect_tuples(queries.product_centrality(spark, data_dir)))
    assert [row[:2] for row in rows] == list(
        zip(products, (weights > 0).sum(axis=0), strict=True)
    )
    assert [row[2] for row in rows] == pytest.approx(scores, rel=1e-8)


def test_communities_have_high_modularity(spark, data_root):
    products, weights = build_adjacency_matrix(str(data_root / "sf0.1"))
    rows = sorted(
        collect_tuples(queries.product_communities(spark, str(data_root / "sf0.1")))
    )
    assert [row[0] for row in rows] == products
    members = defaultdict(list)
    for index, (_, community_id, size) in enumerate(rows):
        members[community_id, size].append(index)
    assert all(
        (products[nodes[0]], len(nodes)) == label for label, nodes in members.items()
    )
    norm_weights = weights / weights.sum()
    assert (
        sum(
            norm_weights[np.ix_(nodes, nodes)].sum() - norm_weights[nodes].sum() ** 2
            for nodes in members.values()
        )
        > 0.55
    )


def test_communities_split_at_weak_edge_and_never_span_components(spark):
    contents = [*["abc", "def"] * 4, "cd", "xy", "mnopq", "z"]
    rows = collect_tuples(
        product_communities(ProductGraph.of(make_baskets(spark, contents)))
    )
    groups = ["abc", "def", "mnopq", "xy"]
    assert sorted(rows) == [
        (member, group[0], len(group)) for group in groups for member in group
    ]


def test_detects_large_communities_with_low_edge_weights(spark):
    contents = [[f"{prefix}{n:03}" for n in range(400)] for prefix in "ab"]
    graph = ProductGraph.of(make_baskets(spark, [*contents, ["a000", "b000"]]))
    actual = collect_tuples(
        product_communities(graph), "community_id", "community_size"
    )
    assert set(actual) == {("a000", 400), ("b000", 400)}


def test_communities_are_independent_of_bulk_order_threshold(spark):
    lines_df = make_order_lines(spark, generate_basket_contents())
    graphs = [
        ProductGraph.of(Baskets.of(lines_df, bulk_threshold))
        for bulk_threshold in (1, 4, 100)
    ]
    first, *others = (
        sorted(collect_tuples(product_communities(graph))) for graph in graphs
    )
    assert others == [first, first]


def test_bundle_candidates_of_large_order_are_distributed_across_partitions(spark):
    large_order_df = make_order_lines(
        spark, [[f"p{n}" for n in range(2000)]]
    ).withColumn("prefix", array().cast("array<string>"))
    partition_sizes = dict(
        collect_tuples(
            extend_candidates(large_order_df).groupBy(spark_partition_id()).count()
        )
    )
    assert (
        sum(partition_sizes.values())
        == 2000 * 1999 // 2
        > 2 * max(partition_sizes.values())
    )


def test_graph_without_edges_returns_empty_results(spark):
    graph = ProductGraph.of(make_baskets(spark, ["a", "bb", "cccccc"]))
    assert product_centrality(graph).isEmpty()
    assert product_communities(graph).isEmpty()


def test_identity_groups_resolve_transitive_email_and_phone_matches(spark):
    # Synthetic accounts that alternately share an email or a phone number with the next account.
    chain = [
        customer(
            f"k{n:02}",
            "Kim",
            f"kim{n // 2}@post.example" + " " * (n & 1),
            f"555-02{(n + 1) // 2:02}",
        )
        for n in range(60)
    ]
    groups = Counter(
        collect_tuples(
            identity_groups(make_small_shop(spark, customers=chain)),
            "master_id",
            "group_size",
        )
    )
    assert groups == {("k00", 60): 60, **{(f"c{n}", 1): 1 for n in (1, 2, 3, 4)}}


def test_similar_customers_have_exact_jaccard_similarity_and_high_recall(
    spark, data_dir
):
    names = {
        row["customer_id"]: row["name"].strip(" ").lower()
        for row in read_records(data_dir, CUSTOMERS)
    }
    trigrams = {
        key: {name[n : n + 3] for n in range(len(name) - 2)}
        for key, name in names.items()
        if len(name) > 2
    }
    similarities = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    expected = {
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }
    fuzzy_matches = {row for row in expected if names[row[0]] != names[row[1]]}
    actual = collect_tuples(queries.approx_similar_customers(spark, data_dir))
    assert len(actual) == len(set(actual))
    assert expected - fuzzy_matches <= set(actual) <= expected
    assert len(fuzzy_matches - set(actual)) <= 0.1 * len(fuzzy_matches) > 0


def test_splitting_skewed_buckets_preserves_all_pairs(spark, monkeypatch):
    # Synthetic accounts whose names differ only in a numeric suffix.
    suffixes = Random(2).sample(range(3000), 400)
    shop = make_small_shop(
        spark,
        customers=[
            customer(f"g{n}", f"Guest account {n}", f"g{n}@post.example")
            for n in suffixes
        ],
    )
    results = []
    for threshold in (2, len(suffixes)):
        monkeypatch.setattr(accounts, "CROWDED_BUCKET", threshold)
        results.append(sorted(collect_tuples(similar_customers(shop))))
    assert results[0] == results[1] != []


def test_common_name_returns_each_pair_exactly_once(spark):
    shop = make_small_shop(
        spark,
        customers=[
            customer(f"g{n}", "Guest", f"g{n}@post.example") for n in range(700)
        ],
    )
    pairs_df = similar_customers(shop)
    assert pairs_df.count() == pairs_df.distinct().count() == 700 * 699 // 2


def test_injected_outliers_rank_first_with_correct_reason(spark):
    # Synthetic orders: 100 normal ones and three with a value off by a factor of about 100.
    sales = {f"n{n}": (1 + (n & 1), "12.50", "12.50") for n in range(100)}
    sales |= {
        "quantity": (200, "12.50", "12.50"),
        "price": (1, "0.12", "0.12"),
        "overpayment": (1, "12.50", "1250.00"),
    }
    shop = make_small_shop(
        spark,
        orders=[order(key) for key in [*sales, "empty"]],
        lines=[
            line(key, key, "p2", quantity, price)
            for key, (quantity, price, _) in sales.items()
        ],
        payments=[payment(key, key, paid) for key, (_, _, paid) in sales.items()],
    )
    ranking = collect_tuples(unusual_orders(shop), "place", "order_id", "reason")
    assert [row[0] for row in ranking] == list(range(1, 108))
    assert {row[1:] for row in ranking[:3]} == {
        (key, key) for key in ("quantity", "price", "overpayment")
    }


def test_every_order_has_finite_score_and_unique_rank(spark, data_dir):
    ranks, scores = zip(
        *collect_tuples(queries.unusual_orders(spark, data_dir), "place", "score"),
        strict=True,
    )
    assert ranks == tuple(range(1, len(read_records(data_dir, ORDERS)) + 1))
    assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()

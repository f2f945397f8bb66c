"""Tests that recommendation scores are exact and intermediate data scales with purchases, not score contributions."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations
from math import ceil
from pathlib import Path
from random import Random

import pytest

from ordermill.models import recommendations
from ordermill.models.recommendations import (
    SIMILARITY_SHRINKAGE,
    SCORE_SCALE,
    recommend_products,
)
from ordermill.models.runs import EVALUATION, PREDICTIONS
from ordermill.schema import LINES, ORDERS
from ordermill.sources.scratch import get_shared_dir
from tests.support import NOW, create_df, line, order, make_small_shop, collect_tuples

ONE_DAY_AGO = NOW - timedelta(days=1)


def make_shop_from_baskets(spark, baskets):
    """Build a shop with one order per (customer_id, order_date, products) tuple."""
    orders = [
        order(f"o{n}", customer_id, order_date)
        for n, (customer_id, order_date, _) in enumerate(baskets)
    ]
    order_products = [
        (f"o{n}", product)
        for n, (_, _, products) in enumerate(baskets)
        for product in products
    ]
    lines = [
        line(f"l{n}", order_id, product, 1, "1")
        for n, (order_id, product) in enumerate(order_products)
    ]
    return make_small_shop(spark).replacing(
        {
            ORDERS: create_df(spark, ORDERS, orders),
            LINES: create_df(spark, LINES, lines),
        }
    )


def recommend_brute_force(baskets, top_k):
    """Score every customer-product pair and return the top-k rows, their hits and the popularity baseline's hits."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    cooccurrences = defaultdict(Counter)
    for customer_id, order_date, products in baskets:
        (train_purchases if order_date < NOW else holdout_purchases)[
            customer_id
        ].update(products)
        for source, target in permutations(
            set(products) if order_date < NOW else (), 2
        ):
            cooccurrences[source][target] += 1
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    rows, hits, baseline_hits = [], 0, 0
    for customer_id, products in train_purchases.items():
        similarity_sums = Counter()
        for product in products:
            denominator = cooccurrences[product].total() + SIMILARITY_SHRINKAGE
            similarity_sums.update(
                {
                    target: ceil(count / denominator * SCORE_SCALE)
                    for target, count in cooccurrences[product].items()
                }
            )
        candidates = [
            product for product in popular_products if product not in products
        ]
        scores = {
            product: similarity_sums[product] / SCORE_SCALE
            + buyer_counts[product] / buyer_counts.total()
            for product in candidates
        }
        top_products = sorted(candidates, key=scores.get, reverse=True)[:top_k]
        rows += [
            (customer_id, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
        hits += len(holdout_purchases[customer_id].intersection(top_products))
        baseline_hits += len(
            holdout_purchases[customer_id].intersection(candidates[:top_k])
        )
    return sorted(rows), hits, baseline_hits


def get_operator_row_counts(node):
    """Return the output row count of each operator that reports one in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_operator_row_counts(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return get_operator_row_counts(node.plan())
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    child_counts = [
        count
        for n in range(children.size())
        for count in get_operator_row_counts(children.apply(n))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_score_contributions_are_not_materialized_as_rows(spark, store, monkeypatch):
    def run_and_measure(output, recommendations_df, evaluate):
        return len(recommendations_df.collect()), max(
            get_operator_row_counts(
                recommendations_df._jdf.queryExecution().executedPlan()
            )
        )

    catalogue = [f"p{n}" for n in range(40)]
    baskets = [
        (f"c{n}", ONE_DAY_AGO, Random(n).sample(catalogue, 20)) for n in range(200)
    ]
    monkeypatch.setattr(recommendations, "publish_run", run_and_measure)
    num_recommendations, max_operator_rows = recommend_products(
        make_shop_from_baskets(spark, baskets), NOW, store
    )
    assert num_recommendations == 200 * 10
    assert max_operator_rows <= 200 * 20


def test_run_cleans_up_temporary_files(spark, store):
    shared_dir = Path(get_shared_dir(spark))
    files_before = set(shared_dir.rglob("*.parquet"))
    version = recommend_products(
        make_shop_from_baskets(
            spark, [("c1", ONE_DAY_AGO, ["p1"]), ("c2", ONE_DAY_AGO, ["p2"])]
        ),
        NOW,
        store,
    )
    assert set(shared_dir.rglob("*.parquet")) == files_before
    assert sorted(collect_tuples(version.read(PREDICTIONS))) == [
        ("c1", 1, "p2", 0.5),
        ("c2", 1, "p1", 0.5),
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"PURCHASES_PER_TILE": 300, "VOTES_PER_TILE": 900}],
    ids=["one tile", "many"],
)
def test_recommendations_and_hits_match_brute_force(spark, store, monkeypatch, sizes):
    rng = Random(7)
    catalogue = [f"p{n}" for n in range(300)]
    weights = [1 / n for n in range(1, 301)]
    baskets = [
        (
            f"c{rng.randrange(150)}",
            order_date,
            rng.choices(catalogue, weights, k=rng.randint(1, 4)),
        )
        for order_date in [ONE_DAY_AGO, NOW] * 200
    ]
    baskets += [
        ("bulk", ONE_DAY_AGO, catalogue[100:150]),
        ("bulk", NOW, ["unseen", "p0"]),
        ("loner", ONE_DAY_AGO, ["rare"]),
    ]
    baskets += [("lacks three", ONE_DAY_AGO, [product]) for product in catalogue[2:]]
    baskets += [
        ("lacks none", ONE_DAY_AGO, [product]) for product in [*catalogue, "rare"]
    ]
    for name, size in sizes.items():
        monkeypatch.setattr(recommendations, name, size)
    version = recommend_products(make_shop_from_baskets(spark, baskets), NOW, store)
    expected_rows, hits, baseline_hits = recommend_brute_force(baskets, 10)
    assert sorted(collect_tuples(version.read(PREDICTIONS))) == expected_rows
    assert collect_tuples(version.read(EVALUATION), "hits", "hits_of_popularity") == [
        (hits, baseline_hits)
    ]

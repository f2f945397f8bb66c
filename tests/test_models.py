"""Tests for model accuracy on held-out data and for leakage of post-cutoff data into predictions."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ordermill import read_shop
from ordermill.functions import times
from ordermill.functions.times import utc
from ordermill.models import (
    customers,
    forecasts,
    occasions,
    orders,
    queries,
    recommendations,
)
from ordermill.models.runs import EVALUATION, PREDICTIONS, score
from ordermill.presets import SNAPSHOT_AT
from ordermill.schema import LINES, ORDERS, PAYMENTS
from ordermill.sources.tables import table_path
from tests.support import (
    NOW,
    SMALL_SHOP,
    create_df,
    line,
    order,
    payment,
    read_records,
    make_small_shop,
    collect_tuples,
    write_records,
)

NEW_YEAR = utc("2025-01-01")


@pytest.fixture
def large_shop(spark, data_root):
    return read_shop(spark, str(data_root / "sf0.1"))


@pytest.fixture
def shop(spark, data_root):
    return read_shop(spark, str(data_root / "sf0.01"))


def read_model_outputs(version):
    return version.read(PREDICTIONS).toPandas(), version.read(EVALUATION).first()


def area_under_roc(outcome, probability):
    positives = outcome.sum()
    negatives = (~outcome).sum()
    return (probability.rank()[outcome].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture
def assert_unmoved(store):
    """Return a helper asserting that a model's per-key predictions match on two shops (default cutoff: NEW_YEAR)."""

    def assert_same_predictions(model, shops, key, column, cutoff=NEW_YEAR):
        first, second = (
            read_model_outputs(model(shop, cutoff, store))[0].set_index(key)[column]
            for shop in shops
        )
        assert len(first) > 0
        pd.testing.assert_series_equal(
            first.sort_index(), second.sort_index(), rtol=1e-6
        )

    return assert_same_predictions


def test_cancellation_accuracy(large_shop, store):
    predictions, evaluation = read_model_outputs(
        orders.predict_cancellation(large_shop, NEW_YEAR, store)
    )
    closed_orders_df = large_shop.orders.where(
        "status IN ('SHIPPED', 'CANCELLED') AND year(order_date) >= 2025"
    )
    assert len(predictions) == closed_orders_df.count()
    assert predictions.probability.between(0, 1).all()
    assert (
        pytest.approx(area_under_roc(predictions.cancelled, predictions.probability))
        == evaluation.area_under_roc
        > 0.7
    )


def test_cancellation_ignores_test_labels_and_later_payments(shop, assert_unmoved):
    flipped_status = when(col("status") == "SHIPPED", "CANCELLED").when(
        col("status") == "CANCELLED", "SHIPPED"
    )
    status = coalesce(when(col("order_date") >= NEW_YEAR, flipped_status), "status")
    early_payments_df = shop.payments.join(shop.orders, "order_id").where(
        col("paid_at") <= col("order_date") + times.hours_interval(1)
    )
    modified_shop = shop.replacing(
        {
            ORDERS: shop.orders.withColumn("status", status),
            PAYMENTS: early_payments_df.select(PAYMENTS.columns),
        }
    )
    assert_unmoved(
        orders.predict_cancellation, (shop, modified_shop), "order_id", "probability"
    )


def test_days_to_settle_accuracy(large_shop, store):
    predictions, evaluation = read_model_outputs(
        orders.predict_days_to_settle(large_shop, NEW_YEAR, store)
    )
    assert (predictions.actual_days > 1).all() and (
        predictions.predicted_days >= 0
    ).all()
    assert (
        predictions.actual_days - predictions.predicted_days
    ).abs().mean() == pytest.approx(evaluation.mean_absolute_error)
    assert evaluation.mean_absolute_error < 0.8 * evaluation.error_of_training_median


def test_days_to_settle_ignores_later_payments(shop, assert_unmoved):
    delay_start = utc("2025-06-01")
    shop = shop.replacing(
        {
            ORDERS: shop.orders.where(
                col("order_date") < delay_start - timedelta(hours=1)
            )
        }
    )
    delay = times.days(when(col("paid_at") > delay_start, 40).otherwise(0))
    modified_shop = shop.replacing(
        {PAYMENTS: shop.payments.withColumn("paid_at", col("paid_at") + delay)}
    )
    assert_unmoved(
        orders.predict_days_to_settle,
        (shop, modified_shop),
        "order_id",
        "predicted_days",
    )


def test_repeat_purchase_accuracy(large_shop, data_root, store):
    cutoff = utc("2025-07-01")
    end = utc("2025-09-29")
    order_records = read_records(data_root / "sf0.1", ORDERS)
    known_ids = {
        record["customer_id"]
        for record in order_records
        if record["order_date"] < cutoff
    }
    returning_ids = {
        record["customer_id"]
        for record in order_records
        if cutoff <= record["order_date"] < end
    }
    predictions, evaluation = read_model_outputs(
        customers.predict_repeat_purchase(large_shop, cutoff, store)
    )
    assert sorted(predictions.customer_id) == sorted(known_ids)
    assert (
        set(predictions.customer_id[predictions.ordered_again])
        == known_ids & returning_ids
    )
    assert (
        pytest.approx(
            area_under_roc(predictions.ordered_again, predictions.probability)
        )
        == evaluation.area_under_roc
        > 0.75
    )


def test_repeat_purchase_ignores_later_orders(shop, assert_unmoved):
    modified_shop = shop.replacing(
        {ORDERS: shop.orders.where(col("order_date") < NEW_YEAR)}
    )
    assert_unmoved(
        customers.predict_repeat_purchase,
        (shop, modified_shop),
        "customer_id",
        "probability",
    )


def test_segments_have_low_variance_and_saved_model_assigns_new_customers(
    spark, large_shop, store
):
    predictions, evaluation = read_model_outputs(
        customers.segment_customers(large_shop, SNAPSHOT_AT, store)
    )
    log_features = np.log1p(predictions[list(customers.SEGMENT_MEASURES)].astype(float))
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    unexplained_variance = (
        ((z_scores - z_scores.groupby(predictions.segment).transform("mean")) ** 2)
        .to_numpy()
        .mean()
    )
    assert set(predictions.segment) == {0, 1, 2, 3, 4}
    assert pytest.approx(unexplained_variance) == evaluation.unexplained_variance < 0.35
    new_customers_df = spark.createDataFrame(
        predictions.head(20).rename(columns={"segment": "expected"})
    )
    assignments = score(evaluation.model_path, new_customers_df).toPandas()
    assert list(assignments.segment) == list(assignments.expected)


def test_occasion_accuracy(large_shop, store):
    predictions, evaluation = read_model_outputs(
        occasions.classify_event_type(large_shop, NEW_YEAR, store)
    )
    labelled = predictions.dropna(subset="label")
    assert set(predictions.predicted) <= set(labelled.label)
    assert (
        pytest.approx((labelled.label == labelled.predicted).mean())
        == evaluation.accuracy
        > 0.8
    )


def test_occasion_classifier_supports_high_cardinality_labels(spark, tmp_path):
    features_expr = "array(string(id), concat('font', id div 50)) AS clues"
    lines_df = spark.range(20_000).selectExpr("string(id) AS label", features_expr)
    model = occasions.fit_occasions(lines_df, str(tmp_path / "model"))
    assert (
        occasions.score_occasions(model.path, lines_df)
        .where("predicted = label")
        .count()
        == 20_000
    )


def test_evaluation_flags_missing_training_data(spark, store):
    assert (
        read_model_outputs(
            occasions.classify_event_type(make_small_shop(spark), NEW_YEAR, store)
        )[1].learned
        is False
    )
    assert (
        read_model_outputs(
            forecasts.forecast_daily_revenue(
                make_small_shop(spark), NEW_YEAR.date(), store
            )
        )[1].learned
        is False
    )
    predictions, evaluation = read_model_outputs(
        forecasts.forecast_daily_revenue(
            make_small_shop(spark), date(2025, 10, 16), store
        )
    )
    assert evaluation.learned and predictions.forecast.max() < 68


def test_recommendations_include_all_tied_co_purchased_products(spark, store):
    order_records = [order("wide"), order("alone", "c4")]
    lines = [line(f"w{n}", "wide", f"q{n:03}", 1, "1") for n in range(100)] + [
        line("a", "alone", "q000", 1, "1")
    ]
    lines.append(line("b", "o2", "p1", 1, "1"))
    shop = make_small_shop(spark, orders=order_records).replacing(
        {LINES: create_df(spark, LINES, lines)}
    )
    predictions, _ = read_model_outputs(
        recommendations.recommend_products(
            shop, NOW + timedelta(days=1), store, places=99
        )
    )
    assert set(predictions[predictions.customer_id == "c4"].product_id) == {
        f"q{n:03}" for n in range(1, 100)
    }


def test_occasion_classifier_ignores_specs_of_scored_lines(shop, assert_unmoved):
    order_lines_df = shop.lines.join(shop.orders, "order_id")
    masked_df = order_lines_df.withColumn(
        "specs", when(col("order_date") < NEW_YEAR, col("specs"))
    )
    modified_shop = shop.replacing({LINES: masked_df.select(LINES.columns)})
    assert_unmoved(
        occasions.classify_event_type,
        (shop, modified_shop),
        "order_item_id",
        "predicted",
    )


def test_revenue_forecast_beats_recent_mean_baseline(large_shop, data_root, store):
    start = date(2025, 10, 1)
    daily_revenue = defaultdict(int)
    for record in read_records(data_root / "sf0.1", PAYMENTS):
        daily_revenue[(record["paid_at"].date() - start).days] += record["amount"]
    predictions, evaluation = read_model_outputs(
        forecasts.forecast_daily_revenue(large_shop, start, store)
    )
    assert list(predictions.sort_values("day").actual) == [
        daily_revenue[n] for n in range(28)
    ]
    recent_mean = float(sum(daily_revenue[n] for n in range(-28, 0)) / 28)
    errors = [
        (predictions.actual.astype(float) - estimate).abs().sum()
        for estimate in (predictions.forecast, recent_mean)
    ]
    assert errors == pytest.approx(
        [evaluation.absolute_error, evaluation.error_of_recent_mean]
    )
    assert errors[0] < 0.9 * errors[1]


def test_demand_forecast_beats_both_baselines(large_shop, store):
    predictions, evaluation = read_model_outputs(
        forecasts.forecast_product_demand(large_shop, date(2025, 9, 1), store)
    )
    sales_df = large_shop.lines.join(large_shop.orders, "order_id")
    known_products_df = (
        sales_df.where("order_date < '2025-09-01'").select("product_id").distinct()
    )
    holdout_df = sales_df.where(
        "order_date >= '2025-09-01' AND order_date < '2025-10-27'"
    ).join(known_products_df, "product_id")
    assert (len(predictions), predictions.actual.sum()) == (
        8 * known_products_df.count(),
        holdout_df.agg(F.sum("quantity")).first()[0],
    )
    assert ((predictions.actual - predictions.forecast) ** 2).sum() == pytest.approx(
        evaluation.squared_error
    )
    assert evaluation.squared_error < 0.7 * min(
        evaluation.error_of_zero, evaluation.error_of_last_week
    )


@pytest.mark.parametrize(
    ("forecast", "key"),
    [
        (forecasts.forecast_daily_revenue, "day"),
        (forecasts.forecast_product_demand, ["product_id", "week_start"]),
    ],
)
def test_forecasts_ignore_post_cutoff_data(shop, assert_unmoved, forecast, key):
    history = {
        ORDERS: shop.orders.where("year(order_date) < 2025"),
        PAYMENTS: shop.payments.where("year(paid_at) < 2025"),
    }
    assert_unmoved(
        forecast, (shop, shop.replacing(history)), key, "forecast", NEW_YEAR.date()
    )


def test_recommendations_beat_popularity_baseline(large_shop, store):
    predictions, evaluation = read_model_outputs(
        recommendations.recommend_products(large_shop, utc("2025-05-01"), store)
    )
    sales_df = large_shop.lines.join(large_shop.orders, "order_id")
    train_purchases = set(
        collect_tuples(
            sales_df.where("order_date < '2025-05-01'"), "customer_id", "product_id"
        )
    )
    holdout_purchases = set(
        collect_tuples(
            sales_df.where("order_date >= '2025-05-01'"), "customer_id", "product_id"
        )
    )
    recommended = set(zip(predictions.customer_id, predictions.product_id, strict=True))
    assert (
        len(recommended)
        == len(predictions)
        == 10 * len({customer_id for customer_id, _ in train_purchases})
    )
    assert not recommended & train_purchases
    assert (
        predictions.sort_values("place").groupby("customer_id").score.diff().dropna()
        <= 0
    ).all()
    assert (
        len(recommended & holdout_purchases)
        == evaluation.hits
        > 1.4 * evaluation.hits_of_popularity
    )


def test_recommends_all_candidates_when_fewer_than_top_k(spark, store):
    version = recommendations.recommend_products(
        make_small_shop(spark), NOW + timedelta(days=1), store
    )
    recommended = sorted(
        collect_tuples(version.read(PREDICTIONS), "customer_id", "place", "product_id")
    )
    assert recommended == [
        ("c1", 1, "p2"),
        ("c2", 1, "p3"),
        ("c2", 2, "p2"),
        ("c3", 1, "p1"),
        ("c3", 2, "p3"),
    ]


ALL_MODELS = [
    *[
        queries.forecast_daily_revenue,
        queries.forecast_product_demand,
        queries.predict_cancellation,
    ],
    *[
        queries.predict_days_to_settle,
        queries.predict_repeat_purchase,
        queries.segment_customers,
    ],
    *[queries.classify_event_type, queries.recommend_products],
]


def assert_finite(predictions_df):
    predictions = predictions_df.drop("label", "reason").toPandas()
    assert predictions.notna().to_numpy().all()
    assert np.isfinite(predictions.select_dtypes("float").to_numpy()).all()


@pytest.mark.parametrize("query", ALL_MODELS)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir, query):
    predictions_df = query(spark, awkward_dir)
    assert not predictions_df.isEmpty()
    assert_finite(predictions_df)


@pytest.mark.parametrize(
    "days",
    [["2025-10-05"], ["2024-03-01", "2025-10-05"]],
    ids=["no history", "one example"],
)
@pytest.mark.parametrize("query", ALL_MODELS)
def test_predictions_are_finite_on_cold_start(spark, tmp_path, query, days):
    tables = {
        **SMALL_SHOP,
        ORDERS: [order(day, order_date=utc(day), status="SHIPPED") for day in days],
        LINES: [
            line(day, day, "p1", 1, "5.00", specs='{"event_type": "pet"}')
            for day in days
        ],
        PAYMENTS: [
            payment(day, day, "5.00", utc(day) + timedelta(days=3)) for day in days
        ],
    }
    for table, records in tables.items():
        write_records(table_path(tmp_path, table), table, records)
    assert_finite(query(spark, str(tmp_path)))

"""Preset queries that run each model on a data directory and return its published predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import utc
from ordermill.models import customers, forecasts, occasions, orders, recommendations
from ordermill.models.runs import PREDICTIONS
from ordermill.presets import SNAPSHOT_AT, create_empty_store
from ordermill.sources.tables import read_shop

CURRENT_YEAR_START = utc("2025-01-01")


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual cash receipts for four weeks from 1 October 2025."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "revenue_forecast")
    return forecasts.forecast_daily_revenue(
        shop, date(2025, 10, 1), output, days=28
    ).read(PREDICTIONS)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for eight weeks from 1 September 2025."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "demand_forecast")
    return forecasts.forecast_product_demand(
        shop, date(2025, 9, 1), output, weeks=8
    ).read(PREDICTIONS)


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability of each of this year's shipped or cancelled orders."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "cancellation")
    return orders.predict_cancellation(shop, CURRENT_YEAR_START, output).read(
        PREDICTIONS
    )


def predict_days_to_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to settle for this year's orders that took more than a day to be paid."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "days_to_settle")
    return orders.predict_days_to_settle(shop, CURRENT_YEAR_START, output).read(
        PREDICTIONS
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of ordering again in the 90 days from 1 July 2025."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "repeat_purchase")
    return customers.predict_repeat_purchase(
        shop, utc("2025-07-01"), output, within_days=90
    ).read(PREDICTIONS)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "segments")
    return customers.segment_customers(shop, SNAPSHOT_AT, output, segments=5).read(
        PREDICTIONS
    )


def classify_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted occasion for this year's order lines and all unlabeled lines."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "occasions")
    return occasions.classify_event_type(shop, CURRENT_YEAR_START, output).read(
        PREDICTIONS
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product recommendations for each customer as of 1 May 2025."""
    shop = read_shop(spark, data_dir)
    output = create_empty_store(spark, "recommendations")
    return recommendations.recommend_products(
        shop, utc("2025-05-01"), output, places=10
    ).read(PREDICTIONS)

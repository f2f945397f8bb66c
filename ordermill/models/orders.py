"""Predict order cancellation and settlement time from features available one hour after an order is placed."""

from datetime import datetime
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    try_divide,
    zeroifnull,
)

from ordermill.functions import times
from ordermill.functions.text import words
from ordermill.models.runs import (
    FALLBACK_PROBABILITY_EXPR,
    area_under_roc,
    fit_and_save,
    publish_run,
    score,
    score_probability,
)
from ordermill.operators.keyed import join_aggregate, union_by_name
from ordermill.operators.running import with_running_metrics
from ordermill.reports.orders import with_balances
from ordermill.reports.receivables import compute_settlements
from ordermill.schema import CANCELLED, SHIPPED
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Store, Version

OBSERVATION_WINDOW_HOURS = 1

# Smoothing priors: a customer's history is blended with the shop-wide baseline, which counts as this many orders.
CANCELLATION_PRIOR = 10.0
SETTLEMENT_PRIOR = 0.5


def predict_cancellation(shop: Shop, cutoff: datetime, output: Store) -> Version:
    """Predict the cancellation probability of each shipped or cancelled order placed on or after `cutoff`.

    Trains a logistic regression on earlier orders. The features are order size, first-hour payments,
    tokens from the order notes and the customer's cancellation rate before the cutoff.
    """
    is_training = col("order_date") < times.timestamp_literal(cutoff)
    is_cancelled = col("status") == CANCELLED
    closed_orders = shop.orders.filter(col("status").isin(SHIPPED, CANCELLED))
    customer_stats = closed_orders.filter(is_training).groupBy("customer_id")
    customer_stats = customer_stats.agg(
        count("*").alias("orders"), count_if(is_cancelled).alias("cancellations")
    )
    # Leave-one-out encoding: exclude a training order's own outcome from its customer's stats to avoid target leakage.
    other_orders = zeroifnull("orders") - is_training.cast("int")
    other_cancellations = zeroifnull("cancellations") - (
        is_training & is_cancelled
    ).cast("int")
    features_df = materialize(
        join_aggregate(
            _with_first_hour_features(shop, closed_orders),
            customer_stats,
            "customer_id",
        ).select(
            "order_id",
            "order_date",
            is_cancelled.cast("double").alias("label"),
            concat("traits", words("notes")).alias("traits"),
            (other_cancellations / (other_orders + CANCELLATION_PRIOR)).alias("record"),
            (other_orders / (other_orders + CANCELLATION_PRIOR)).alias("record_weight"),
        )
    )
    stages = [
        *_build_feature_stages(4096),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=25),
    ]
    model = fit_and_save(
        stages, features_df.filter(is_training), output, FALLBACK_PROBABILITY_EXPR
    )
    predictions = score_probability(
        model.path, features_df.filter(~is_training)
    ).select("order_id", (col("label") == 1).alias("cancelled"), "probability")
    return publish_run(
        output, predictions, partial(area_under_roc, outcome="cancelled"), model
    )


def predict_days_to_settle(shop: Shop, cutoff: datetime, output: Store) -> Version:
    """Predict days to full payment for orders placed on or after `cutoff` that took more than a day to settle.

    Trains a linear regression on log days, using orders settled before the cutoff. The features are
    order size, first-hour payments and the customer's settlement history as of the order date.
    """
    actual_days = (
        times.micros_between("order_date", "settled_at") / times.MICROS_PER_DAY
    )
    slow_settlements = compute_settlements(shop).select(
        "order_id", "customer_id", "order_date", "settled_at"
    )
    slow_settlements = materialize(
        slow_settlements.withColumn("actual_days", actual_days).filter(
            col("actual_days") > 1
        )
    )
    features_df = materialize(
        _with_first_hour_features(
            shop, _with_settlement_history(slow_settlements)
        ).withColumn("label", log("actual_days"))
    )
    train_df = features_df.filter(col("settled_at") < times.timestamp_literal(cutoff))
    stages = [*_build_feature_stages(256), LinearRegression(regParam=0.001)]
    model = fit_and_save(stages, train_df, output, guess="0d AS prediction")
    predictions = score(
        model.path,
        features_df.filter(col("order_date") >= times.timestamp_literal(cutoff)),
    ).select("order_id", "actual_days", exp("prediction").alias("predicted_days"))
    (median_days,) = train_df.agg(percentile_approx("actual_days", 0.5)).first()

    def evaluate(df: DataFrame) -> DataFrame:
        return df.agg(
            avg(F.abs(col("actual_days") - col("predicted_days"))).alias(
                "mean_absolute_error"
            ),
            avg(F.abs(col("actual_days") - median_days)).alias(
                "error_of_training_median"
            ),
        )

    return publish_run(output, predictions, evaluate, model)


def _with_first_hour_features(shop: Shop, orders: DataFrame) -> DataFrame:
    """Add `traits`: tokens for the bucketed order size and the fraction paid within OBSERVATION_WINDOW_HOURS."""
    order_payments = shop.payments.join(
        orders.select("order_id", "order_date"), "order_id"
    )
    early_payments = order_payments.filter(
        col("paid_at")
        <= col("order_date") + times.hours_interval(OBSERVATION_WINDOW_HOURS)
    )

    def build_token(name: str, bucket: Column) -> Column:
        return concat_ws("=", lit(name), bucket)

    paid_fraction = least(zeroifnull(try_divide("paid_total", "order_total")), lit(1))
    tokens = array(
        build_token("total", floor(log2(col("order_total") + 1))),
        build_token("lines", floor(log2(col("line_count") + 1))),
        build_token("paid", F.round(paid_fraction * 8)),
    )
    return with_balances(orders, shop.lines, early_payments).select(
        *orders.columns, tokens.alias("traits")
    )


def _with_settlement_history(orders: DataFrame) -> DataFrame:
    """Add the customer's smoothed mean log days to settle (`record`) and `record_weight`, as of each order date."""
    order_events = orders.withColumn("at", col("order_date"))
    settlement_events = orders.select(
        "customer_id",
        "order_id",
        col("settled_at").alias("at"),
        log("actual_days").alias("log_days"),
    )
    timeline = with_running_metrics(
        union_by_name([order_events, settlement_events]),
        keys=["customer_id"],
        order=["at", "order_id"],
        sums={
            "settled": col("log_days").isNotNull().cast("int"),
            "log_sum": zeroifnull("log_days"),
        },
    )
    return timeline.filter(col("log_days").isNull()).select(
        *orders.columns,
        (col("log_sum") / (col("settled") + SETTLEMENT_PRIOR)).alias("record"),
        (col("settled") / (col("settled") + SETTLEMENT_PRIOR)).alias("record_weight"),
    )


def _build_feature_stages(num_features: int) -> list[Transformer]:
    return [
        HashingTF(
            inputCol="traits",
            outputCol="trait_flags",
            numFeatures=num_features,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["trait_flags", "record", "record_weight"], outputCol="features"
        ),
    ]

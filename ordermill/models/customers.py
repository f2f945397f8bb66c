"""Customer models: repeat purchase prediction and RFM segmentation."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ordermill.functions import times
from ordermill.models.runs import (
    FALLBACK_PROBABILITY_EXPR,
    area_under_roc,
    fit_and_save,
    publish_run,
    score,
    score_probability,
)
from ordermill.reports.customers import compute_rfm
from ordermill.reports.orders import with_totals
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize, materialize_and_measure
from ordermill.sources.store import Store, Version

# Number of consecutive historical periods used to train the repeat purchase model.
TRAINING_PERIODS = 3

SEGMENT_MEASURES = ("recency_days", "order_count", "spend")


def predict_repeat_purchase(
    shop: Shop, cutoff: datetime, output: Store, within_days: int = 90
) -> Version:
    """Predict the probability that each existing customer orders again within `within_days` days of `cutoff`.

    Trains a logistic regression on point-in-time features from earlier snapshots, whose labels were
    fully observed by the cutoff.
    """
    snapshot_times = [
        times.timestamp_literal(cutoff - timedelta(days=within_days * n))
        for n in range(TRAINING_PERIODS + 1)
    ]
    order_age_days = times.micros_between("order_date", "moment") / times.MICROS_PER_DAY
    is_prior_order = order_age_days > 0
    feature_exprs = {
        "days_since_last": F.min(when(is_prior_order, order_age_days)),
        "days_since_first": F.max(order_age_days),
        "orders": count_if(is_prior_order),
        "orders_last_period": count_if(
            is_prior_order & (order_age_days <= within_days)
        ),
        "orders_last_year": count_if(is_prior_order & (order_age_days <= 365)),
        "spend": F.sum(when(is_prior_order, col("order_total"))),
    }
    features_df = materialize(
        with_totals(shop.orders, shop.lines)
        .withColumn("moment", explode(array(snapshot_times)))
        .groupBy("customer_id", "moment")
        .agg(
            bool_or(~is_prior_order & (order_age_days > -within_days))
            .cast("double")
            .alias("label"),
            *[log1p(expr).alias(name) for name, expr in feature_exprs.items()],
        )
        .filter(col("orders") > 0)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=25),
    ]
    is_current = col("moment") == snapshot_times[0]
    model = fit_and_save(
        stages, features_df.filter(~is_current), output, FALLBACK_PROBABILITY_EXPR
    )
    predictions = score_probability(model.path, features_df.filter(is_current)).select(
        "customer_id", (col("label") == 1).alias("ordered_again"), "probability"
    )
    return publish_run(
        output, predictions, partial(area_under_roc, outcome="ordered_again"), model
    )


def segment_customers(
    shop: Shop, as_of: datetime, output: Store, segments: int = 5
) -> Version:
    """Cluster customers with k-means on log-transformed, standardized recency, frequency and spend.

    The saved pipeline includes the scaler and the centroids, so `score` can use it to assign segments to
    new rows from `compute_rfm`.
    """
    rfm_struct = struct(*SEGMENT_MEASURES)
    customers, stats = materialize_and_measure(
        compute_rfm(shop, as_of), varied=F.min(rfm_struct) != F.max(rfm_struct)
    )
    train_df = customers if stats["varied"] else customers.limit(0)
    log_cols = [f"log_{measure}" for measure in SEGMENT_MEASURES]
    log_transform_sql = ", ".join(
        f"log1p({measure}) AS log_{measure}" for measure in SEGMENT_MEASURES
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_transform_sql} FROM __THIS__"),
        VectorAssembler(inputCols=log_cols, outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(
            k=segments,
            predictionCol="segment",
            seed=1,
            initSteps=4,
            maxIter=30,
            tol=0.01,
        ),
    ]
    model = fit_and_save(stages, train_df, output, guess="0 AS segment")
    predictions = score(model.path, customers).select(*customers.columns, "segment")
    return publish_run(output, predictions, _unexplained_variance_ratio, model)


def _unexplained_variance_ratio(customers: DataFrame) -> DataFrame:
    """Compute the ratio of within-segment variance to total variance of the standardized features."""
    sums_of_squares = customers.rollup("segment").agg(
        *[
            (var_pop(log1p(measure)) * count("*")).alias(measure)
            for measure in SEGMENT_MEASURES
        ]
    )
    is_segment = col("segment").isNotNull()
    ratios = [
        zeroifnull(
            try_divide(
                F.sum(when(is_segment, col(name))), F.sum(when(~is_segment, col(name)))
            )
        )
        for name in SEGMENT_MEASURES
    ]
    return sums_of_squares.agg(
        (sum(ratios) / len(ratios)).alias("unexplained_variance")
    )

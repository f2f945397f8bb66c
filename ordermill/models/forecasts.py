"""Forecasting models for daily revenue and weekly product demand."""

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
    sin,
    weekday,
    when,
)

from ordermill.functions.logic import count_or_zero
from ordermill.functions.money import amount_or_zero
from ordermill.models.runs import fit_and_save, publish_run, score
from ordermill.reports.revenue import compute_daily_revenue
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize_and_measure
from ordermill.sources.store import Store, Version

DAYS_PER_YEAR = 365.25
WEEKS_PER_YEAR = DAYS_PER_YEAR / 7
BASELINE_DAYS = 28

# Number of sine/cosine pairs used to model yearly seasonality.
YEARLY_FOURIER_ORDER = 4
# Ridge penalty, expressed as days of pseudo-observations with zero effect. It is negligible for a long history, but
# keeps the coefficients stable for a short one, where seasonality and trend are collinear.
PRIOR_DAYS = 10

# Half-life of a historical week's weight in the demand forecast. The weight is multiplied by SEASON_BOOST
# if the week is within SEASON_WEEKS of the target week's time of year.
HALF_LIFE_WEEKS = 52
SEASON_WEEKS = 5
SEASON_BOOST = 3.0


def forecast_daily_revenue(
    shop: Shop, start: date, output: Store, days: int = 28
) -> Version:
    """Forecast daily cash receipts for `days` days from `start` and publish them alongside the actuals.

    Fits a ridge regression of log daily revenue before `start` on trend, weekday and yearly seasonality.
    """
    days_before = datediff(lit(start), "day")
    daily_revenue, stats = materialize_and_measure(
        compute_daily_revenue(shop.payments), history_days=F.max(days_before)
    )
    history_days = max(stats["history_days"] or 0, 0)
    feature_exprs = _build_calendar_features(YEARLY_FOURIER_ORDER)
    features_df = (
        output.spark.range(-history_days, days, numPartitions=1)
        .select(col("id").cast("int").alias("offset"))
        .withColumn("day", date_add(lit(start), "offset"))
        .join(daily_revenue, "day", "left")
        .withColumns(
            {
                "actual": amount_or_zero("revenue"),
                "label": log1p(amount_or_zero("revenue")),
                **feature_exprs,
            }
        )
    )
    train_df = features_df.filter(col("offset") < 0)
    ridge = LinearRegression(
        regParam=PRIOR_DAYS / max(history_days, 1), standardization=False
    )
    stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        ridge,
    ]
    model = fit_and_save(stages, train_df, output, guess="0d AS prediction")
    actual = col("actual").cast("double")
    (recent_mean,) = train_df.agg(
        avg(when(days_before <= BASELINE_DAYS, actual))
    ).first()
    forecast = greatest(expm1("prediction"), lit(0.0))
    predictions = score(model.path, features_df.filter(days_before <= 0)).select(
        "day", "actual", forecast.alias("forecast")
    )

    def evaluate(df: DataFrame) -> DataFrame:
        return df.agg(
            F.sum(F.abs(actual - col("forecast"))).alias("absolute_error"),
            F.sum(F.abs(actual - recent_mean)).alias("error_of_recent_mean"),
        )

    return publish_run(output, predictions, evaluate, model)


def _build_calendar_features(fourier_order: int) -> dict[str, Column]:
    years = col("offset") / DAYS_PER_YEAR
    feature_exprs = {
        "trend": years,
        **{f"weekday_{n}": (weekday("day") == n).cast("double") for n in range(7)},
    }
    for harmonic in range(1, fourier_order + 1):
        feature_exprs[f"sine_{harmonic}"] = sin(years * (math.tau * harmonic))
        feature_exprs[f"cosine_{harmonic}"] = cos(years * (math.tau * harmonic))
    return feature_exprs


def forecast_product_demand(
    shop: Shop, start: date, output: Store, weeks: int = 8
) -> Version:
    """Forecast weekly unit sales for `weeks` weeks from `start`, for every product sold before that date.

    Most products have intermittent demand that is too sparse to fit a curve to. The forecast is therefore
    a weighted average of all historical weeks, with higher weights for recent and same-season weeks.
    """
    demand, stats = materialize_and_measure(
        shop.lines.join(
            shop.orders.filter(col("order_date") < start + timedelta(weeks=weeks)),
            "order_id",
        )
        .groupBy(
            "product_id", floor(datediff("order_date", lit(start)) / 7).alias("week")
        )
        .agg(F.sum("quantity").alias("units")),
        first_week=F.min("week"),
    )
    weights = _compute_week_weights(
        output.spark.range(stats["first_week"] or 0, 0, numPartitions=1).toDF("week"),
        weeks,
    )
    predictions = (
        demand.join(weights, "week")
        .groupBy("product_id", "target")
        .agg(F.sum(col("units") * col("weight")).alias("forecast"))
        .join(
            demand.withColumnRenamed("week", "target"), ["product_id", "target"], "left"
        )
        .select(
            "product_id",
            date_add(lit(start), col("target") * 7).alias("week_start"),
            count_or_zero("units").alias("actual"),
            "forecast",
        )
    )

    def evaluate(df: DataFrame) -> DataFrame:
        forecasts_by_metric = {
            "squared_error": col("forecast"),
            "error_of_zero": lit(0),
            "error_of_last_week": count_or_zero("units"),
        }
        return df.join(demand.filter(col("week") == -1), "product_id", "left").agg(
            *[
                F.sum((col("actual") - forecast) ** 2).alias(name)
                for name, forecast in forecasts_by_metric.items()
            ]
        )

    return publish_run(output, predictions, evaluate)


def _compute_week_weights(past_weeks: DataFrame, weeks: int) -> DataFrame:
    """Compute the `weight` of each historical `week` for each `target` week, normalized to sum to 1 per target."""
    lag_weeks = col("target") - col("week")
    seasonal_distance = F.abs(
        lag_weeks - F.round(lag_weeks / WEEKS_PER_YEAR) * WEEKS_PER_YEAR
    )
    weight = F.pow(0.5, lag_weeks / HALF_LIFE_WEEKS) * when(
        seasonal_distance <= SEASON_WEEKS, SEASON_BOOST
    ).otherwise(1)
    week_pairs = past_weeks.withColumn(
        "target", explode(sequence(lit(0), lit(weeks - 1)))
    )
    return week_pairs.withColumn(
        "weight", weight / F.sum(weight).over(Window.partitionBy("target"))
    )

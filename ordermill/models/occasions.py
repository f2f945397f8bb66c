"""Classify the occasion of an order line from its custom text and product attributes.

Occasions are free text, so the number of classes is unbounded. The naive Bayes model is therefore stored as two
tables, trained by aggregating counts and applied with a join:

- `labels`: each `label`'s log `prior`, and the smoothed log-likelihood of a token `unseen` with that label;
- `evidence`: for each co-occurring token (`clue`) and `label`, the log-likelihood `gain` over an unseen token.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    log,
    log1p,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from ordermill.functions.text import folded, words
from ordermill.functions.times import timestamp_literal
from ordermill.models.runs import SavedModel, new_model_path, publish_run
from ordermill.operators.keyed import join_aggregate
from ordermill.reports.specs import event_type
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Store, Version

SMOOTHING = 0.3


def classify_event_type(shop: Shop, cutoff: datetime, output: Store) -> Version:
    """Train on labeled lines before `cutoff` and predict the occasion of all unlabeled or later lines."""
    is_training = col("label").isNotNull() & (
        col("order_date") < timestamp_literal(cutoff)
    )
    lines = materialize(
        shop.lines.withColumn("label", event_type())
        .join(shop.orders, "order_id")
        .join(shop.products, "product_id")
        .select(
            "order_item_id",
            "label",
            is_training.alias("is_training"),
            _extract_tokens().alias("clues"),
        )
    )
    model = fit_occasions(lines.filter("is_training"), new_model_path(output))
    predictions = score_occasions(model.path, lines.filter(~col("is_training")))
    return publish_run(
        output,
        predictions.select("order_item_id", "label", "predicted"),
        _compute_accuracy,
        model,
    )


def fit_occasions(train_df: DataFrame, path: str) -> SavedModel:
    """Fit the model on rows with a `label` and an array of distinct tokens (`clues`), and save it to a new `path`."""
    counts = materialize(
        train_df.select("label", explode("clues").alias("clue"))
        .groupBy("label", "clue")
        .count()
    )
    counts.select(
        "clue", "label", log1p(col("count") / SMOOTHING).alias("gain")
    ).write.parquet(f"{path}/evidence")
    vocab_size = counts.select("clue").distinct().count()
    unseen_log_prob = log(
        SMOOTHING / (F.sum(size("clues")) + SMOOTHING * (vocab_size + 1))
    )
    labels = train_df.groupBy("label").agg(
        log(count("*")).alias("prior"), unseen_log_prob.alias("unseen")
    )
    labels.write.parquet(f"{path}/labels")
    return SavedModel(path, learned=vocab_size > 0)


def score_occasions(model_path: str, df: DataFrame) -> DataFrame:
    """Add `predicted`: the most probable label among those that co-occurred with any token in the row's `clues`.

    Falls back to the most frequent label if all tokens are out of vocabulary, or 'unknown' without training data.
    """
    labels, evidence = (
        df.sparkSession.read.parquet(f"{model_path}/{name}")
        for name in ("labels", "evidence")
    )
    # Deduplicate token sets so each is scored once. Sum gains as decimals so the result is independent of row order.
    token_sets = df.select("clues").distinct()
    token_sets = token_sets.select(
        _feature_hash(), size("clues").alias("size"), explode("clues").alias("clue")
    )
    gains = (
        token_sets.join(evidence, "clue")
        .groupBy("case", "size", "label")
        .agg(F.sum(col("gain").cast("decimal(8,6)")))
    )
    log_posterior = col("prior") + col("size") * col("unseen") + col("gains")
    scored = join_aggregate(
        gains.toDF("case", "size", "label", "gains"), labels, "label"
    )
    top_labels = scored.groupBy("case").agg(
        F.max(struct(log_posterior, "label"))["label"].alias("predicted")
    )
    most_frequent_label = labels.agg(F.max(struct("prior", "label"))["label"]).scalar()
    predictions = join_aggregate(
        df.select("*", _feature_hash()), top_labels, "case"
    ).drop("case")
    return predictions.withColumn(
        "predicted", coalesce("predicted", most_frequent_label, lit("unknown"))
    )


def _feature_hash() -> Column:
    return md5(to_json("clues")).alias("case")


def _extract_tokens() -> Column:
    """Return the sorted, distinct tokens from a line's custom text, product name, font, color and material."""
    name_tokens = transform(words("name"), lambda word: concat(lit("name="), word))
    style_tokens = [
        concat_ws("=", lit(column), folded(column))
        for column in ("font", "color", "material")
    ]
    return sort_array(
        array_distinct(concat(words("custom_text"), name_tokens, array(style_tokens)))
    )


def _compute_accuracy(predictions: DataFrame) -> DataFrame:
    is_correct = (col("predicted") == col("label")).cast("int")
    return predictions.agg(
        avg(is_correct).alias("accuracy"), count("label").alias("labelled_rows")
    )

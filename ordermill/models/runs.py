"""Helpers to fit, save and score models, and to publish their predictions and evaluation metrics."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from ordermill.operators.running import with_running_metrics
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Rewrite, Store, Version

PREDICTIONS = "predictions"
EVALUATION = "evaluation"

FALLBACK_PROBABILITY_EXPR = "0.5d AS probability"

logger = logging.getLogger(__name__)


class SavedModel(NamedTuple):
    """A saved model's path and whether it was trained on data (`learned`) or is a constant fallback."""

    path: str | None
    learned: bool


def new_model_path(output: Store) -> str:
    """Return a unique model directory path in the output store."""
    return f"{output.root}/model/{uuid4().hex}"


def fit_and_save(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    output: Store,
    guess: str,
) -> SavedModel:
    """Fit a pipeline and save it to a new directory in the output store.

    A new shop may have no training data. The model then falls back to adding the constant SQL columns in `guess`.
    """
    model = SavedModel(new_model_path(output), learned=not train_df.isEmpty())
    if not model.learned:
        logger.warning(
            "Nothing to learn from; the model in %s answers %s", output.root, guess
        )
        stages = [SQLTransformer(statement=f"SELECT *, {guess} FROM __THIS__")]
    Pipeline(stages=list(stages)).fit(train_df).save(model.path)
    return model


def score(model_path: str, df: DataFrame) -> DataFrame:
    """Apply a saved pipeline to a DataFrame that has its input columns."""
    return PipelineModel.load(model_path).transform(df)


def score_probability(model_path: str, df: DataFrame) -> DataFrame:
    """Apply a saved binary classifier, returning the positive-class probability in `probability`."""
    scored = score(model_path, df)
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        return scored.withColumn("probability", vector_to_array("probability")[1])
    return scored


def publish_run(
    output: Store,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    model: SavedModel | None = None,
) -> Version:
    """Publish the predictions and the single row of metrics that `evaluate` computes from them.

    The metrics row also records the saved model's `model_path` and whether it was trained on data (`learned`).
    """
    predictions = materialize(predictions)
    path, learned = model or SavedModel(None, learned=not predictions.isEmpty())
    model_metadata = {"model_path": lit(path).cast("string"), "learned": lit(learned)}
    evaluation = evaluate(predictions).withColumns(model_metadata)
    version = output.latest().commit(
        {PREDICTIONS: Rewrite(predictions), EVALUATION: Rewrite(evaluation)}
    )
    logger.info(
        "Evaluation in %s: %s", output.root, version.read(EVALUATION).first().asDict()
    )
    return version


def area_under_roc(predictions: DataFrame, outcome: str) -> DataFrame:
    """Compute the exact ROC AUC of `probability` against the boolean `outcome` column. Ties count as half."""
    counts = predictions.groupBy("probability").agg(
        count_if(outcome).cast("double").alias("positives"),
        count_if(~col(outcome)).cast("double").alias("negatives"),
    )
    cumulative_counts = with_running_metrics(
        counts, [], ["probability"], sums={"negatives_through": col("negatives")}
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_through") - col("negatives") / 2)
    )
    return cumulative_counts.agg(
        try_divide(u_statistic, F.sum("positives") * F.sum("negatives")).alias(
            "area_under_roc"
        )
    )

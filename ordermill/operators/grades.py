"""Exact quantile scores without sorting all rows in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, lit, when

from ordermill.operators.running import with_running_metrics


def with_quantile_scores(
    rows: DataFrame, measures: Mapping[str, Column], grades: int
) -> DataFrame:
    """Add a quantile score from 1 to `grades` for each numeric measure, under the measure's name.

    A score is 1 + floor(grades * lower / n), where `lower` of the n rows have a strictly lower value,
    so ties get the same score. Only the distinct values are ranked, and only the lower bound of each
    score is collected to the driver. The rows are then compared with those thresholds and never shuffled.
    """
    histogram = (
        rows.select([measure.alias(name) for name, measure in measures.items()])
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    count = col("count")
    ranked = with_running_metrics(
        histogram,
        ["measure"],
        ["value"],
        sums={"through": count},
        totals={"size": count},
    )
    score = expr(f"int(1 + ({grades:d} * (through - count)) div size)")
    thresholds = (
        ranked.groupBy("measure", score.alias("grade"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            when(measures[name] >= row.lowest, row.grade)
            for row in thresholds
            if row.measure == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return rows.withColumns({name: compute_score(name) for name in measures})

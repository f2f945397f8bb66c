"""Gap filling for daily and monthly time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_missing_periods(df: DataFrame, period_col: str, step: Column) -> DataFrame:
    """Add a row of nulls for each period missing between the first and last values of `period_col`.

    Expects one row per period. The result has one row per day or month regardless of the source data
    volume, so it is safe to run an unpartitioned window over it in a single task.
    """
    gap_end = coalesce(
        lead(period_col).over(Window.orderBy(period_col)) - step, period_col
    )
    periods = sequence(period_col, gap_end.cast(df.schema[period_col].dataType), step)
    is_original_row = col("_step") == col(period_col)
    return (
        df.withColumn("_steps", periods)
        .withColumn("_step", explode("_steps"))
        .withColumns(
            {name: when(is_original_row, col(name)) for name in df.columns}
            | {period_col: col("_step")}
        )
        .select(df.columns)
    )

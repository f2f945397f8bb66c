"""Shared helpers for the delete workflows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.operators.keyed import union_by_name
from ordermill.operators.writes import WriteResult


def get_delete_targets(requests_df: DataFrame, key_column: str) -> DataFrame:
    """Return the distinct non-null `target` values of the delete requests, aliased as `key_column`."""
    return requests_df.select(col("target").alias(key_column)).dropna().distinct()


def build_delete_outcomes(
    targets_df: DataFrame, write_result: WriteResult
) -> DataFrame:
    """Return each target with its stored row, reference counts and `outcome` (deleted, restricted or unknown)."""
    matched_df = union_by_name(
        [
            write_result.returned.withColumn("outcome", lit("deleted")),
            write_result.rejected.withColumnRenamed("reason", "outcome"),
        ]
    )
    count_columns = [
        column
        for column in write_result.rejected.columns
        if column not in (*write_result.returned.columns, "reason")
    ]
    return targets_df.join(matched_df, targets_df.columns, "left").fillna(
        {"outcome": "unknown", **dict.fromkeys(count_columns, 0)}
    )

"""Deduplication, join and union helpers that tolerate heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, element_at, lit, max_by, struct


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, keeping one row per `seq`."""
    return requests.dropDuplicates(["seq"])


def get_latest_per_key(rows: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Uses an aggregate rather than a window, so every task reduces its rows to one per key before the shuffle.
    """
    non_key_columns = struct(*[name for name in rows.columns if name != key])
    return (
        rows.groupBy(key)
        .agg(max_by(non_key_columns, order_by).alias("_row"))
        .select(key, "_row.*")
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have a hot key, to an aggregate with one row per key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle. An
    aggregate is already partitioned by its key and is not reshuffled, so all rows of a hot key would end up
    in one task. Wrapping the join key in an expression forces Spark to shuffle the aggregate, which also
    lets it measure the aggregate's size and broadcast it if it turns out small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    reshuffled = aggregated.withColumns(
        {key: element_at(array(key), 1) for key in keys}
    )
    return rows.join(reshuffled, keys, how)


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return the rows of a large table whose value of `column` occurs in a batch.

    The outer side of a join cannot be broadcast, so looking a small batch up directly would shuffle
    the whole table. In this semi join Spark can broadcast the batch's keys when they are few.
    """
    return join_aggregate(table, batch.select(column).distinct(), column, "left_semi")


def flag_matches(
    rows: DataFrame, table: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` for whether the row's value exists in `table`, where `column` must be unique."""
    joined = join_aggregate(
        rows, table.select(column, lit(True).alias(flag_column)), column
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

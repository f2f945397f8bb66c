"""Read tables and feeds as DataFrames, always using their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.operators.running import with_row_number
from ordermill.schema import Table
from ordermill.session import configure
from ordermill.shop import Shop
from ordermill.sources.scratch import materialize_and_measure


class SchemaMismatchError(ValueError):
    """Raised when data does not match the declared columns and types."""


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory in an unversioned data folder."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table or feed from an unversioned data folder."""
    return configure(spark).read.schema(table.schema).parquet(table_path(folder, table))


def read_verified_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Like `read_table`, but raise SchemaMismatchError if a column is missing or has the wrong type.

    Use this for external data, since Spark would otherwise fill a missing column with nulls.
    """
    inferred_df = (
        configure(spark)
        .read.option("mergeSchema", "true")
        .parquet(table_path(folder, table))
    )
    actual_types = dict(inferred_df.dtypes)
    mismatches = [
        f"{field.name} should be {field.data_type.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.data_type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return read_table(spark, folder, table)


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the five shop tables from an unversioned data folder."""
    return Shop(lambda table: read_table(spark, folder, table))


def read_feed_batches(
    spark: SparkSession, folder: str, feed: Table, num_batches: int
) -> list[DataFrame]:
    """Split a feed into evenly sized batches, ordered by file path and row index."""
    feed_df = read_table(spark, folder, feed).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    numbered_df = with_row_number(feed_df, ["file_path", "row_index"], "place").select(
        *feed.columns, "place"
    )
    numbered_df, metrics = materialize_and_measure(numbered_df, rows=count("*"))
    boundaries = [metrics["rows"] * i // num_batches for i in range(num_batches + 1)]
    return [
        numbered_df.where(col("place").between(low + 1, high)).drop("place")
        for low, high in pairwise(boundaries)
    ]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as job parameters, whose size the optimizer knows."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return configure(spark).createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_requests_df(
    spark: SparkSession, feed: Table, *requests: Mapping[str, object]
) -> DataFrame:
    """Create a small DataFrame of requests with the feed's schema.

    By default, `seq` counts up from 1, `requested_at` is the current time, and other columns are null.
    """
    now = datetime.now(UTC)
    records = [
        {"seq": seq, "requested_at": now, **request}
        for seq, request in enumerate(requests, 1)
    ]
    if unknown_columns := set().union(*requests) - set(feed.columns):
        raise SchemaMismatchError(
            f"{feed.name} has no columns {sorted(unknown_columns)}"
        )
    return create_literal_df(
        spark,
        [[record.get(column) for column in feed.columns] for record in records],
        feed.schema,
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def cluster_by_range(df: DataFrame, table: Table, by: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort by `by` (default: the table's layout), so each output file covers a narrow range.

    This enables data skipping in place of an index: a lookup on the leading layout column skips row groups
    whose statistics exclude the value. The table key is included to spread a skewed customer or order across files.
    """
    sort_columns = [*(by or table.layout), table.key]
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)

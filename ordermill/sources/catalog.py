"""Spark catalog I/O: read the shop tables from a database, and save bucketed tables for joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import configure, get_shuffle_partitions, run_concurrently
from ordermill.shop import Shop


def save_bucketed(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    key: str,
    database: str,
    location: str,
    num_buckets: int = 0,
) -> list[DataFrame]:
    """Create `database` at `location`, save each table under its name, and return the saved tables in input order.

    All tables are bucketed identically by `key`, so joins on it need no shuffle. Each bucket is read by one task, so
    tables should have one row per key: save per-order aggregates rather than order lines. `num_buckets` defaults to
    the session's shuffle partition count and determines the parallelism of downstream reports.
    """
    num_buckets = num_buckets or get_shuffle_partitions(configure(spark))
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
        args={"name": database, "folder": location},
    )

    def save_table(name: str) -> DataFrame:
        # Repartition by the bucket key so each bucket gets one file instead of one per task.
        repartitioned = tables[name].repartition(num_buckets, key)
        repartitioned.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            f"{database}.{name}"
        )
        return spark.table(f"{database}.{name}")

    return run_concurrently(spark, save_table, tables)


def read_database(spark: SparkSession, database: str) -> Shop:
    """Read the five tables from a database in any of the session's catalogs, cast to their declared schemas."""
    return Shop(
        lambda table: configure(spark)
        .table(f"{database}.{table.name}")
        .select(table.columns)
        .to(table.schema)
    )

"""Shared constants and helpers for the preset queries.

Each package has a `queries` module whose functions take `(spark, data_dir)` and run one job with preset
parameters on a plain data directory. They never modify that directory: all output goes to a new
path under `spark.checkpoint.dir`.
"""

from collections.abc import Callable, Iterable
from inspect import getfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import utc
from ordermill.schema import TABLES, Table
from ordermill.sources.scratch import new_output_path
from ordermill.sources.store import Rewrite, Store

Query = Callable[[SparkSession, str], DataFrame]

# When the shop tables were snapshotted. The preset queries use this as their as-of time.
SNAPSHOT_AT = utc("2025-10-31 12:00")

# The customer account used to record over-the-counter sales.
WALK_IN_EMAIL = "counter@giftshop.example"


def create_empty_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store under the shared checkpoint directory."""
    return Store(spark, new_output_path(spark, purpose))


def create_seeded_store(
    spark: SparkSession, data_dir: str, purpose: str, tables: Iterable[Table] = TABLES
) -> Store:
    """Create a store under the shared checkpoint directory, with `tables` from `data_dir` as its first version."""
    store = create_empty_store(spark, purpose)
    store.adopt(data_dir, tables)
    return store


def save_and_reload(df: DataFrame, table_name: str) -> DataFrame:
    """Write `df` to a new store as `table_name` and read it back."""
    return (
        create_empty_store(df.sparkSession, table_name)
        .latest()
        .commit({table_name: Rewrite(df)})
        .read(table_name)
    )


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL stored alongside `query`, or None if it has no SQL equivalent."""
    path = Path(getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None

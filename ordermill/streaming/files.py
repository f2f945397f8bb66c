"""Streaming sources backed by folders of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand

from ordermill.schema import Table
from ordermill.session import configure
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.tables import read_table, table_path

FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the table's declared schema."""
    reader = configure(spark).readStream.schema(table.schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: Table, num_batches: int = 3
) -> DataFrame:
    """Replay all rows of a stored table as a file stream of several micro-batches.

    A table with at least one file per batch is streamed in place. Otherwise it is first split into
    a temporary copy, which is kept for the lifetime of the application.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if len(df.inputFiles()) < num_batches:
        folder = _write_batch_files(df, num_batches)
    files = spark.read.schema(table.schema).parquet(folder).inputFiles()
    return read_file_stream(
        spark, folder, table, min(math.ceil(len(files) / num_batches), FILES_PER_BATCH)
    )


def _write_batch_files(df: DataFrame, num_batches: int) -> str:
    folder = new_scratch_path(df.sparkSession)
    if df.isEmpty():
        # A partitioned write would produce no files, and a job needs a first batch to create its tables.
        df.write.parquet(folder)
    else:
        df.withColumn("delivery", floor(rand(0) * num_batches)).write.partitionBy(
            "delivery"
        ).parquet(folder)
    return folder
